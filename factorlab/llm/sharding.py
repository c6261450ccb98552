"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.llm.storage import Workspace, packed, stored, unpacked

# Hash bits added at once where the directory needs more depth.
STEP_BITS = 6
MOST_BITS = 60


def _prefix(bits: Column | int) -> Column:
    """The first ``bits`` bits of the document's hash, as a number."""
    return F.when(F.lit(bits) == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", F.col("hash"), (F.lit(64) - F.lit(bits)).cast("int")))


def directory(rows: DataFrame, limit: int) -> DataFrame:
    """Buckets ``depth, prefix, bytes, rows, equal`` that cover all hashes of ``rows`` (``hash``, ``bytes``).

    Bytes are summed by hash prefix, a few bits at a time, and only prefixes over ``limit`` go on to
    the next bits. ``equal`` marks buckets that stay over the limit because all their rows share one hash.
    """
    with Workspace(rows.sparkSession) as work:
        live, done, start = rows.select("hash", "bytes"), [], 0
        while True:
            end = min(start + STEP_BITS, MOST_BITS)
            sums = [F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min("hash").alias("low"), F.max("hash").alias("high")]
            cells = work.store(live.groupBy(_prefix(end).alias("cell")).agg(*sums))
            depths = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth")
            over = (
                cells.select("*", depths)
                .withColumn("prefix", F.expr(f"shiftright(cell, {end} - depth)"))
                .groupBy("depth", "prefix")
                .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"), (F.min("low") == F.max("high")).alias("equal"))
            )
            over = work.store(over)
            # A prefix is a bucket if it fits and the prefix one bit shorter, in this range, does not.
            parents = over.where((F.col("bytes") > limit) & ~F.col("equal")).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("up"))
            fits = over.where((F.col("bytes") <= limit) | F.col("equal") | (F.col("depth") == MOST_BITS))
            below = fits.where(F.col("depth") > start).withColumn("up", F.shiftright("prefix", 1)).join(parents, ["depth", "up"], "left_semi")
            done.append(fits.where(F.col("depth") == start).unionByName(below.drop("up")) if start == 0 else below.drop("up"))
            large = over.where((F.col("depth") == end) & (F.col("bytes") > limit) & ~F.col("equal")).select(F.col("prefix").alias("large"))
            if end == MOST_BITS or large.isEmpty():
                break
            live = live.join(large, _prefix(end) == F.col("large"), "left_semi")
            start = end
        buckets = done[0]
        for more in done[1:]:
            buckets = buckets.unionByName(more)
        return stored(buckets.select("depth", "prefix", "bytes", "rows", "equal"), "shard_directory")


def shard(docs: DataFrame, *, limit: int = 256 << 20, overhead: int = 64) -> DataFrame:
    """Deal documents to shards of at most ``limit`` bytes, splitting only buckets that are too large.

    A document takes the bytes of its text and ``overhead`` more. Buckets are prefixes of a hash of
    ``doc_id`` and text: a bucket over the limit is split on the next bit until each part fits, so
    hot sources and keys spread like any others and a larger corpus deepens the directory only where
    it grew. Rows equal in both share a hash that no bit can part; a bucket of only such rows is cut
    into as few shards as can hold them.

    Returns ``docs`` with ``bytes`` and ``shard``, replacing columns of these names; any others stay,
    whatever their names. ``shard`` is the bucket's hash prefix in binary, with the number of the cut
    where equal rows were cut. A single document over the limit, however long, has a shard of its own.
    Nulls count as values or as empty text; an empty table gives an empty result.
    """
    rows = docs.select(
        packed(docs, "bytes", "shard").alias("row"),
        F.xxhash64("doc_id", "text").alias("hash"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("long").alias("bytes"),
    )
    buckets = directory(stored(rows.select("hash", "bytes"), "shard_sizes"), limit)
    shallow, cuts = buckets.agg(F.min("depth"), F.max((F.col("bytes") > limit) & (F.col("rows") > 1))).first()
    shallow = shallow or 0
    # Documents find the few buckets below their first bits, and among these the one they are in.
    near = buckets.withColumn("near", F.expr(f"shiftright(prefix, depth - {shallow})")).groupBy("near").agg(
        F.collect_list(F.struct("depth", "prefix", ((F.col("bytes") > limit) & (F.col("rows") > 1)).alias("cut"))).alias("buckets")
    )
    own = F.filter("buckets", lambda b: _prefix(b["depth"]) == b["prefix"])[0]
    name = F.when(F.col("own.depth") == 0, F.lit("all")).otherwise(F.lpad(F.bin("own.prefix"), F.col("own.depth"), F.lit("0")))
    placed = rows.join(stored(near, "shard_buckets"), _prefix(shallow) == F.col("near")).withColumn("own", own).withColumn("shard", name)
    out = placed.select("row", "bytes", "shard")
    if cuts:
        out = placed.where(~F.col("own.cut")).select("row", "bytes", "shard").unionByName(_cut(placed.where("own.cut"), limit))
    return out.select(*unpacked(out, "row"), "bytes", "shard")


def _cut(rows: DataFrame, limit: int) -> DataFrame:
    """Number the equal rows of each bucket and cut them into shards that fit ``limit``.

    Rows are numbered within the part of the input that they lie in, and parts are shifted by the
    counts of those before, so that no task gathers all copies of a text.
    """
    copies = stored(rows.select("row", "bytes", "shard", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("id")), "shard_copies")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = copies.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.row_number().over(Window.partitionBy("shard", "part").orderBy("id")) - 1
    number = F.floor(place / F.greatest(F.floor(F.lit(limit) / F.col("bytes")), F.lit(1)))
    return copies.join(starts, ["shard", "part"]).withColumn("number", number).select("row", "bytes", F.concat_ws("-", "shard", "number").alias("shard"))
