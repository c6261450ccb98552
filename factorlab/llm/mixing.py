"""Mixing of sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.llm.storage import packed, stored, unpacked

# Passes over the documents that may still fill a source's target, and the parts into which each
# pass divides a source to find where its share ends.
PASSES = 4
PARTS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size``).

    Sources in code point order, null last, take ``weights`` in turn and share the total size by
    them. A target stops at ``most`` times the source's size, and the excess goes to the others by
    weight. With sources ordered by limit over weight, those limited come first, so the level that
    the rest reach follows from running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ordered = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sources.withColumns({"weight": F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn), "limit": F.col("source_size") * float(most)})
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
        .select("source", "source_size", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target"))
    )


def mix(docs: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, seed: int = 11) -> DataFrame:
    """How many copies of each document a mix takes so that sources meet their target sizes.

    A source whose target is r times its size takes floor(r) copies of each of its documents for
    certain. The rest is a sample without replacement, with inclusion probability p = r - floor(r)
    for its documents: they are ranked by u / (1 - u) over p / (1 - p), u drawn from a hash, and
    taken in that order as long as they fit the words that remain. Documents too long for what
    remains are passed over, in up to ``PASSES`` passes. Then one more copy of one document is taken
    where that brings the source nearer to its target, even beyond it, which matters to sources of few
    or long documents. No document is taken more than ``most`` times.

    Returns ``docs`` with ``size, source_size, target, copies, taken``, ``taken`` being
    ``copies * size``; columns of these names are replaced, and any others stay. Null texts have size 0. Rows equal in
    ``doc_id`` and text share a draw and are taken alike, null ids and sources count as values, and
    an empty table gives an empty result. A source's place is found from sums over ``PARTS`` parts
    of the ranking, so no source is ever gathered in one task; only the table of sources is.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    sized = docs.select(packed(docs, *added).alias("row"), "source", word_count(F.col("text")).alias("size"), draw.alias("draw"))
    narrow = stored(sized.select("source", "size", "draw"), "mix_sizes")
    totals = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(totals, weights, most).withColumn("whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    part = F.col("target") / F.greatest("source_size", F.lit(1)) - F.col("whole")
    plan = stored(plan.withColumns({"p": part, "room": F.col("target") - F.col("whole") * F.col("source_size"), "cuts": F.lit(None).cast("array<struct<after:double,upto:double,room:double>>")}), "mix_plan")
    for _ in range(PASSES):
        plan = stored(_next_cut(narrow, plan), "mix_plan")
    plan = stored(_last_copy(narrow, plan, most), "mix_plan")
    last = F.coalesce((F.col("draw") == F.col("last.draw")) & (F.col("size") == F.col("last.size")), F.lit(False))
    key = plan.select(F.col("source").alias("mix_source"), "source_size", "target", "whole", "p", "cuts", "last")
    out = (
        sized.join(key, F.col("source").eqNullSafe(F.col("mix_source")))
        .withColumn("rank", pareto_rank())
        .withColumn("copies", _copies() + last.cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
    return out.select(*unpacked(out, "row"), *added)


def _copies() -> Column:
    """Certain copies of a document, and one more if its source's sample holds it."""
    chosen = F.exists("cuts", lambda c: (F.col("rank") > c["after"]) & (F.col("rank") <= c["upto"]) & (F.col("size") <= c["room"]))
    return (F.col("whole") + F.coalesce(chosen, F.lit(False)).cast("long")).cast("long")


def _last_copy(narrow: DataFrame, plan: DataFrame, most: float) -> DataFrame:
    """Add ``last``, the document of which one more copy brings each source nearest to its target.

    Null where none brings it nearer. Equal rows are taken together, so they count together.
    """
    key = plan.select(F.col("source").alias("s"), "whole", "p", "cuts", "room")
    nearer = (
        narrow.join(key, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("rank", pareto_rank())
        .where((F.col("size") > 0) & (F.col("size") < 2 * F.col("room")) & (_copies() + 1 <= most))
        .groupBy("s", "draw", "size")
        .agg(F.sum("size").alias("words"), F.first("room").alias("room"))
        .where("words < 2 * room")
    )
    best = nearer.groupBy("s").agg(F.min(F.struct(F.abs(F.col("room") - F.col("words")).alias("gap"), "draw", "size")).alias("last"))
    return plan.join(best, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")


def pareto_rank() -> Column:
    """Random odds over inclusion odds; infinite where the inclusion probability is 0."""
    u, p = F.col("draw"), F.col("p")
    return F.when(p > 0, (u / (1 - u)) / (p / (1 - p))).otherwise(F.lit(float("inf")))


def _next_cut(narrow: DataFrame, plan: DataFrame) -> DataFrame:
    """Extend each source's sample by the next documents in rank order that fit its room."""
    last = F.coalesce(F.element_at("cuts", -1)["upto"], F.lit(-1.0))
    key = plan.select(F.col("source").alias("s"), "p", "room", last.alias("after"))
    left = (
        narrow.join(key, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("rank", pareto_rank())
        .where((F.col("p") > 0) & (F.col("rank") > F.col("after")) & (F.col("size") <= F.col("room")) & (F.col("size") > 0))
        .withColumn("part", F.floor(F.col("draw") * PARTS))
    )
    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = left.groupBy("source", "part").agg(F.sum("size").alias("words"), F.max("rank").alias("top"), F.first("room").alias("room"))
    parts = parts.withColumn("sum", F.sum("words").over(running))
    # The part in which the room runs out is looked at document by document.
    full = parts.groupBy("source").agg(
        F.max(F.when(F.col("sum") <= F.col("room"), F.col("top"))).alias("whole_top"),
        F.coalesce(F.max(F.when(F.col("sum") <= F.col("room"), F.col("sum"))), F.lit(0)).alias("whole_sum"),
        F.min(F.when(F.col("sum") > F.col("room"), F.col("part"))).alias("edge"),
    )
    full = stored(full, "mix_parts")
    edge = full.select(F.col("source").alias("e"), F.col("edge").alias("part"), "whole_sum")
    by_rank = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (
        left.join(edge, F.col("source").eqNullSafe(F.col("e")) & (left["part"] == edge["part"]))
        .select("source", "rank", "room", (F.col("whole_sum") + F.sum("size").over(by_rank)).alias("sum"))
        .where("sum <= room")
        .groupBy("source")
        .agg(F.max("rank").alias("edge_top"), F.max("sum").alias("edge_sum"))
    )
    got = full.join(inside.withColumnRenamed("source", "i"), F.col("source").eqNullSafe(F.col("i")), "left").select(
        F.col("source").alias("g"), F.coalesce("edge_top", "whole_top").alias("upto"), F.coalesce("edge_sum", "whole_sum").alias("sum")
    )
    cut = F.struct(last.alias("after"), F.col("upto"), F.col("room"))
    return plan.join(got, F.col("source").eqNullSafe(F.col("g")), "left").select(
        "source", "source_size", "target", "whole", "p",
        F.when(F.col("upto").isNull(), F.col("room")).otherwise(F.col("room") - F.col("sum")).alias("room"),
        F.when(F.col("upto").isNull(), F.col("cuts")).otherwise(F.concat(F.coalesce("cuts", F.array().cast("array<struct<after:double,upto:double,room:double>>")), F.array(cut))).alias("cuts"),
    )
