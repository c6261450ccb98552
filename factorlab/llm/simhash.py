"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.llm.batches import gather
from factorlab.llm.buckets import block_keys, block_masks, close_pairs, join_sets
from factorlab.llm.components import components
from factorlab.llm.storage import stored

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 24, dtype=np.uint64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of their hashes set it.

    Words are runs of characters other than ASCII white space, with A to Z lower-cased. Fewer words
    than a shingle count as one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :]
    first = np.append(0, ends + 1)[: len(last)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), SHINGLES_AT_ONCE):
        spans = zip(first[at : at + SHINGLES_AT_ONCE].tolist(), last[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


def near_duplicates(docs: DataFrame, *, shingle: int = 3, distance: int = 2, blocks: int = 4) -> DataFrame:
    """Link documents whose fingerprints differ in ``distance`` bits or fewer, and group what is linked.

    Equal fingerprints count once, so copies take no part in the search. Fingerprints that share one
    of the keys of ``block_keys`` meet in a task, which discards pairs by their distances to fixed
    reference fingerprints and verifies the rest. A task returns links that span what it found, not all
    pairs of a group, so links grow with the number of fingerprints.

    Returns ``doc_id, row_key, fingerprint, component_id, kept``, a row per input row. ``component_id`` is
    the smallest ``doc_id`` of the group (null if all are null) and ``kept`` marks the document that
    represents it. ``row_key`` is a hash of ``doc_id`` and text: rows equal in both are one document. Null
    and empty texts have fingerprint 0 and are linked like any other. Other columns are ignored; an empty
    table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(own.view(np.int64))], ["doc_id", "row_key", "fingerprint"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gather(batches):
            own = table["fingerprint"].to_numpy()
            root = np.arange(len(own))
            for a, b in close_pairs(table["key"].to_numpy(), own.view(np.uint64), distance, PIVOTS):
                join_sets(root, a, b)
            moved = np.flatnonzero(root != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[root[moved]])], ["a", "b"])

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    rows = stored(keyed.mapInArrow(prints, f"doc_id {kind}, row_key long, fingerprint long"), "fingerprints")
    # The smallest id of each fingerprint, then of each group; a null id comes last.
    least = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key"))
    firsts = stored(rows.groupBy("fingerprint").agg(least.alias("first")), "fingerprint_firsts")
    keys = firsts.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), block_masks(distance, blocks))).alias("key"))
    groups = components(keys.repartition("key").mapInArrow(links, "a long, b long"))
    rooted = firsts.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    heads = stored(rooted.join(heads, "root").select("fingerprint", "head"), "fingerprint_heads")
    return rows.join(heads, "fingerprint").select(
        "doc_id", "row_key", "fingerprint", F.col("head.doc_id").alias("component_id"), (F.col("row_key") == F.col("head.row_key")).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; options as for ``near_duplicates``."""
    kept = near_duplicates(docs, **options).where("kept").select("row_key")
    key = "__row_key"
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(kept.withColumnRenamed("row_key", key), key, "left_semi").dropDuplicates([key]).select(*docs.columns)
