"""Exact duplicates by a cuckoo-filter index of text digests."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.llm.storage import ascii_lower, stored

SLOTS = 4
MOST_MOVES = 200


class CuckooIndex:
    """Live text digests behind a cuckoo filter.

    The filter keeps two bytes of each digest in one of two buckets of four slots. A digest whose
    mark is in neither bucket is new for certain. A mark that is there is verified against the full
    digests stored for that bucket, so the filter's false hits never join different texts. When a
    digest finds no room the filter doubles and is filled again from the stored digests.
    """

    def __init__(self, buckets: int = 256):
        self._clear(buckets)
        self.stored: dict[bytes, list] = {}

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self.marks = bytearray(2 * SLOTS * buckets)

    def _places(self, digest: bytes) -> tuple[bytes, int, int]:
        mark = digest[:2] if digest[:2] != b"\0\0" else b"\0\1"
        home = int.from_bytes(digest[2:10], "little") & (self.buckets - 1)
        return mark, home, self._other(home, mark)

    def _other(self, bucket: int, mark: bytes) -> int:
        return bucket ^ (int.from_bytes(mark, "little") * 0x5BD1E995 & (self.buckets - 1))

    def _slot(self, bucket: int, mark: bytes) -> int:
        """Position of ``mark`` in a bucket, or -1."""
        start = 2 * SLOTS * bucket
        for at in range(start, start + 2 * SLOTS, 2):
            if self.marks[at : at + 2] == mark:
                return at
        return -1

    def _place(self, digest: bytes) -> bool:
        mark, home, other = self._places(digest)
        for bucket in (home, other):
            if (at := self._slot(bucket, b"\0\0")) >= 0:
                self.marks[at : at + 2] = mark
                return True
        bucket = home
        for move in range(MOST_MOVES):
            at = 2 * (SLOTS * bucket + move % SLOTS)
            mark, self.marks[at : at + 2] = bytes(self.marks[at : at + 2]), mark
            bucket = self._other(bucket, mark)
            if (free := self._slot(bucket, b"\0\0")) >= 0:
                self.marks[free : free + 2] = mark
                return True
        return False

    def find(self, digest: bytes) -> list | None:
        """What is stored with a live digest."""
        mark, home, other = self._places(digest)
        if self._slot(home, mark) < 0 and self._slot(other, mark) < 0:
            return None
        return self.stored.get(digest)

    def insert(self, digest: bytes, value: list) -> None:
        self.stored[digest] = value
        if not self._place(digest):
            size = self.buckets
            while True:
                size *= 2
                self._clear(size)
                if all(map(self._place, self.stored)):
                    break

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; false if it was not live."""
        if self.find(digest) is None:
            return False
        mark, home, other = self._places(digest)
        at = max(self._slot(home, mark), self._slot(other, mark))
        self.marks[at : at + 2] = b"\0\0"
        del self.stored[digest]
        return True


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows of equal digest within one task; a row without copies deletes its digest."""
    index, kind = CuckooIndex(), None
    gone: set[bytes] = set()
    for batch in batches:
        kind = batch.schema
        for digest, doc_id, copies in zip(*(batch[c].to_pylist() for c in ("digest", "keep_id", "copies"))):
            if copies == 0:
                index.delete(digest)
                gone.add(digest)
            elif digest not in gone:
                if (held := index.find(digest)) is None:
                    index.insert(digest, [doc_id, copies])
                else:
                    held[0] = doc_id if held[0] is None else held[0] if doc_id is None else max(held[0], doc_id)
                    held[1] += copies
    if kind is not None:
        rows = [(d, *v) for d, v in index.stored.items()] + [(d, None, 0) for d in gone]
        for start in range(0, len(rows), 50_000):
            digest, keep, copies = zip(*rows[start : start + 50_000])
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((digest, keep, copies), kind.types)], schema=kind)


def exact_duplicates(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Group documents whose texts are equal but for the case of A to Z; the largest ``doc_id`` stays.

    Each task first indexes the digests of its own rows, so a text that a third of all rows repeat
    leaves a task as one row. These rows are then dealt out by digest and indexed again. ``withdrawn``
    holds texts (column ``text``) that were taken back: their digests are deleted from the index, and
    documents that hold them have no ``keep_id`` and are not kept.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, a row per input row. Null texts count
    as empty, and empty texts are equal. Rows that repeat a ``doc_id`` are all counted and, if it is
    the largest, all kept; a null id stays only if its group has no other. Other columns are ignored
    and an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"digest binary, keep_id {kind}, copies long"
    digests = stored(docs.select("doc_id", F.unhex(F.sha2(ascii_lower(F.col("text")).cast("binary"), 256)).alias("digest")), "text_digests")
    rows = digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    if withdrawn is not None:
        taken = withdrawn.select(F.unhex(F.sha2(ascii_lower(F.col("text")).cast("binary"), 256)), F.lit(None).cast(kind), F.lit(0).cast("long"))
        rows = rows.unionAll(taken)
    groups = rows.mapInArrow(_fold, shape).repartition("digest").mapInArrow(_fold, shape)
    several = stored(groups.where("copies <> 1"), "text_groups")
    joined = digests.join(several, "digest", "left")
    return joined.select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (F.col("copies").isNull() | F.when(F.col("copies") > 0, F.col("doc_id").eqNullSafe(F.col("keep_id"))).otherwise(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
