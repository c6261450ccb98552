"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry, in whole numbers only."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.llm.storage import stored

SCALE = 4096


def padded(width: int) -> int:
    """The smallest power of two that is at least ``width``."""
    return 1 << max(width - 1, 0).bit_length()


def sequency_order(size: int) -> np.ndarray:
    """Rows of the Walsh-Hadamard matrix of a power-of-two size in order of their sign changes."""
    n = np.arange(size)
    signs = np.bitwise_count(n[:, None] & n[None, :]) & 1
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")


def walsh(parts: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform along the last axis, zero-padded to a power of two, in sequency order.

    Squared distances of transformed parts are those of the parts times the padded size, exactly.
    """
    size = padded(parts.shape[-1])
    out = np.zeros((*parts.shape[:-1], size), np.int64)
    out[..., : parts.shape[-1]] = parts
    step = 1
    while step < size:
        halves = out.reshape(*out.shape[:-1], size // (2 * step), 2, step)
        a, b = halves[..., 0, :], halves[..., 1, :]
        out = np.stack([a + b, a - b], axis=-2).reshape(out.shape)
        step *= 2
    return out[..., sequency_order(size)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry and the squared distance, both given and measured after ``walsh``.

    Differences are added coefficient by coefficient, slow changes first, where most of a distance lies. An entry
    leaves as soon as its sum exceeds the whole distance to the entry that the first coefficient favours. Ties go
    to the lower index.
    """
    gap = (parts[:, :1] - entries[None, :, 0]) ** 2
    bound = ((parts - entries[gap.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(gap <= bound[:, None])
    total = gap[row, entry]
    for n in range(1, parts.shape[1]):
        total = total + (parts[row, n] - entries[entry, n]) ** 2
        near = total <= bound[row]
        row, entry, total = row[near], entry[near], total[near]
    start = np.searchsorted(row, np.arange(len(parts)))
    least = np.minimum.reduceat(total, start) if len(parts) else total
    best = np.flatnonzero(total == least[row])
    return entry[best[np.searchsorted(row[best], np.arange(len(parts)))]], least


class Codebooks:
    """``entries[p, e]`` is entry ``e`` for part ``p`` of every vector."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.changed = walsh(entries)

    def parts(self, vectors: pa.Array) -> np.ndarray:
        """Vectors cut into parts, zero-padded at the end to the width of the codebooks."""
        count, _, width = self.entries.shape
        sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
        out = np.zeros((len(vectors), count * width), np.int64)
        column = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(np.arange(len(sizes)), sizes), column] = vectors.flatten().to_numpy(zero_copy_only=False)
        return out.reshape(-1, count, width)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector and part, the nearest entry and the squared distance to it."""
        changed = walsh(parts)
        found = [nearest_entries(changed[:, p], self.changed[p]) for p in range(parts.shape[1])]
        codes, gaps = (np.stack(x, axis=1) for x in zip(*found))
        return codes, gaps // changed.shape[-1]

    def text(self) -> str:
        """All components in order of part, entry and position, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def compress_vectors(
    vectors: DataFrame, *, parts: int = 8, entries: int = 16, rounds: int = 6, keep: Sequence[str] = ("vec_id",)
) -> tuple[DataFrame, Codebooks]:
    """Learn one codebook for each part position of the vectors in ``embedding`` and code every vector with them.

    Components become ``floor(SCALE * x)``, and all that follows is exact: results don't depend on the order of rows or
    on how they are dealt out. A codebook starts as the parts of the ``entries`` vectors of smallest
    ``vec_id`` (nulls last, ties by components). In each round every part goes to its nearest entry, and
    each entry moves to the rounded-down mean of its parts; an entry without parts stays.

    Returns the codes and the codebooks. Codes have the columns ``keep`` of the vectors, ``code`` (a byte for each part, the number of its entry) and
    ``error`` (squared distance between the whole-number vector and its entries), a row for each vector that is not null and
    has only finite components; others are left out. Vectors of unequal width count as zero-padded
    at the end to the widest, and to a multiple of ``parts``. Components too large for exact 64-bit distances count as the largest that
    is not: 32,768 for parts of 8. Repeated rows are coded and counted each; other columns are ignored. An
    empty table gives an empty result and empty codebooks. Only codebooks and the sums they
    are made of, one row per entry and position, reach the driver.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
    widest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(-(-widest // parts), 1)
    most = 1 << ((60 - 2 * (padded(width).bit_length() - 1)) // 2)
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(most)), F.lit(-most)).cast("int"))
    columns = list(dict.fromkeys(["vec_id", *keep]))
    table = stored(kept.select(*columns, whole.alias("__whole")), "whole_vectors")

    first = table.orderBy(F.col("vec_id").asc_nulls_last(), "__whole").limit(entries).select("__whole").collect()
    start = Codebooks(np.zeros((parts, len(first), width), np.int64)).parts(pa.array([r[0] for r in first], pa.list_(pa.int32())))
    books = Codebooks(start.transpose(1, 0, 2).copy())
    if not first:
        return table.select(*keep, F.lit("").cast("binary").alias("code"), F.lit(0).cast("long").alias("error")), books

    def sums(books: Codebooks):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(books.entries.shape, np.int64), np.zeros(books.entries.shape[:2], np.int64)
            for batch in batches:
                own = books.parts(batch["__whole"])
                codes, _ = books.assign(own)
                for p in range(parts):
                    np.add.at(total[p], codes[:, p], own[:, p])
                    count[p] += np.bincount(codes[:, p], minlength=count.shape[1])
            used = np.flatnonzero(np.repeat(count.ravel(), width))
            yield pa.RecordBatch.from_arrays([pa.array(x[used]) for x in (np.arange(total.size), total.ravel(), np.repeat(count.ravel(), width))], ["place", "total", "n"])

        return run

    for _ in range(rounds):
        added = table.select("__whole").mapInArrow(sums(books), "place long, total long, n long")
        moved = books.entries.copy()
        for place, total, n in added.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).collect():
            moved.ravel()[place] = int(total) // n
        books = Codebooks(moved)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, gaps = books.assign(books.parts(batch["__whole"]))
            code = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), code, pa.array(gaps.sum(axis=1))], [*keep, "code", "error"])

    types = ", ".join(f"`{c}` {table.schema[c].dataType.simpleString()}" for c in keep)
    return table.mapInArrow(coded, f"{types}, code binary, error long"), books
