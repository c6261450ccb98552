"""Nearest neighbours by randomly rotated one-bit codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.llm.storage import stored

# Bytes of query vectors sent to the tasks at once.
QUERY_BYTES = 16 << 20
# Standard deviations of the estimate's error that the bounds allow for.
SIGMAS = 3.0


def rotation(width: int, bits: int) -> np.ndarray:
    """The first ``width`` rows of a random orthogonal matrix of ``bits`` columns."""
    turn, _ = np.linalg.qr(np.random.default_rng(17).standard_normal((bits, bits)))
    return turn[:width]


def encode(vectors: np.ndarray, center: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their lengths from the center, and the correction scalars.

    The correction is the inner product of a rotated unit vector with its code, itself a unit vector.
    """
    moved = vectors - center
    length = np.sqrt((moved * moved).sum(axis=1))
    turned = moved @ turn / np.maximum(length, 1e-300)[:, None]
    fit = np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, fit, 1.0)


def search_block(queries: np.ndarray, query_ids: np.ndarray, block: dict, center: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, row, distance`` of the ``k`` nearest rows of a block that each query finds.

    Inner products of unit vectors are estimated from the codes. A row's exact distance is computed if
    the lower bound of its estimate is no more than the k-th smallest upper bound.
    """
    bits = turn.shape[1]
    signs = (np.unpackbits(block["code"], axis=1, count=bits).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(bits))
    moved = queries - center
    size = np.sqrt((moved * moved).sum(axis=1))
    units = (moved @ turn / np.maximum(size, 1e-300)[:, None]).astype(np.float32)
    fit, length = block["fit"], block["length"]
    error = SIGMAS * np.sqrt(np.maximum(1 - fit * fit, 0) / (fit * fit) / max(1, bits - 1))
    out = []
    for q in range(len(queries)):
        product = signs @ units[q] / fit
        square, scale = length * length + size[q] * size[q], 2 * length * size[q]
        low, high = square - scale * (product + error), square - scale * (product - error)
        other = block["id"] != query_ids[q]
        high = high[other]
        limit = np.partition(high, k - 1)[k - 1] if len(high) > k else np.inf
        rows = np.flatnonzero(other & (low <= limit + 1e-6 * (1 + abs(limit))))
        apart = block["vector"][rows] - queries[q]
        distance = np.sqrt((apart * apart).sum(axis=1))
        best = np.lexsort((block["id"][rows], distance))[:k]
        out.append((np.full(len(best), q), rows[best], distance[best]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, int), np.empty(0, int), np.empty(0))


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 10, bits: int | None = None) -> DataFrame:
    """The ``k`` nearest vectors (``vec_id, embedding``) of each query (same columns), its own id apart.

    Every vector is coded by the signs of its randomly rotated difference from the mean, ``bits`` of them
    (by default four for each component). Queries go to the tasks in blocks of bounded size; a task
    estimates distances from the codes and computes exact ones for rows that may be among the nearest.

    Returns ``query_id, rank, vec_id, score``, ``score`` being the Euclidean distance, nearest first, ties to
    the smaller id. Vectors that are null, zero or hold a null or non-finite component take no part, nor do
    those of another width than most, or with a null id. Repeated vectors count once each, a
    repeated query is answered once, by its smallest vector if they differ. An empty table gives no rows.
    """
    ok = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & ok).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    asked = queries.where(F.col("vec_id").isNotNull() & ok).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    shape = "query_id long, vec_id long, score double"
    usual = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    width = usual["width"]
    rows, asked = (x.where(F.size("embedding") == width) for x in (rows, asked))
    center = np.array(rows.agg(F.array(*[F.avg(F.get("embedding", F.lit(i))) for i in range(width)])).first()[0])
    turn = rotation(width, 8 * -(-(bits or 4 * width) // 8))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                signs, length, fit = encode(matrix(batch["embedding"], width), center, turn)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array([x.tobytes() for x in signs]), pa.array(length), pa.array(fit)], ["vec_id", "embedding", "code", "length", "fit"])

    index = stored(rows.mapInArrow(code, "vec_id long, embedding array<double>, code binary, length double, fit double"), "vector_codes")
    asked = stored(asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vector_queries")
    share = max(1, QUERY_BYTES // (8 * width))
    blocks = -(-asked.count() // share)
    found = None
    for n in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == n).toArrow()
        ids, points = block["vec_id"].to_numpy(), matrix(block["embedding"].combine_chunks(), width)
        sent = vectors.sparkSession.sparkContext.broadcast((ids, points))

        def look(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, points = sent.value
            for batch in batches:
                if not len(batch):
                    continue
                part = {"id": batch["vec_id"].to_numpy(), "vector": matrix(batch["embedding"], width), "length": batch["length"].to_numpy(), "fit": batch["fit"].to_numpy()}
                part["code"] = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(batch), -1)
                query, row, distance = search_block(points, ids, part, center, turn, k)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(part["id"][row]), pa.array(distance)], ["query_id", "vec_id", "score"])

        part = index.mapInArrow(look, shape)
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], shape)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
