"""Scoring and top-N recommendation over factor tables.

A score is the dot product of a user's and an item's factor vectors, in double,
unclipped. Pair scoring is two equi-joins and a built-in expression. Top-N
scores every candidate for every query without ever materializing the pairs:
queries and candidates are cut into blocks of bounded size, each query block
meets each candidate block in one Arrow batch, only the best ``k`` per query
leave that batch, and a window merges the per-block winners.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlab.functions.vectors import checked_dot

# Blocks that a search is cut into if each then has between the least and the most scores, and the most vectors of one side
# that a task receives.
BLOCKS = 64
BLOCK_SCORES, MOST_BLOCK_SCORES = 16 * 1024 * 1024, 8 * 1024 * 1024 * 1024
BLOCK_VECTORS = 256 * 1024
# Queries and candidates whose scores a task holds at a time.
QUERY_CHUNK, TILE = 4096, 512


def score_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score ``pairs(user_id, item_id, ...)`` with factor tables ``(id, features)``.

    Inner joins drop pairs whose user or item has no factors; repeated pairs
    stay repeated. Columns in ``keep`` are carried through. Vectors of unequal
    width fail the job.
    """
    u = users.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    i = items.select(F.col("id").alias("item_id"), F.col("features").alias("_if"))
    joined = pairs.join(u, "user_id").join(i, "item_id")
    return joined.select(*keep, "user_id", "item_id", checked_dot(F.col("_uf"), F.col("_if"), "user and item factors").alias("score"))


def block_scorer(key_cols: list[str], cand_col: str, out_cols: list[str], approximate: bool, oversample: int, hides: bool = False):
    """The per-block function of ``top_k_by_dot``.

    Everything it calls is defined inside it, so it travels to the executors
    by value and needs only numpy and pandas there.
    """
    import numpy as np
    import pandas as pd

    tile, chunk = TILE, QUERY_CHUNK

    def pair_scores(q, c):
        """Row-wise dot products of equally long stacks, summed left to right."""
        s = q[:, 0] * c[:, 0]
        for d in range(1, q.shape[1]):
            s = s + q[:, d] * c[:, d]
        return s

    def ranked(rows, scores, ids):
        """Entries by row, falling score and id, and the place of each within its row from 0."""
        order = np.lexsort((ids, -scores, rows))
        return order, np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])

    def oversampled(qv, ks, cv, cids):
        """Candidates of a float32 product: ``oversample`` times as many as asked for."""
        scores = qv.astype(np.float32) @ cv.astype(np.float32).T
        ks = np.minimum(ks * oversample, len(cids))
        most = int(ks.max(initial=0))
        if not most:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        kth = np.partition(scores, len(cids) - most, axis=1)[:, len(cids) - most]
        rows, cols = np.nonzero(scores >= kth[:, None])
        order, rank = ranked(rows, scores[rows, cols], cids[cols])
        order = order[rank < ks[rows[order]]]
        return rows[order], cols[order]

    def contenders(qv, ks, cv, hidden):
        """Every candidate within the rounding bound of its query's k-th best score, and few others.

        Candidates come longest first, a tile at a time. A query is through once its length times that of the next
        candidate, the highest score that can still come, is below its k-th best so far.
        """
        lengths, reach = np.linalg.norm(cv, axis=1), np.linalg.norm(qv, axis=1)
        gamma = qv.shape[1] * np.finfo(np.float64).eps
        slack = 4 * gamma / (1 - gamma) * reach * lengths[0] + 1e-300
        least = np.full(len(qv), -np.inf)
        steps = 1 << np.ceil(np.log2(np.maximum(ks, 1))).astype(np.int64)
        rows, cols, found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        active = np.flatnonzero(ks > 0)
        for at in range(0, len(cv), tile):
            active = active[reach[active] * lengths[at] + slack[active] >= least[active]]
            if not len(active):
                break
            scores = qv[active] @ cv[at : at + tile].T
            width = scores.shape[1]
            if hidden is not None:
                where = np.full(len(qv), -1)
                where[active] = np.arange(len(active))
                own = slice(*np.searchsorted(hidden[1], (at, at + width)))
                row, col = where[hidden[0][own]], hidden[1][own] - at
                scores[row[row >= 0], col[row >= 0]] = -np.inf
            for k in np.unique(steps[active]):
                if k < width:
                    own = np.flatnonzero(steps[active] == k)
                    kth = np.partition(scores[own], width - k, axis=1)[:, width - k]
                    least[active[own]] = np.maximum(least[active[own]], kth)
            row, col = np.nonzero((scores >= (least - slack)[active][:, None]) & (scores > -np.inf))
            rows, cols, found = np.append(rows, active[row]), np.append(cols, col + at), np.append(found, scores[row, col])
            order, rank = ranked(rows, found, cols)
            rows, cols, found = rows[order], cols[order], found[order]
            last = rank == ks[rows] - 1
            least[rows[last]] = np.maximum(least[rows[last]], found[last])
            kept = found >= (least - slack)[rows]
            rows, cols, found = rows[kept], cols[kept], found[kept]
        return rows, cols

    def hidden_places(lists, ids):
        """Query and candidate positions of the pairs that are left out, by candidate."""
        sizes = np.array([0 if x is None else len(x) for x in lists])
        rows = np.repeat(np.arange(len(sizes)), sizes)
        wanted = np.concatenate([np.empty(0, np.int64), *(x for x in lists if x is not None)]).astype(np.int64)
        by_id = np.argsort(ids)
        place = np.minimum(np.searchsorted(ids, wanted, sorter=by_id), len(ids) - 1)
        cols = by_id[place]
        known = ids[cols] == wanted
        order = np.argsort(cols[known], kind="stable")
        return rows[known][order], cols[known][order]

    def block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            out = left.iloc[0:0][key_cols].reset_index(drop=True)
            out["rank"] = np.array([], dtype=np.int32)
            out[cand_col] = np.array([], dtype=np.int64)
            out["score"] = np.array([], dtype=np.float64)
            return out[out_cols]
        cv = np.stack(right["_cf"].to_numpy()).astype(np.float64, copy=False)
        cids = right["_cid"].to_numpy(np.int64)
        order = np.lexsort((cids, -np.linalg.norm(cv, axis=1)))
        cv, cids = cv[order], cids[order]
        parts = []
        for at in range(0, len(left), chunk):
            asked = left.iloc[at : at + chunk]
            qv = np.stack(asked["_qf"].to_numpy()).astype(np.float64, copy=False)
            ks = np.minimum(asked["_k"].to_numpy(np.int64), len(cids))
            if approximate:
                rows, cols = oversampled(qv, ks, cv, cids)
            else:
                rows, cols = contenders(qv, ks, cv, hidden_places(asked["_hidden"].to_numpy(), cids) if hides else None)
            scores = pair_scores(qv[rows], cv[cols])
            order, rank = ranked(rows, scores, cids[cols])
            kept = rank < ks[rows[order]]
            order, rank = order[kept], rank[kept]
            out = asked.iloc[rows[order]][key_cols].reset_index(drop=True)
            out["rank"] = (rank + 1).astype(np.int32)
            out[cand_col] = cids[cols[order]]
            out["score"] = scores[order]
            parts.append(out[out_cols])
        return pd.concat(parts, ignore_index=True)

    return block


def block_counts(n_queries: int, n_candidates: int, block_rows: int | None = None) -> tuple[int, int]:
    """Number of query and candidate blocks.

    Each query is copied once per candidate block and each candidate once per
    query block, and a query's best leave each candidate block. So blocks grow with the input, which
    keeps these copies in proportion to it until a task holds all it may, and they
    are wider in candidates than in queries. A small side is kept whole in one block.
    """
    if block_rows is not None:
        return max(1, math.ceil(n_queries / block_rows)), max(1, math.ceil(n_candidates / block_rows))
    nq, nc = max(1, n_queries), max(1, n_candidates)
    scores = min(max(BLOCK_SCORES, nq * nc // BLOCKS), MOST_BLOCK_SCORES)
    bc = min(nc, BLOCK_VECTORS, max(4 * math.isqrt(scores), scores // nq))
    bq = min(nq, BLOCK_VECTORS, max(1, scores // bc))
    return math.ceil(nq / bq), math.ceil(nc / bc)


def top_k_by_dot(
    queries: DataFrame,
    candidates: DataFrame,
    k: int | None,
    *,
    query_cols: list[str],
    cand_col: str,
    group_cols: list[str] = (),
    k_col: str | None = None,
    block_rows: int | None = None,
    approximate: bool = False,
    oversample: int = 2,
    hidden: DataFrame | None = None,
    n_queries: int | None = None,
    n_candidates: int | None = None,
) -> DataFrame:
    """The ``k`` highest-scoring candidates of the same group for each query.

    ``queries``: ``group_cols + query_cols + features``; ``candidates``:
    ``group_cols + cand_col + features``. Query keys must be unique. ``k_col``
    gives a per-query ``k`` instead of the constant. Output:
    ``group_cols + query_cols + rank, cand_col, score`` with rank 1 the highest
    score and equal scores ordered by ascending candidate id. ``features`` may be stored floats: tasks widen
    them exactly, and half as many bytes are copied to the blocks.

    ``hidden`` lists pairs that are no answer, such as the items a user already has, by the
    group, query and candidate columns. It is for exact search only.

    Within a block, a matrix product preselects candidates and only those are
    scored exactly (a left-to-right sum in double, as the SQL expression).
    Without ``approximate`` the preselection keeps every candidate within the
    rounding bound of the k-th score, so the result is the exact top k; with it,
    a float32 product keeps ``oversample * k`` per query, trading a small recall
    loss for less work. ``block_rows`` fixes the block side (mainly for tests).
    ``n_queries`` / ``n_candidates`` are row counts (or upper bounds) when they
    are already known; otherwise the inputs are counted to size the blocks.
    """
    group_cols = list(group_cols)
    key_cols = group_cols + list(query_cols)
    nq = n_queries if n_queries is not None else queries.count()
    nc = n_candidates if n_candidates is not None else candidates.count()
    qb, cb = block_counts(nq, nc, block_rows)
    k_expr = F.col(k_col).cast("long") if k_col else F.lit(int(k)).cast("long")

    q = queries.select(
        *key_cols,
        k_expr.alias("_k"),
        F.col("features").alias("_qf"),
        F.pmod(F.xxhash64(*key_cols), F.lit(qb)).cast("int").alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.lit(cb - 1))).alias("_cb"),
    )
    c = candidates.select(
        *group_cols,
        F.col(cand_col).cast("long").alias("_cid"),
        F.col("features").alias("_cf"),
        F.pmod(F.xxhash64(*group_cols, F.col(cand_col)), F.lit(cb)).cast("int").alias("_cb"),
        F.explode(F.sequence(F.lit(0), F.lit(qb - 1))).alias("_qb"),
    )

    if hidden is not None:
        if approximate:
            raise ValueError("pairs can only be hidden from an exact search")
        # Each pair travels only to the block that holds its candidate.
        place = F.pmod(F.xxhash64(*group_cols, F.col(cand_col)), F.lit(cb)).cast("int").alias("_cb")
        pairs = hidden.select(*key_cols, F.col(cand_col).cast("long").alias("_hid"), place).distinct()
        q = q.join(pairs.groupBy(*key_cols, "_cb").agg(F.collect_list("_hid").alias("_hidden")), [*key_cols, "_cb"], "left")

    key_fields = [queries.schema[cname] for cname in key_cols]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [
            T.StructField("rank", T.IntegerType(), False),
            T.StructField(cand_col, T.LongType(), False),
            T.StructField("score", T.DoubleType(), False),
        ]
    )
    out_cols = [f.name for f in out_schema.fields]

    block = block_scorer(key_cols, cand_col, out_cols, approximate, oversample, hidden is not None)

    grouped = (
        q.groupBy(*group_cols, "_qb", "_cb")
        .cogroup(c.groupBy(*group_cols, "_qb", "_cb"))
        .applyInPandas(block, out_schema)
    )
    if cb == 1:
        return grouped
    w = Window.partitionBy(*key_cols).orderBy(F.col("score").desc(), F.col(cand_col).asc())
    merged = grouped.withColumn("rank", F.row_number().over(w))
    limit = F.col(k_col) if k_col else F.lit(int(k))
    if k_col:
        merged = merged.join(queries.select(*key_cols, k_col), key_cols)
    return merged.where(F.col("rank") <= limit).select(*out_cols)


def top_items(users: DataFrame, items: DataFrame, n: int, n_users: int | None = None, n_items: int | None = None,
              **kw) -> DataFrame:
    """Best ``n`` items per user: ``user_id, rank, item_id, score``."""
    q = users.select(F.col("id").alias("user_id"), "features")
    c = items.select(F.col("id").alias("item_id"), "features")
    out = top_k_by_dot(q, c, n, query_cols=["user_id"], cand_col="item_id", n_queries=n_users, n_candidates=n_items, **kw)
    return out.select("user_id", "rank", "item_id", "score")


def top_users(users: DataFrame, items: DataFrame, n: int, n_users: int | None = None, n_items: int | None = None,
              **kw) -> DataFrame:
    """Best ``n`` users per item: ``item_id, rank, user_id, score``."""
    q = items.select(F.col("id").alias("item_id"), "features")
    c = users.select(F.col("id").alias("user_id"), "features")
    out = top_k_by_dot(q, c, n, query_cols=["item_id"], cand_col="user_id", n_queries=n_items, n_candidates=n_users, **kw)
    return out.select("item_id", "rank", "user_id", "score")


def as_score_map(top: DataFrame, key: str, id_col: str) -> DataFrame:
    """Fold ranked rows into one ``id -> score`` map per key (the service's response shape)."""
    return top.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(id_col, "score"))).alias("scores"))
