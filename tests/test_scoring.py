"""Scoring and top-N on hand-written factors, checked against exact values and brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlab.functions.vectors import checked_dot, dot, sq_dist
from factorlab.operators import recommend as R
from factorlab.operators.stats import column_stats

USERS = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [1.0, 1.0])]
ITEMS = [(10, [4.0, 1.0]), (20, [2.0, 3.0]), (30, [-1.0, 0.5])]


@pytest.fixture
def factors(spark):
    schema = "id bigint, features array<double>"
    return spark.createDataFrame(USERS, schema), spark.createDataFrame(ITEMS, schema)


def test_pair_scores_drop_unknown_ids_and_keep_repeats(spark, factors):
    users, items = factors
    pairs = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (1, 30), (9, 10), (1, 99)], "user_id bigint, item_id bigint")
    got = sorted(tuple(r) for r in R.score_pairs(pairs, users, items).collect())
    assert got == sorted([(1, 30, -1.0), (1, 10, 4.0), (1, 10, 4.0), (2, 20, 6.0)])


def test_top_items_break_ties_by_lower_id(spark, factors):
    users, items = factors
    top = R.top_items(users.where("id = 3"), items, 2).orderBy("rank").collect()
    assert [(r["item_id"], r["score"]) for r in top] == [(10, 5.0), (20, 5.0)]


def test_top_users_for_an_item(spark, factors):
    users, items = factors
    top = R.top_users(users, items.where("id = 20"), 2).orderBy("rank").collect()
    assert [(r["user_id"], r["score"]) for r in top] == [(2, 6.0), (3, 5.0)]


def test_n_above_item_count_returns_every_item(spark, factors):
    users, items = factors
    got = R.top_items(users, items, 50).groupBy("user_id").count().collect()
    assert {r["user_id"]: r["count"] for r in got} == {1: 3, 2: 3, 3: 3}


def test_score_map_has_each_users_rows(spark, factors):
    users, items = factors
    maps = {r["user_id"]: r["scores"] for r in R.as_score_map(R.top_items(users, items, 2), "user_id", "item_id").collect()}
    assert maps[1] == {10: 4.0, 20: 2.0}
    assert maps[2] == {20: 6.0, 10: 2.0}


def test_user_factor_statistics(spark, factors):
    users, _ = factors
    stats = {r["dim"]: (r["mean"], r["variance"]) for r in column_stats(users).collect()}
    assert stats[0] == pytest.approx((2 / 3, 1 / 3))
    assert stats[1] == pytest.approx((1.0, 1.0))


def test_variance_of_a_single_row_is_zero(spark):
    one = spark.createDataFrame([(1, [3.0, 4.0])], "id bigint, features array<double>")
    assert [r["variance"] for r in column_stats(one).collect()] == [0.0, 0.0]


def test_expressions(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, -5.0, 6.0])], "a array<double>, b array<double>")
    r = df.select(dot(F.col("a"), F.col("b")).alias("d"), sq_dist(F.col("a"), F.col("b")).alias("s")).first()
    assert r["d"] == 12.0 and r["s"] == 9.0 + 49.0 + 9.0


def test_unequal_widths_fail(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception, match="differ in width"):
        df.select(checked_dot(F.col("a"), F.col("b"))).collect()


def test_pairs_of_unequal_factors_fail(spark):
    side = "id bigint, features array<double>"
    users, items = spark.createDataFrame([(1, [1.0, 2.0])], side), spark.createDataFrame([(7, [1.0])], side)
    pairs = spark.createDataFrame([(1, 7)], "user_id bigint, item_id bigint")
    with pytest.raises(Exception, match="differ in width"):
        R.score_pairs(pairs, users, items).collect()


def _brute_force(users, items, k):
    out = {}
    for uid, u in users:
        scored = []
        for iid, v in items:
            s = 0.0
            for a, b in zip(u, v):
                s = s + a * b
            scored.append((-s, iid, s))
        scored.sort()
        out[uid] = [(iid, s) for _, iid, s in scored[:k]]
    return out


@pytest.mark.parametrize("block_rows", [3, 7, 2048])
def test_blocked_top_k_equals_brute_force(spark, block_rows):
    rng = np.random.default_rng(7)
    # Coarse values make exact ties common; two items share a vector.
    users = [(int(i), [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(25)]
    items = [(int(100 + i), [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(30)]
    items.append((500, list(items[0][1])))
    schema = "id bigint, features array<double>"
    got = R.top_items(spark.createDataFrame(users, schema), spark.createDataFrame(items, schema), 5, block_rows=block_rows)
    rows = got.collect()
    by_user = {}
    for r in sorted(rows, key=lambda r: (r["user_id"], r["rank"])):
        by_user.setdefault(r["user_id"], []).append((r["item_id"], r["score"]))
    assert by_user == _brute_force(users, items, 5)
    assert all(1 <= r["rank"] <= 5 for r in rows)


def test_per_query_k_and_groups(spark):
    rng = np.random.default_rng(3)
    q = [("m1", 1, int(i), int(k), [float(x) for x in rng.normal(size=3)]) for i, k in [(1, 1), (2, 4), (3, 50)]]
    c = [(m, 1, int(i), [float(x) for x in rng.normal(size=3)]) for m in ("m1", "m2") for i in range(10)]
    queries = spark.createDataFrame(q, "model_name string, version int, request_id bigint, topn bigint, features array<double>")
    cands = spark.createDataFrame(c, "model_name string, version int, item_id bigint, features array<double>")
    got = R.top_k_by_dot(queries, cands, None, query_cols=["request_id"], cand_col="item_id",
                         group_cols=["model_name", "version"], k_col="topn", block_rows=4)
    counts = {r["request_id"]: r["count"] for r in got.groupBy("request_id").count().collect()}
    assert counts == {1: 1, 2: 4, 3: 10}
    m1 = [(i, v) for m, _, i, v in c if m == "m1"]
    expected = _brute_force([(2, q[1][4])], m1, 4)[2]
    rows = got.where("request_id = 2").orderBy("rank").collect()
    assert [(r["item_id"], r["score"]) for r in rows] == expected


def test_approximate_top_k_recall_and_exact_scores(spark):
    rng = np.random.default_rng(11)
    users = [(int(i), [float(x) for x in rng.normal(size=8)]) for i in range(60)]
    items = [(int(i), [float(x) for x in rng.normal(size=8)]) for i in range(200)]
    schema = "id bigint, features array<double>"
    u, it = spark.createDataFrame(users, schema), spark.createDataFrame(items, schema)
    approx = R.top_items(u, it, 10, approximate=True, block_rows=50).collect()
    exact = _brute_force(users, items, 10)
    vecs = dict(items)
    hits = 0
    for r in approx:
        uvec = dict(users)[r["user_id"]]
        s = 0.0
        for a, b in zip(uvec, vecs[r["item_id"]]):
            s = s + a * b
        assert r["score"] == pytest.approx(s, rel=1e-9)
        hits += r["item_id"] in {i for i, _ in exact[r["user_id"]]}
    assert len(approx) == 600
    assert hits / 600 >= 0.95


def test_copies_of_vectors_grow_in_proportion_to_the_input():
    def copies(queries, candidates):
        query_blocks, candidate_blocks = R.block_counts(queries, candidates)
        return queries * candidate_blocks + candidates * query_blocks

    assert R.block_counts(100, 50) == (1, 1)
    small, large = copies(20_000, 40_000), copies(400_000, 800_000)
    assert large <= 2 * 20 * small
    assert R.block_counts(2_000_000, 300_000)[1] == 2
