"""Rankings that leave out what users have, their quality on held-out ratings, and reasons for them, against brute force."""

import numpy as np
import pytest

from factorlab.operators import recommend as R
from factorlab.operators.fold_in import fit_users, reasons
from factorlab.plans import quality
from factorlab.plans.splits import holdout_assign

FACTORS = "id bigint, features array<double>"


@pytest.mark.parametrize("block_rows", [None, 7])
def test_hidden_pairs_are_no_answers(spark, block_rows):
    rng = np.random.default_rng(3)
    users, items = {i: rng.normal(size=3) for i in range(20)}, {i: rng.normal(size=3) * rng.integers(1, 4) for i in range(1, 700)}
    items[900] = items[5]  # equal scores
    owned = {(u, i) for u in range(15) for i in rng.choice(list(items), 60 * u).tolist()}
    frame = lambda rows: spark.createDataFrame([(k, v.tolist()) for k, v in rows.items()], FACTORS)
    hidden = spark.createDataFrame([*owned, (3, 12345)] * 2, "user_id bigint, item_id bigint")
    got = {}
    for r in R.top_items(frame(users), frame(items), 10, hidden=hidden, block_rows=block_rows).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["item_id"]))
    for u, x in users.items():
        best = sorted((i for i in items if (u, i) not in owned), key=lambda i: (-sum(a * b for a, b in zip(x, items[i])), i))[:10]
        assert [i for _, i in sorted(got.get(u, []))] == best


def test_one_long_list_leaves_others_short(spark):
    rng = np.random.default_rng(4)
    items = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(1500)], "item_id bigint, features array<double>")
    users = spark.createDataFrame([(i, rng.normal(size=4).tolist(), k) for i, k in enumerate([0, 1, 3, 1200, 5000])], "user_id bigint, features array<double>, topn bigint")
    rows = R.top_k_by_dot(users, items, None, query_cols=["user_id"], cand_col="item_id", k_col="topn").groupBy("user_id").count().collect()
    assert {r["user_id"]: r["count"] for r in rows} == {1: 1, 2: 3, 3: 1200, 4: 1500}


def test_popular_list_on_held_out_ratings(spark, sf0001):
    rows = holdout_assign(spark, sf0001).collect()
    train = [(r["user_id"], r["item_id"]) for r in rows if not r["is_test"]]
    owned, count = set(train), {}
    for _, i in train:
        count[i] = count.get(i, 0) + 1
    order, known = sorted(count, key=lambda i: (-count[i], i)), {u for u, _ in train}
    relevant = {(r["user_id"], r["item_id"]) for r in rows if r["is_test"] and r["rating"] >= 4 and r["item_id"] in count and r["user_id"] in known} - owned
    judged = {u for u, _ in relevant}
    hits = {(u, i) for u in judged for i in [i for i in order if (u, i) not in owned][:10]} & relevant
    got = {r["recommender"]: r for r in quality.holdout_ranking_quality(spark, sf0001).collect()}
    assert set(got) == {"model", "popular"} and judged
    assert tuple(got["popular"])[1:] == pytest.approx((len(judged), len(relevant), len(hits), len(hits) / len(relevant), len({u for u, _ in hits}) / len(judged)))
    assert tuple(got["model"])[1:3] == (len(judged), len(relevant)) and 0 <= got["model"]["hits"] <= len(relevant)


def test_reasons_add_up_to_the_score(spark):
    rng = np.random.default_rng(5)
    items = {i: rng.normal(size=3) for i in range(12)}
    rated = [(int(rng.integers(4)), int(rng.integers(14)), float(rng.integers(1, 6))) for _ in range(60)]
    table = lambda rows: spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], FACTORS)
    best = spark.createDataFrame([(u, 1, 2 + u) for u in range(6)], "user_id bigint, rank int, item_id bigint")
    found = lambda rows: {(r["user_id"], r["reason"]): (r["reason_id"], r["contribution"]) for r in reasons(table(rows), factors, best, 20, 0.1).collect()}
    got = found(rated)
    vectors = {r["id"]: np.array(r["features"]) for r in fit_users(table(rated), factors, 0.1).collect()}
    want = {}
    for u in range(4):
        own, z = [(i, r) for v, i, r in rated if v == u and i in items], items[2 + u]
        y = np.array([items[i] for i, _ in own])
        weights = np.linalg.solve(y.T @ y + 0.1 * len(own) * np.eye(3), z)
        terms = {}
        for i, r in own:
            terms[i] = terms.get(i, 0) + r * weights @ items[i]
        assert sum(terms.values()) == pytest.approx(vectors[u] @ z)
        kept = sorted(((-v, i) for i, v in terms.items() if v > 0 and i != 2 + u))
        want |= {(u, n): (i, pytest.approx(-v)) for n, (v, i) in enumerate(kept, 1)}
    assert got == want
    twice = found(rated * 2)
    assert twice.keys() == got.keys() and all(twice[k][1] == pytest.approx(v[1]) for k, v in got.items())
