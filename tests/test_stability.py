"""Clusters of successive fits, paired against all pairings."""

from itertools import permutations

import numpy as np

from factorlab.operators.stability import best_pairing, compare_fits
from factorlab.plans import quality


def most_that_stay(table):
    small = table if table.shape[0] <= table.shape[1] else table.T
    return max(sum(small[i, j] for i, j in enumerate(p)) for p in permutations(range(small.shape[1]), len(small)))


def test_pairing_is_the_best_of_all():
    rng = np.random.default_rng(5)
    for _ in range(300):
        table = rng.integers(0, rng.integers(2, 40), rng.integers(1, 6, 2))
        owner = best_pairing(table)
        assert sorted(owner) == list(range(max(table.shape)))
        assert sum(table[r, c] for c, r in enumerate(owner) if r < table.shape[0] and c < table.shape[1]) == most_that_stay(table)


def test_renumbered_clusters_do_not_move_anyone(spark):
    rng = np.random.default_rng(6)
    vectors = spark.createDataFrame([(rng.normal(size=3).tolist(),) for _ in range(400)], "features array<double>")
    centers = [(n, rng.normal(size=3).tolist()) for n in range(5)]
    turned = [((n + 1) % 5, v) for n, v in centers]
    rows = compare_fits(vectors, [(1, centers), (4, turned), (6, turned[:4])]).collect()
    first, second = sorted(rows)
    assert tuple(first) == (1, 4, 400, 0, 400)
    assert second["old_version"] == 4 and 0 < second["moved"] == second["renumbered"]


def test_every_saved_fit_is_compared_with_the_next(spark, sf0001):
    refits = spark.read.parquet(f"{sf0001}/segment_refits.parquet").select("model_name", "version").distinct().collect()
    rows = quality.segment_stability(spark, sf0001).collect()
    want = set()
    for name in ("seg_users", "seg_items"):
        versions = sorted(r["version"] for r in refits if r["model_name"] == name)
        want |= {(name, a, b) for a, b in zip(versions, versions[1:])}
    assert {(r["model_name"], r["old_version"], r["new_version"]) for r in rows} == want
    assert all(0 <= r["moved"] <= r["renumbered"] <= r["members"] for r in rows)
