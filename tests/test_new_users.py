"""Vectors of users that a model doesn't know, against a direct solve."""

import numpy as np
import pytest

from factorlab.operators.fold_in import fit_users


def test_vectors_solve_their_equations(spark):
    rng = np.random.default_rng(8)
    items = {i: rng.normal(size=4) for i in range(30)}
    ratings = [(int(rng.integers(6)), int(rng.integers(35)), float(rng.integers(1, 6))) for _ in range(150)] + [(9, 33, 5.0)]
    table = lambda rows: spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "id bigint, features array<double>")
    got = {r["id"]: r for r in fit_users(table(ratings), factors, 0.1).collect()}
    twice = {r["id"]: r for r in fit_users(table(ratings * 2), factors, 0.1).collect()}
    assert set(got) == set(range(6)), "a user without a rating of a known item has no vector"
    for user, row in got.items():
        own = [(items[i], r) for u, i, r in ratings if u == user and i in items]
        y, r = np.array([v for v, _ in own]), np.array([r for _, r in own])
        want = np.linalg.lstsq(np.vstack([y, np.sqrt(0.1 * len(r)) * np.eye(4)]), np.append(r, np.zeros(4)), rcond=None)[0]
        assert row["features"] == pytest.approx(want)
        assert twice[user]["features"] == pytest.approx(want) and twice[user]["ratings_used"] == 2 * row["ratings_used"] == 2 * len(r)
