"""Vector codes against whole distances in plain integers."""

import math

import numpy as np

from factorlab.llm.vector_codes import SCALE, compress_vectors, nearest_entries, walsh

VECTORS = "vec_id long, embedding array<double>, place int, total string, code int, error string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", 2, "y") for i, v in rows], VECTORS)


def direct(rows, parts, entries, rounds):
    """Codes, errors and entries, each distance computed in full."""
    rows = sorted((i, [math.floor(SCALE * x) for x in v]) for i, v in rows)
    own = np.array([v for _, v in rows]).reshape(len(rows), parts, -1)
    books = own[:entries].transpose(1, 0, 2).copy()
    gaps = lambda: ((own[:, :, None, :] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        codes = gaps().argmin(axis=2)
        for p, e in np.ndindex(books.shape[:2]):
            if (mine := codes[:, p] == e).any():
                books[p, e] = own[mine, p].sum(axis=0) // mine.sum()
    codes = gaps().argmin(axis=2)
    return {i: (bytes(c.tolist()), int(g)) for (i, _), c, g in zip(rows, codes, gaps().min(axis=2).sum(axis=1))}, books


def test_codes_equal_those_of_full_distances(spark):
    rng = np.random.default_rng(2)
    for width, parts in ((24, 4), (10, 5), (9, 3)):
        # Values from a small set make many ties.
        rows = [(int(i), (rng.integers(-3, 4, width) / 7).tolist()) for i in rng.permutation(300)]
        codes, books = compress_vectors(table(spark, rows), parts=parts, entries=7, rounds=3)
        want, entries = direct(rows, parts, 7, 3)
        assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == want
        assert books.text() == ",".join(map(str, entries.ravel().tolist()))


def test_transform_keeps_distances_and_orders_by_sign_changes():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-100, 100, (2, 40, 6))
    assert (((walsh(a) - walsh(b)) ** 2).sum(axis=1) == 8 * ((a - b) ** 2).sum(axis=1)).all()
    rows = walsh(np.eye(8, dtype=np.int64)).T
    assert (np.diff(rows, axis=1) != 0).sum(axis=1).tolist() == list(range(8))


def test_ties_go_to_the_lower_entry():
    codes, gaps = nearest_entries(walsh(np.array([[1, 1], [5, 5]])), walsh(np.array([[0, 1], [2, 1], [5, 5], [5, 5]])))
    assert codes.tolist() == [0, 2] and gaps.tolist() == [2, 0]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (7, [1e300, 0.0])]
    codes, books = compress_vectors(table(spark, rows), parts=2, entries=2)
    assert sorted((r["vec_id"] is None, r["vec_id"] or 0) for r in codes.collect()) == [(False, 1), (False, 1), (False, 6), (False, 7), (True, 0)]
    codes, books = compress_vectors(table(spark, rows).limit(0))
    assert codes.count() == 0 and books.text() == ""
