import numpy as np
from pyspark.sql import functions as F

from factorlab.llm.vector_search import nearest


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


def test_recall_and_exact_distances(spark):
    rng = np.random.default_rng(4)
    points = (rng.standard_normal((20, 32))[rng.integers(0, 20, 3000)] + 0.4 * rng.standard_normal((3000, 32))).astype(np.float32)
    points[100:400] = points[100]
    vectors = table(spark, [(i, p.tolist(), "x") for i, p in enumerate(points)])
    got = nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0)).toPandas()
    wide, hits = points.astype(float), 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((wide - wide[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        own = got[got.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, distance[own.vec_id], rtol=1e-12, atol=0)
        hits += len(set(own.vec_id) & set(order))
    assert hits >= 0.95 * 300
    assert got[got.query_id == 200].sort_values("rank").vec_id.tolist() == list(range(100, 110))


def test_unfit_vectors_take_no_part(spark):
    bad = [(1, None, "x"), (2, [0.0, 0.0], "x"), (3, [1.0, None], None), (4, [float("nan"), 1.0], "x"), (5, [float("inf"), 1.0], "x"), (6, [1.0], "x"), (None, [1.0, 1.0], "x")]
    vectors = table(spark, [*bad, (0, [1.0, 0.0], "x"), (7, [1.0, 2.0], "x"), (8, [1.0, 1.0], "x")])
    got = nearest(vectors, vectors.where("vec_id in (0, 1, 2, 3)")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 8, 1.0), (0, 2, 7, 2.0)]
    assert nearest(vectors.limit(0), vectors).count() == 0
    assert nearest(vectors, vectors.limit(0)).count() == 0


def test_repeated_query_is_answered_once(spark):
    vectors = table(spark, [(i, [1.0, float(i)], "x") for i in range(6)])
    asked = vectors.where("vec_id = 0")
    got = nearest(vectors, asked.unionAll(asked), k=4).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 1), (2, 2), (3, 3), (4, 4)]
