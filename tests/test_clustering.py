"""k-means training and nearest-center assignment on two separated groups of points."""

import pytest
from pyspark.sql import functions as F

from factorlab.operators import cluster as C

GROUPS = [1.0, 1.5, 2.0, 20.0, 20.5, 21.0]


@pytest.fixture
def points(spark):
    return spark.createDataFrame([(i, [x, x, x]) for i, x in enumerate(GROUPS)], "point_id bigint, features array<double>")


def test_two_groups_are_recovered(spark, points):
    centers = C.train_kmeans(points, 2, 100, order_by="point_id")
    found = sorted(round(c[0], 9) for _, c in centers)
    assert found == [1.5, 20.5]
    total = C.cost(C.assign(points, centers)).first()
    assert total["points"] == 6 and total["cost"] == pytest.approx(3.0)


def test_fewer_centers_than_k_when_points_run_out(spark, points):
    centers = C.train_kmeans(points, 10, 100, order_by="point_id")
    assert len(centers) == 6
    assert [c for c, _ in centers] == list(range(6))


def test_same_seed_and_input_give_same_centers(spark, points):
    a = C.train_kmeans(points, 2, 100, order_by="point_id")
    b = C.train_kmeans(points.repartition(3), 2, 100, order_by="point_id")
    assert a == b


def test_equal_distances_go_to_the_lowest_cluster(spark):
    centers = [(0, [1.5, 1.5, 1.5]), (1, [20.5, 20.5, 20.5])]
    one = spark.createDataFrame([(1, [11.0, 11.0, 11.0])], "point_id bigint, features array<double>")
    r = C.assign(one, centers).first()
    assert (r["cluster"], r["sq_dist"]) == (0, 270.75)


def test_assignment_matches_spark_ml(spark, points):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vec = points.select("point_id", array_to_vector("features").alias("features"))
    model = KMeans(k=2, seed=1, maxIter=50).fit(vec)
    centers = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    ours = {r["point_id"]: r["cluster"] for r in C.assign(points, centers).collect()}
    theirs = {r["point_id"]: r["prediction"] for r in model.transform(vec).collect()}
    assert ours == theirs


def test_sizes_and_representatives(spark, points):
    centers = [(0, [1.5, 1.5, 1.5]), (1, [20.5, 20.5, 20.5]), (2, [100.0, 100.0, 100.0])]
    assigned = C.assign(points, centers)
    sizes = {r["cluster"]: r["size"] for r in C.cluster_sizes(assigned).collect()}
    assert sizes == {0: 3, 1: 3}
    reps = C.representatives(assigned, 2, [F.col("sq_dist").asc(), F.col("point_id").asc()]).collect()
    got = sorted((r["cluster"], r["rank"], r["point_id"]) for r in reps)
    assert got == [(0, 1, 1), (0, 2, 0), (1, 1, 4), (1, 2, 3)]


def test_a_center_of_another_width_fails(spark, points):
    with pytest.raises(Exception, match="width"):
        C.assign(points, [(0, [1.0, 1.0])]).collect()


def test_single_center_is_the_mean(spark, points):
    centers = C.train_kmeans(points, 1, 10, order_by="point_id")
    assert centers[0][1] == pytest.approx([sum(GROUPS) / 6] * 3)
