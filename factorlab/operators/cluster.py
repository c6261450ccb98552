"""Euclidean k-means: training, nearest-center assignment, sizes, cost, representatives.

Training is Spark ML's ``KMeans`` (Lloyd iterations with k-means|| seeding).
Assignment is one projection: the k centers travel with the plan as a single
array and every row picks the nearest with a built-in expression, so points
are never shuffled to be assigned.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.functions.vectors import nearest_center

# Rows per partition of the training input; the partitioning is a function of
# the input alone, which keeps a seeded fit repeatable.
TRAIN_ROWS_PER_PARTITION = 250_000


def centers_literal(centers: list[tuple[int, list[float]]]):
    """k centers as one ``array<struct<cluster, center>>`` literal (k rows, known on the driver)."""
    return F.array(
        *[
            F.struct(F.lit(int(c)).alias("cluster"), F.array(*[F.lit(float(x)) for x in v]).alias("center"))
            for c, v in sorted(centers)
        ]
    )


def assign(df: DataFrame, centers, features: str = "features") -> DataFrame:
    """Add ``cluster`` and ``sq_dist`` (to that nearest center; ties go to the lowest cluster).

    ``centers`` is a list of ``(cluster, vector)`` or an ``array<struct>`` column.
    """
    arr = centers_literal(centers) if isinstance(centers, list) else centers
    best = nearest_center(F.col(features), arr)
    return df.withColumn("_best", best).select(
        "*", F.col("_best.cluster").alias("cluster"), F.col("_best.sq_dist").alias("sq_dist")
    ).drop("_best")


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Members per cluster (clusters without members have no row)."""
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))


def cost(assigned: DataFrame) -> DataFrame:
    """Row count and total squared distance to the nearest centers."""
    return assigned.agg(F.count(F.lit(1)).alias("points"), F.sum("sq_dist").alias("cost"))


def representatives(assigned: DataFrame, n: int, order: list) -> DataFrame:
    """The ``n`` rows nearest each center, ranked by ``order`` (which starts with ``sq_dist``).

    The filter on ``row_number`` lets Spark keep only ``n`` rows per cluster in
    each task before the shuffle, so a crowded cluster costs no more than a small one.
    """
    w = Window.partitionBy("cluster").orderBy(*order)
    return assigned.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def prepare_points(df: DataFrame, features: str = "features", order_by: str | None = None) -> DataFrame:
    """Training input for k-means: a vector column, laid out repeatably and persisted.

    Rows are hash-partitioned by ``order_by`` into a number of partitions that
    depends only on the row count and sorted within partitions, so a seeded fit
    gives the same centers whatever layout the input arrived in. Unpersist the
    result when done.
    """
    keep = [order_by] if order_by else []
    vec = df.select(*keep, array_to_vector(F.col(features)).alias("features"))
    if order_by:
        n = df.count()
        parts = max(1, math.ceil(n / TRAIN_ROWS_PER_PARTITION))
        vec = vec.repartition(parts, order_by).sortWithinPartitions(order_by)
    return vec.select("features").persist(StorageLevel.MEMORY_AND_DISK)


def fit_kmeans(
    prepared: DataFrame, k: int, max_iter: int = 100, tol: float = 1e-4, seed: int = 42, init_steps: int = 5
) -> list[tuple[int, list[float]]]:
    """Fit Euclidean k-means on prepared vectors; return ``[(cluster, center), ...]``.

    Fewer than ``k`` centers come back when there are fewer distinct points.
    """
    if k < 1 or max_iter < 1:
        raise ValueError("k and max_iter must be at least 1")
    if k == 1:
        # Spark ML needs k >= 2; the single center is the mean.
        arr = prepared.select(vector_to_array("features").alias("f"))
        width = len(arr.first()["f"])
        mean = arr.agg(F.array(*[F.avg(F.col("f")[i]) for i in range(width)]).alias("c")).first()["c"]
        return [(0, [float(x) for x in mean])]
    # Given a persisted table itself, Spark ML decodes its rows again in every iteration; of another column it keeps the vectors.
    points = prepared.select(F.col("features").alias("point"))
    model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, initSteps=init_steps, featuresCol="point").fit(points)
    return [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]


def train_kmeans(
    df: DataFrame,
    k: int,
    max_iter: int = 100,
    tol: float = 1e-4,
    seed: int = 42,
    features: str = "features",
    order_by: str | None = None,
    init_steps: int = 5,
) -> list[tuple[int, list[float]]]:
    """Fit Euclidean k-means on ``df[features]`` (see ``prepare_points`` and ``fit_kmeans``)."""
    prepared = prepare_points(df, features, order_by)
    try:
        return fit_kmeans(prepared, k, max_iter, tol, seed, init_steps)
    finally:
        prepared.unpersist()


def centers_frame(spark: SparkSession, centers: list[tuple[int, list[float]]]) -> DataFrame:
    """k centers as a ``cluster, center`` table."""
    return spark.createDataFrame([(int(c), [float(x) for x in v]) for c, v in centers], "cluster int, center array<double>")
