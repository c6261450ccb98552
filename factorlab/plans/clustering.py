"""Nearest-center jobs with saved k-means models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators import cluster as C
from factorlab.operators.stats import column_stats
from factorlab.plans import sql as _q
from factorlab.plans.common import models, table, write_and_read
from factorlab.plans.ingest import point_table
from factorlab.session import run_dir

POINTS_MODEL = "pts"
SEG = "seg"
SEG_USERS = "seg_users"
SEG_ITEMS = "seg_items"


def _centers(spark: SparkSession, data_dir: str, name: str):
    return models(spark, data_dir).load_centers(name)


def assign_one(spark: SparkSession, data_dir: str, model: str = POINTS_MODEL, vector: list[float] | None = None) -> DataFrame:
    """Nearest center of one vector (eight zeros by default), as the predict route answers."""
    version, centers = _centers(spark, data_dir, model)
    width = len(centers[0][1])
    vector = [0.0] * width if vector is None else [float(x) for x in vector]
    if len(vector) != width:
        raise ValueError(f"vector has width {len(vector)}, model {model!r} has width {width}")
    one = spark.range(1).select(F.array(*[F.lit(x) for x in vector]).alias("features"))
    return C.assign(one, centers).select(
        F.lit(model).alias("model_name"), F.lit(version).alias("version"), "cluster", "sq_dist"
    )


def assigned_points(spark: SparkSession, data_dir: str, model: str = POINTS_MODEL) -> DataFrame:
    _, centers = _centers(spark, data_dir, model)
    return C.assign(point_table(spark, data_dir), centers)


def assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest center of every valid clustering vector."""
    return assigned_points(spark, data_dir).select("point_id", "cluster")


def point_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors per cluster of the saved model."""
    return C.cluster_sizes(assigned_points(spark, data_dir))


def point_cost(spark: SparkSession, data_dir: str, model: str = POINTS_MODEL) -> DataFrame:
    """Total squared distance of the clustering vectors to their nearest centers."""
    version, _ = _centers(spark, data_dir, model)
    return C.cost(assigned_points(spark, data_dir, model)).select(
        F.lit(model).alias("model_name"), F.lit(version).alias("version"), "points", "cost"
    )


def point_representatives(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` vectors nearest each center."""
    reps = C.representatives(assigned_points(spark, data_dir), n, [F.col("sq_dist").asc(), F.col("point_id").asc()])
    return reps.select("cluster", "rank", "point_id", "sq_dist")


def seg_vectors(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    """The segmentation model's latest factors of one side: ``id, features`` (double)."""
    return models(spark, data_dir).factors(side, SEG).select("id", "features")


def assign_factors_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user factor vector of the segmentation model with its nearest user-segment center."""
    _, centers = _centers(spark, data_dir, SEG_USERS)
    return C.assign(seg_vectors(spark, data_dir, "user"), centers).select(
        F.col("id").alias("user_id"), "cluster", "sq_dist"
    )


def segment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering cost of item and user factors against item centers, and of users against their own."""
    _, item_centers = _centers(spark, data_dir, SEG_ITEMS)
    _, user_centers = _centers(spark, data_dir, SEG_USERS)
    items = seg_vectors(spark, data_dir, "item")
    users = seg_vectors(spark, data_dir, "user")

    def one(vectors, centers, vname, cname):
        return C.cost(C.assign(vectors, centers)).select(
            F.lit(vname).alias("vectors"), F.lit(cname).alias("centers"),
            F.col("points").alias("row_count"), "cost",
        )

    return (
        one(items, item_centers, "items", SEG_ITEMS)
        .unionByName(one(users, item_centers, "users", SEG_ITEMS))
        .unionByName(one(users, user_centers, "users", SEG_USERS))
    )


def member_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members joined to their user factor's segment: ``cluster, user_id, age, gender, occupation, zip, sq_dist``."""
    members = table(spark, data_dir, "members")
    assigned = assign_factors_with_distance(spark, data_dir)
    return members.join(assigned, "user_id").select(
        "cluster", "user_id", "age", "gender", "occupation", "zip", "sq_dist"
    )


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member with a segment, stored partitioned by segment."""
    return write_and_read(member_assignments(spark, data_dir), run_dir(spark, "cluster_members"), ["cluster"]).select(
        "cluster", "user_id", "age", "gender", "occupation", "zip", "sq_dist"
    )


def factor_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample variance of each dimension of the segmentation model's user and item factors."""
    u = seg_vectors(spark, data_dir, "user").select(F.lit("user").alias("side"), "features")
    i = seg_vectors(spark, data_dir, "item").select(F.lit("item").alias("side"), "features")
    return column_stats(u.unionByName(i), by=["side"]).select("side", "dim", "mean", "variance")


# ---------------------------------------------------------------------------
# Each result stated in plain SQL (DuckDB, input tables as views); the tests compare the jobs with it
# ---------------------------------------------------------------------------


def _centers_of(name: str) -> str:
    return f"(SELECT centers FROM center_lists WHERE model_name = '{name}')"


_ASSIGNED_POINTS = f"""
assigned AS (
  SELECT point_id, {_q.nearest("features", _centers_of("pts"))} AS b FROM points
)"""

ASSIGN_ONE_SQL = _q.with_ctes(_q.LATEST_CENTERS, body=f"""
SELECT model_name, version, b.c AS cluster, b.d AS sq_dist FROM (
  SELECT model_name, version, {_q.nearest("[0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]::DOUBLE[]", "centers")} AS b
  FROM center_lists WHERE model_name = 'pts')""")

ASSIGN_POINTS_SQL = _q.with_ctes(_q.LATEST_CENTERS, _q.JUDGED_POINT_LINES, _ASSIGNED_POINTS,
                                 body="SELECT point_id, b.c AS cluster FROM assigned")

POINT_CLUSTER_SIZES_SQL = _q.with_ctes(_q.LATEST_CENTERS, _q.JUDGED_POINT_LINES, _ASSIGNED_POINTS,
                                       body="SELECT b.c AS cluster, count(*) AS size FROM assigned GROUP BY 1")

POINT_COST_SQL = _q.with_ctes(_q.LATEST_CENTERS, _q.JUDGED_POINT_LINES, _ASSIGNED_POINTS, body="""
SELECT 'pts' AS model_name, (SELECT version FROM km_latest WHERE model_name = 'pts') AS version,
       count(*) AS points, sum(b.d) AS cost FROM assigned""")

POINT_REPRESENTATIVES_SQL = _q.with_ctes(_q.LATEST_CENTERS, _q.JUDGED_POINT_LINES, _ASSIGNED_POINTS, body="""
SELECT cluster, CAST(rank AS INTEGER) AS rank, point_id, sq_dist FROM (
  SELECT b.c AS cluster, point_id, b.d AS sq_dist,
         row_number() OVER (PARTITION BY b.c ORDER BY b.d, point_id) AS rank FROM assigned)
WHERE rank <= 20""")

_SEG_USERS_ASSIGNED = f"""
seg_user_assigned AS (
  SELECT id AS user_id, {_q.nearest("features", _centers_of("seg_users"))} AS b
  FROM latest_users WHERE model_name = 'seg'
)"""

ASSIGN_FACTORS_WITH_DISTANCE_SQL = _q.with_ctes(_q.LATEST_FACTORS, _q.LATEST_CENTERS, _SEG_USERS_ASSIGNED,
                                                body="SELECT user_id, b.c AS cluster, b.d AS sq_dist FROM seg_user_assigned")

SEGMENT_COSTS_SQL = _q.with_ctes(_q.LATEST_FACTORS, _q.LATEST_CENTERS, body=f"""
SELECT 'items' AS vectors, 'seg_items' AS centers, count(*) AS row_count,
       sum(({_q.nearest("features", _centers_of("seg_items"))}).d) AS cost
FROM latest_items WHERE model_name = 'seg'
UNION ALL
SELECT 'users', 'seg_items', count(*), sum(({_q.nearest("features", _centers_of("seg_items"))}).d)
FROM latest_users WHERE model_name = 'seg'
UNION ALL
SELECT 'users', 'seg_users', count(*), sum(({_q.nearest("features", _centers_of("seg_users"))}).d)
FROM latest_users WHERE model_name = 'seg'""")

CLUSTER_MEMBERS_SQL = _q.with_ctes(_q.LATEST_FACTORS, _q.LATEST_CENTERS, _SEG_USERS_ASSIGNED, body="""
SELECT a.b.c AS cluster, m.user_id, m.age, m.gender, m.occupation, m.zip, a.b.d AS sq_dist
FROM members m JOIN seg_user_assigned a USING (user_id)""")

FACTOR_COLUMN_STATS_SQL = _q.with_ctes(_q.LATEST_FACTORS, """
cells AS (
  SELECT 'user' AS side, generate_subscripts(features, 1) - 1 AS dim, unnest(features) AS v
  FROM latest_users WHERE model_name = 'seg'
  UNION ALL
  SELECT 'item', generate_subscripts(features, 1) - 1, unnest(features)
  FROM latest_items WHERE model_name = 'seg'
)""", body="""
SELECT side, CAST(dim AS INTEGER) AS dim, avg(v) AS mean, coalesce(var_samp(v), 0.0) AS variance
FROM cells GROUP BY side, dim""")
