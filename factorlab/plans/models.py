"""Jobs over the saved-model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.plans import sql as _q
from factorlab.plans.common import models
from factorlab.sources.models import model_catalog


def model_catalog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model name with the version a reader loads, its kind, size and vector width."""
    m = models(spark, data_dir)
    return model_catalog(m.user_factors, m.item_factors, m.centers)


def model_factor_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every factorization model at its latest version as double-precision user and item vectors."""
    m = models(spark, data_dir)
    u = m.factors("user").select("model_name", "version", F.lit("user").alias("side"), "id", "features")
    i = m.factors("item").select("model_name", "version", F.lit("item").alias("side"), "id", "features")
    return u.unionByName(i)


def centers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centers of every k-means model at the version a reader loads."""
    c = models(spark, data_dir).centers
    top = c.groupBy("model_name").agg(F.max("version").alias("version"))
    return c.join(top, ["model_name", "version"], "left_semi").select(
        "model_name", "version", "cluster", "center"
    )


# ---------------------------------------------------------------------------
# Each result stated in plain SQL (DuckDB, input tables as views); the tests compare the jobs with it
# ---------------------------------------------------------------------------

MODEL_CATALOG_LATEST_SQL = """
WITH u AS (SELECT model_name, version, count(*) AS n, max(len(features)) AS w, max(saved_at) AS s
           FROM user_factors GROUP BY ALL),
i AS (SELECT model_name, version, count(*) AS n, max(len(features)) AS w, max(saved_at) AS s
      FROM item_factors GROUP BY ALL),
both_v AS (SELECT u.model_name, u.version, u.n AS users, i.n AS items, u.w AS width, greatest(u.s, i.s) AS saved_at
           FROM u JOIN i USING (model_name, version)),
als AS (SELECT * FROM both_v QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1),
als_names AS (SELECT model_name FROM user_factors UNION SELECT model_name FROM item_factors),
km AS (SELECT model_name, version, count(*) AS n, max(len(center)) AS w, max(saved_at) AS s
       FROM saved_centers GROUP BY model_name, version
       QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1)
SELECT n.model_name, 'als' AS kind, a.version, a.users, a.items, CAST(NULL AS BIGINT) AS centers,
       CAST(a.width AS INTEGER) AS width, a.saved_at
FROM als_names n LEFT JOIN als a USING (model_name)
UNION ALL
SELECT model_name, 'kmeans', version, NULL, NULL, n, CAST(w AS INTEGER), s FROM km"""

MODEL_FACTOR_VECTORS_SQL = _q.with_ctes(_q.LATEST_FACTORS, body="""
SELECT model_name, version, 'user' AS side, id, features FROM latest_users
UNION ALL
SELECT model_name, version, 'item', id, features FROM latest_items""")

CENTERS_TABLE_SQL = """
SELECT c.model_name, c.version, c.cluster, c.center FROM saved_centers c
JOIN (SELECT model_name, max(version) AS version FROM saved_centers GROUP BY 1) m USING (model_name, version)"""
