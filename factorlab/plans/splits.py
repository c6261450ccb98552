"""Train/test splits of the usable rating history and the files they are delivered as."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.plans import sql as _q
from factorlab.operators import splits as S
from factorlab.plans.common import usable_ratings
from factorlab.session import run_dir

COLUMNS = S.RATING_COLUMNS


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every usable rating with its fold: contiguous fifths of the history in load order."""
    return S.kfold(usable_ratings(spark, data_dir), k).select(*COLUMNS, "fold")


def holdout_assign(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10) -> DataFrame:
    """Every usable rating with its number within the user and whether it is held out."""
    return S.holdout(usable_ratings(spark, data_dir), start, stop).select(*COLUMNS, "row_in_user", "is_test")


def holdout_capped(spark: SparkSession, data_dir: str, start: int = 11, stop: int = 20, max_test: int = 1000) -> DataFrame:
    """Per-user holdout of rows 11-20, capped to the first ``max_test`` candidates of the history."""
    return S.capped_holdout(usable_ratings(spark, data_dir), start, stop, max_test).select(*COLUMNS, "is_test")


def kfold_split_files(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Write ``u<i>.base`` / ``u<i>.test`` files for each fold; report rows written per set.

    Files go to ``<out_dir>/files/set_name=u<i>.<subset>/`` (a fresh folder under
    the work folder by default).
    """
    out = out_dir or run_dir(spark, "kfold_split_files")
    # The fold numbering reads from its own checkpoint, so both passes below reuse it.
    folds = S.kfold(usable_ratings(spark, data_dir), k)
    sets = folds.select(
        "*",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.lit(k)),
                lambda i: F.concat(F.lit("u"), i.cast("string"),
                                   F.when(i == F.col("fold"), F.lit(".test")).otherwise(F.lit(".base"))),
            )
        ).alias("set_name"),
    )
    S.write_split_sets(sets, f"{out}/files")
    # One row per fold: the window over all of them is tiny.
    n = F.sum("rows").over(Window.partitionBy())
    per_fold = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"))
    with_total = per_fold.withColumn("_n", n)
    return with_total.select(
        F.col("fold").cast("int"),
        F.explode(F.array(
            F.struct(F.lit("base").alias("subset"), (F.col("_n") - F.col("rows")).alias("row_count")),
            F.struct(F.lit("test").alias("subset"), F.col("rows").alias("row_count")),
        )).alias("s"),
    ).select("fold", "s.subset", F.col("s.row_count").cast("bigint").alias("row_count"))


def holdout_split_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``ua`` (rows 1-10 test) and ``ub`` (rows 11-20 test) base/test files; report rows per set.

    Files go to ``<out_dir>/files/set_name=<split>.<subset>/``.
    """
    out = out_dir or run_dir(spark, "holdout_split_files")
    # The per-user numbering reads from its own checkpoint; no extra copy is written.
    numbered = S.with_row_in_user(usable_ratings(spark, data_dir))
    r = F.col("row_in_user")
    ua = F.concat(F.lit("ua."), F.when(r.between(1, 10), F.lit("test")).otherwise(F.lit("base")))
    ub = F.concat(F.lit("ub."), F.when(r.between(11, 20), F.lit("test")).otherwise(F.lit("base")))
    sets = numbered.select("*", F.explode(F.array(ua, ub)).alias("set_name"))
    S.write_split_sets(sets, f"{out}/files")
    counts = sets.groupBy("set_name").agg(F.count(F.lit(1)).alias("row_count"))
    parts = F.split("set_name", r"\.")
    return counts.select(F.get(parts, 0).alias("split"), F.get(parts, 1).alias("subset"), "row_count")


# ---------------------------------------------------------------------------
# Each result stated in plain SQL (DuckDB, input tables as views); the tests compare the jobs with it
# ---------------------------------------------------------------------------

_HISTORY_ORDER = "loaded_at, user_id, item_id, rated_at NULLS FIRST, rating"
_USER_ORDER = "loaded_at, item_id, rated_at NULLS FIRST, rating"

KFOLD_ASSIGN_SQL = _q.with_ctes(_q.CLEAN_RATINGS, body=f"""
SELECT user_id, item_id, rating, rated_at, loaded_at,
       CAST(floor((row_number() OVER (ORDER BY {_HISTORY_ORDER}) - 1) * 5 / count(*) OVER ()) + 1 AS INTEGER) AS fold
FROM clean""")

HOLDOUT_ASSIGN_SQL = _q.with_ctes(_q.CLEAN_RATINGS, body=f"""
SELECT *, row_in_user BETWEEN 1 AND 10 AS is_test FROM (
  SELECT user_id, item_id, rating, rated_at, loaded_at,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY {_USER_ORDER}) AS INTEGER) AS row_in_user
  FROM clean)""")

HOLDOUT_CAPPED_SQL = _q.with_ctes(_q.CLEAN_RATINGS, body=f"""
SELECT user_id, item_id, rating, rated_at, loaded_at,
       coalesce(cand AND row_number() OVER (PARTITION BY cand ORDER BY {_HISTORY_ORDER}) <= 1000, false) AS is_test
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_USER_ORDER}) BETWEEN 11 AND 20 AS cand
  FROM clean)""")

KFOLD_SPLIT_FILES_SQL = _q.with_ctes(_q.CLEAN_RATINGS, body=f"""
SELECT fold, subset, row_count FROM (
  SELECT fold, count(*) AS t, sum(count(*)) OVER () AS n FROM (
    SELECT CAST(floor((row_number() OVER (ORDER BY {_HISTORY_ORDER}) - 1) * 5 / count(*) OVER ()) + 1 AS INTEGER) AS fold
    FROM clean) GROUP BY fold)
CROSS JOIN LATERAL (VALUES ('base', CAST(n - t AS BIGINT)), ('test', CAST(t AS BIGINT))) v(subset, row_count)""")

HOLDOUT_SPLIT_FILES_SQL = _q.with_ctes(_q.CLEAN_RATINGS, f"""
numbered AS (
  SELECT row_number() OVER (PARTITION BY user_id ORDER BY {_USER_ORDER}) AS r FROM clean)""", body="""
SELECT 'ua' AS split, CASE WHEN r BETWEEN 1 AND 10 THEN 'test' ELSE 'base' END AS subset, count(*) AS row_count
FROM numbered GROUP BY ALL
UNION ALL
SELECT 'ub', CASE WHEN r BETWEEN 11 AND 20 THEN 'test' ELSE 'base' END, count(*) FROM numbered GROUP BY ALL""")
