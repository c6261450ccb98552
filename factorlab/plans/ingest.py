"""Ingest jobs: from raw rows and lines to typed tables plus quarantines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.plans import sql as _q
from factorlab.operators.ratings import judge_ratings, quarantined_ratings
from factorlab.plans.common import table
from factorlab.session import job_dir, path_exists, run_dir
from factorlab.sources import lines as L
from factorlab.sources.tables import table_path

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "loaded_at"]


def clean_ratings(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rating rows a factorization can train on; the rest go to a quarantine with their reason.

    Only the held-back rows are written (to ``quarantine_dir``, a fresh folder
    under the work folder by default); the kept rows are returned as a filter
    of the input, unchanged, repeats and all, so the table is never copied.
    """
    ratings = table(spark, data_dir, "ratings")
    quarantined_ratings(ratings).write.mode("overwrite").parquet(quarantine_dir or run_dir(spark, "rating_quarantine"))
    return judge_ratings(ratings).where(F.col("reason").isNull()).select(*RATING_COLUMNS)


def _typed_rating_rows(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).select(
        "line_id", "file", "user_id", "item_id", "rating", "rated_at"
    )


def _rejected_rating_rows(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select("line_id", "file", "line_no", "line", "reason")


def rating_file_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load raw rating lines into a typed table and a quarantine; report counts per file.

    The typed table and quarantine live in a folder kept per input, and lines
    whose ``line_id`` is already in either are skipped, so a rerun over loaded
    files adds nothing. ``state_dir`` names that folder (by default one kept
    under the work folder for this input).
    """
    src = table_path(data_dir, "rating_lines")
    state = state_dir or job_dir(spark, "rating_file_ingest", src)
    typed_path, quarantine_path = f"{state}/ratings", f"{state}/quarantine"
    lines = spark.read.parquet(src)
    judged = L.judge_rating_lines(lines)

    new = lines
    loaded = [p for p in (typed_path, quarantine_path) if path_exists(spark, p)]
    if loaded:
        seen = spark.read.parquet(loaded[0]).select("line_id")
        for p in loaded[1:]:
            seen = seen.union(spark.read.parquet(p).select("line_id"))
        new = lines.join(seen, "line_id", "left_anti")
    fresh = L.judge_rating_lines(new).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _typed_rating_rows(fresh).write.mode("append").parquet(typed_path)
        _rejected_rating_rows(fresh).write.mode("append").parquet(quarantine_path)
    finally:
        fresh.unpersist()

    reason = F.col("reason")
    return judged.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(reason.isNull(), 1)).alias("accepted"),
        F.count(reason).alias("rejected"),
        *[F.count(F.when(reason == r, 1)).alias(r) for r in L.RATING_REASONS],
    )


def point_file_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw vector lines (width 8) into a typed table and a quarantine; count rows by outcome.

    Valid rows go to ``<out_dir>/points`` as ``point_id, features``; rejected
    lines go to ``<out_dir>/quarantine`` with their status. Each line is parsed
    once, and the counts are read back from the two written tables.
    """
    out = out_dir or run_dir(spark, "point_file_ingest")
    judged = L.judge_vector_lines(table(spark, data_dir, "point_lines"), width=8).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judged.where(F.col("status") == "ok").select("point_id", "features").write.mode("overwrite").parquet(f"{out}/points")
        judged.where(F.col("status") != "ok").select("point_id", "line", "status").write.mode("overwrite").parquet(
            f"{out}/quarantine"
        )
    finally:
        judged.unpersist()
    points = spark.read.parquet(f"{out}/points").select(F.lit("ok").alias("status"), "point_id")
    rejected = spark.read.parquet(f"{out}/quarantine").select("status", "point_id")
    return points.unionByName(rejected).groupBy("status").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("point_id").alias("points")
    )


def point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clustering vectors (width 8): ``point_id, features``."""
    return L.read_vector_lines(table(spark, data_dir, "point_lines"), width=8)


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines: ``line_id, file, user_id, item_id, rating``."""
    return L.read_rating_lines(table(spark, data_dir, "rating_lines"))


def read_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pair lines: ``line_id, file, user_id, item_id``."""
    return L.read_pair_lines(table(spark, data_dir, "rating_lines"))


def read_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 8-wide vector lines: ``point_id, features``."""
    return point_table(spark, data_dir)


def read_vector_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three numbers of every vector line that has them: ``point_id, features``."""
    return L.read_vector_prefix(table(spark, data_dir, "point_lines"), dims=3)


def first_title_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog record with the smallest item id, unchanged."""
    return table(spark, data_dir, "titles").orderBy("item_id").limit(1)


# ---------------------------------------------------------------------------
# Each result stated in plain SQL (DuckDB, input tables as views); the tests compare the jobs with it
# ---------------------------------------------------------------------------

CLEAN_RATINGS_SQL = _q.with_ctes(_q.CLEAN_RATINGS, body="SELECT * FROM clean")

READ_RATING_LINES_SQL = _q.with_ctes(_q.JUDGED_RATING_LINES, body="""
SELECT line_id, file, CAST(CAST(u_tok AS INTEGER) AS BIGINT) AS user_id,
       CAST(CAST(i_tok AS INTEGER) AS BIGINT) AS item_id, CAST(r_tok AS DOUBLE) AS rating
FROM judged_lines WHERE reason IS NULL""")

READ_PAIR_LINES_SQL = _q.with_ctes(_q.JUDGED_RATING_LINES, body="""
SELECT line_id, file, CAST(CAST(u_tok AS INTEGER) AS BIGINT) AS user_id,
       CAST(CAST(i_tok AS INTEGER) AS BIGINT) AS item_id
FROM judged_lines WHERE pair_reason IS NULL""")

RATING_FILE_INGEST_SQL = _q.with_ctes(_q.JUDGED_RATING_LINES, body="""
SELECT file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(reason) AS rejected,
       count(*) FILTER (WHERE reason = 'blank') AS blank,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_id') AS bad_id,
       count(*) FILTER (WHERE reason = 'bad_rating') AS bad_rating
FROM judged_lines GROUP BY file""")

READ_VECTOR_LINES_SQL = _q.with_ctes(_q.JUDGED_POINT_LINES, body="SELECT point_id, features FROM points")

POINT_FILE_INGEST_SQL = _q.with_ctes(_q.JUDGED_POINT_LINES, body="""
SELECT status, count(*) AS row_count, count(DISTINCT point_id) AS points FROM judged_points GROUP BY status""")

READ_VECTOR_PREFIX_SQL = f"""
WITH t AS (SELECT point_id, regexp_replace(line, ' +$', '') AS body FROM point_lines),
s AS (SELECT point_id, body, string_split(body, ' ') AS toks FROM t)
SELECT point_id, list_transform(toks[1:3], lambda x: CAST(x AS DOUBLE)) AS features
FROM s
WHERE body <> '' AND len(toks) >= 3
  AND len(list_filter(toks[1:3], lambda x: NOT {_q.is_decimal("x")})) = 0"""

FIRST_TITLE_PREVIEW_SQL = "SELECT * FROM titles ORDER BY item_id LIMIT 1"
