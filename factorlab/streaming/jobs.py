"""Streaming jobs: rating-line ingest, vector assignment and request answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.operators import cluster as C
from factorlab.operators import requests as Q
from factorlab.plans import sql as _q
from factorlab.plans.common import models
from factorlab.plans.service import FORECAST_REQUESTS_SQL, KMEANS_PREDICT_REQUESTS_SQL, REQUEST_VALIDATION_SQL, validation_inputs
from factorlab.session import job_dir
from factorlab.sources import lines as L
from factorlab.sources.models import centers_array
from factorlab.sources.tables import read_table, table_path
from factorlab.streaming.common import read_parquet_stream, run_all, to_table


def rating_lines_stream_ingest(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Ingest rating lines as they arrive into a typed table and a quarantine.

    ``source`` is a folder (or file) of rating-line Parquet files; by default the
    input folder's ``rating_lines`` table. The state folder is kept per source,
    so a rerun resumes from its checkpoints and neither loses nor repeats a line.
    Returns the typed table.
    """
    src = source or table_path(data_dir, "rating_lines")
    schema = read_table(spark, data_dir, "rating_lines").schema if source is None else spark.read.parquet(src).schema
    state = job_dir(spark, "rating_lines_stream_ingest", src)
    judged = L.judge_rating_lines(read_parquet_stream(spark, src, schema))
    typed = judged.where(F.col("reason").isNull()).select("line_id", "file", "user_id", "item_id", "rating", "rated_at")
    rejected = judged.where(F.col("reason").isNotNull()).select("line_id", "file", "line_no", "line", "reason")
    run_all([
        to_table(typed, f"{state}/ratings", f"{state}/_checkpoints/ratings"),
        to_table(rejected, f"{state}/quarantine", f"{state}/_checkpoints/quarantine"),
    ])
    return spark.read.parquet(f"{state}/ratings")


def point_stream_assign(spark: SparkSession, data_dir: str, source: str | None = None, model: str = "pts") -> DataFrame:
    """Assign vector lines to the saved model's clusters as they arrive; invalid lines are quarantined.

    The centers are read once when the run starts. Returns the assignments table.
    """
    src = source or table_path(data_dir, "point_lines")
    schema = read_table(spark, data_dir, "point_lines").schema if source is None else spark.read.parquet(src).schema
    version, centers = models(spark, data_dir).load_centers(model)
    state = job_dir(spark, "point_stream_assign", src, model, str(version))
    judged = L.judge_vector_lines(read_parquet_stream(spark, src, schema), width=len(centers[0][1]))
    valid = judged.where(F.col("status") == "ok").select("point_id", "features")
    out = C.assign(valid, centers).select("point_id", "cluster", "sq_dist")
    rejected = judged.where(F.col("status") != "ok").select("point_id", "line", "status")
    run_all([
        to_table(out, f"{state}/assignments", f"{state}/_checkpoints/assignments"),
        to_table(rejected, f"{state}/quarantine", f"{state}/_checkpoints/quarantine"),
    ])
    return spark.read.parquet(f"{state}/assignments")


ANSWER_COLUMNS = ["request_id", "route", "model_name", "version", "score", "cluster", "sq_dist"]


def request_stream_answers(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Answer forecast and predict requests from the request log read as a stream.

    Repeated deliveries are dropped across batches by request id, however late
    they come. The ids seen so far stay in the query's state, so nothing is too
    late to be answered; for long logs choose the RocksDB state store. Models are
    read as saved when the run starts. Rejected requests go to a quarantine with their status.
    Returns the answers table.
    """
    src = source or table_path(data_dir, "api_requests")
    schema = read_table(spark, data_dir, "api_requests").schema if source is None else spark.read.parquet(src).schema
    state = job_dir(spark, "request_stream_answers", src)
    m = models(spark, data_dir)
    catalog, user_keys, item_keys, files = validation_inputs(spark, data_dir, m)
    users, items = m.factors("user"), m.factors("item")
    centers = centers_array(m.latest_centers())

    stream = read_parquet_stream(spark, src, schema)
    unique = stream.dropDuplicates(["request_id"])
    validated = Q.validate_requests(Q.parse_requests(unique), catalog, user_keys, item_keys, files)

    forecasts = Q.forecast_answers(validated, users, items).select(
        "request_id", F.lit(Q.FORECAST).alias("route"), "model_name", "version", "score",
        F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("sq_dist"),
    )
    predictions = Q.predict_answers(validated, centers).select(
        "request_id", F.lit(Q.PREDICT).alias("route"), "model_name", "version",
        F.lit(None).cast("double").alias("score"), "cluster", "sq_dist",
    )
    answers = forecasts.unionByName(predictions)
    rejected = validated.where(F.col("status") != "ok").select("request_id", "received_at", "route", "status")
    run_all([
        to_table(answers, f"{state}/answers", f"{state}/_checkpoints/answers"),
        to_table(rejected, f"{state}/quarantine", f"{state}/_checkpoints/quarantine"),
    ])
    return spark.read.parquet(f"{state}/answers").select(*ANSWER_COLUMNS)


def request_traffic(spark: SparkSession, counts: str) -> DataFrame:
    """Requests by hour, route and status as counted so far; can be read while the stream runs."""
    rows = spark.read.schema("hour timestamp, route string, status string, requests bigint").parquet(counts)
    return rows.groupBy("hour", "route", "status").agg(F.sum("requests").alias("requests"))


def request_traffic_stream(spark: SparkSession, data_dir: str, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Count requests by hour, route and outcome while the log arrives, to notice failing callers or a missing model early.

    A request delivered twice counts once, and one that comes late corrects its hour. Each batch's counts go to a folder of
    its own, which a restart from the checkpoint writes again, so no request is lost or counted twice.
    Outcomes depend on the models and files saved when the run starts.
    """
    src = source or table_path(data_dir, "api_requests")
    schema = read_table(spark, data_dir, "api_requests").schema if source is None else spark.read.parquet(src).schema
    state = job_dir(spark, "request_traffic_stream", src)
    counts = f"{state}/counts"
    unique = read_parquet_stream(spark, src, schema, max_files).dropDuplicates(["request_id"])
    judged = Q.validate_requests(Q.parse_requests(unique), *validation_inputs(spark, data_dir))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)

    def count(batch: DataFrame, number: int) -> None:
        batch.groupBy("hour", "route", "status").agg(F.count(F.lit(1)).alias("requests")).write.mode("overwrite").parquet(f"{counts}/batch={number}")

    rows = judged.select(hour.alias("hour"), "route", "status")
    run_all([rows.writeStream.foreachBatch(count).option("checkpointLocation", f"{state}/_checkpoints/counts").trigger(availableNow=True).start()])
    return request_traffic(spark, counts)


# ---------------------------------------------------------------------------
# What each stream's final table holds, stated in plain SQL (DuckDB, input tables as views)
# ---------------------------------------------------------------------------

RATING_LINES_STREAM_INGEST_SQL = _q.with_ctes(_q.JUDGED_RATING_LINES, body=f"""
SELECT line_id, file, CAST(CAST(u_tok AS INTEGER) AS BIGINT) AS user_id,
       CAST(CAST(i_tok AS INTEGER) AS BIGINT) AS item_id, CAST(r_tok AS DOUBLE) AS rating,
       CASE WHEN len(fs) >= 4 AND regexp_full_match(t_tok, '[+-]?[0-9]+')
            THEN to_timestamp(TRY_CAST(t_tok AS BIGINT)) END AS rated_at
FROM judged_lines WHERE reason IS NULL""")

POINT_STREAM_ASSIGN_SQL = _q.with_ctes(_q.LATEST_CENTERS, _q.JUDGED_POINT_LINES, body=f"""
SELECT point_id, b.c AS cluster, b.d AS sq_dist FROM (
  SELECT point_id, {_q.nearest("features", "(SELECT centers FROM center_lists WHERE model_name = 'pts')")} AS b
  FROM points)""")

REQUEST_STREAM_ANSWERS_SQL = f"""
SELECT request_id, '/als/forecast' AS route, model_name, version, score,
       CAST(NULL AS INTEGER) AS cluster, CAST(NULL AS DOUBLE) AS sq_dist
FROM ({FORECAST_REQUESTS_SQL})
UNION ALL
SELECT request_id, '/kmeans/predict', model_name, version, CAST(NULL AS DOUBLE), cluster, sq_dist
FROM ({KMEANS_PREDICT_REQUESTS_SQL})"""

REQUEST_TRAFFIC_STREAM_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour, route, status, count(*) AS requests
FROM ({REQUEST_VALIDATION_SQL}) GROUP BY ALL"""
