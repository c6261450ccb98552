"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlab.operators.ratings import clean_ratings
from factorlab.sources.models import ModelTables
from factorlab.session import fingerprint
from factorlab.sources.tables import read_table, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(read_table(spark, data_dir, "ratings"))


MODEL_TABLES = ("user_factors", "item_factors", "saved_centers")

_MODELS: dict[tuple[str, str, str], ModelTables] = {}


def input_fingerprint(spark: SparkSession, data_dir: str, names) -> str:
    return fingerprint(spark, *[table_path(data_dir, n) for n in names])


def models(spark: SparkSession, data_dir: str) -> ModelTables:
    """The saved-model tables of ``data_dir``; the catalog is resolved once per application
    and input state."""
    key = (spark.sparkContext.applicationId, data_dir, input_fingerprint(spark, data_dir, MODEL_TABLES))
    if key not in _MODELS:
        _MODELS[key] = ModelTables(spark, data_dir)
    return _MODELS[key]


# Independent model fits submitted at once (each fit is itself a distributed job).
FIT_PARALLELISM = 4


def run_concurrently(fn, items, parallelism: int = FIT_PARALLELISM) -> list:
    """``[fn(x) for x in items]`` with up to ``parallelism`` Spark jobs in flight.

    Spark schedules jobs from several driver threads side by side, so small
    fits that cannot fill the cluster on their own share it (as Spark ML's
    cross-validation does with its ``parallelism`` setting). Order is kept.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(fn, items))


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, cutting the lineage."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
