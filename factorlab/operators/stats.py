"""Per-dimension summaries of vector columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_stats(df: DataFrame, features: str = "features", by: list[str] = ()) -> DataFrame:
    """Mean and sample variance (n - 1; 0 for a single row) of each dimension.

    Output: ``by + dim, mean, variance``. Each vector is unrolled into
    ``(dim, value)`` and aggregated with partial (map-side) aggregation, so
    the shuffle carries one small row per dimension per task.
    """
    by = list(by)
    cells = df.select(*by, F.posexplode(features).alias("dim", "value"))
    return cells.groupBy(*by, "dim").agg(
        F.avg("value").alias("mean"),
        F.coalesce(F.var_samp("value"), F.lit(0.0)).alias("variance"),
    ).withColumn("dim", F.col("dim").cast("int"))


def mean_vectors(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The mean of the ``features`` of each group, element by element, and their number as ``vectors``."""
    first = rows.first()
    width = len(first["features"]) if first else 0
    mean = F.array(*[F.avg(F.get("features", F.lit(n))) for n in range(width)]).cast("array<double>")
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("vectors"), mean.alias("features"))
