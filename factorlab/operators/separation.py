"""How clearly clusters of vectors stand apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions.vectors import dot, sq_dist
from factorlab.operators.cluster import assign, centers_literal
from factorlab.operators.stats import mean_vectors

# Distances below this share of a vector's own squared length are rounding.
ROUNDING = 1e-28


def silhouettes(vectors: DataFrame, centers: list[tuple[int, list[float]]]) -> DataFrame:
    """Add ``cluster`` and ``silhouette`` to ``features``, in squared Euclidean distance.

    The mean squared distance from a vector to a cluster is its squared distance to the cluster's mean plus the cluster's spread
    around it, so one pass over the vectors replaces all pairs of them, exactly. A silhouette is 0 for a vector that is alone in its
    cluster, if there is no other cluster, and where all distances are 0.
    """
    placed = assign(vectors, centers).drop("sq_dist")
    means = {r["cluster"]: (r["vectors"], list(r["features"])) for r in mean_vectors(placed, ["cluster"]).collect()}  # a row per center
    if not means:
        return placed.withColumn("silhouette", F.lit(0.0))
    mean = F.element_at(F.map_from_entries(centers_literal([(c, v) for c, (_, v) in means.items()])), F.col("cluster"))
    spread = {r["cluster"]: r["spread"] for r in placed.groupBy("cluster").agg(F.avg(sq_dist(F.col("features"), mean)).alias("spread")).collect()}
    known = F.array(*[
        F.struct(F.lit(c).alias("cluster"), F.lit(n).alias("n"), F.lit(spread[c]).alias("spread"), F.array(*map(F.lit, v)).alias("mean"))
        for c, (n, v) in sorted(means.items())
    ])
    away = F.transform(known, lambda k: F.struct(k["cluster"].alias("cluster"), k["n"].alias("n"), (sq_dist(F.col("features"), k["mean"]) + k["spread"]).alias("far")))
    own = F.filter("away", lambda k: k["cluster"] == F.col("cluster"))[0]
    others = F.transform(F.filter("away", lambda k: k["cluster"] != F.col("cluster")), lambda k: k["far"])
    sides = placed.withColumn("away", away).select("features", "cluster", (own["far"] * own["n"] / F.nullif(own["n"] - 1, F.lit(0))).alias("a"), F.array_min(others).alias("b"))
    most = F.greatest("a", "b")
    real = F.col("a").isNotNull() & F.col("b").isNotNull() & (most > dot(F.col("features"), F.col("features")) * ROUNDING)
    return sides.select("features", "cluster", F.when(real, (F.col("b") - F.col("a")) / most).otherwise(0.0).alias("silhouette"))
