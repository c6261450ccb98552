"""Vector arithmetic on ``array<double>`` columns, as built-in higher-order functions.

Sums run left to right in double, so a score or distance computed here equals
the same left fold computed anywhere else bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def widen(col: Column | str) -> Column:
    """Stored float factors widened exactly to double."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("array<double>")


def _fold_sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0).cast("double"), lambda s, x: s + x)


def dot(a: Column, b: Column) -> Column:
    """Dot product: the factorization score of a user and an item vector."""
    return _fold_sum(F.zip_with(a, b, lambda x, y: x * y))


def sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance, no square root (the k-means cost term)."""
    return _fold_sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def checked_dot(a: Column, b: Column, what: str = "vectors") -> Column:
    """Dot product that fails the job on vectors of unequal width instead of returning null."""
    return F.when(F.size(a) != F.size(b), F.raise_error(F.lit(f"{what} differ in width"))).otherwise(dot(a, b))


def nearest_center(features: Column, centers: Column) -> Column:
    """``struct(sq_dist, cluster)`` of the nearest center.

    ``centers`` is an ``array<struct<cluster:int, center:array<double>>>``. The
    minimum over ``struct(sq_dist, cluster)`` breaks equal distances toward the
    lowest cluster index. A center of another width fails the job.
    """
    def one(c: Column) -> Column:
        d = F.when(
            F.size(c["center"]) != F.size(features),
            F.raise_error(F.lit("vector width differs from the model's centers")),
        ).otherwise(sq_dist(features, c["center"]))
        return F.struct(d.alias("sq_dist"), c["cluster"].alias("cluster"))

    return F.array_min(F.transform(centers, one))
