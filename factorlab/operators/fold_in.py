"""Factor vectors for users that a saved model has not seen."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.functions.vectors import dot


def fit_users(ratings: DataFrame, items: DataFrame, reg: float = 0.01) -> DataFrame:
    """Each user's best vector for the given item factors: ``id, features, ratings_used``.

    For a user with n ratings of items that have a factor y, the vector x minimizes the sum of ``(rating - x.y)^2``
    plus ``reg * n * |x|^2``: the user's half of a factorization step. It solves ``(sum y y' + reg n I) x = sum rating y``.
    These sums are plain aggregates, so Spark adds them up where the ratings lie, and a user with very many of them
    is no task of its own. Users without such a rating have no row.
    """
    first = items.first()
    if first is None:
        return ratings.sparkSession.createDataFrame([], "id bigint, features array<double>, ratings_used bigint")
    width = len(first["features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = _systems(batch, width, reg)
            yield pa.RecordBatch.from_arrays([batch["user_id"], _solved(left, right), batch["n"]], ["id", "features", "ratings_used"])

    return _sums(ratings, items, width).mapInArrow(fitted, "id bigint, features array<double>, ratings_used bigint")


def _sums(ratings: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Each user's number of ratings and the sums of their equations: ``user_id, n, sums``."""
    at = lambda n: F.get("features", F.lit(n))
    rated = ratings.join(items.select(F.col("id").alias("item_id"), "features"), "item_id").select("user_id", "rating", *[at(n).alias(f"y{n}") for n in range(width)])
    sums = [F.sum(F.col(f"y{a}") * F.col(f"y{b}")) for a in range(width) for b in range(a, width)] + [F.sum(F.col("rating") * F.col(f"y{n}")) for n in range(width)]
    added = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *[s.alias(f"s{i}") for i, s in enumerate(sums)])
    return added.select("user_id", "n", F.array(*[f"s{i}" for i in range(len(sums))]).alias("sums"))


def _systems(batch: pa.RecordBatch, width: int, reg: float) -> tuple[np.ndarray, np.ndarray]:
    """Left and right sides of the equations of a batch of users."""
    own = batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
    rows, columns = np.triu_indices(width)
    left = np.zeros((len(batch), width, width))
    left[:, rows, columns] = left[:, columns, rows] = own[:, : len(rows)]
    return left + reg * batch["n"].to_numpy()[:, None, None] * np.eye(width), own[:, len(rows) :]


def _solved(left: np.ndarray, right: np.ndarray) -> pa.ListArray:
    found = np.linalg.solve(left, right[:, :, None])[:, :, 0]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * right.shape[1], pa.int32()), pa.array(found.ravel()))


def reasons(ratings: DataFrame, items: DataFrame, best: DataFrame, n: int = 3, reg: float = 0.01) -> DataFrame:
    """The ``n`` rated items that speak most for each recommended one: ``user_id, rank, item_id, reason, reason_id, contribution``.

    ``best`` holds ``user_id, rank, item_id``. The score of an item with factor z under the vector that ``fit_users`` finds is
    a sum over the user's ratings of ``rating * z' M y``, where M is the inverse of the left side of their equations. An item's
    contribution is the sum over its own ratings. Only positive ones count, and no item is a reason for itself.
    """
    first = items.first()
    if first is None:
        return ratings.sparkSession.createDataFrame([], "user_id bigint, rank int, item_id bigint, reason int, reason_id bigint, contribution double")
    width = len(first["features"])
    known = items.select(F.col("id").alias("item_id"), "features")

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, _ = _systems(batch, width, reg)
            right = batch["features"].flatten().to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_arrays([batch["user_id"], batch["rank"], batch["item_id"], _solved(left, right)], ["user_id", "rank", "item_id", "weights"])

    wanted = best.select("user_id", "rank", "item_id").join(known, "item_id").join(_sums(ratings, items, width), "user_id")
    weights = wanted.mapInArrow(weighed, "user_id bigint, rank int, item_id bigint, weights array<double>")
    rated = ratings.groupBy("user_id", F.col("item_id").alias("reason_id")).agg(F.sum("rating").alias("total")).join(known.withColumnRenamed("item_id", "reason_id"), "reason_id")
    terms = weights.join(rated, "user_id").where("item_id <> reason_id").select(
        "user_id", "rank", "item_id", "reason_id", (F.col("total") * dot(F.col("weights"), F.col("features"))).alias("contribution")
    )
    order = Window.partitionBy("user_id", "rank").orderBy(F.col("contribution").desc(), "reason_id")
    found = terms.where("contribution > 0").withColumn("reason", F.row_number().over(order)).where(F.col("reason") <= n)
    return found.select("user_id", "rank", "item_id", "reason", "reason_id", "contribution")
