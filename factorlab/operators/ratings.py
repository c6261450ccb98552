"""Which rating rows a factorization can train on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quarantine reasons, in the order they are checked.
RATING_ROW_REASONS = ("null_rating", "non_finite_rating", "id_range")

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def judge_ratings(ratings: DataFrame) -> DataFrame:
    """Add ``reason``: null for a usable row, else why it cannot be trained on.

    Only a missing or non-finite rating and an id outside 32 bits disqualify a
    row. Out-of-scale values, half stars, missing ``rated_at`` and late loads
    are kept; repeats are never merged.
    """
    r = F.col("rating")
    def in_range(c: str):
        return F.col(c).between(_INT_MIN, _INT_MAX)

    reason = (
        F.when(r.isNull(), F.lit("null_rating"))
        .when(F.isnan(r) | (F.abs(r) == F.lit(float("inf"))), F.lit("non_finite_rating"))
        .when(~(in_range("user_id") & in_range("item_id")), F.lit("id_range"))
    )
    return ratings.withColumn("reason", reason)


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Rows a factorization can train on, unchanged and unmerged."""
    return judge_ratings(ratings).where(F.col("reason").isNull()).drop("reason")


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """Rows held back, with their reason."""
    return judge_ratings(ratings).where(F.col("reason").isNotNull())
