"""Exports of scored pairs in the service's delivery formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_scores(
    scored: DataFrame,
    path: str,
    fmt: str = "tsv",
    group_col: str | None = None,
    order_col: str | None = None,
    presorted: bool = False,
) -> None:
    """Write scored pairs as tab-separated ``user, item, score`` text or JSON records.

    JSON records use the service's keys ``user``, ``product`` and ``rating``
    (the score). With ``group_col`` each group gets its own folder; with
    ``order_col`` rows are range-partitioned and sorted so a folder's files
    concatenate in that order; ``presorted`` says the input already is (see
    ``sorted_for_export``), so several formats can share one sort.
    """
    if fmt == "tsv":
        cols = [F.col("user_id").cast("string"), F.col("item_id").cast("string"), F.col("score").cast("string")]
        names = ["user_id", "item_id", "score"]
    elif fmt == "json":
        cols = [F.col("user_id").alias("user"), F.col("item_id").alias("product"), F.col("score").alias("rating")]
        names = ["user", "product", "rating"]
    else:
        raise ValueError(f"unknown format {fmt!r}")
    out = scored.select(*([F.col(group_col)] if group_col else []), *[c.alias(n) for c, n in zip(cols, names)],
                        *([F.col(order_col).alias("_o")] if order_col else []))
    sort_keys = ([group_col] if group_col else []) + (["_o"] if order_col else [])
    if sort_keys and not presorted:
        out = out.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    if order_col:
        out = out.drop("_o")
    w = out.write.mode("overwrite")
    if group_col:
        w = w.partitionBy(group_col)
    if fmt == "tsv":
        w.option("sep", "\t").option("header", "false").csv(path)
    else:
        w.json(path)


def sorted_for_export(scored: DataFrame, group_col: str | None, order_col: str) -> DataFrame:
    """Range-partition and sort once, for several ``write_scores(..., presorted=True)`` calls."""
    keys = ([group_col] if group_col else []) + [order_col]
    return scored.repartitionByRange(*keys).sortWithinPartitions(*keys)
