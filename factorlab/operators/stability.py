"""How much a clustering changes from one saved fit to the next, whatever its clusters are called."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_pairing(counts: np.ndarray) -> np.ndarray:
    """For each column the row it is paired with, one to one, such that the paired cells add up to the most.

    Columns or rows in excess are paired with rows or columns of zeros beyond the table. Rows are placed one after another; each
    takes the cheapest chain of swaps, with prices that keep all costs of a swap at zero or more.
    """
    size = max(counts.shape)
    cost = np.full((size, size), counts.max(initial=0), float)
    cost[: counts.shape[0], : counts.shape[1]] -= counts
    row_price, column_price, owner = np.zeros(size), np.zeros(size), np.full(size, -1)
    for row in range(size):
        far, before, done = cost[row] - row_price[row] - column_price, np.full(size, -1), np.zeros(size, bool)
        while True:
            column = int(np.where(done, np.inf, far).argmin())
            if owner[column] < 0:
                break
            done[column] = True
            through = far[column] + cost[owner[column]] - row_price[owner[column]] - column_price
            nearer = ~done & (through < far)
            far[nearer], before[nearer] = through[nearer], column
        spare = far[column] - far[done]
        row_price[row] += far[column]
        row_price[owner[done]] += spare
        column_price[done] -= spare
        while column >= 0:
            owner[column], column = (row if before[column] < 0 else owner[before[column]]), before[column]
    return owner


def nearest(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Index of each vector's nearest center; ties go to the first."""
    gap = np.zeros((len(vectors), len(centers)))
    for x, c in zip(vectors.T, centers.T):  # summed left to right, as the column expression does
        gap += (x[:, None] - c) ** 2
    return gap.argmin(axis=1)


def compare_fits(vectors: DataFrame, fits: list[tuple[int, list[tuple[int, list[float]]]]]) -> DataFrame:
    """Compare each fit with the next over all ``features``: ``old_version, new_version, members, moved, renumbered``.

    ``fits`` lists versions in order with their ``(cluster, center)``. Old and new clusters are paired one to one such that as many vectors as
    possible stay within a pair; the others have ``moved``. ``renumbered`` counts vectors whose cluster number differs.
    One pass assigns every vector under all fits, and only a count for each pair of clusters leaves a task.
    """
    numbers = [np.array([c for c, _ in sorted(centers)]) for _, centers in fits]
    places = [np.array([v for _, v in sorted(centers)], float) for _, centers in fits]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros((len(a), len(b)), np.int64) for a, b in zip(places[:-1], places[1:])]
        for batch in batches:
            if len(batch):
                own = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                found = [nearest(own, centers) for centers in places]
                for table, a, b in zip(tables, found[:-1], found[1:]):
                    np.add.at(table, (a, b), 1)
        for n, table in enumerate(tables):
            a, b = np.nonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(a), n), a, b, table[a, b])], ["fit", "old", "new", "n"])

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        fit = int(rows["fit"].iloc[0])
        table = np.zeros((len(numbers[fit]), len(numbers[fit + 1])), np.int64)
        table[rows["old"], rows["new"]] = rows["n"]
        pairs = best_pairing(table)[: table.shape[1]]
        stay = sum(int(table[row, column]) for column, row in enumerate(pairs) if row < len(table))
        same = int(table[numbers[fit][:, None] == numbers[fit + 1]].sum())
        total = int(table.sum())
        return pd.DataFrame({"old_version": [fits[fit][0]], "new_version": [fits[fit + 1][0]], "members": [total], "moved": [total - stay], "renumbered": [total - same]})

    counts = vectors.select("features").mapInArrow(count, "fit long, old long, new long, n long").groupBy("fit", "old", "new").agg(F.sum("n").alias("n"))
    return counts.groupBy("fit").applyInPandas(judge, "old_version int, new_version int, members bigint, moved bigint, renumbered bigint")
