"""Stored tables that hold the newest row of each key and take in deliveries in any order."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.session import path_exists

COMMIT_SCHEMA = "number bigint, bucket int, save string"


class KeyedTable:
    """A table with one row per key: of all rows ever merged, the one with the highest ``order``.

    Rows lie in buckets by a hash of their key. A merge rewrites only the buckets that change, to new
    folders, and then commits the list of current ones, so readers see a merge whole or not
    at all. A merge that changes nothing writes nothing. Of two merges at the same time one fails and can be repeated.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], order: str, buckets: int = 8):
        self.spark, self.root, self.keys, self.order, self.buckets = spark, root.rstrip("/"), keys, order, buckets
        self.empty = spark.createDataFrame([], schema)

    def _current(self) -> tuple[int, dict[int, str]]:
        """Number of the last merge and the folder of each bucket."""
        if not path_exists(self.spark, f"{self.root}/_commits"):
            return 0, {}
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits/*")
        last = commits.agg(F.max("number")).first()[0]
        return last, {r["bucket"]: r["save"] for r in commits.where(F.col("number") == last).collect()}

    def _rows(self, places: dict[int, str]) -> DataFrame:
        if not places:
            return self.empty
        paths = [f"{self.root}/rows/{save}/bucket={bucket}" for bucket, save in places.items()]
        return self.spark.read.schema(self.empty.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The current rows."""
        return self._rows(self._current()[1])

    def _newest(self, rows: DataFrame) -> DataFrame:
        columns = self.empty.columns
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), self.order).alias("row")).select("row.*")

    def merge(self, rows: DataFrame) -> None:
        """Take in ``rows``; those older than what the table holds of their key change nothing."""
        number, places = self._current()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        held = self._rows(places).select(*self.keys, F.col(self.order).alias("_held"))
        joined = self._newest(rows.select(*self.empty.columns)).join(held, self.keys, "left")
        changes = joined.where(F.col("_held").isNull() | (F.col(self.order) > F.col("_held"))).drop("_held").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed = [r[0] for r in changes.select(bucket).distinct().collect()]
            if not changed:
                return
            save = uuid.uuid4().hex
            kept = self._rows({b: places[b] for b in changed if b in places})
            self._newest(kept.unionByName(changes)).withColumn("bucket", bucket).write.partitionBy("bucket").parquet(f"{self.root}/rows/{save}")
        finally:
            changes.unpersist()
        places |= dict.fromkeys(changed, save)
        listed = self.spark.createDataFrame([(number + 1, b, s) for b, s in places.items()], COMMIT_SCHEMA)
        listed.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_commits/{number + 1}")
