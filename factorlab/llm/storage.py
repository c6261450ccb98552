"""Intermediate tables of the corpus jobs, written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.session import run_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def packed(docs: DataFrame, *replaced: str) -> Column:
    """All columns of ``docs`` but ``replaced`` as one, so that none can clash with a job's own columns."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns if c not in replaced])


def unpacked(rows: DataFrame, column: str) -> list[Column]:
    """The columns that ``packed`` put into ``column``."""
    return [F.col(column).getField(c).alias(c) for c in rows.schema[column].dataType.names]


# Packs word lists and hash keys, most of what is stored, clearly smaller than the default does.
CODEC = "zstd"
# Has Spark delete a query's shuffle files when it ends. What is written needs them no longer.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back; its shuffle files don't stay on the executors' disks."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, None)
    conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", CODEC).parquet(path)
    finally:
        conf.unset(CLEANUP) if before is None else conf.set(CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from files that every executor can read, whichever executors are lost.
    """
    return _write(df, run_dir(df.sparkSession, name))


class Workspace:
    """Shared folders of one job run, for tables that are no longer needed once it returns."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = run_dir(spark, "workspace")
        self.count = 0
        self.folders: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        self.count += 1
        folder = f"{self.root}/{self.count}"
        table = _write(df, folder)
        self.folders[id(table)] = folder
        return table

    def without(self, table: DataFrame, *columns: str) -> DataFrame:
        """A table of ``store`` less ``columns``, which no later step reads; its former files are deleted."""
        rest = self.store(table.drop(*columns))
        self._delete(self.folders.pop(id(table)))
        return rest

    def close(self) -> None:
        """Delete the folders that this object wrote."""
        self._delete(self.root)

    def _delete(self, folder: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc) -> None:
        self.close()
