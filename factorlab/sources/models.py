"""Saved models as tables, and the catalog a reader resolves names through.

A factorization model is two tables, ``user_factors`` and ``item_factors``
(``model_name, version, <id>, features array<float>, saved_at``); a k-means model
is ``saved_centers`` (``model_name, version, cluster, center, saved_at``). A
reader loads, for each name, the latest version that is complete:

* factorization: the highest version with rows in both factor tables;
* k-means: the highest version.

``ModelStore`` writes new versions next to earlier ones (a version is never
rewritten in place) and records each finished save in a commit log, so a
reader never sees half a version and a retrained name does not break readers
of the version before it.
"""

from __future__ import annotations

import datetime
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.functions.vectors import widen
from factorlab.sources.tables import read_table

ALS = "als"
KMEANS = "kmeans"


def _version_stats(df: DataFrame, vec: str | None) -> DataFrame:
    width = F.max(F.size(vec)) if vec else F.lit(None).cast("int")
    return df.groupBy("model_name", "version").agg(
        F.count(F.lit(1)).alias("n"), width.alias("width"), F.max("saved_at").alias("saved_at")
    )


def als_versions(user_factors: DataFrame, item_factors: DataFrame, with_width: bool = True) -> DataFrame:
    """One row per factorization model version present in both factor tables.

    Without ``with_width`` the vectors are not read at all (``width`` is null),
    which keeps version resolution to the small key columns.
    """
    vec = "features" if with_width else None
    u = _version_stats(user_factors, vec).withColumnRenamed("n", "users")
    i = (
        _version_stats(item_factors, vec)
        .withColumnRenamed("n", "items")
        .withColumnRenamed("width", "item_width")
        .withColumnRenamed("saved_at", "item_saved_at")
    )
    both = u.join(i, ["model_name", "version"], "inner")
    return both.select(
        "model_name",
        "version",
        "users",
        "items",
        "width",
        F.greatest("saved_at", "item_saved_at").alias("saved_at"),
    )


def _highest(df: DataFrame) -> DataFrame:
    # The version tables hold a handful of rows per name, so a window over them is cheap.
    w = Window.partitionBy("model_name").orderBy(F.col("version").desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def model_catalog(
    user_factors: DataFrame, item_factors: DataFrame, centers: DataFrame, als_width: bool = True
) -> DataFrame:
    """Each saved model name with the version a reader loads, its kind, size and width.

    With ``als_width=False`` factorization widths are left null and the factor
    vectors are never read (k-means widths come from the small centers table).
    """
    als_names = (
        user_factors.select("model_name").union(item_factors.select("model_name")).distinct()
    )
    als = als_names.join(_highest(als_versions(user_factors, item_factors, als_width)), "model_name", "left").select(
        "model_name",
        F.lit(ALS).alias("kind"),
        F.col("version").cast("int"),
        F.col("users").cast("bigint"),
        F.col("items").cast("bigint"),
        F.lit(None).cast("bigint").alias("centers"),
        F.col("width").cast("int"),
        "saved_at",
    )
    km = _highest(_version_stats(centers, "center")).select(
        "model_name",
        F.lit(KMEANS).alias("kind"),
        F.col("version").cast("int"),
        F.lit(None).cast("bigint").alias("users"),
        F.lit(None).cast("bigint").alias("items"),
        F.col("n").cast("bigint").alias("centers"),
        F.col("width").cast("int"),
        "saved_at",
    )
    return als.unionByName(km)


def centers_array(centers: DataFrame) -> DataFrame:
    """One row per ``model_name, version`` with all centers as ``array<struct<cluster, center>>``.

    A k-means model has k centers, so each row is small; grouping keeps the
    array sorted by cluster.
    """
    return centers.groupBy("model_name", "version").agg(
        F.array_sort(F.collect_list(F.struct("cluster", "center"))).alias("centers"),
        F.max(F.size("center")).alias("width"),
    )


# Most model names a catalog may list before it is refused (it is brought to the driver).
MAX_MODELS = 100_000

CATALOG_SCHEMA = (
    "model_name string, kind string, version int, users bigint, items bigint, "
    "centers bigint, width int, saved_at timestamp"
)


# Model versions that are written into the plan as a filter; more of them are joined as a table.
FILTERED_VERSIONS = 20


def _of_versions(table: DataFrame, pairs: list[tuple[str, int]]) -> DataFrame:
    """Rows of the given (model_name, version) pairs; a filter on few of them reaches the scan."""
    if len(pairs) > FILTERED_VERSIONS:
        wanted = table.sparkSession.createDataFrame(pairs, "model_name string, version int")
        return table.join(wanted, ["model_name", "version"], "left_semi")
    cond = F.lit(False)
    for name, version in pairs:
        cond = cond | ((F.col("model_name") == F.lit(name)) & (F.col("version") == F.lit(int(version))))
    return table.where(cond)


class ModelTables:
    """The three saved-model tables of an input folder, resolved through one catalog.

    The catalog (one row per model name) is computed once and kept on the
    driver; reading a model's latest version is then a filter on name and
    version that reaches the Parquet scan. Resolving versions reads only the
    key columns of the factor tables, so factorization widths are null here
    (``model_catalog`` reports them).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.user_factors = read_table(spark, data_dir, "user_factors")
        self.item_factors = read_table(spark, data_dir, "item_factors")
        self.centers = read_table(spark, data_dir, "saved_centers")
        self._rows = None

    def catalog_rows(self) -> list:
        if self._rows is None:
            cat = model_catalog(self.user_factors, self.item_factors, self.centers, als_width=False)
            rows = cat.limit(MAX_MODELS + 1).collect()
            if len(rows) > MAX_MODELS:
                raise ValueError(f"more than {MAX_MODELS} saved model names")
            self._rows = rows
        return self._rows

    def catalog(self) -> DataFrame:
        return self.spark.createDataFrame([tuple(r) for r in self.catalog_rows()], CATALOG_SCHEMA)

    def latest(self, kind: str, model_name: str | None = None) -> list[tuple[str, int]]:
        return [
            (r["model_name"], r["version"])
            for r in self.catalog_rows()
            if r["kind"] == kind and r["version"] is not None and (model_name is None or r["model_name"] == model_name)
        ]

    def factors(self, side: str, model_name: str | None = None, widened: bool = True) -> DataFrame:
        """Latest-version factors: ``model_name, version, id, features`` (double, or float as stored if not ``widened``)."""
        table, id_col = (self.user_factors, "user_id") if side == "user" else (self.item_factors, "item_id")
        rows = _of_versions(table, self.latest(ALS, model_name))
        features = widen("features") if widened else F.col("features")
        return rows.select("model_name", "version", F.col(id_col).alias("id"), features.alias("features"))

    def sizes(self, model_name: str) -> tuple[int | None, int | None]:
        """User and item factor counts of a model's latest version, from the catalog."""
        for r in self.catalog_rows():
            if r["kind"] == ALS and r["model_name"] == model_name:
                return r["users"], r["items"]
        return None, None

    def version_factors(self, side: str, model_name: str, version: int) -> DataFrame:
        """Factors of one given version: ``model_name, version, id, features`` (double)."""
        table, id_col = (self.user_factors, "user_id") if side == "user" else (self.item_factors, "item_id")
        rows = _of_versions(table, [(model_name, version)])
        return rows.select("model_name", "version", F.col(id_col).alias("id"), widen("features").alias("features"))

    def complete_versions(self, model_name: str) -> list[int]:
        """Versions of a factorization model present in both factor tables, ascending."""
        v = als_versions(self.user_factors, self.item_factors, with_width=False)
        return sorted(r["version"] for r in v.where(F.col("model_name") == model_name).select("version").collect())

    def latest_centers(self, model_name: str | None = None) -> DataFrame:
        """Latest-version centers: ``model_name, version, cluster, center``."""
        rows = _of_versions(self.centers, self.latest(KMEANS, model_name))
        return rows.select("model_name", "version", "cluster", widen("center").alias("center"))

    def load_centers(self, model_name: str) -> tuple[int, list[tuple[int, list[float]]]]:
        """Version and centers of one k-means model, on the driver (k rows)."""
        rows = self.latest_centers(model_name).orderBy("cluster").collect()
        if not rows:
            raise KeyError(f"no k-means model named {model_name!r}")
        return rows[0]["version"], [(r["cluster"], list(r["center"])) for r in rows]


def _now() -> datetime.datetime:
    """The current instant, time-zone aware so Spark stores it exactly."""
    return datetime.datetime.fromtimestamp(time.time(), tz=datetime.timezone.utc)


COMMIT_SCHEMA = "kind string, model_name string, version int, saved_at timestamp, save string"


class ModelStore:
    """Versioned model tables under one folder.

    Each save writes its tables to a folder of its own, ``<root>/<table>/<save>``,
    and then a commit record that says which version of which name they are.
    Readers follow committed records only, so an unfinished save is invisible.
    No folder is written twice: whoever has loaded a version can go on reading it
    while the name is trained again. If a version is saved again, the last save counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, table: str, save: str) -> str:
        return f"{self.root}/{table}/{save}"

    def commit(self, kind: str, name: str, version: int, save: str) -> None:
        """Make the tables of ``save`` readable as ``version`` of ``name``; several names may share them."""
        # Each commit record is its own folder, so saves running side by side
        # never write into the same output path.
        row = self.spark.createDataFrame([(kind, name, int(version), _now(), save)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_commits/{uuid.uuid4().hex}")

    def commit_all(self, versions: DataFrame) -> DataFrame:
        """Make many versions readable at once (``kind, name, version, save`` and any other columns); returns them as written."""
        path = f"{self.root}/_versions/{uuid.uuid4().hex}"
        versions.write.parquet(path)
        written = self.spark.read.schema(versions.schema).parquet(path)
        written.select("kind", F.col("name").alias("model_name"), "version", F.lit(_now()).alias("saved_at"), "save").write.parquet(
            f"{self.root}/_commits/{uuid.uuid4().hex}"
        )
        return written

    def write_als(self, users: DataFrame, items: DataFrame) -> str:
        """Write factor tables (``id, features``) to a new folder, not yet readable under a name."""
        save = uuid.uuid4().hex
        for table, df in (("user_factors", users), ("item_factors", items)):
            df.select(F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<float>").alias("features")).write.parquet(
                self._path(table, save)
            )
        return save

    def write_kmeans(self, centers: DataFrame) -> str:
        """Write a centers table (``cluster, center``) to a new folder, not yet readable under a name."""
        save = uuid.uuid4().hex
        centers.select(F.col("cluster").cast("int"), F.col("center").cast("array<double>")).coalesce(1).write.parquet(self._path("centers", save))
        return save

    def save_als(self, name: str, version: int, users: DataFrame, items: DataFrame) -> None:
        """Save factor tables (``id, features``) as ``version`` of ``name``."""
        self.commit(ALS, name, version, self.write_als(users, items))

    def save_kmeans(self, name: str, version: int, centers: DataFrame) -> None:
        """Save a centers table (``cluster, center``) as ``version`` of ``name``."""
        self.commit(KMEANS, name, version, self.write_kmeans(centers))

    def commits(self) -> DataFrame | None:
        """One row per finished save: ``kind, model_name, version, saved_at, save``."""
        from factorlab.session import path_exists

        if not path_exists(self.spark, f"{self.root}/_commits"):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits/*")

    def _latest(self, kind: str, name: str) -> tuple[int, str]:
        commits = self.commits()
        if commits is not None:
            last = F.max_by(F.struct("version", "save"), F.struct("version", "saved_at"))
            found = commits.where((F.col("kind") == kind) & (F.col("model_name") == name)).agg(last.alias("last")).first()["last"]
            if found is not None:
                return found["version"], found["save"]
        raise KeyError(f"no {'factorization' if kind == ALS else 'k-means'} model named {name!r}")

    def factors(self, save: str) -> tuple[DataFrame, DataFrame]:
        """The user and item factors of one save as ``id, features`` (double)."""
        users, items = (self.spark.read.parquet(self._path(t, save)) for t in ("user_factors", "item_factors"))
        return users.select("id", widen("features").alias("features")), items.select("id", widen("features").alias("features"))

    def centers(self, save: str) -> DataFrame:
        """The centers of one save as ``cluster, center``."""
        return self.spark.read.parquet(self._path("centers", save))

    def load_als(self, name: str) -> tuple[int, DataFrame, DataFrame]:
        """Latest committed version of ``name`` as ``(version, users, items)``; unknown names raise."""
        version, save = self._latest(ALS, name)
        return version, *self.factors(save)

    def load_kmeans(self, name: str) -> tuple[int, DataFrame]:
        """Latest committed version of ``name`` as ``(version, centers)``; unknown names raise."""
        version, save = self._latest(KMEANS, name)
        return version, self.centers(save)

    def all_tables(self, saves: list[tuple]) -> tuple[DataFrame, DataFrame, DataFrame]:
        """User factors, item factors and centers of several saves (kind first, save last), each with its ``save``."""
        tables = []
        for table, kind, columns in (
            ("user_factors", ALS, "id bigint, features array<float>"),
            ("item_factors", ALS, "id bigint, features array<float>"),
            ("centers", KMEANS, "cluster int, center array<double>"),
        ):
            out = self.spark.createDataFrame([], f"save string, {columns}")
            for row in saves:
                if row[0] == kind:
                    out = out.unionByName(self.spark.read.parquet(self._path(table, row[-1])).withColumn("save", F.lit(row[-1])))
            tables.append(out)
        return tuple(tables)
