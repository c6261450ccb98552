"""Catalog files as they are delivered, merged into the current users and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.plans import sql as _q
from factorlab.plans.common import table
from factorlab.session import job_dir
from factorlab.sources import lines as L
from factorlab.sources.keyed_table import KeyedTable
from factorlab.sources.tables import table_path

REJECTED = "line_id bigint, file string, line string, reason string"


def _quarantine(spark: SparkSession, state: str) -> KeyedTable:
    return KeyedTable(spark, f"{state}/quarantine", REJECTED, ["line_id"], "line_id")


def load_users(spark: SparkSession, lines: DataFrame, state: str) -> DataFrame:
    """Merge user lines into the table under ``state`` and return it. See ``user_file_ingest``."""
    judged = L.judge_user_lines(lines)
    users = KeyedTable(spark, f"{state}/users", "user_id bigint, age string, gender string, occupation string, zip string, line_id bigint", ["user_id"], "line_id")
    users.merge(judged.where("reason is null"))
    _quarantine(spark, state).merge(judged.where("reason is not null"))
    return users.read()


def user_file_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load delivered user files into the stored table of current users; rejected lines go to a quarantine.

    Of each user the newest accepted line counts (the highest ``line_id``), whichever order files are loaded in, and
    loading a file again changes nothing. ``state_dir`` holds the tables (by default a folder kept for this input).
    """
    lines = table(spark, data_dir, "catalog_lines").where(F.col("file").endswith("/users.txt"))
    return load_users(spark, lines, state_dir or job_dir(spark, "user_file_ingest", table_path(data_dir, "catalog_lines")))


class TitleCatalog:
    """Titles with their raw genre flags, and the genre dictionary that decodes them when they are read.

    Flags are kept as delivered, so a renamed genre shows in every title and genres may arrive after the
    titles that use them. A line with more flags than there are genres is rejected, until there are. Of each
    item the newest line for each number of flags is kept, so that an older line still counts while a newer one is rejected.
    """

    def __init__(self, spark: SparkSession, state: str):
        self.genres = KeyedTable(spark, f"{state}/genres", "index string, genre string, line_id bigint", ["index"], "line_id")
        columns = "item_id bigint, n_flags int, title string, flags array<string>, line_id bigint, file string, line string"
        self.titles = KeyedTable(spark, f"{state}/titles", columns, ["item_id", "n_flags"], "line_id")
        self.rejected = _quarantine(spark, state)

    def load(self, lines: DataFrame) -> None:
        """Merge the lines of genre and item files; other files are ignored."""
        self.genres.merge(L.read_genre_lines(lines.where(F.col("file").endswith("/genres.txt"))))
        judged = L.judge_item_lines(lines.where(F.col("file").endswith("/items.txt")))
        self.titles.merge(judged.where("reason is null").withColumn("n_flags", F.size("flags")))
        self.rejected.merge(judged.where("reason is not null"))

    def _judged(self) -> DataFrame:
        """Titles with ``known``: the flags that genres explain, counted from the first."""
        own = self.genres.read().select(F.col("index").try_cast("int").alias("n"), "index").where(F.col("n").cast("string") == F.col("index")).select("n")
        ends = own.select(F.col("n") + 1).union(own.sparkSession.range(1).select(F.col("id").cast("int")))
        first_gap = ends.toDF("n").join(own, "n", "left_anti").where("n >= 0").agg(F.min("n").alias("known"))
        return self.titles.read().crossJoin(F.broadcast(first_gap))  # one row

    def read(self) -> DataFrame:
        """``item_id, title, genres, line_id``: each item's newest accepted line, flags decoded."""
        newest = self._judged().where("n_flags <= known").groupBy("item_id").agg(F.max_by(F.struct("title", "flags", "line_id"), "line_id").alias("t")).select("item_id", "t.*")
        set_ = newest.select("item_id", F.posexplode("flags").alias("n", "flag")).where("flag = '1'").select("item_id", "n", F.col("n").cast("string").alias("index"))
        named = set_.join(self.genres.read().select("index", "genre"), "index").groupBy("item_id").agg(F.array_sort(F.collect_list(F.struct("n", "genre"))).alias("g"))
        return newest.join(named, "item_id", "left").select("item_id", "title", F.coalesce(F.col("g.genre"), F.array().cast("array<string>")).alias("genres"), "line_id")

    def quarantine(self) -> DataFrame:
        """Rejected lines with their reason."""
        waiting = self._judged().where("n_flags > known").select("line_id", "file", "line", F.lit("bad_flags").alias("reason"))
        return self.rejected.read().unionByName(waiting)


def item_file_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load delivered item and genre files into the stored title catalog and return it with decoded genres.

    Of each item the newest accepted line counts, whichever order files are loaded in, and loading a
    file again changes nothing. ``TitleCatalog(...).quarantine()`` lists rejected lines.
    """
    catalog = TitleCatalog(spark, state_dir or job_dir(spark, "item_file_ingest", table_path(data_dir, "catalog_lines")))
    catalog.load(table(spark, data_dir, "catalog_lines"))
    return catalog.read()


# ---------------------------------------------------------------------------
# Each result stated in plain SQL (DuckDB, input tables as views); the tests compare the jobs with it
# ---------------------------------------------------------------------------

CATALOG_FIELDS = """
bodies AS (SELECT line_id, file, rtrim(line, chr(13) || '|') AS body FROM catalog_lines),
catalog_fields AS (
  SELECT line_id, file, f, CASE WHEN regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS INTEGER) END AS id
  FROM (SELECT line_id, file, string_split(body, '|') AS f FROM bodies WHERE body <> '')
)"""

USER_FILE_INGEST_SQL = _q.with_ctes(CATALOG_FIELDS, body="""
SELECT CAST(id AS BIGINT) AS user_id, f[2] AS age, f[3] AS gender, f[4] AS occupation, f[5] AS zip, line_id
FROM catalog_fields WHERE file LIKE '%/users.txt' AND len(f) >= 5 AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1""")

ITEM_FILE_INGEST_SQL = _q.with_ctes(CATALOG_FIELDS, """
genre_names AS (
  SELECT f[2] AS n, f[1] AS genre FROM catalog_fields WHERE file LIKE '%/genres.txt' AND len(f) >= 2
  QUALIFY row_number() OVER (PARTITION BY f[2] ORDER BY line_id DESC) = 1
),
newest_items AS (
  SELECT id, f[2] AS title, f[6:] AS flags, line_id FROM catalog_fields, (SELECT coalesce(list(n), []) AS known FROM genre_names)
  WHERE file LIKE '%/items.txt' AND len(f) >= 2 AND id IS NOT NULL
    AND len(list_filter(range(greatest(len(f) - 5, 0)), lambda n: NOT list_contains(known, CAST(n AS VARCHAR)))) = 0
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
)""", body="""
SELECT CAST(id AS BIGINT) AS item_id, title, coalesce((
  SELECT list(genre ORDER BY CAST(n AS INTEGER)) FROM genre_names WHERE TRY_CAST(n AS INTEGER) < len(flags) AND flags[CAST(n AS INTEGER) + 1] = '1'), []) AS genres, line_id
FROM newest_items""")
