"""Catalog files merged into stored tables, in any order and more than once. All lines are made up."""

import os

import pytest
from pyspark.sql import functions as F

from factorlab.plans import deliveries as D
from factorlab.sources.keyed_table import KeyedTable
from tests.compare import assert_same, duckdb_frame

LINES = "line_id bigint, file string, line_no bigint, line string"


def deliveries(data):
    """The lines of each delivered file, by path."""
    files = [r["file"] for r in data.select("file").distinct().collect()]
    return {f: data.where(F.col("file") == f) for f in sorted(files)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(D.user_file_ingest, D.USER_FILE_INGEST_SQL), (D.item_file_ingest, D.ITEM_FILE_INGEST_SQL)])
def test_ingest_equals_its_sql_and_repeats_add_nothing(spark, data_root, tmp_path, folder, job, sql):
    data = os.path.join(data_root, folder)
    want = duckdb_frame(data, sql)
    for _ in range(2):
        assert_same(job(spark, data, str(tmp_path)), want)
    saves = {p: os.listdir(tmp_path / p / "_commits") for p in os.listdir(tmp_path)}
    assert all([s for s in names if not s.startswith(".")] == ["1"] for names in saves.values())


def test_file_order_does_not_matter(spark, sf0001, tmp_path):
    files = deliveries(spark.read.parquet(f"{sf0001}/catalog_lines.parquet"))
    users, titles = duckdb_frame(sf0001, D.USER_FILE_INGEST_SQL), duckdb_frame(sf0001, D.ITEM_FILE_INGEST_SQL)
    catalog = D.TitleCatalog(spark, f"{tmp_path}/titles")
    for file in sorted(files, reverse=True):
        if file.endswith("/users.txt"):
            current = D.load_users(spark, files[file], f"{tmp_path}/users")
        else:
            catalog.load(files[file])
    assert_same(current, users)
    assert_same(catalog.read(), titles)


def test_genres_decode_titles_whenever_they_come(spark, tmp_path):
    def load(*rows):
        catalog.load(spark.createDataFrame([(i, f, 0, line) for i, f, line in rows], LINES))
        return {r["item_id"]: (r["title"], r["genres"]) for r in catalog.read().collect()}

    catalog = D.TitleCatalog(spark, str(tmp_path))
    items, genres = "a/items.txt", "a/genres.txt"
    assert load((1, items, "7|Old title"), (2, items, " 7 |New title|||u|0|1\r"), (3, items, "x7|?"), (4, items, "|\r")) == {7: ("Old title", [])}
    assert {(r["line_id"], r["reason"]) for r in catalog.quarantine().collect()} == {(2, "bad_flags"), (3, "bad_id"), (4, "blank")}
    assert load((5, genres, "drama|0"), (6, genres, "comedy|1")) == {7: ("New title", ["comedy"])}
    assert load((9, genres, "farce|1"), (8, genres, "satire|1"), (7, genres, "alone")) == {7: ("New title", ["farce"])}
    assert {r["line_id"] for r in catalog.quarantine().collect()} == {3, 4}


def test_merges_rewrite_changed_buckets_only(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k bigint, v string, at bigint", ["k"], "at")
    row = lambda *rows: spark.createDataFrame(list(rows), "k bigint, v string, at bigint")
    table.merge(row(*[(k, "a", 1) for k in range(50)]))
    before = table.read()
    table.merge(row((3, "late", 0), (4, "b", 2), (4, "c", 3), (99, "new", 1)))
    after = {r["k"]: r["v"] for r in table.read().collect()}
    assert len(after) == 51 and (after[3], after[4], after[99]) == ("a", "c", "new")
    assert {r["v"] for r in before.collect()} == {"a"}, "an earlier reader still sees what it loaded"
    assert len(os.listdir(tmp_path / "rows")) == 2
