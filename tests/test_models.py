"""The versioned model store and the catalog a reader resolves names through."""

import tempfile

import pytest

from factorlab.sources.models import ModelStore, ModelTables, model_catalog


def test_save_reload_and_replace(spark):
    store = ModelStore(spark, tempfile.mkdtemp(prefix="factorlab-store-"))
    users = spark.createDataFrame([(1, [1.0, 0.5])], "id bigint, features array<double>")
    items = spark.createDataFrame([(2, [2.0, -1.0])], "id bigint, features array<double>")
    store.save_als("m", 1, users, items)
    v, u, i = store.load_als("m")
    assert v == 1 and [tuple(r) for r in u.collect()] == [(1, [1.0, 0.5])]
    store.save_als("m", 2, users.selectExpr("id", "array(3.0D, 3.0D) AS features"), items)
    v, u, _ = store.load_als("m")
    assert v == 2 and u.first()["features"] == [3.0, 3.0]
    with pytest.raises(KeyError):
        store.load_als("unknown")
    store.save_kmeans("k", 1, spark.createDataFrame([(0, [1.0])], "cluster int, center array<double>"))
    assert store.load_kmeans("k")[0] == 1
    with pytest.raises(KeyError):
        store.load_kmeans("m")


def test_earlier_readers_survive_another_save(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    table = lambda x: spark.createDataFrame([(1, [x])], "id bigint, features array<double>")
    store.save_als("m", 1, table(1.0), table(1.0))
    _, users, _ = store.load_als("m")
    store.save_als("m", 1, table(2.0), table(2.0))
    assert users.first()["features"] == [1.0]
    assert store.load_als("m")[1].first()["features"] == [2.0]


def test_catalog_picks_the_latest_complete_version(spark):
    uf = spark.createDataFrame(
        [("a", 1, 1, [0.1, 0.2]), ("a", 2, 1, [0.1, 0.2]), ("a", 3, 1, [0.3, 0.3]), ("b", 1, 5, [1.0])],
        "model_name string, version int, user_id bigint, features array<float>",
    ).selectExpr("*", "timestamp'2024-01-01' AS saved_at")
    itf = spark.createDataFrame(
        [("a", 1, 9, [0.1, 0.2]), ("a", 2, 9, [0.1, 0.2]), ("a", 2, 8, [0.0, 0.0])],
        "model_name string, version int, item_id bigint, features array<float>",
    ).selectExpr("*", "timestamp'2024-02-01' AS saved_at")
    centers = spark.createDataFrame([("k", 1, 0, [1.0]), ("k", 2, 0, [2.0]), ("k", 2, 1, [3.0])],
                                    "model_name string, version int, cluster int, center array<double>"
                                    ).selectExpr("*", "timestamp'2024-03-01' AS saved_at")
    cat = {r["model_name"]: r for r in model_catalog(uf, itf, centers).collect()}
    assert (cat["a"]["version"], cat["a"]["users"], cat["a"]["items"], cat["a"]["width"]) == (2, 1, 2, 2)
    assert cat["b"]["version"] is None
    assert (cat["k"]["kind"], cat["k"]["version"], cat["k"]["centers"]) == ("kmeans", 2, 2)


def test_thousands_of_model_names_resolve(spark, tmp_path):
    """Every name has two versions, of which only the later is read."""
    rows = spark.range(10_000).selectExpr("concat('m', id % 5000) AS model_name", "cast(1 + id div 5000 AS int) AS version", "id", "timestamp'2024-01-01' AS saved_at")
    for side in ("user", "item"):
        rows.selectExpr("model_name", "version", f"id AS {side}_id", "array(0.5F) AS features", "saved_at").write.parquet(f"{tmp_path}/{side}_factors.parquet")
    rows.selectExpr("model_name || 'k' AS model_name", "version", "0 AS cluster", "array(1D) AS center", "saved_at").write.parquet(f"{tmp_path}/saved_centers.parquet")
    tables = ModelTables(spark, str(tmp_path))
    for found in (tables.factors("user"), tables.factors("item"), tables.latest_centers()):
        assert found.selectExpr("count(*)", "count(DISTINCT model_name)", "min(version)").first()[:] == (5000, 5000, 2)
