from pyspark.sql import functions as F

from factorlab.llm.sharding import shard

from tests.llm.data import docs


def test_shards_fit_and_only_large_buckets_split(spark):
    table = docs(spark, ["x" * (i % 400) for i in range(5000)], sources=["hot"] * 5000)
    sizes = {r["shard"]: r["n"] for r in shard(table, limit=20_000).groupBy("shard").agg(F.sum("bytes").alias("n")).collect()}
    assert max(sizes.values()) <= 20_000 and sum(sizes.values()) == sum(i % 400 + 64 for i in range(5000))
    for name in sizes:  # the bucket before the last split was too large
        assert sum(n for other, n in sizes.items() if other.startswith(name[:-1])) > 20_000
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_equal_rows_and_single_large_documents(spark):
    table = docs(spark, ["same"] * 900 + ["y" * 9000], ids=[1] * 900 + [2])
    got = shard(table, limit=6800).groupBy("shard").agg(F.sum("bytes").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    assert sum(r["rows"] for r in got) == 901
    assert all(r["n"] <= 6800 or r["rows"] == 1 for r in got)


def test_a_small_table_is_one_shard(spark):
    assert {r["shard"] for r in shard(docs(spark, ["a", "b"])).collect()} == {"all"}


def test_equal_rows_fill_as_few_shards_as_can_hold_them(spark):
    table = docs(spark, [str(i) for i in range(3000)] + ["same"] * 1000, ids=[*range(3000)] + [-1] * 1000).repartition(7)
    got = shard(table, limit=6800).where("text = 'same'").groupBy("shard").count().collect()
    assert sum(r["count"] for r in got) == 1000 and len(got) == 10


def test_columns_named_like_the_steps_stay(spark):
    names = ["near", "buckets", "hash", "place", "own", "row", "part", "id"]
    table = docs(spark, ["a"] * 300 + ["b", None], ids=[1] * 300 + [2, 3]).withColumns({n: F.lit(n) for n in names})
    for limit in (1 << 20, 650):
        got = shard(table, limit=limit).collect()
        assert len(got) == 302 and all(r[n] == n for r in got for n in names)
