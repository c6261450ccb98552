import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlab.llm.mixing import mix

from tests.llm.data import docs


def shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing out again what exceeds a limit, until nothing does."""
    target, full = {}, set()
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / total for s in names}
        over = {s for s in names if target[s] > most * sizes[s] * (1 + 1e-12)} - full
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def mixed(spark):
    rng = np.random.default_rng(3)
    sources = [["b", "a", "Z", "é", None, "tiny", "😀", "￿"][min(7, int(x))] for x in rng.exponential(1.5, 3000)]
    texts = ["w " * int(n) for n in rng.lognormal(3, 1, 3000)]
    table = docs(spark, texts, sources=sources)
    return table, mix(table).toPandas()


def test_targets_follow_the_weights_and_limits(mixed):
    _, got = mixed
    sizes = {s if isinstance(s, str) else None: int(n) for s, n in got.groupby("source", dropna=False)["size"].sum().items()}
    want = shares(sizes)
    for source, target, size in got[["source", "target", "source_size"]].drop_duplicates().itertuples(index=False):
        source = source if isinstance(source, str) else None
        assert target == pytest.approx(want[source]) and size == sizes[source]


def test_sources_meet_their_targets(mixed):
    _, got = mixed
    for _, own in got.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= max(3, 0.002 * own["target"].iloc[0])
    assert (got["taken"] == got["copies"] * got["size"]).all() and got["copies"].between(0, 3).all()


def test_reruns_and_other_partitions_agree(mixed):
    table, got = mixed
    again = mix(table.repartition(7)).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken))


def test_inclusion_follows_the_share_not_the_length(spark):
    table = docs(spark, ["w " * (1 + i % 50) for i in range(4000)], sources=["a", "b"] * 2000)
    got = mix(table, weights=(3, 1)).groupBy("source", (F.col("size") > 25).alias("long")).agg(F.avg("copies").alias("n")).collect()
    assert all(abs(r["n"] - (1.5 if r["source"] == "a" else 0.5)) < 0.07 for r in got)


def test_sources_of_one_document_end_as_near_as_they_can(spark):
    got = mix(docs(spark, ["w " * 1000] * 3, sources=["a", "b", "c"])).orderBy("source").collect()
    assert [round(r["target"]) for r in got] == [1875, 750, 375]
    assert [r["taken"] for r in got] == [2000, 1000, 0]


def test_columns_named_like_the_steps_stay(spark):
    names = ["p", "whole", "cuts", "draw", "rank", "room", "row", "last", "mix_source"]
    table = docs(spark, ["w " * 10] * 6, sources=["a", "b"] * 3).withColumns({n: F.lit(n) for n in names})
    got = mix(table)
    assert all(r[n] == n for r in got.collect() for n in names) and got.columns[: len(table.columns)] == table.columns
