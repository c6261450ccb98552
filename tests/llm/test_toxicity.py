import numpy as np
from pyspark.sql import functions as F

from factorlab.llm.toxicity import build_index, score_toxicity

from tests.llm.data import docs, words


def test_index_finds_the_nearest_of_all_examples():
    rng = np.random.default_rng(5)
    vectors = []
    for _ in range(700):
        terms = np.sort(rng.choice(40, rng.integers(0, 8), replace=False))
        vectors.append((terms, rng.integers(1, 6, len(terms))))
    index = build_index(list(range(700)), rng.integers(0, 2, 700).astype(float), vectors, rng.random(40) + 1)
    dense = np.zeros((700, 40))
    for i, (t, c) in enumerate(vectors):
        dense[i, t] = index.vector(t, c)
    for t, c in vectors[:200]:
        best, scores = index.nearest(t, index.vector(t, c))
        every = np.round(dense @ np.bincount(t, index.vector(t, c), 40), 12)
        want = np.sort(every[every > 0])[::-1][:15]
        assert np.allclose(np.sort(scores)[::-1], want) and np.allclose(every[best], scores)


def test_held_out_documents_are_told_apart(spark):
    rng = np.random.default_rng(6)
    insults = ["glorbish", "snarkwit", "vlorpen"]  # made up for the test
    texts = []
    for i in range(900):
        own = words(rng, 40)
        if i % 6 == 0:
            own[5] = own[20] = insults[rng.integers(3)] + ["", "en", "ly"][rng.integers(3)]
        texts.append(" ".join(own))
    table = docs(spark, texts)
    labels = table.where("doc_id >= 300").select("doc_id", (F.col("doc_id") % 6 == 0).cast("int").alias("toxic"))
    rows = score_toxicity(table, labels).collect()
    assert all(r["doc_id"] != e["doc_id"] for r in rows for e in r["evidence"]), "an example has no vote on itself"
    got = {r["doc_id"]: r for r in rows if r["doc_id"] < 300}
    assert all((got[i]["score"] >= 0.5) == (i % 6 == 0) and 0 <= got[i]["score"] <= 1 for i in range(300))
    assert all(e["toxic"] == 1 and e["doc_id"] >= 300 for e in got[0]["evidence"]) and got[0]["evidence"]
