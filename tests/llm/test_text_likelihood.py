"""Text probabilities against every segmentation of small words, and on texts held out."""

import math
import os
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorlab.llm.lattice import Lattice, Vocabulary
from factorlab.llm.text_likelihood import score_texts

from tests.llm.data import docs, odd_docs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(path)


def pieces(vocabulary):
    """Each piece's text and number, read back from the tree."""
    below = {}
    for key, child in zip(vocabulary.steps.tolist(), vocabulary.children.tolist()):
        below.setdefault(key >> 8, []).append((bytes([key & 255]), child))
    stack, out = [(b"", 0)], {}
    while stack:
        text, node = stack.pop()
        if vocabulary.piece[node] >= 0:
            out[text] = int(vocabulary.piece[node])
        stack += [(text + byte, child) for byte, child in below.get(node, [])]
    return out


def segmentations(word):
    """All ways to cut a word into pieces."""
    for cuts in product([False, True], repeat=len(word) - 1):
        at = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
        yield [word[a:b] for a, b in zip(at[:-1], at[1:])]


def test_words_sum_over_all_segmentations(vocabulary):
    known = pieces(vocabulary)
    assert len(known) == len(vocabulary)
    weights = np.log(vocabulary.start / vocabulary.start.sum())
    words = ["the", "nation", "ünd", "a", "zzz"]
    lattice = Lattice(pa.array(["left out", *words]).slice(1), vocabulary)
    counts = np.zeros(len(weights))
    for word, got in zip(words, lattice.words(weights)):
        ways = [[known[p] for p in way] for way in segmentations(b" " + word.encode()) if all(p in known for p in way)]
        odds = np.array([math.exp(weights[way].sum()) for way in ways])
        assert got == pytest.approx(math.log(odds.sum()))
        for way, share in zip(ways, odds / odds.sum()):
            np.add.at(counts, way, 3 * share)
    assert lattice.piece_counts(weights, np.full(len(words), 3.0)) == pytest.approx(counts)


def test_counts_and_base_score(spark, path):
    rows = docs(spark, ["The cat the dog", "the bird", "a CAT sat", None])
    got = {r["doc_id"]: r for r in score_texts(rows, F.col("doc_id") < 2, path).collect()}
    # Training tokens: the 3, cat, dog, bird, and two ends.
    p = lambda c: math.log10((c + 0.5) / (8 + 0.5 * 6))
    assert tuple(got[2])[1:4] == (4, 2, 8) and got[2]["base_score"] == pytest.approx(2 * p(0) + p(1) + p(2))
    assert tuple(got[3])[1:4] == (1, 1, 8) and got[3]["base_score"] == pytest.approx(p(2))


def test_held_out_texts_are_likelier_than_words_of_other_texts(spark, path):
    rng = np.random.default_rng(6)
    make = lambda parts: " ".join("".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(60))
    texts = [make(["ka", "lo", "mi", "te"]) for _ in range(120)] + [make(["xq", "zv", "jj", "wk"])]
    got = {r["doc_id"]: r["score"] for r in score_texts(docs(spark, texts), F.col("doc_id") < 100, path).collect()}
    assert max(got[i] for i in range(100, 120)) < 0 and min(got[i] for i in range(100, 120)) > 1.5 * got[120]


def test_probabilities_of_short_texts_sum_to_less_than_one(spark, path):
    texts = ["", *(" ".join(w) for n in (1, 2) for w in product(["a", "b", "ab", "the"], repeat=n))]
    scores = [r["score"] for r in score_texts(docs(spark, texts), F.col("doc_id") < 12, path).collect()]
    assert 0.1 < sum(10**s for s in scores) < 1


def test_odd_rows(spark, path):
    rows = odd_docs(spark).withColumn("lang", F.lit(None).cast("string"))
    for learn in (F.lit(False), F.col("doc_id") > 3):
        scored = score_texts(rows, learn, path, rounds=1).collect()
        assert len(scored) == 9 and all(math.isfinite(r["score"]) and math.isfinite(r["base_score"]) for r in scored)
    assert score_texts(rows.limit(0), F.lit(True), path).count() == 0
