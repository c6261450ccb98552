"""Periodic runs against a search of every period from every place."""

import numpy as np
import pytest

from factorlab.llm import jobs
from factorlab.llm.periodic_runs import Grammar, find_runs, periodic_runs

from tests.llm.data import docs, odd_docs


def all_runs(words):
    """``start, length, period`` of each run, by comparing the words at every distance."""
    least = {}
    for q in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if (length := i - start + q) >= max(12, 2 * q):
                    least.setdefault((start, length), q)
                start = i + 1
    return sorted((*run, q) for run, q in least.items())


def made_up_texts(rng):
    for _ in range(rng.integers(1, 5)):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 90)).tolist()
        if words and rng.random() < 0.5:
            a, p = int(rng.integers(len(words))), int(rng.integers(1, 9))
            words = words[:a] + [words[min(a + i % p, len(words) - 1)] for i in range(len(words) - a)]
        yield words


def test_runs_are_those_of_a_full_search():
    rng = np.random.default_rng(3)
    for _ in range(300):
        texts = list(made_up_texts(rng))
        offsets = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
        found = find_runs(np.array(sum(texts, []), np.int64), offsets)
        assert found.tolist() == [[n, *run] for n, text in enumerate(texts) for run in all_runs(text)]


def test_grammar_tells_how_far_places_agree():
    rng = np.random.default_rng(4)
    x = np.append(np.tile(rng.integers(0, 3, 50), 6), 3)
    a, b = rng.integers(0, 300, (2, 2000))
    a, b = a[a != b], b[a != b]
    common = [next(n for n in range(len(x)) if x[i + n] != x[j + n]) for i, j in zip(a, b)]
    assert Grammar(x).common(a, b).tolist() == common


def test_repeats_are_said_once(spark):
    text = "so it begins " + "one two three " * 5 + "the end"
    (row,) = periodic_runs(docs(spark, [text])).collect()
    assert [tuple(r) for r in row["runs"]] == [(3, 15, 3)]
    assert row["collapsed"] == "so it begins one two three the end"


def test_longest_run_of_a_report(spark):
    tie = "a " * 12 + "x y z " + "b " * 12
    rows = {r["doc_id"]: r for r in jobs.word_runs(docs(spark, [tie, "none here", None])).collect()}
    assert tuple(rows[0])[1:6] == (2, 0, 12, 1, 12000)
    assert tuple(rows[1])[1:6] == tuple(rows[2])[1:6] == (0, None, None, None, None)


def test_odd_rows(spark):
    rows = periodic_runs(odd_docs(spark)).collect()
    assert len(rows) == 9
    long = next(r for r in rows if r["doc_id"] == 4)
    assert [tuple(r) for r in long["runs"]] == [(0, 30_000, 1)] and long["collapsed"] == "word"
    assert periodic_runs(odd_docs(spark).limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 11])
def test_short_texts_have_no_run(size):
    assert len(find_runs(np.zeros(size, np.int64), np.array([0, size]))) == 0
