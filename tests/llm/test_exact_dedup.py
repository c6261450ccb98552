import hashlib
from collections import defaultdict

import numpy as np

from factorlab.llm.exact_dedup import CuckooIndex, exact_duplicates

from tests.llm.data import docs


def test_groups_equal_those_of_a_dictionary(spark):
    rng = np.random.default_rng(1)
    texts = [["Same", "sAME", "same ", "É", "é", None, ""][i] for i in rng.integers(0, 7, 300)] + [f"text {i}" for i in range(200)]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(docs(spark, texts)).collect()} == want


def test_withdrawn_texts_are_deleted_from_the_index(spark):
    out = exact_duplicates(docs(spark, ["a", "A", "b", "c", "c"]), docs(spark, ["a", "b", "unknown"]))
    assert sorted((r["doc_id"], r["keep_id"], r["kept"]) for r in out.collect()) == [(0, None, False), (1, None, False), (2, None, False), (3, 4, False), (4, 4, True)]


def test_index_grows_and_forgets():
    index = CuckooIndex(buckets=4)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    for i, k in enumerate(keys):
        assert index.find(k) is None
        index.insert(k, [i, 1])
    assert index.buckets * 4 >= 5000
    assert all(index.find(k)[0] == i for i, k in enumerate(keys))
    assert all(index.delete(k) for k in keys[::2]) and not index.delete(keys[0])
    assert all((index.find(k) is None) == (i % 2 == 0) for i, k in enumerate(keys))
    assert sum(index.marks[i : i + 2] != b"\0\0" for i in range(0, len(index.marks), 2)) == 2500
