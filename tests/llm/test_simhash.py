import re

import numpy as np
import xxhash

from factorlab.llm.buckets import close_pairs
from factorlab.llm.components import components
from factorlab.llm.simhash import fingerprint, keep_one_of_each, near_duplicates

from tests.llm.data import docs, words


def plain_fingerprint(text, size=3):
    own = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    parts = [" ".join(own[i : i + size]) for i in range(max(1, len(own) - size + 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    texts = [None, "", "One two", "one TWO", "É x y\x1cz w", "a b c " * 50]
    for _ in range(30):
        base = words(rng, 120)
        for _ in range(6):
            base[rng.integers(120)] = "new"
            texts.append(" ".join(base))
    prints = [plain_fingerprint(t) for t in texts]
    assert prints == [fingerprint(t, 3) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and root[i] != root[j]:
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    got = {r["doc_id"]: r for r in near_duplicates(docs(spark, texts)).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == root
    assert 20 < len(set(root)) < len(texts) - 20
    assert sorted(r["doc_id"] for r in keep_one_of_each(docs(spark, texts)).collect()) == sorted(set(root))


def test_pivots_lose_no_pair():
    rng = np.random.default_rng(8)
    prints = np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, (60, 1), dtype=np.uint64))[:, 0] for c in rng.integers(0, 1 << 64, 8, dtype=np.uint64)])
    keys = np.repeat([5, 3], 240)
    got = {tuple(sorted(p)) for a, b in close_pairs(keys, prints, 2, rng.integers(0, 1 << 64, 9, dtype=np.uint64)) for p in zip(a.tolist(), b.tolist())}
    want = {(i, j) for i in range(480) for j in range(i + 1, 480) if keys[i] == keys[j] and int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert got == want


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(1000, i) for i in range(1001, 1300)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (7, None), (8, 9), (9, 8), (8, 9)], "a long, b long")
    got = {}
    for r in components(links).collect():
        got.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(sorted, got.values())) == [[8, 9], list(range(100, 301)), list(range(1000, 1300))]
    assert all(root in nodes for root, nodes in got.items())
