"""Small document tables for the tests, with odd rows: all texts are made up."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use for their own results or on the way to them.
CLASHING = "doc_id long, text string, source string, hash long, size long, digest string, row_key string, copies int, root int, line int, rank int, shard int, score int, bytes int, lines_dropped int, draw int, place int"


def docs(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in zip(ids, texts, sources)], DOCS)


def odd_docs(spark):
    """Nulls everywhere, an empty and a long text, repeated rows and clashing names."""
    texts = [None, "", "  \n ", "word", "word " * 30_000, "same text here", "same text here", "Ünïcode\u0085 text wide"]
    rows = [(None if i == 3 else i, t, None if i % 2 else "s", *[None if i % 3 else 1] * 14) for i, t in enumerate(texts)]
    rows.append(rows[5])
    names = [x.split()[1] for x in CLASHING.split(", ")]
    return spark.createDataFrame([tuple(str(v) if v is not None and k == "string" else v for v, k in zip(r, names)) for r in rows], CLASHING)


def words(rng, n):
    """Random made-up words."""
    return [("%06x" % rng.integers(1 << 24)).translate(str.maketrans("0123456789", "ghijklmnop")) for _ in range(n)]
