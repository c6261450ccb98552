"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.llm.batches import chunks
from factorlab.llm.storage import stored

# Labelled documents that serve as examples, and terms of the vocabulary. Together they bound the index.
EXAMPLES = 8192
TERMS = 1024
NEIGHBOURS = 15
BLOCK = 64
# Chi-square above which a term is kept: among millions of terms, hardly one exceeds it by chance.
CHANCE = 28
# A term is a whole word or the beginning of one, which finds inflected and compound forms.
STEMS = (4, 5)
BLOCKS_AT_ONCE = 8


class TermFinder:
    """Counts of vocabulary terms in texts."""

    def __init__(self, terms: list[str]):
        self.values = pa.array(terms, pa.string())

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``text, term, count`` of all terms found, in order of text and term."""
        words, offsets = words_of(texts)
        coded = words.dictionary_encode()
        codes, doc = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(offsets))
        found = []
        for terms in terms_of(coded.dictionary):
            place = pc.fill_null(pc.index_in(terms, self.values), -1).to_numpy()[codes]
            hit = place >= 0
            found.append(doc[hit] * len(self.values) + place[hit])
        cells, counts = np.unique(np.concatenate(found), return_counts=True)
        return cells // max(1, len(self.values)), cells % max(1, len(self.values)), counts


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of letters in lower case, and where each text's runs begin."""
    words = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " "))
    # A text that begins or ends with another character leaves an empty run, which no term equals.
    return words.flatten(), words.offsets.to_numpy()


def terms_of(words: pa.Array) -> list[pa.Array]:
    """The terms of each word: itself, and its beginnings, which end in ``*``."""
    long = [pc.if_else(pc.greater_equal(pc.utf8_length(words), n), pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", ""), None) for n in STEMS]
    return [words, *long]


@dataclass
class Index:
    """Inverted index of example vectors with the largest weight of each term in each block of examples."""

    ids: list
    labels: np.ndarray
    idf: np.ndarray
    postings: np.ndarray  # weights by block, term and place in the block
    most: np.ndarray  # terms x blocks
    slope: float = 1.0
    shift: float = 0.0
    base: float = 0.0

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine over 0 with a vector, and their cosines; ties to the first.

        Blocks are visited by the most that any of their examples can reach. The search ends when that
        is less than the k-th best cosine found, so the result is exact.
        """
        bound = weights @ self.most[terms]
        order = np.argsort(-bound, kind="stable")
        best, scores = np.empty(0, np.int64), np.empty(0)
        for start in range(0, len(order), BLOCKS_AT_ONCE):
            blocks = order[start : start + BLOCKS_AT_ONCE]
            if bound[blocks[0]] <= 0 or (len(best) == k and bound[blocks[0]] < scores[-1] - 1e-9):
                break
            sums = weights @ self.postings[blocks[:, None], terms]
            block, place = np.nonzero(sums > 0)
            found, near = blocks[block] * BLOCK + place, sums[block, place]
            best, scores = np.append(best, found[found != but]), np.append(scores, near[found != but])
            if len(best) > k:
                top = np.lexsort((best, -np.round(scores, 12)))[:k]
                best, scores = best[top], scores[top]
        top = np.lexsort((best, -np.round(scores, 12)))
        return best[top], scores[top]

    def vote(self, best: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic neighbours, each weighted by its cosine; one more vote is the base rate."""
        return float((scores @ self.labels[best] + self.base) / (scores.sum() + 1))

    def probability(self, vote: float) -> float:
        odds = np.log(np.clip(vote, 1e-6, 1 - 1e-6) / (1 - np.clip(vote, 1e-6, 1 - 1e-6)))
        return float(1 / (1 + np.exp(-(self.slope * odds + self.shift))))

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / max(np.sqrt(weights @ weights), 1e-12)


def build_index(ids: list, labels: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray) -> Index:
    """Index examples given as ``(terms, counts)`` and fit the calibration on votes without the example itself."""
    blocks = max(1, -(-len(ids) // BLOCK))
    postings = np.zeros((blocks, len(idf), BLOCK))
    index = Index(ids, labels, idf, postings, np.zeros((len(idf), blocks)))
    units = [index.vector(t, c) for t, c in vectors]
    for i, ((terms, _), unit) in enumerate(zip(vectors, units)):
        postings[i // BLOCK, terms, i % BLOCK] = unit
    index.most = postings.max(axis=2).T.copy()
    bare = np.array([len(t) == 0 for t, _ in vectors])
    # The base rate is that of examples that hold no term at all.
    index.base = float((labels[bare].sum() + 0.5) / (bare.sum() + 1)) if bare.any() else float(labels.mean())
    votes = np.array([index.vote(*index.nearest(t, u, but=i)) for i, ((t, _), u) in enumerate(zip(vectors, units))])
    index.slope, index.shift = calibrate(votes, labels)
    return index


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from log odds of votes to labels, by Newton steps."""
    votes = np.clip(votes, 1e-6, 1 - 1e-6)
    x = np.column_stack([np.log(votes / (1 - votes)), np.ones(len(votes))])
    positive = labels.sum()
    aim = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (p - aim) + 1e-3 * (fit - [1, 0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        fit = fit - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return float(fit[0]), float(fit[1])


def choose_terms(texts: DataFrame, size: int) -> list[str]:
    """The ``size`` terms that best tell toxic examples (``text, toxic``) from others.

    Terms are ranked by the chi-square statistic of the number of documents that hold them.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in chunks(batch["text"]):
                words, offsets = words_of(own)
                for a, b, label in zip(offsets[:-1], offsets[1:], batch["toxic"][part].to_pylist()):
                    held = pc.drop_null(pa.concat_arrays(terms_of(words[a:b].unique()))).unique()
                    yield pa.RecordBatch.from_arrays([held, pa.array(np.full(len(held), label, np.int32))], ["term", "toxic"])

    total = texts.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("t")).first()
    n, t = total["n"], total["t"]
    if not 0 < t < n:
        return []
    held = texts.mapInArrow(pairs, "term string, toxic int").where("term <> ''").groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("toxic").alias("hits"))
    expected = F.col("df") * (t / n)
    chi = F.pow(F.col("hits") - expected, 2) * n / (expected * (1 - t / n) * (n - F.col("df") + 1))
    ranked = held.withColumn("chi", chi).where(F.col("chi") > CHANCE).orderBy(F.desc("chi"), "term").limit(size)
    return [r["term"] for r in ranked.select("term").collect()]


def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each term occurs."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(batch["terms"].flatten().to_numpy())
        own[: len(counts)] += counts[: len(own)]
        counts = np.append(own, counts[len(own) :])
    terms = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int32()), pa.array(counts[terms], pa.int64())], ["term", "n"])


def score_toxicity(docs: DataFrame, labelled: DataFrame, *, examples: int = EXAMPLES, terms: int = TERMS) -> DataFrame:
    """Score each document by the labels of the examples nearest to it in TF-IDF cosine.

    ``labelled`` (``doc_id, toxic``) names documents of ``docs`` to learn from; up to ``examples`` of them,
    by a hash of ``doc_id``, are used. Their texts choose a vocabulary of up to ``terms`` terms, inverse
    document frequencies come from all of ``docs``, and an inverted index of the examples goes to every
    task. Its size is bounded by ``examples`` x ``terms``. A document's neighbours vote with their
    cosines, and a logistic curve fitted on the examples turns the vote into a probability.

    Returns ``doc_id, row_key, score, evidence``, a row per input row; ``row_key`` is a hash of ``doc_id`` and
    text, and ``evidence`` lists the three nearest examples
    as ``doc_id, cosine, toxic``. Null and empty texts, and texts without any term, get the rate of such
    examples. Null labels are ignored. Without examples of both labels all scores are 0. An example that is
    scored itself is not its own neighbour, so its own label has no vote. Repeated rows are scored alike; other columns are ignored.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    chosen = labelled.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    taught = stored(texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "toxicity_examples")
    finder = TermFinder(choose_terms(taught, terms))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in chunks(batch["text"]):
                doc, term, count = finder.count(own)
                ends = np.searchsorted(doc, np.arange(part.stop - part.start + 1))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (term, count)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][part], batch["row_key"][part], *lists], ["doc_id", "row_key", "terms", "counts"])

    shape = f"doc_id {kind}, row_key long, terms array<int>, counts array<int>"
    rows = stored(texts.mapInArrow(vectors, shape), "toxicity_vectors")
    found = {r["term"]: r["n"] for r in rows.select("terms").mapInArrow(frequencies, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    idf = np.log((rows.count() + 1) / (np.array([found.get(i, 0) for i in range(len(finder.values))], float) + 1)) + 1
    known = taught.mapInArrow(vectors, shape).join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").toArrow()
    pairs = [(np.array(t, np.int64), np.array(c, np.int64)) for t, c in zip(known["terms"].to_pylist(), known["counts"].to_pylist())]
    labels = known["toxic"].to_numpy().astype(float)
    both = 0 < labels.sum() < len(labels)
    index = spark.sparkContext.broadcast(build_index(known["doc_id"].to_pylist(), labels, pairs, idf) if both else None)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = index.value
        places = {doc_id: i for i, doc_id in enumerate(fit.ids)} if fit else {}
        for batch in batches:
            known = {}  # many documents hold the same few terms
            own_places = [places.get(doc_id, -1) for doc_id in batch["doc_id"].to_pylist()]
            pairs = [(tuple(t), tuple(c), i) for t, c, i in zip(batch["terms"].to_pylist(), batch["counts"].to_pylist(), own_places)]
            for terms, counts, itself in set(pairs):
                if fit is None:
                    known[terms, counts, itself] = 0.0, []
                    continue
                own = np.array(terms, np.int64)
                best, near = fit.nearest(own, fit.vector(own, np.array(counts, np.int64)), but=itself)
                shown = [{"doc_id": fit.ids[i], "cosine": float(c), "toxic": int(fit.labels[i])} for i, c in zip(best[:3], near[:3])]
                known[terms, counts, itself] = fit.probability(fit.vote(best, near)), shown
            score, evidence = [known[p][0] for p in pairs], [known[p][1] for p in pairs]
            own = pa.list_(pa.struct([("doc_id", batch.schema.field("doc_id").type), ("cosine", pa.float64()), ("toxic", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(score, pa.float64()), pa.array(evidence, own)], ["doc_id", "row_key", "score", "evidence"])

    # The vectors are small but take long to score, so they are dealt out to more tasks than their size asks for.
    spread = rows.repartition(4 * spark.sparkContext.defaultParallelism)
    return spread.mapInArrow(scores, f"doc_id {kind}, row_key long, score double, evidence array<struct<doc_id:{kind},cosine:double,toxic:int>>")
