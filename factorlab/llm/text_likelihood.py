"""How likely texts are under a model of words that are spelled in the pieces of a given vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.llm.batches import chunks
from factorlab.llm.lattice import Lattice, Vocabulary
from factorlab.llm.storage import Workspace, stored
from factorlab.llm.words import split_words

# Bytes of text whose words meet their counts together.
BLOCK_BYTES = 8_000_000
ROUNDS = 4
# Languages of a smaller share of the training documents count as one.
LEAST_SHARE = 0.05
BLOCKS = "block long, place int, word string, counts array<long>, doc_id {}, terms array<int>, times array<int>"


class Totals(NamedTuple):
    """Training tokens, distinct ones and documents: of the whole corpus or, as arrays, of each language."""

    tokens: np.ndarray
    distinct: np.ndarray
    documents: np.ndarray


def _blocks(languages: int, kind: pa.DataType):
    """Counts of texts by block: a row for each document with its words as numbers, and one for each word of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, texts in chunks(batch["text"], BLOCK_BYTES):
                words, offsets = split_words(pc.ascii_lower(texts))
                coded = words.dictionary_encode()
                known, size = coded.dictionary, max(len(coded.dictionary), 1)
                doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
                key, times = np.unique(doc * size + coded.indices.to_numpy(), return_counts=True)
                doc, term = np.divmod(key, size)
                language = batch["language"][part].to_numpy()[doc]
                learnt = language >= 0
                counts = np.bincount(term[learnt] * languages + language[learnt], times[learnt], len(known) * languages).astype(np.int64)
                columns = {
                    "block": np.full(len(known), block), "place": np.arange(len(known), dtype=np.int32), "word": known,
                    "counts": pa.ListArray.from_arrays(pa.array(np.arange(len(known) + 1) * languages, pa.int32()), pa.array(counts)),
                    "doc_id": pa.nulls(len(known), kind), "terms": pa.nulls(len(known), pa.list_(pa.int32())), "times": pa.nulls(len(known), pa.list_(pa.int32())),
                }
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))
                lists = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
                none = {c: pa.nulls(len(texts), columns[c].type) for c in ("word", "counts")}
                rows = {
                    "block": pa.array(np.full(len(texts), block)), "place": pa.nulls(len(texts), pa.int32()), **none, "doc_id": batch["doc_id"][part],
                    "terms": pa.ListArray.from_arrays(lists, pa.array(term.astype(np.int32))), "times": pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32))),
                }
                yield pa.RecordBatch.from_arrays(list(rows.values()), list(rows))
                block += 1

    return run


def piece_weights(words: DataFrame, vocabulary: Vocabulary, rounds: int) -> np.ndarray:
    """Log weights of the pieces, fitted to the distinct words of a column by expectation maximisation."""
    weights = vocabulary.start / vocabulary.start.sum()

    def counted(weights: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(weights))
            for batch in batches:
                total += Lattice(batch["word"], vocabulary).piece_counts(np.log(weights), np.ones(len(batch)))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        return run

    for _ in range(rounds):
        total = vocabulary.start / 2
        for piece, n in words.select("word").mapInArrow(counted(weights), "piece long, n double").groupBy("piece").agg(F.sum("n")).collect():
            total[piece] += n
        weights = total / total.sum()
    return np.log(weights)


def score_block(table: pa.Table, docs: pa.Table, all_: Totals, each: Totals) -> pa.Table:
    """Scores of the documents of a block from its words' counts and spellings."""
    order = np.argsort(table["place"].to_numpy())
    spelled = table["spelled"].to_numpy()[order]
    counts = np.stack([table[f"n{i}"].to_numpy()[order] for i in range(len(each.tokens))])
    known = counts.sum(axis=0)
    terms, times = docs["terms"].combine_chunks(), docs["times"].combine_chunks().flatten().to_numpy()
    doc, term = np.repeat(np.arange(len(docs)), pc.list_value_length(terms).to_numpy()), terms.flatten().to_numpy()
    total = lambda values: np.bincount(doc, values, len(docs))

    # A word is as likely as its count says, and beyond that as its spelling; an end is one half of what is not counted.
    room = all_.distinct + 1
    log_p = np.logaddexp(np.log(np.maximum(known, 1e-300)), np.log(room / 2) + spelled) - np.log(all_.tokens + room)
    end = (all_.documents + room / 2) / (all_.tokens + room)
    spare = each.distinct + 1
    size = total(times)
    score = total(times * log_p[term])[:, None] + size[:, None] * np.log(spare / (each.tokens + spare))
    score = score + np.log((each.documents + spare * end) / (each.tokens + spare)) + np.log((each.documents + 1) / (each.documents + 1).sum())
    # What a language's own counts add to its words.
    gain = np.log1p(counts / (spare[:, None] * np.exp(log_p)))
    score = score + np.stack([total(times * own[term]) for own in gain], axis=1)

    below = np.log10(all_.tokens + 0.5 * (all_.distinct + 1))
    base = total(times * (np.log10(known + 0.5) - below)[term]) + np.log10(all_.documents + 0.5) - below
    columns = {
        "doc_id": docs["doc_id"], "n_tokens": size.astype(np.int64) + 1, "n_known": total(times * (known > 0)[term]).astype(np.int64) + int(all_.documents > 0),
        "train_tokens": np.full(len(docs), int(all_.tokens)), "base_score": base, "score": np.logaddexp.reduce(score, axis=1) / np.log(10),
    }
    return pa.table({k: pa.array(v) if isinstance(v, np.ndarray) else v for k, v in columns.items()})


def score_texts(docs: DataFrame, learn: Column, vocabulary: str, *, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of each text under a model learnt from the documents where ``learn`` holds.

    Words are runs of characters other than ASCII white space, with A to Z lower-cased; an end follows the last.
    ``vocabulary`` is a sentencepiece file. A word's spelling probability is the sum over all its segmentations into pieces of
    the product of their weights, which start from the file's scores and are fitted to the distinct training
    words. A word that was seen is one more piece, weighted by its count, in the whole corpus and in each
    language (column ``lang``). A text's probability is the sum over languages. Languages of less than ``LEAST_SHARE`` of the
    training documents, and null, count as one.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, a row per input row. ``n_known`` counts tokens
    that training documents hold, ``train_tokens`` is their size, and ``base_score`` is the score under smoothed word counts alone.
    Null, empty and blank texts consist of an end. Where ``learn`` is null a document isn't learnt from. Without
    training documents all words are spelled by the vocabulary's own scores. Long texts are scored whole, a text at a time if it
    exceeds a block. Repeated rows count and are scored each; other columns are ignored; an
    empty table gives an empty result.

    Texts are read once. Each block of them then sends its distinct words to be counted and scored, and gets their
    values back, so frequent words travel once per block, whatever their number.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang", F.coalesce(learn, F.lit(False)).alias("learn"))
    sizes = own.where("learn").groupBy("lang").count()
    documents = sizes.agg(F.sum("count")).first()[0] or 0
    common = {r["lang"]: r["count"] for r in sizes.where((F.col("count") >= documents * LEAST_SHARE) & F.col("lang").isNotNull()).collect()}
    languages = sorted(common)
    place = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for n, lang in enumerate(languages) for x in (lang, n)]), F.col("lang")), F.lit(len(languages))) if languages else F.lit(0)
    counts = np.array([*(common[x] for x in languages), documents - sum(common.values())], float)

    with Workspace(docs.sparkSession) as work:
        typed = own.select("doc_id", "text", F.when(F.col("learn"), place).otherwise(-1).cast("int").alias("language"))
        arrow = pa.schema(own.select("doc_id").limit(0).toArrow().schema).field("doc_id").type
        blocks = work.store(typed.mapInArrow(_blocks(len(counts), arrow), BLOCKS.format(kind)))
        found = blocks.where("word is not null").select("block", "place", "word", "counts")
        names = [f"n{i}" for i in range(len(counts))]
        words = work.store(found.groupBy("word").agg(*[F.sum(F.get("counts", F.lit(i))).alias(n) for i, n in enumerate(names)]))
        seen = sum(map(F.col, names)) > 0
        each = words.agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in names], *[F.count_if(F.col(n) > 0) for n in names], F.count_if(seen)).first()
        each, distinct = np.array(each[:-1], float).reshape(2, -1), each[-1] + (documents > 0)
        by_language = Totals(each[0] + counts, each[1] + (counts > 0), counts)
        all_ = Totals(by_language.tokens.sum(), float(distinct), float(documents))

        pieces = Vocabulary(vocabulary)
        weights = piece_weights(words.where(seen), pieces, rounds if documents else 0)

        def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(Lattice(batch["word"], pieces).words(weights))], [*batch.schema.names, "spelled"])

        scored = words.mapInArrow(spelled, ", ".join(["word string", *(f"{n} long" for n in names), "spelled double"]))
        values = found.select(F.col("block").alias("of"), "place", "word").join(scored, "word").drop("word")
        rows = blocks.where("word is null").select("block", "doc_id", "terms", "times")
        result = values.groupBy("of").cogroup(rows.groupBy("block")).applyInArrow(
            lambda table, own: score_block(table, own, all_, by_language),
            f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
        return stored(result, "text_scores")
