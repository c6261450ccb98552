"""Token sequences of power-of-two length, each from one document."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.llm.batches import chunks

# Distinct words whose ids a task keeps.
KEPT_WORDS = 1_000_000


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    White space separates tokens in this vocabulary, so a text's ids are those of its words in
    order. Each distinct word is encoded once and its ids are kept for the texts that follow.
    """

    def __init__(self, data: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(data.decode("utf-8"))
        self.forget()

    def forget(self) -> None:
        """Free the ids of all words seen."""
        self.place: dict[str, int] = {}
        self.ids = np.empty(0, "<u4")
        self.ends = np.zeros(1, np.int64)

    def _places(self, words: list[str]) -> np.ndarray:
        """Where ``ends`` holds each word; words not seen before are encoded first."""
        new = [w for w in words if w not in self.place]
        if len(self.place) + len(new) > KEPT_WORDS:
            self.forget()
            new = words
        for start in range(0, len(new), 20_000):
            part = new[start : start + 20_000]
            got = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            self.place.update(zip(part, range(len(self.place), len(self.place) + len(part))))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(got), "<u4")])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in got])])
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        # Special tokens are lower case; other spellings are parted so that lower case does not make them special.
        plain = pc.replace_substring_regex(texts.cast(pa.large_string()), r"<\|([a-z]*[A-Z][A-Za-z]*\|>)", r"<| \1")
        # Marks after a letter are tokens of their own; parting them leaves fewer distinct words.
        plain = pc.replace_substring_regex(pc.ascii_lower(plain), r"([a-z])([.,;:!?])", r"\1 \2")
        words = pc.ascii_split_whitespace(plain)
        coded = words.flatten().dictionary_encode()
        place = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        starts, counts = self.ends[place], self.ends[place + 1] - self.ends[place]
        ends = np.cumsum(counts)
        tokens = self.ids[np.arange(counts.sum()) + np.repeat(starts - (ends - counts), counts)]
        bounds = np.concatenate([[0], ends])[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return [tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def _tokenizer(data: bytes) -> WordTokenizer:
    return WordTokenizer(data)


def binary_pieces(length: int, longest: int) -> list[tuple[int, int]]:
    """``(start, length)`` of pieces whose lengths are powers of two, longest first."""
    pieces, start = [], 0
    while start < length:
        size = min(longest, 1 << ((length - start).bit_length() - 1))
        pieces.append((start, size))
        start += size
    return pieces


def pack(docs: DataFrame, tokenizer_path: str, *, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut each document into sequences whose lengths are powers of two, without any padding.

    A document's ids, ended by ``end_id``, are cut by the binary digits of their number, so every
    sequence belongs to one document. Sequences of one ``length`` form a bucket that batches can be
    drawn from. ``longest`` must be a power of two.

    Returns ``doc_id, start, length, tokens, doc_tokens, sequence_id, offset``, a row for each
    sequence; ``tokens`` holds the ids as little-endian unsigned 32-bit integers. A null or empty
    text is its end id alone. Rows that repeat are packed each on their own, a null ``doc_id`` stays
    null, other columns are ignored, and an empty table gives no rows. Work is by document, so
    nothing is shuffled and no group can grow hot.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(tokenizer_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(vocabulary.value)
        try:
            for batch in batches:
                for part, texts in chunks(batch["text"]):
                    rows = []
                    for k, ids in enumerate(tokenizer.encode(texts), part.start):
                        ids = np.append(ids, np.array([end_id], "<u4"))
                        rows += [(k, a, n, ids[a : a + n].tobytes(), len(ids)) for a, n in binary_pieces(len(ids), longest)]
                    doc, start, length, tokens, total = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(doc)), *(pa.array(x, pa.int64()) for x in (start, length)), pa.array(tokens, pa.binary()), pa.array(total, pa.int64())],
                        names=["doc_id", "start", "length", "tokens", "doc_tokens"],
                    )
        finally:
            tokenizer.forget()  # a worker outlives its tasks, and later ones need the memory

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, start long, length long, tokens binary, doc_tokens long"
    )
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
