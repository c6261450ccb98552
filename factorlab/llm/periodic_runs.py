"""Periodic runs of words in documents, found by a grammar that answers how far two places agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.llm.batches import chunks
from factorlab.llm.words import split_words

SHORTEST = 12
# Pairs of places that are extended at a time.
QUERIES = 1 << 20
RUN = "struct<start:long,length:long,period:long>"


def named(*columns: np.ndarray) -> np.ndarray:
    """A number from 0 for each row of ``columns``, equal for equal rows."""
    own = np.unique(columns[0], return_inverse=True)[1]
    for column in columns[1:]:
        own = np.unique(own * (int(column.max(initial=0)) + 1) + column, return_inverse=True)[1]
    return own


class Level:
    """One sequence of a grammar and how its symbols are joined to those of the next.

    ``node`` gives the symbol above each one, ``first`` the first symbol below each of those above.
    """

    def __init__(self, symbols: np.ndarray, heads: np.ndarray):
        self.symbols = symbols
        self.node = np.cumsum(heads) - 1
        self.first = np.flatnonzero(heads)
        self.end = np.append(self.first[1:], len(symbols))


class Blocks(Level):
    """Each longest stretch of one symbol becomes a symbol of its own."""

    def __init__(self, symbols: np.ndarray):
        super().__init__(symbols, np.append(True, symbols[1:] != symbols[:-1]))
        self.above = named(symbols[self.first], self.end - self.first)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many symbols to pass at places of one symbol, and whether both places then begin a symbol above."""
        left, right = (self.end[self.node[x]] - x for x in (a, b))
        whole = (self.first[self.node[a]] == a) & (self.first[self.node[b]] == b)
        return np.where(whole, 0, np.minimum(left, right)), whole | (left == right)

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from the beginnings of two unequal symbols above."""
        return np.minimum(self.end[self.node[a]] - a, self.end[self.node[b]] - b)


class Pairs(Level):
    """Each symbol of the left kind is joined to a following one of the right kind.

    A symbol's kind depends on the symbol only, so equal stretches are joined alike but for their ends.
    """

    def __init__(self, symbols: np.ndarray, seed: int):
        kinds = np.random.default_rng(seed).integers(0, 2, int(symbols.max()) + 1, np.int8).astype(bool)
        self.left = kinds[symbols]
        joined = np.append(False, self.left[:-1] & ~self.left[1:])
        super().__init__(symbols, ~joined)
        second = np.where(self.end - self.first == 2, symbols[self.end - 1] + 1, 0)
        self.above = named(symbols[self.first], second)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # What follows a symbol of the right kind always begins a symbol above, and so does a left one.
        return (~self.left[a]).astype(np.int64), np.ones(len(a), bool)

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.ones(len(a), np.int64)


class Grammar:
    """Recompression of a sequence: blocks and pairs are joined in turn until no symbol repeats.

    The sequence must end with a symbol that occurs nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        symbols = named(symbols)
        while int(symbols.max()) + 1 < len(symbols):
            turn = len(self.levels)
            self.levels.append(Pairs(symbols, turn) if turn % 2 else Blocks(symbols))
            symbols = self.levels[-1].above

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest stretch that begins at both ``a[i]`` and ``b[i]``, two different places."""
        return self._mismatch(0, a, b)[0] - a

    def _mismatch(self, number: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first places at or after ``a`` and ``b`` where the symbols of a level differ."""
        if number == len(self.levels) or not len(a):
            return a, b
        level = self.levels[number]
        a, b = a.copy(), b.copy()
        at = np.flatnonzero(level.symbols[a] == level.symbols[b])
        step, up = level.align(a[at], b[at])
        a[at] += step
        b[at] += step
        at = at[up]
        x, y = (level.first[z] for z in self._mismatch(number + 1, level.node[a[at]], level.node[b[at]]))
        more = np.where(level.symbols[x] == level.symbols[y], level.shared(x, y), 0)
        a[at], b[at] = x + more, y + more
        return a, b


def grid_matches(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i`` and periods ``q`` where a run of period ``q`` may hold both ``i`` and ``i + q``.

    A run is at least two periods long, so it holds a multiple of its period and the next one. These
    multiples number n/1 + n/2 + ... for all periods. In runs of ``SHORTEST`` words or more, at least six words in a
    row equal those one period later, so three on one side of any of them do.
    """
    found = [np.flatnonzero(codes[:-q:q] == codes[q::q]) * q for q in range(1, longest // 2 + 1)]
    period = np.repeat(np.arange(1, len(found) + 1), [len(f) for f in found])
    place = np.concatenate([*found, np.empty(0, np.int64)])
    before, after = np.ones(len(place), bool), np.ones(len(place), bool)
    for n in (1, 2, 3):
        before &= (place >= n) & (codes[place - n] == codes[place + period - n])
        later = np.minimum(place + period + n, len(codes) - 1)
        after &= codes[later - period] == codes[later]
    near = before | after
    return place[near], period[near]


def smallest_periods(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Each stretch once, with the smallest period it was found under."""
    order = np.lexsort((period, end, start))
    rows = np.stack([start, end, period])[:, order]
    return rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))[: len(order)]]


def find_runs(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows ``text, start, length, period`` of all runs in texts of word codes, in this order.

    ``codes`` holds the words of all texts, ``offsets`` where each begins and the end.
    """
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    ends = offsets[1:] + np.arange(len(sizes))  # each text gets an end mark of its own
    marked = np.empty(len(text), np.int64)
    marks = np.zeros(len(text), bool)
    marks[ends] = True
    marked[~marks], marked[marks] = codes, int(codes.max(initial=0)) + 1 + np.arange(len(sizes))
    place, period = grid_matches(marked, int(sizes.max(initial=0)))
    within = text[place] == text[place + period]
    place, period = place[within], period[within]
    runs = np.empty((0, 4), np.int64)
    if len(place):
        # Texts without such a place have no run; the grammar covers the others.
        wanted = np.bincount(text[place], minlength=len(sizes)) > 0
        part = np.flatnonzero(wanted[text])
        place = np.searchsorted(part, place)
        first_mark = int(marked.max()) + 1
        forward, back = Grammar(np.append(marked[part], first_mark)), Grammar(np.append(marked[part][::-1], first_mark))
        found = []
        for at in range(0, len(place), QUERIES):
            i, q = place[at : at + QUERIES], period[at : at + QUERIES]
            end = i + q + forward.common(i, i + q)
            start = i - back.common(len(part) - i, len(part) - i - q)
            long = end - start >= np.maximum(SHORTEST, 2 * q)
            found.append(smallest_periods(start[long], end[long], q[long]))
        start, end, q = smallest_periods(*np.concatenate(found, axis=1))
        length, start = end - start, part[start]
        owner = text[start]
        runs = np.stack([owner, start - offsets[owner] - owner, length, q], axis=1)
        runs = runs[np.lexsort((q, start))]
    return runs


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find every periodic run of words in each text, and the text that is left when each is said once.

    A run is a stretch of words that repeats with smallest period q, is at least ``SHORTEST`` words and two
    periods long, and can't be extended to either side. Words are runs of characters other than ASCII white
    space, compared as they are.

    Returns ``doc_id, runs, collapsed``, a row per input row in any order. ``runs`` is an array of ``start, length,
    period`` in words from 0, by start, then period. ``collapsed`` holds the words that no run repeats from its
    first period, joined by one space. Null, empty and blank texts have no runs and collapse to an empty text. Long texts are
    worked on whole, in memory in proportion to the text. Repeated rows give repeated results; other columns are
    ignored; an empty table gives an empty result. No row leaves its task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch["text"]):
                words, offsets = split_words(texts)
                runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), offsets)
                text, start, length, period = runs.T
                change = np.zeros(len(words) + 1, np.int64)
                begin = offsets[text] + start
                np.add.at(change, begin + period, 1)
                np.add.at(change, begin + length, -1)
                left = np.cumsum(change)[:-1] == 0
                kept = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(left))[offsets], pa.int32()), words.filter(pa.array(left)))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"]),
                )
                yield pa.RecordBatch.from_arrays([batch["doc_id"][part], lists, pc.binary_join(kept, " ")], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(found, f"doc_id {kind}, runs array<{RUN}>, collapsed string")
