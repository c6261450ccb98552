"""All ways to spell words in pieces of a vocabulary, as numpy columns, inside tasks."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE = 0x20
BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class Vocabulary:
    """The pieces of a sentencepiece file as a tree of bytes, and the starting weight of each.

    A word is spelled with a space before it, as its first piece has. Each single byte is a piece, so that any word
    can be spelled. The file's scores put its pieces in order of frequency, and the piece of rank r starts with weight 1/r.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        scores: dict[bytes, float] = {bytes([b]): -np.inf for b in range(256)}
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or BYTE.fullmatch(model.id_to_piece(i))):
                piece = model.id_to_piece(i).replace("▁", " ").encode()
                if b" " not in piece[1:]:
                    scores[piece] = model.get_score(i)
        pieces = sorted(scores, key=lambda p: (-scores[p], p))
        self.start = 1.0 / np.arange(1, len(pieces) + 1)
        nodes: dict[tuple[int, int], int] = {}
        ends: dict[int, int] = {}
        for number, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = nodes.setdefault((node, byte), len(nodes) + 1)
            ends[node] = number
        steps = sorted((node << 8 | byte, child) for (node, byte), child in nodes.items())
        self.steps, self.children = (np.array(x, np.int64) for x in zip(*steps))
        self.piece = np.full(len(nodes) + 1, -1)
        self.piece[list(ends)] = list(ends.values())

    def __len__(self) -> int:
        return len(self.start)


class Lattice:
    """Every piece at every place of a column of words: arcs from the place before it to the one after it."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        lengths = np.diff(np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, words.offset * 4)).astype(np.int64)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[np.frombuffer(words.buffers()[1], np.int32, 1, words.offset * 4)[0] :]
        sizes = lengths + 1
        self.first = np.cumsum(sizes + 1) - sizes - 1  # a word of n bytes has n + 2 places
        text = np.full(int((sizes + 1).sum()), SPACE, np.int64)
        at = np.arange(lengths.sum()) + np.repeat(self.first + 1 - (np.cumsum(lengths) - lengths), lengths)
        text[at] = data[: lengths.sum()]
        self.last = self.first + sizes
        own = np.repeat(np.arange(len(words)), sizes + 1)
        place = np.setdiff1d(np.arange(len(text)), self.last, assume_unique=True)
        node, starts, found = np.zeros(len(place), np.int64), [], []
        step = 0
        while len(place):
            key = node << 8 | text[place + step]
            at = np.minimum(np.searchsorted(vocabulary.steps, key), len(vocabulary.steps) - 1)
            hit = vocabulary.steps[at] == key
            place, node = place[hit], vocabulary.children[at[hit]]
            step += 1
            whole = vocabulary.piece[node] >= 0
            starts.append(np.stack([place[whole], place[whole] + step]))
            found.append(vocabulary.piece[node[whole]])
            inside = place + step < self.last[own[place]]
            place, node = place[inside], node[inside]
        self.source, self.target = np.concatenate(starts, axis=1) if starts else np.zeros((2, 0), np.int64)
        self.piece = np.concatenate(found) if found else np.zeros(0, np.int64)
        self.places = len(text)
        self.depth = np.arange(len(text)) - self.first[own]

    def _spread(self, weights: np.ndarray, origin: np.ndarray, source: np.ndarray, target: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Log weight of all paths from ``origin`` to each place, in steps of growing ``depth``."""
        total = np.full(self.places, -np.inf)
        total[origin] = 0
        order = np.lexsort((target, depth[target]))
        source, target, weight = source[order], target[order], weights[self.piece[order]]
        new = np.flatnonzero(np.append(True, target[1:] != target[:-1])[: len(target)])
        layer = np.searchsorted(depth[target[new]], np.arange(1, depth.max(initial=0) + 2))
        for a, b in zip(layer[:-1], layer[1:]):
            begin, end = new[a], new[b] if b < len(new) else len(target)
            total[target[new[a:b]]] = np.logaddexp.reduceat(total[source[begin:end]] + weight[begin:end], new[a:b] - begin)
        return total

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Log weight of all spellings up to each place."""
        return self._spread(weights, self.first, self.source, self.target, self.depth)

    def words(self, weights: np.ndarray) -> np.ndarray:
        """Log weight of each word: the sum over all its spellings of the product of their pieces."""
        return self.forward(weights)[self.last]

    def piece_counts(self, weights: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the spellings of all words, word i written ``times[i]`` times."""
        before = self.forward(weights)
        own = np.repeat(np.arange(len(self.first)), self.last - self.first + 1)
        height = (self.last - self.first)[own] - self.depth
        after = self._spread(weights, self.last, self.target, self.source, height)
        word = own[self.source]
        share = np.exp(before[self.source] + weights[self.piece] + after[self.target] - before[self.last][word])
        return np.bincount(self.piece, share * times[word], len(weights))
