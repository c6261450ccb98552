"""URL rules matched by a bit-parallel wildcard automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.llm.storage import ascii_lower


class Rule(NamedTuple):
    """``verdict`` for the urls of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?``, ``#`` or the end; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


class GlobAutomaton:
    """All glob patterns at once, as bits of one nondeterministic automaton.

    Each character of a pattern other than ``*`` is one bit of a row of 64-bit words. Reading a byte
    shifts the active bits on and keeps those whose pattern accepts the byte (Shift-And). ``*``
    keeps the bit before it active whatever is read; ``?`` accepts any byte. Patterns match whole strings.
    """

    def __init__(self, patterns: Sequence[str]):
        accept, stay, first, open_first, self.last = [], [], [], [], []
        self.any = []
        for pattern in patterns:
            parts = pattern.encode("utf-8")
            begin = len(accept)
            opens = parts.startswith(b"*")
            for c in parts:
                if c == ord("*"):
                    if len(accept) > begin:
                        stay[-1] = True
                    continue
                first.append(len(accept) == begin)
                open_first.append(first[-1] and opens)
                accept.append(c)
                stay.append(False)
            self.any.append(len(accept) == begin and opens)
            self.last.append(len(accept) - 1 if len(accept) > begin else -1)
        codes = np.array(accept, np.int64)
        table = (codes[None, :] == np.arange(256)[:, None]) | (codes[None, :] == ord("?"))
        self.accept = self._pack(table)
        self.stay, self.first, self.open_first = (self._pack(np.array([x], bool))[0] for x in (stay, first, open_first))

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), max(1, -(-bits.shape[1] // 64)) * 64), bool)
        padded[:, : bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def match(self, strings: Sequence[bytes]) -> np.ndarray:
        """One row per string and one column per pattern, true where the pattern matches."""
        lengths = np.array([len(s) for s in strings], np.int64)
        order = np.argsort(-lengths, kind="stable")
        flat = np.frombuffer(b"".join(strings), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        active = np.zeros((len(strings), len(self.stay)), np.uint64)
        one, top = np.uint64(1), np.uint64(63)
        going = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        for t, n in enumerate(going):  # the strings longer than t come first
            now = active[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            # A pattern's first bit is set by the start of the string or a leading *, never by its neighbour.
            moved = (moved & ~self.first) | (self.first if t == 0 else self.open_first)
            active[:n] = (moved & self.accept[flat[starts[:n] + t]]) | (now & self.stay)
        out = np.zeros((len(strings), len(self.last)), bool)
        for k, (bit, anything) in enumerate(zip(self.last, self.any)):
            hit = (active[:, bit // 64] >> np.uint64(bit % 64)) & one == one if bit >= 0 else np.zeros(len(strings), bool)
            out[order, k] = hit | anything | ((lengths[order] == 0) & (bit < 0))
        return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule], *, default: str = "allow") -> DataFrame:
    """Decide each ``url`` by the longest rule that fits it.

    The url is brought to one form, ``.host#path``, in which a rule is the glob ``*.host#path*``; all
    rules run over it together. Of fitting rules the longest wins, then the first listed. Rules
    travel with the tasks, so they are meant to be a list that fits in memory many times over.

    Returns ``pages`` with ``host, path, rule, verdict``, replacing columns of these names. A url that
    no rule fits has a null rule and the verdict ``default``. A null url, or one without ``://``, has an
    empty host and path. Repeated rows are judged each on their own; an empty table gives an empty result.
    """
    added = ["host", "path", "rule", "verdict"]
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    patterns = [f"*.{r.host}#{r.path}*" for r in ranked]

    @F.pandas_udf("int")
    def best(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = GlobAutomaton(patterns)
        for batch in urls:
            fits = automaton.match([u.encode("utf-8") for u in batch])
            fits = np.column_stack([fits, np.ones(len(batch), bool)])
            yield pd.Series(fits.argmax(axis=1).astype("int32"))

    names = F.array(*[F.lit(r.host + r.path) for r in ranked], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked], F.lit(default))
    judged = pages.drop(*added).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    place = best(F.concat(F.lit("."), "host", F.lit("#"), "path"))
    return (
        judged.withColumn("rule", place)
        .withColumns({"verdict": F.get(verdicts, F.col("rule")), "rule": F.get(names, F.col("rule"))})
        .select(*[c for c in pages.columns if c not in added], *added)
    )
