"""Pairs of close 64-bit fingerprints among rows that share a key."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = 64


def block_masks(distance: int, blocks: int) -> list[int]:
    """Bits of which two fingerprints share those of at least one mask if they differ in ``distance`` or fewer.

    The bits form ``blocks`` blocks. That many differing bits leave ``blocks - distance`` of them
    untouched, so each choice of so many blocks gives a mask.
    """
    edges = [round(WORD * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def block_keys(fingerprint: Column, masks: list[int]) -> Column:
    """One key for each mask: its number and the fingerprint's bits under it."""
    signed = [m - (1 << WORD) if m >> (WORD - 1) else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(n), fingerprint.bitwiseAND(F.lit(m).cast("long"))) for n, m in enumerate(signed)])


def close_pairs(keys: np.ndarray, prints: np.ndarray, distance: int, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``i, j`` of all rows of equal key whose fingerprints differ in ``distance`` bits or fewer.

    A table holds each fingerprint's Hamming distance to every pivot. By the triangle inequality a
    close pair differs by no more than ``distance`` in any of its columns. Rows lie in order of key and
    first column, so that each is compared only with the run after it that may be close; the other
    columns discard most of these pairs, and the survivors are verified.
    """
    if not len(keys):
        return
    order = np.argsort(keys)
    twin = np.append(keys[order[1:]] == keys[order[:-1]], False)
    order = order[twin | np.roll(twin, 1)]  # most rows are alone with their key
    order = order[np.lexsort((np.bitwise_count(prints[order] ^ pivots[0]), keys[order]))]
    keys, prints = keys[order], prints[order]
    table = np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int8)
    left, step = np.arange(len(keys)), 1
    while True:
        left = left[left + step < len(keys)]
        left = left[(keys[left + step] == keys[left]) & (table[left + step, 0] - table[left, 0] <= distance)]
        if not len(left):
            return
        near = left[(np.abs(table[left + step] - table[left]) <= distance).all(axis=1)]
        near = near[np.bitwise_count(prints[near + step] ^ prints[near]) <= distance]
        if len(near):
            yield order[near], order[near + step]
        step += 1


def gathered(pairs: Iterator[tuple[np.ndarray, np.ndarray]], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same ``pairs`` in arrays of at least ``size`` each, but for the last: a large group yields thousands of small ones."""
    held, count = [], 0
    for pair in pairs:
        held.append(pair)
        count += len(pair[0])
        if count >= size:
            yield tuple(np.concatenate(x) for x in zip(*held))
            held, count = [], 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def join_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the sets of ``a[i]`` and ``b[i]``. ``root`` names each element's set by its smallest member."""
    while len(a):
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while ((up := root[root]) != root).any():
            root[:] = up
