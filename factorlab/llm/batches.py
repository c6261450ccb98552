"""Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task works on at a time.
CHUNK_BYTES = 4_000_000


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, pa.Array]]:
    """Parts of ``texts`` of about ``size`` bytes each, one text at least, and where they lie.

    Parts are copies: some Arrow text functions return wrong offsets for slices.
    """
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return ((slice(a, b), texts.take(pa.array(range(a, b), pa.int64()))) for a, b in zip(cuts[:-1], cuts[1:]) if b > a)


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows of a task as one table; nothing if it has none."""
    if rows := [b for b in batches if len(b)]:
        yield pa.Table.from_batches(rows)
