"""The words of texts as Arrow and numpy columns, inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, and where those of each text begin, with the end as last entry.

    Words are runs of characters other than ASCII white space. Texts must not be null.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    empty = pc.binary_length(words).to_numpy(zero_copy_only=False) == 0  # a blank text gives one empty word
    if empty.any():
        words = words.filter(pa.array(~empty))
        offsets = offsets - np.append(0, np.cumsum(empty))[offsets]
    return words, offsets
