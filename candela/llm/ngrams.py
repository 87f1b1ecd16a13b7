"""Character n-grams of words, hashed to integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candela.llm.batches import buffer_of

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_ngrams(words: pa.Array, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of lower-cased words, each word set between two spaces.

    Returns ``(word, code)``: the index of the word that an n-gram belongs to,
    and its hash, a non-negative 63-bit integer.  Hashes depend on the
    characters alone, so they agree between tasks, runs and machines.
    """
    text = pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")  # " word "
    lengths = pc.utf8_length(text).to_numpy(zero_copy_only=False)
    ends, data = buffer_of(text)
    points = np.frombuffer(data[ends[0] : ends[-1]].tobytes().decode().encode("utf-32-le"), "<u4")
    left = np.repeat(np.cumsum(lengths, dtype=np.int32), lengths) - np.arange(len(points), dtype=np.int32)
    word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    owners, codes = [word[:0]], [np.zeros(0, np.int64)]
    for n in sizes:
        start = np.flatnonzero(left >= n)
        code = np.full(len(start), n, np.uint64)
        for k in range(n):
            code = (code ^ points[start + k]) * MULTIPLIER
            code ^= code >> np.uint64(29)
        owners.append(word[start])
        codes.append((code >> np.uint64(1)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(codes)


def distinct_pairs(a: np.ndarray, b: np.ndarray, b_size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ``a`` and ``b`` in order, where ``0 <= b < b_size``."""
    keys = np.unique(a.astype(np.int64) * b_size + b)
    return keys // b_size, keys % b_size


def spread(owner: np.ndarray, starts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join each ``owner[i]``'s run ``values[starts[i]:starts[i + 1]]``: pairs of row number ``i`` and value."""
    lo, sizes = starts[owner], np.diff(starts)[owner]
    ends = np.cumsum(sizes)
    rows = np.repeat(np.arange(len(owner)), sizes)
    return rows, values[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes) + np.repeat(lo, sizes)]
