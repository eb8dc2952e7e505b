"""Whole batches of texts as flat byte arrays, so that words are cut and hashed without a Python loop over them.

Words are runs of bytes other than ASCII white space; A-Z count as a-z.  A word's hash is a polynomial over random
64-bit values of its bytes, taken from one running sum, and does not depend on where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts (one more entry for the end); a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[starts[0]:starts[-1]], starts - starts[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``flat`` in runs of texts of about ``size`` bytes (a longer text is a run of its own), with the first text's row."""
    data, starts = flat(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + size, "right")) - 1)
        yield row, data[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
        row = end


def small_batches(batches: Iterator[pa.RecordBatch], texts: int, size: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text (column ``texts``), so that what a task derives from them stays small."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + size, "right")))
            yield batch.slice(row, end - row)
            row = end
    pa.default_memory_pool().release_unused()  # Python workers live on and serve later stages


@lru_cache(maxsize=2)
def _powers(bits: int, base: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    for k in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, 1 << k, 1 << 64))])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash with all bits of its input spread over all bits of the result."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each text how many words stand before it (one more entry for all)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = starts[:-1][starts[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    lasts = starts[1:][starts[1:] > 0] - 1
    ends[lasts] = inside[lasts]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, starts)


def span_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of every run of bytes from ``first`` to ``end``."""
    if not len(first):
        return np.zeros(0, np.uint64)
    bits = max(20, int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * _powers(bits, _BASE)[:len(data)], out=total[1:])
    return mix((total[end] - total[first]) * _powers(bits, _UNBASE)[first])


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text how many words stand before it (one more entry for all)."""
    first, end, before = word_spans(data, starts)
    return span_hashes(data, first, end), before
