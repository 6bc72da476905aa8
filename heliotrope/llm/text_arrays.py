"""Whole batches of texts as byte arrays: words, their hashes and their texts.

Words are runs of bytes other than space and the control characters 9 to 13,
so they are found in UTF-8 without decoding.  Every function works on slices
of a few megabytes, whatever the length of a single text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
WINDOW_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up = np.full(WINDOW_BYTES, _BASE, np.uint64)
    down = np.full(WINDOW_BYTES, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about
    ``max_bytes``; a null text counts as empty, a longer text stands alone."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        hi = min(hi, n)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of its text."""
    word = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | edge[1:-1]
    ends = word
    ends[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word's bytes (A to Z as a to z if ``lower``)."""
    out = np.zeros(len(starts), np.uint64)
    up, down = _powers()
    i = 0
    while i < len(starts):
        at = starts[i]
        j = int(np.searchsorted(ends, at + WINDOW_BYTES, "right"))
        if j <= i:  # a single word longer than the window
            raw = data[at:ends[i]]
            raw = _LOWER[raw] if lower else raw
            out[i] = int.from_bytes(hashlib.blake2b(raw.tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        piece = data[at:ends[j - 1]]
        values = _BYTE_VALUE[_LOWER[piece] if lower else piece] * up[:len(piece)]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values, out=total[1:])
        first = starts[i:j] - at
        out[i:j] = mix((total[ends[i:j] - at] - total[first]) * down[first])
        i = j
    return out


def window_hashes(words: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words within one text;
    the run that starts at word i has its hash at the i-th kept position."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total + words[k:k + n]) * np.uint64(_BASE)
    inside = texts[:n] == texts[size - 1:]
    return mix(total[inside]), np.flatnonzero(inside)
