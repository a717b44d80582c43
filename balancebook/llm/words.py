"""Vectorized word and word-window hashing of whole texts, for use inside Arrow tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  All of those are single bytes in UTF-8, so texts are split as bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = [0x20, *range(0x09, 0x0E)]
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_SLICE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, kept per process."""
    known = _powers.get(base)
    if known is None or len(known[0]) < size:
        size = max(size, 1 << 16)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, b, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        known = _powers[base] = (tables[0], tables[1])
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _hash_slice(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of texts stored back to back, and the number of words of each text."""
    word = _IS_WORD[data]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    first_bytes = starts[:-1][starts[:-1] < starts[1:]]
    opens[first_bytes] = word[first_bytes]
    begin = np.flatnonzero(opens)
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    closes[first_bytes[1:] - 1] = word[first_bytes[1:] - 1]
    end = np.flatnonzero(closes) + 1
    power, inverse = _power_table(_BYTE_BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * power[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * inverse[begin])
    return hashes, np.diff(np.searchsorted(begin, starts))


def word_hashes(texts: pa.Array | pa.ChunkedArray, lower: bool = False, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in order, and where each text's words begin.

    A null text has no words.  ``lower`` folds A-Z only.  Another ``seed`` gives other hashes.  The second array has one entry more than there are texts.
    """
    values = (_LOWER_VALUES if lower else _BYTE_VALUES) ** np.uint64(2 * seed + 1)
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    hashes, counts, i = [], [], 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _SLICE_BYTES)))
        j = min(j, len(texts))
        lo, hi = int(offsets[i]), int(offsets[j])
        if hi > lo:
            h, c = _hash_slice(data[lo:hi], offsets[i:j + 1] - lo, values)
        else:
            h, c = np.zeros(0, np.uint64), np.zeros(j - i, np.int64)
        hashes.append(h)
        counts.append(c)
        i = j
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words (``len(words) - size + 1`` of them)."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    power, inverse = _power_table(_WORD_BASE, len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * power[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[:len(words) - size + 1] + np.uint64(size))
