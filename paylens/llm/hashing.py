"""Vectorised hashing of words, shingles and byte windows over Arrow text columns.

Polynomial hashes modulo 2**64 with an odd base: a prefix sum gives the hash of
any slice of a buffer, so the cost per byte does not depend on the slice length.
A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; only A-Z are
lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 19

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
IS_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i in 0..n, kept per process."""
    global _powers
    if len(_powers[0]) <= n:
        steps = [np.full(max(n, CHUNK_BYTES) + 1, b) for b in (BASE, BASE_INVERSE)]
        for s in steps:
            s[0] = 1
        _powers = tuple(np.cumprod(s) for s in steps)
    return _powers


class SliceHasher:
    """Hashes of arbitrary slices of one byte buffer."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers_to(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self._sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of each slice of ``width`` bytes, by start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


def text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts, several to a chunk of about CHUNK_BYTES: the row of the
    first, their joined bytes and their offsets. Null counts as empty; a longer
    text is a chunk of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in the joined bytes, and the first word of each text."""
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_BLANK) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each lower-cased word, and the first word of each text."""
    starts, ends, first = words(data, offsets, breaks)
    return SliceHasher(ASCII_LOWER[data]).slices(starts, ends), first


def chain(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` neighbours, by its first."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, width):
        out *= BASE
        out += hashes[i : i + n]
    return mix(out + np.uint64(width))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``width`` words; a
    text of fewer words has its whole sequence as one, one without words none."""
    hashes, first = word_hashes(data, offsets)
    runs, out = chain(hashes, width), []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        else:
            out.append(chain(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out
