"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A word is a longest run of characters other than the ASCII white space
(space and 0x09 to 0x0D). White space is one byte each in UTF-8, so words are
found on the raw bytes. Nothing here keeps more than one block of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.Generator(np.random.PCG64(20240301)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C17)
_CHAIN = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of a block: byte ranges, and for each text the number of its first word."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of one value for each word."""
        return segment_sums(values, self.first)


def segment_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive segments; an empty segment gives 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    out = np.zeros(len(first) - 1, kind)
    full = np.flatnonzero(first[1:] > first[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, first[full], dtype=kind)
    return out


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into runs of texts of about ``limit`` bytes (one text at least).

    Yields first row, end row, the bytes and the offsets in them. NULL counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    where = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(where, where[lo] + limit, "right")) - 1)
        yield lo, hi, data[where[lo]:where[hi]], where[lo:hi + 1] - where[lo]
        lo = hi


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Byte ranges of all words; ``lower`` turns A-Z into a-z first."""
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begins[heads] = inside[heads]
    finishes[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes; equal words have equal hashes everywhere."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    power = np.full(int(lengths.max()), _STEP)
    power[0] = 1
    power = np.multiply.accumulate(power)
    codes = _BYTE_CODE[words.data[place + np.repeat(words.starts, lengths)]]
    codes *= power[place]
    return mix(np.add.reduceat(codes, first))


def hash_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words within a text, and the place of each window's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = h * _CHAIN + hashes[k:k + n]
    ends = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= ends)
    return mix(h[at]), at


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 32-bit hash, best in its high bits, of the 4 bytes from each byte on; bytes after the end of its text count as 0."""
    grams = np.zeros(len(data), np.uint32)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    for k in range(4):
        following = padded[k:k + len(data)].copy()
        for back in range(1, k + 1):
            following[offsets[1:][offsets[1:] >= back] - back] = 0
        grams = grams * np.uint32(256) + following
    grams *= np.uint32(2654435761)
    grams ^= grams >> np.uint32(15)
    return grams * np.uint32(2246822519)
