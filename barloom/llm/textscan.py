"""Vectorised scanning of UTF-8 text columns: words, word hashes and shingles.

Words are runs of bytes other than space and the control bytes 9 to 13, or of letters and
digits, with A-Z lower-cased. Every byte gets a random 64-bit value; a word's hash is the polynomial of
its values, taken from one running sum over a block of texts, so no Python code runs per
word. Texts are scanned in blocks of about a megabyte, which keeps the working arrays in
the processor's cache and the memory bounded; a longer single text is one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on all of x."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def random_words(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random 64-bit integers."""
    base = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_MULTIPLIER)
    return mix(base + np.uint64(seed * 0x632BE59BD9B4E019 & _MASK))


def byte_values(fold_case: bool) -> np.ndarray:
    """The random value of each byte; with fold_case, A-Z share those of a-z."""
    values = random_words(256, 7)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_FOLDED = byte_values(True)
#: Bytes that words consist of: all but white space, or only letters and digits (all bytes
#: of characters beyond ASCII count as letters).
BETWEEN_SPACES = np.ones(256, dtype=bool)
BETWEEN_SPACES[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.arange(256) >= 128
for _first, _last in (b"az", b"AZ", b"09"):
    ALPHANUMERIC[_first:_last + 1] = True
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers 0 to n - 1 and their inverses, modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, step in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))):
            table = np.ones(size, np.uint64)
            have = 1
            while have < size:
                jump = np.uint64(pow(step, have, 1 << 64))
                table[have:2 * have] = table[:have] * jump
                have *= 2
            _POWERS[k] = table
    return _POWERS[0][:n], _POWERS[1][:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and the offsets of its values; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type)
                                  or pa.types.is_large_binary(column.type) else "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if large else np.int32,
                       len(column) + 1 + column.offset)[column.offset:].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes, one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class Words:
    """The words of a block of texts: their hashes, and where each text's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray,
                 letters: np.ndarray = BETWEEN_SPACES):
        n = len(data)
        starts = offsets[:-1][offsets[:-1] < offsets[1:]]
        inside = letters[data]
        begins = np.empty(n, bool)
        begins[:1] = True
        np.logical_not(inside[:-1], out=begins[1:])
        begins[starts] = True
        begins &= inside
        closes = np.empty(n, bool)
        closes[-1:] = True
        np.logical_not(inside[1:], out=closes[:-1])
        closes[starts[1:] - 1] = True
        closes &= inside
        self.begin = np.flatnonzero(begins)
        self.end = np.flatnonzero(closes) + 1
        up, down = powers(n + 1)
        running = np.zeros(n + 1, np.uint64)
        np.cumsum(_FOLDED[data] * up[:n], out=running[1:])
        self.hash = mix((running[self.end] - running[self.begin]) * down[self.begin])
        #: word index at which each text begins, and the total at the end
        self.first = np.searchsorted(self.begin, offsets)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and where each text's begin.

    A text with fewer words, but one at least, has one shingle: its whole sequence.
    """
    h, first = words.hash, words.first
    counts = np.diff(first)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(n)])
    weights = random_words(width, 11) | np.uint64(1)
    out = np.zeros(int(at[-1]), np.uint64)
    where = np.arange(len(out)) + np.repeat(first[:-1] - at[:-1], n)
    padded = np.concatenate([h, np.zeros(width, np.uint64)])
    long_enough = np.repeat(counts >= width, n)
    for j in range(width):
        part = mix(padded[where + j] + weights[j])
        if not long_enough.all():
            part = np.where(long_enough | (j < np.repeat(counts, n)), part, weights[j])
        out += part * weights[j]
    return mix(out), at
