"""Encoding of whole texts by way of their distinct words.

Text repeats its words. Where a tokenizer never joins two bytes that meet, a text's ids are
those of the pieces before and after, so only distinct pieces need encoding.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from .textscan import blocks, byte_values, mix, powers, utf8

BLOCK_BYTES = 4 << 20
#: Words whose ids a task keeps; a full store starts anew.
KEPT_WORDS = 2_000_000

_VALUES = byte_values(False)


def ranges(begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... (n[0] of them), then those from begin[1] on, ..."""
    return np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)


def kept(key: str, make: Callable):
    """What ``make`` returned when this Python process first asked for ``key``.

    Spark hands tasks to the same processes again, but sends the functions anew each time, so
    what should outlive a task is kept in a module of its own."""
    store = sys.modules.setdefault("barloom_kept", types.ModuleType("barloom_kept")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]


class WordIds:
    """The ids of words, encoded when they first occur and found again by a 64-bit hash.

    ``encode`` maps a list of words to their ids, one word after the other, and counts."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = KEPT_WORDS):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.hash, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.used, self.words = np.empty(1 << 16, np.int32), 0, 0
        self.begin, self.count = np.empty(1 << 16, np.int64), np.empty(1 << 16, np.int64)

    def places(self, words: pa.Array) -> np.ndarray:
        """The index in ``begin`` and ``count`` of each of some distinct words."""
        data, offsets = utf8(words)
        up, down = powers(len(data) + 1)
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[:-1])])
        wanted = mix((running[offsets[1:]] - running[offsets[:-1]]) * down[offsets[:-1]])
        if self.words + len(words) > self.most:
            self.clear()
        at = np.searchsorted(self.hash, wanted)
        new = np.ones(len(wanted), bool)
        inside = at < len(self.hash)
        new[inside] = self.hash[at[inside]] != wanted[inside]
        if new.any():
            ids, count = self.encode(words.filter(pa.array(new)).to_pylist())
            first, self.words = self.words, self.words + len(count)
            while len(self.begin) < self.words:
                self.begin, self.count = (np.concatenate([x, x]) for x in (self.begin, self.count))
            while len(self.ids) < self.used + len(ids):
                self.ids = np.concatenate([self.ids, self.ids])
            self.ids[self.used:self.used + len(ids)] = ids
            self.count[first:self.words] = count
            self.begin[first:self.words] = self.used + np.cumsum(count) - count
            self.used += len(ids)
            joined = np.concatenate([self.hash, wanted[new]])
            order = np.argsort(joined, kind="stable")
            self.hash = joined[order]
            self.place = np.concatenate([self.place, np.arange(first, self.words)])[order]
            at = np.searchsorted(self.hash, wanted)
        return self.place[at] if len(wanted) else np.zeros(0, np.int64)


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """The column in runs of whole texts of a few megabytes, null as empty."""
    column = column.fill_null("")
    for first, last in blocks(utf8(column)[1], size):
        yield column.slice(first, last - first)


def pieces(texts: pa.Array, cuts: Callable[[np.ndarray], np.ndarray],
           store: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Places in the store of the texts' pieces, and where each text's begin.

    ``cuts`` says for each byte whether a piece begins there; every text begins one."""
    data, offsets = utf8(texts)
    begins = np.zeros(len(data) + 1, bool)
    begins[:-1] = cuts(data)
    begins[offsets] = True
    begin = np.flatnonzero(begins).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(begin) - 1, [
        None, pa.py_buffer(begin), pa.py_buffer(data)]).dictionary_encode()
    place = store.places(words.dictionary)
    return place[words.indices.to_numpy()], np.searchsorted(begin, offsets)


def joined_ids(store: WordIds, places: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ids from their words' places, and where each text's begin."""
    count = store.count[places]
    ids = store.ids[ranges(store.begin[places], count)]
    return ids, np.concatenate([[0], np.cumsum(count)])[at]


def in_order(plain: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray]]):
    """Ids of two kinds of texts put together again: parts[0] has those where ``plain``."""
    ids = np.concatenate([parts[0][0], parts[1][0]])
    begin, count = np.empty(len(plain), np.int64), np.empty(len(plain), np.int64)
    for own, (_, at), shift in ((plain, parts[0], 0),
                                (~plain, parts[1], len(parts[0][0]))):
        begin[own], count[own] = at[:-1] + shift, np.diff(at)
    return ids[ranges(begin, count)], np.concatenate([[0], np.cumsum(count)])
