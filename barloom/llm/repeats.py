"""Removal of passages that an earlier document already holds, by suffix sorting.

A passage is any string of WINDOW bytes. Texts are dealt into parts of a few megabytes.

1. Each part cuts its texts into segments: runs of windows whose smallest 16-byte gram is
   the same. Equal windows have equal grams, so equal windows always meet by gram.
2. By gram, each segment learns from hashes alone whether an earlier document holds all of
   it, and whether other segments share its gram and so may hold some of its windows.
3. Only the first copy of such disputed segments is sent out with its bytes. Their suffixes
   are sorted by bucket-pointer refinement: buckets of 8-byte grams are refined by the
   pointers of later offsets, 8, then 16, then 18 bytes on, each step reusing the pointers
   of the one before. Windows in one final bucket are equal; all but the earliest go.
   Sorting takes some 60 bytes of memory per byte, so neighbouring grams are sorted together
   only up to SORTED_BYTES. Where a line follows other words in each of many texts, all of these
   segments share a gram; if they alone are larger than that, they are dealt out window by window
   instead, by 128-bit hashes of the windows. A part sends each distinct window once, so a
   window that all texts hold makes one entry per part.
4. Each part applies the findings to its own texts.

The texts are shuffled once; every step reads that shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .textscan import blocks, byte_values, mix, powers, utf8

WINDOW = 50
GRAM = 16
PART_BYTES = 8 << 20
#: Bytes of segments that are sorted at a time; the last gram may take them to twice as many.
SORTED_BYTES = 1 << 20
_LAST = np.iinfo(np.int64).max
_VALUES = byte_values(False)
_FOUND = "bucket int, part int, grams binary, contents binary, docs binary, ends binary"
_JUDGED = ("part int, bucket int, n int, covered binary, disputed binary, dealt binary, "
           "edges binary")
_SENT = ("bucket int, sort int, part int, covered binary, dealt binary, which binary, docs binary, "
         "sizes binary, data binary, hashes binary")
_SPANS = ("part int, bucket int, covered binary, dealt binary, which binary, first binary, "
          "windows binary, held binary")


def _words_at(data: np.ndarray, n: int, first: int) -> np.ndarray:
    """The 8 bytes that begin at each of n places from ``first`` on, as integers."""
    return np.ndarray((n,), np.uint64, data, first, (1,))


def segment_block(data: np.ndarray, offsets: np.ndarray):
    """Segments of a block of texts: text index, first byte, windows, gram and content hash."""
    n = len(data) - WINDOW + 1
    empty = np.zeros(0, np.int64)
    if n < 1:
        return empty, empty, empty, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    size = len(data) - GRAM + 1
    low = _words_at(data, size, 0) * np.uint64(0x9E3779B97F4A7C15)
    low ^= _words_at(data, size, 8) * np.uint64(0xC2B2AE3D27D4EB4F)
    low ^= low >> np.uint64(32)
    low *= np.uint64(0xD6E8FEB86659FD93)
    span, grams = 1, WINDOW - GRAM + 1
    while 2 * span <= grams:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:n], low[grams - span:][:n])
    change = np.ones(n + 1, bool)
    np.not_equal(low[1:], low[:-1], out=change[1:-1])
    lengths = np.diff(offsets)
    change[offsets[offsets <= n]] = True
    last = offsets[1:][lengths > 0] - WINDOW + 1  # where windows would cross into the next text
    change[last[(last >= 0) & (last <= n)]] = True
    begin = np.flatnonzero(change)
    begin, end = begin[:-1], begin[1:]
    text = np.searchsorted(offsets, begin, "right") - 1
    inside = begin + WINDOW <= offsets[text + 1]
    begin, end, text = begin[inside], end[inside], text[inside]
    up, down = powers(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:-1], out=running[1:])
    content = (running[end + WINDOW - 1] - running[begin]) * down[begin]
    content = mix(content + (end - begin).astype(np.uint64))
    return text, begin - offsets[text], end - begin, mix(low[begin]), content


def window_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Two independent 64-bit hashes of the window that begins at each place, as two rows."""
    words = _words_at(data, len(data) - 7, 0)
    out = np.zeros((2, len(at)), np.uint64)
    out[1] = 0x9E3779B97F4A7C15
    for step in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        word = words[at + step]
        for row in out:
            row[:] = mix(row ^ word)
    return out


def equals(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's key among the sorted distinct keys, and each key's first row."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    code = np.empty(len(order), np.int64)
    code[order] = np.cumsum(new) - 1
    return code, order[new]


def held_earlier(code: np.ndarray, n: int, doc: np.ndarray) -> np.ndarray:
    """Rows whose key, one of n, a document with a smaller doc_id has as well."""
    earliest = np.full(n, _LAST)
    np.minimum.at(earliest, code, doc)
    return doc > earliest[code]


class Dealt(NamedTuple):
    """Windows of a part that are compared one by one."""

    #: of each window: its content, its place there, its doc_id, its number among the distinct ones
    which: np.ndarray
    place: np.ndarray
    doc: np.ndarray
    code: np.ndarray
    #: of each distinct window: its hashes and smallest doc_id
    hashes: np.ndarray
    earliest: np.ndarray
    #: where each bucket of distinct windows begins
    at: np.ndarray


class Part:
    """The distinct rows of a part in order of doc_id, their segments and distinct contents."""

    def __init__(self, table: pa.Table):
        doc = table["doc_id"].combine_chunks().fill_null(_LAST).to_numpy()
        key = table["row_key"].to_numpy()
        order = np.lexsort((key, doc))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (np.diff(doc[order]) != 0) | (np.diff(key[order]) != 0)
        #: for each row of the table, its text among the distinct ones
        self.text_of = np.empty(len(order), np.int64)
        self.text_of[order] = np.cumsum(fresh) - 1
        rows = order[fresh]
        self.docs = doc[rows]
        self.data, self.offsets = utf8(table["text"].combine_chunks().take(pa.array(rows)))
        found = []
        for first, last in blocks(self.offsets):
            at = self.offsets[first]
            got = segment_block(self.data[at:self.offsets[last]],
                                self.offsets[first:last + 1] - at)
            found.append((got[0] + first, *got[1:]))
        self.text, self.begin, self.windows, self.gram, content = (
            map(np.concatenate, zip(*found)))
        _, first, code = np.unique(content, return_index=True, return_inverse=True)
        place = np.argsort(first)
        rank = np.empty(len(place), np.int64)
        rank[place] = np.arange(len(place))
        #: the first segment of each distinct content, in order; texts are in order of doc_id,
        #: so it is one of the smallest doc_id
        self.first = first[place]
        self.content_of = rank[code]
        self.content = content[self.first]

    def buckets(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct contents sorted by the gram's bucket, and where each bucket begins."""
        bucket = ((self.gram[self.first] & np.uint64(0xFFFFFFFF)) % np.uint64(n)).astype(np.int64)
        return (np.argsort(bucket, kind="stable"),
                np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=n))]))

    def dealt(self, contents: np.ndarray, n: int) -> Dealt:
        """All windows of the given contents, in rising order, and their distinct ones."""
        segment = self.first[contents]
        size = self.windows[segment]
        which = np.repeat(np.arange(len(contents)), size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        at = (self.offsets[self.text[segment]] + self.begin[segment])[which] + place
        hashes = window_hashes(self.data, at)
        code, first = equals(*hashes)
        doc = self.docs[self.text[segment]][which]
        hashes = hashes[:, first]
        # hashes are sorted, and so are buckets that are ranges of them
        bucket = ((hashes[0] >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
        return Dealt(contents[which], place, doc, code, hashes, doc[first],
                     np.searchsorted(bucket, np.arange(n + 1, dtype=np.uint64)))


def _packed(x: np.ndarray) -> bytes:
    """Rising integers as compressed differences."""
    return pa.compress(np.diff(x, prepend=0).tobytes(), "zstd", asbytes=True)


def _unpacked(x: bytes, n: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(x, 8 * n, "zstd"), np.int64))


def _table(schema: str, columns: list[list]) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "long": pa.int64()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.table({name: pa.array(column, kinds[kind])
                     for (name, kind), column in zip(fields, columns)})


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    return _table(schema, [list(x) for x in zip(*rows)] or [[] for _ in schema.split(", ")])


def _find(n: int):
    """A part's distinct segments, by bucket of their grams."""
    def run(table: pa.Table) -> pa.Table:
        part, number = Part(table), table["part"][0].as_py()
        order, at = part.buckets(n)
        gram = (part.gram[part.first] >> np.uint64(32)).astype(np.uint32)
        docs = part.docs[part.text[part.first]]
        rows = []
        for b in np.flatnonzero(np.diff(at)):
            own = order[at[b]:at[b + 1]]
            rows.append((b, number, gram[own].tobytes(), part.content[own].tobytes(),
                         _packed(docs[own]), _packed(np.cumsum(part.windows[part.first[own]]))))
        return _rows(_FOUND, rows)
    return run


def _judge(limit: int):
    """Which segments an earlier document holds in whole, which share their gram, and which of
    these go window by window: those whose gram has more than ``limit`` bytes of them.

    ``edges`` are the grams at which the bucket's others are cut into sorts of about that size."""
    def run(table: pa.Table) -> pa.Table:
        grams = [np.frombuffer(x, np.uint32) for x in table["grams"].to_pylist()]
        sizes = [len(x) for x in grams]
        values, gram = np.unique(np.concatenate(grams), return_inverse=True)
        content = np.concatenate([np.frombuffer(x, np.uint64)
                                  for x in table["contents"].to_pylist()])
        doc = np.concatenate([_unpacked(x, n) for x, n in zip(table["docs"].to_pylist(), sizes)])
        code, one_each = equals(content)
        covered = held_earlier(code, len(one_each), doc)
        contents = np.bincount(gram[one_each], minlength=len(values))
        shared = (contents > 1)[gram] & ~covered
        size = np.concatenate([np.diff(_unpacked(x, n), prepend=0)
                               for x, n in zip(table["ends"].to_pylist(), sizes)]) + WINDOW - 1
        size = np.bincount(gram[shared], size[shared], len(values))
        dealt = shared & (size > limit)[gram]
        shared &= ~dealt
        sort = np.cumsum(np.where(size > limit, 0, size)) // limit
        edges = values[1:][np.diff(sort) > 0].tobytes()
        rows, at = [], 0
        for part, bucket, n in zip(table["part"].to_pylist(), table["bucket"].to_pylist(), sizes):
            rows.append((part, bucket, n, *(np.packbits(x[at:at + n]).tobytes()
                                            for x in (covered, shared, dealt)), edges))
            at += n
        return _rows(_JUDGED, rows)
    return run


def _bits(x: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool)


def _send(n: int):
    """A part's disputed segments by bucket, as bytes or as hashes of their windows, and a row
    of what is covered and what was dealt out by window."""
    def run(texts: pa.Table, judged: pa.Table) -> pa.Table:
        if not texts.num_rows or not judged.num_rows:
            return _rows(_SENT, [])
        part, number = Part(texts), texts["part"][0].as_py()
        order, at = part.buckets(n)
        covered, dealt, rows = np.zeros(len(part.first), bool), np.zeros(len(part.first), bool), []
        for x in judged.to_pylist():
            own = order[at[x["bucket"]]:at[x["bucket"] + 1]]
            covered[own] = _bits(x["covered"], x["n"])
            dealt[own] = _bits(x["dealt"], x["n"])
            disputed = own[_bits(x["disputed"], x["n"])]
            gram = (part.gram[part.first[disputed]] >> np.uint64(32)).astype(np.uint32)
            sort = np.searchsorted(np.frombuffer(x["edges"], np.uint32), gram, "right")
            for k in np.unique(sort):
                own = disputed[sort == k]
                segment = part.first[own]
                begin = part.offsets[part.text[segment]] + part.begin[segment]
                size = part.windows[segment] + WINDOW - 1
                where = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
                rows.append((x["bucket"], int(k), number, None, None, own.astype(np.int32).tobytes(),
                             _packed(part.docs[part.text[segment]]), size.astype(np.int32).tobytes(),
                             part.data[where].tobytes(), None))
        if dealt.any():
            windows = part.dealt(np.flatnonzero(dealt), n)
            for b in np.flatnonzero(np.diff(windows.at)):
                own = slice(*windows.at[b:b + 2])
                rows.append((b, -1, number, None, None, None, _packed(windows.earliest[own]), None,
                             None, windows.hashes[:, own].tobytes()))
        rows.append((number, -1, number, np.packbits(covered).tobytes(), np.packbits(dealt).tobytes(),
                     None, None, None, None, None))
        return _rows(_SENT, rows)
    return run


def refine(pointer: np.ndarray, where: np.ndarray, later: np.ndarray) -> np.ndarray:
    """New bucket pointers of the suffixes ``where``: each bucket is sorted by the pointers of
    the suffixes ``later``. A pointer is the place in suffix order at which a bucket begins."""
    key = (pointer[where].astype(np.uint64) << np.uint64(32)) | pointer[later].astype(np.uint64)
    return first_places(key)


def first_places(key: np.ndarray) -> np.ndarray:
    """For each key, the place in sorted order at which its equals begin."""
    order = np.argsort(key)
    ordered = key[order]
    new = np.ones(len(key), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    start = np.flatnonzero(new)
    out = np.empty(len(key), np.uint32)
    out[order] = start[np.cumsum(new) - 1]
    return out


def equal_windows(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows' places in ``data`` (fragments of ``sizes`` bytes, one after the other),
    and a bucket pointer for each, equal for equal windows only."""
    begin = np.cumsum(sizes) - sizes

    def places(short: int) -> np.ndarray:
        """Where suffixes of ``short`` bytes or more begin, within their fragment."""
        n = sizes - short + 1
        return np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)

    where = places(8)
    pointer = np.zeros(len(data), np.uint32)
    pointer[where] = first_places(_words_at(data, len(data) - 7, 0)[where].byteswap())
    for depth, step in ((16, 8), (32, 16), (WINDOW, WINDOW - 32)):
        where = places(depth)
        new = refine(pointer, where, where + step)
        pointer = np.zeros(len(data), np.uint32)
        pointer[where] = new
    return where, pointer[where]


def _compare_windows(sent: pa.Table) -> list[tuple]:
    """Which of each part's distinct windows a document with a smaller doc_id holds as well."""
    hashes = [np.frombuffer(x, np.uint64).reshape(2, -1) for x in sent["hashes"].to_pylist()]
    doc = np.concatenate([_unpacked(x, h.shape[1])
                          for x, h in zip(sent["docs"].to_pylist(), hashes)])
    code, first = equals(*np.concatenate(hashes, axis=1))
    held = held_earlier(code, len(first), doc)
    at = np.cumsum([h.shape[1] for h in hashes])[:-1]
    return [(part, bucket, None, None, None, None, None, np.packbits(x).tobytes())
            for part, bucket, x in zip(sent["part"].to_pylist(), sent["bucket"].to_pylist(),
                                       np.split(held, at))]


def _sort_suffixes(table: pa.Table) -> pa.Table:
    """Windows of a bucket's segments that a document with a smaller doc_id holds as well."""
    rows = [(x["part"], None, x["covered"], x["dealt"], None, None, None, None)
            for x in table.filter(pa.compute.is_valid(table["covered"])).to_pylist()]
    hashed = table.filter(pa.compute.is_valid(table["hashes"]))
    if hashed.num_rows:
        rows += _compare_windows(hashed)
    sent = table.filter(pa.compute.is_valid(table["data"]))
    if sent.num_rows:
        which = [np.frombuffer(x, np.int32) for x in sent["which"].to_pylist()]
        sizes = np.concatenate([np.frombuffer(x, np.int32)
                                for x in sent["sizes"].to_pylist()]).astype(np.int64)
        doc = np.concatenate([_unpacked(x, len(w))
                              for x, w in zip(sent["docs"].to_pylist(), which)])
        data = np.frombuffer(b"".join(sent["data"].to_pylist()), np.uint8)
        windows = sizes - WINDOW + 1
        _, pointer = equal_windows(data, sizes)
        segment = np.repeat(np.arange(len(sizes)), windows)
        earliest = np.full(len(pointer), _LAST)
        np.minimum.at(earliest, pointer, doc[segment])
        gone = doc[segment] > earliest[pointer]
        # runs of such windows within a segment
        edge = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
        starts = np.cumsum(windows) - windows
        cut = starts[1:]
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        opens[cut] = gone[cut]
        closes = edge[1:] == -1
        closes[cut - 1] |= gone[cut - 1]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        of = segment[first]
        at = np.concatenate([[0], np.cumsum([len(x) for x in which])])
        which = np.concatenate(which)
        for i, part in enumerate(sent["part"].to_pylist()):
            low, high = np.searchsorted(of, at[i:i + 2])
            if low < high:
                own = slice(low, high)
                rows.append((part, None, None, None, which[of[own]].tobytes(),
                             (first[own] - starts[of[own]]).astype(np.int32).tobytes(),
                             (last[own] - first[own] + 1).astype(np.int32).tobytes(), None))
    return _rows(_SPANS, rows)


def widen(gone: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Marks all bytes of every character that has a marked one, within each text."""
    inner = (data & 0xC0) == 0x80
    inner[offsets[:-1][np.diff(offsets) > 0]] = False
    while True:
        edge = np.flatnonzero(gone[1:] != gone[:-1]) + 1
        edge = edge[inner[edge]]  # between two bytes of one character
        if not len(edge):
            return
        gone[edge] = gone[edge - 1] = True


def _repeated(part: Part, found: pa.Table, buckets: int) -> np.ndarray:
    """Which of the part's bytes go, by the findings of all buckets."""
    covered, dealt, held = np.zeros(len(part.first), bool), np.zeros(len(part.first), bool), {}
    which, first, windows = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for x in found.to_pylist():
        if x["covered"] is not None:
            covered, dealt = (_bits(x[name], len(covered)) for name in ("covered", "dealt"))
        elif x["held"] is not None:
            held[x["bucket"]] = x["held"]
        else:
            for out, name in ((which, "which"), (first, "first"), (windows, "windows")):
                out.append(np.frombuffer(x[name], np.int32))
    if dealt.any():
        own = part.dealt(np.flatnonzero(dealt), buckets)
        earlier = np.concatenate([_bits(held[b], size)
                                  for b, size in enumerate(np.diff(own.at)) if size])
        gone = earlier[own.code] | (own.doc > own.earliest[own.code])
        which.append(own.which[gone].astype(np.int32))
        first.append(own.place[gone].astype(np.int32))
        windows.append(np.ones(np.count_nonzero(gone), np.int32))
    which, first, windows = map(np.concatenate, (which, first, windows))
    doc = part.docs[part.text]
    whole = covered[part.content_of] | (doc > doc[part.first][part.content_of])
    change = np.zeros(len(part.data) + 1, np.int32)

    def mark(begin: np.ndarray, windows: np.ndarray) -> None:
        np.add.at(change, begin, 1)
        np.add.at(change, begin + windows + WINDOW - 1, -1)

    at = part.offsets[part.text] + part.begin
    mark(at[whole], part.windows[whole])
    # findings hold for every segment with that content whose document is the earliest
    order = np.argsort(which, kind="stable")
    which, first, windows = which[order], first[order], windows[order]
    rest = np.flatnonzero(~whole)
    low, high = (np.searchsorted(which, part.content_of[rest], side) for side in ("left", "right"))
    n = high - low
    finding = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
    mark(np.repeat(at[rest], n) + first[finding], windows[finding])

    return np.cumsum(change[:-1], dtype=np.int32) > 0


def _cut(buckets: int, whole_characters: bool):
    """The part's rows with the bytes that remain."""
    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        part = Part(texts)
        gone = _repeated(part, found, buckets)
        if whole_characters:
            widen(gone, part.data, part.offsets)
        kept, removed, spans = [], [], []
        for i, j in zip(part.offsets[:-1], part.offsets[1:]):
            own = gone[i:j]
            n = int(np.count_nonzero(own))
            kept.append((part.data[i:j][~own] if n else part.data[i:j]).tobytes())
            removed.append(n)
            spans.append(int(own[0]) + int(np.count_nonzero(own[1:] & ~own[:-1])) if n else 0)
        rows = pa.array(part.text_of)
        out = {"doc_id": texts["doc_id"], "other": texts["other"],
               "n_bytes": pa.array(np.diff(part.offsets)).take(rows),
               "n_removed": pa.array(removed, pa.int64()).take(rows),
               "n_spans": pa.array(spans, pa.int64()).take(rows),
               "kept": pa.array(kept, pa.binary()).take(rows)}
        return pa.table(out)
    return run


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Documents without the bytes of passages that a document with a smaller doc_id holds.

    A byte goes if a string of 50 bytes that covers it also occurs in the text of a smaller
    doc_id, as given. ``docs`` needs doc_id and text. Returns a row per document: doc_id,
    other (a struct of the remaining columns, and row_key), n_bytes, n_removed, n_spans
    (maximal runs removed) and kept (the remaining bytes). Null and short texts lose nothing.
    A null doc_id comes after all others; rows with equal doc_id, repeated ones too, don't
    affect each other. With ``whole_characters``, a character of which a byte goes goes as a
    whole, so that what remains of a valid text is valid.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // PART_BYTES))
    others = [c for c in docs.columns if c not in ("doc_id", "text", "row_key")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64("text").alias("row_key"),
                        F.struct(F.xxhash64("text").alias("row_key"), *others).alias("other"))
    texts = texts.withColumn("part", F.expr(f"cast(pmod(xxhash64(doc_id, row_key), {n}L) AS int)"))
    texts = texts.repartition(n, "part")
    found = texts.groupBy("part").applyInArrow(_find(n), _FOUND)
    judged = found.groupBy("bucket").applyInArrow(_judge(SORTED_BYTES), _JUDGED)
    sent = texts.groupBy("part").cogroup(judged.groupBy("part")).applyInArrow(_send(n), _SENT)
    spans = sent.groupBy("bucket", "sort").applyInArrow(_sort_suffixes, _SPANS)
    rows = T.StructType([texts.schema["doc_id"], texts.schema["other"]]
                        + [T.StructField(x, T.LongType()) for x in ("n_bytes", "n_removed", "n_spans")]
                        + [T.StructField("kept", T.BinaryType())])
    return texts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(_cut(n, whole_characters), rows)
