"""SentencePiece encoding and decoding in batches.

A text is cut wherever no piece spans two neighbouring bytes, and each distinct word that
results is encoded once per task. Words of equal length advance together, a byte at a time:
the hashes of all substrings that end there are looked up among the sorted hashes of the
pieces, and the best way to reach that byte is kept as a backpointer.

In a unigram model the best way has the largest sum of scores. A byte-pair model joins
neighbours in the order of its merges, which no sum of scores reproduces. There, a way counts
only if its last two pieces would not have been joined across their border; exactly one way
to each byte does, and it is what the merges give.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .textscan import byte_values, mix, powers, utf8
from .vocabulary import WordIds, joined_ids, kept, pieces, ranges, text_blocks

#: A text is encoded in arrays of many times its size, in each of an executor's Python processes.
BLOCK_BYTES = 1 << 20
#: Words whose ids a process keeps.
KEPT_WORDS = 500_000

_SPACE = "▁"
_VALUES = byte_values(False)
_NORMAL, _UNKNOWN, _CONTROL, _OWN, _BYTE = 1, 2, 3, 4, 6
_NEVER = np.iinfo(np.int32).max


def message(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if data[at - 1] < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = number() if kind == 2 else 8 if kind == 1 else 4
            yield field, data[at:at + size]
            at += size


def _hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Polynomial hashes of strings; that of a joined pair follows from those of its parts."""
    up, down = powers(len(data) + 1)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[:-1])])
    return (running[offsets[1:]] - running[offsets[:-1]]) * down[offsets[:-1]]


class Pieces:
    """A vocabulary: pieces, their scores and kinds, by id; merges tells byte-pair models."""

    def __init__(self, words: list[str], scores: list[float], kinds: list[int], merges: bool):
        self.merges = merges
        kinds = np.array(kinds)
        self.kinds = kinds
        self.scores = np.array([*scores, min(scores) - 10.0])  # the last one: an unknown character
        words = [w.replace(_SPACE, " ") for w in words]
        #: what each id stands for; control pieces are empty
        shown = [b"" if k == _CONTROL else " ⁇ ".encode() if k == _UNKNOWN
                 else bytes([int(w[1:-1], 16)]) if k == _BYTE else w.encode()
                 for w, k in zip(words, kinds)]
        self.data = np.frombuffer(b"".join(shown), np.uint8)
        self.at = np.concatenate([[0], np.cumsum([len(x) for x in shown])])
        self.unknown = int(np.flatnonzero(kinds == _UNKNOWN)[0]) if (kinds == _UNKNOWN).any() else 0
        self.byte_ids = np.full(256, -1)
        for i in np.flatnonzero(kinds == _BYTE):
            self.byte_ids[shown[i][0]] = i
        n = len(words)
        self.hash, self.length = _hashes(self.data, self.at), np.diff(self.at)
        # place in the order of merges, and the two parts that a piece is made of
        self.rank = np.full(n + 1, -1, np.int64)
        self.left, self.right = np.full(n + 1, -1), np.full(n + 1, -1)
        usable = np.isin(kinds, (_NORMAL, _OWN))
        if merges:
            ids = {words[i]: i for i in np.flatnonzero(usable)}
            order = np.argsort(-self.scores[:n], kind="stable")
            place = np.empty(n, np.int64)
            place[order] = np.arange(n)
            for word, i in ids.items():
                if len(word) > 1:
                    parts = self._last_merge(word, ids, place)
                    usable[i] = parts is not None
                    if parts:
                        self.rank[i], self.left[i], self.right[i] = place[i], *parts
        found = np.flatnonzero(usable)
        order = np.argsort(self.hash[found])
        self.sorted_ids, self.keys = found[order], self.hash[found[order]]
        self.longest = int(self.length[found].max(initial=1))
        #: whether a piece spans the two bytes, which therefore can't be cut apart
        self.spanned = np.zeros((256, 256), bool)
        inner = np.ones(max(len(self.data) - 1, 0), bool)
        inner[self.at[1:-1][(self.at[1:-1] > 0) & (self.at[1:-1] < len(self.data))] - 1] = False
        self.spanned[self.data[:-1][inner], self.data[1:][inner]] = True
        self.spanned[:, 128:192] = True  # within a character

    @staticmethod
    def _last_merge(word: str, ids: dict[str, int], place: np.ndarray) -> tuple[int, int] | None:
        """The two pieces whose merge gives ``word``, or None if merges never give it."""
        parts = list(word)
        while len(parts) > 1:
            best = min(((place[ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in ids), default=None)
            if best is None:
                return None
            i = best[1]
            if len(parts) == 2:
                return (ids.get(parts[0], -1), ids.get(parts[1], -1))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return None

    @classmethod
    def read(cls, model: bytes) -> Pieces:
        """The vocabulary of a SentencePiece model file. Models that change characters before
        they encode a text are refused."""
        words, scores, kinds, merges = [], [], [], False
        for field, value in message(model):
            if field == 1:
                piece = {1: b"", 2: bytes(4), 3: _NORMAL} | dict(message(value))
                words.append(piece[1].decode())
                scores.append(float(np.frombuffer(piece[2], "<f4")[0]))
                kinds.append(piece[3])
            elif field == 2:
                merges = dict(message(value)).get(3, 1) == 2
            elif field == 3:
                rules = {3: 1, 4: 1} | dict(message(value))
                if rules.get(2) or rules[4] or not rules[3]:
                    raise ValueError("only models without normalisation, with a space in front "
                                     "of each text, are supported")
        return cls(words, scores, kinds, merges)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The ids of pieces by hash; -1 where there is none."""
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.sorted_ids[at], -1)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merges leave the border between neighbours a and b alone.

        It looks back in time: the later made of the two is taken apart, down to single
        characters, and at each stage the two parts at the border must have had no earlier
        merge than the ones that in fact took them."""
        up = powers(self.longest + 1)[0]
        n = len(self.length)
        apart = np.ones(len(a), bool)
        left = np.flatnonzero((a < n) & (b < n) & (a >= 0))
        a, b = a[left], b[left]
        until_a, until_b = np.full(len(a), _NEVER, np.int64), np.full(len(a), _NEVER, np.int64)
        while len(left):
            both = self.find(self.hash[a] + up[self.length[a]] * self.hash[b])
            rank = np.where((both >= 0) & (self.rank[both] >= 0), self.rank[both], _NEVER)
            joined = (rank < until_a) & (rank <= until_b)
            apart[left[joined]] = False
            split_b = self.rank[b] >= self.rank[a]
            go = ~joined & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            until_a = np.where(split_b, until_a, self.rank[a])[go]
            until_b = np.where(split_b, self.rank[b], until_b)[go]
            a, b = (np.where(split_b, a, self.right[a])[go], np.where(split_b, self.left[b], b)[go])
            left = left[go]
            known = (a >= 0) & (b >= 0)  # characters that are no pieces are never joined
            a, b, left, until_a, until_b = (x[known] for x in (a, b, left, until_a, until_b))
        return apart

    def encode_equal(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of equal length (a row of bytes each), one after the other, and counts."""
        n, size = letters.shape
        up, down = powers(size + 1)
        running = np.zeros((n, size + 1), np.uint64)
        np.cumsum(_VALUES[letters] * up[:size], axis=1, out=running[:, 1:])
        begins = np.ones((n, size + 1), bool)
        begins[:, :size] = (letters & 192) != 128
        width = np.where(letters < 192, 1, np.where(letters < 224, 2, np.where(letters < 240, 3, 4)))
        other = len(self.length)  # stands for a character that is no piece
        last = np.full((n, size + 1), -1, np.int64)
        back = np.zeros((n, size + 1), np.int64)
        best = np.full((n, size + 1), -np.inf)
        best[:, 0], last[:, 0] = 0, -2
        for end in range(1, size + 1):
            length = np.arange(1, min(end, max(self.longest, 4)) + 1)
            start = end - length
            found = self.find((running[:, end, None] - running[:, start]) * down[start])
            single = begins[:, start] & begins[:, end, None] & (width[:, start] == length)
            found = np.where((found < 0) & single, other, found)
            row, way = np.nonzero((found >= 0) & (last[:, start] != -1))
            piece, before = found[row, way], last[row, start[way]]
            score = best[row, start[way]]
            if self.merges:
                pairs, which = np.unique(before * (other + 1) + piece, return_inverse=True)
                fits = self.stay_apart((pairs - pairs % (other + 1)) // (other + 1), pairs % (other + 1))
                score = np.where(fits[which], 0.0, -np.inf)
            else:
                score = score + self.scores[piece]
            ways = np.full((n, len(length)), -np.inf)
            ways[row, way] = score
            top = ways.argmax(axis=1)
            reached = ways[np.arange(n), top] > -np.inf
            best[reached, end] = ways[reached, top[reached]]
            last[reached, end] = found[reached, top[reached]]
            back[reached, end] = length[top[reached]]
        rows, at, steps = np.arange(n), np.full(n, size), []
        while len(rows):
            piece, length = last[rows, at], back[rows, at]
            at = at - length
            steps.append((rows, at, piece, length))
            rows, at = rows[at > 0], at[at > 0]
        row, at, piece, length = (np.concatenate(x) for x in zip(*steps))
        order = np.lexsort((at, row))
        row, at, piece, length = row[order], at[order], piece[order], length[order]
        strange = piece == other
        if (self.byte_ids >= 0).all():
            copies = np.where(strange, length, 1)
            place = ranges(at, copies)
            row, strange, piece = (np.repeat(x, copies) for x in (row, strange, piece))
            piece = np.where(strange, self.byte_ids[letters[row, place]], piece)
        else:  # neighbouring unknown characters are one unknown piece
            first = ~strange | np.concatenate([[True], ~strange[:-1] | (row[1:] != row[:-1])])
            row, piece = row[first], np.where(strange, self.unknown, piece)[first]
        return piece, np.bincount(row, minlength=n)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, one word after the other, and how many each has."""
        data, offsets = utf8(pa.array(words, pa.string()))
        size = np.diff(offsets)
        count, begin = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        ids, used = [np.zeros(0, np.int64)], 0
        for length in np.unique(size[size > 0]):
            own = np.flatnonzero(size == length)
            for some in np.array_split(own, -(-len(own) * int(length) // 200_000)):
                found, n = self.encode_equal(data[offsets[some][:, None] + np.arange(length)])
                ids.append(found)
                count[some], begin[some] = n, used + np.cumsum(n) - n
                used += len(found)
        return np.concatenate(ids)[ranges(begin, count)], count

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Where a word begins: no piece spans the byte and the one before it."""
        out = np.ones(len(data), bool)
        out[1:] = ~self.spanned[data[:-1], data[1:]]
        return out

    def encode(self, column: pa.Array, store: WordIds) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of a megabyte of texts at a time, and where each text's begin."""
        for texts in text_blocks(column, BLOCK_BYTES):
            texts = pc.replace_substring(texts, _SPACE, " ")
            front = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")
            yield joined_ids(store, *pieces(pc.binary_join_element_wise(front, texts, ""), self.cuts, store))

    def decode(self, ids: np.ndarray, at: np.ndarray) -> pa.Array:
        """The texts of ids; bytes that are no valid text become replacement characters."""
        size = self.length[ids]
        data = self.data[ranges(self.at[ids], size)]
        ends = np.concatenate([[0], np.cumsum(size)])[at]
        begin, end = ends[:-1], ends[1:]
        begin = begin + ((begin < end) & (data[np.minimum(begin, max(len(data) - 1, 0))] == 32)
                         if len(data) else 0)
        joined = data[ranges(begin, end - begin)]
        offsets = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(begin), [
            None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(joined))])
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "replace") for x in found.to_pylist()], pa.string())


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with piece_ids, the ids of each text by the SentencePiece model file ``model``.

    Null and empty texts have no ids. A column piece_ids is replaced, others stay."""
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.read(model))
    key = f"pieces {zlib.crc32(model)}"
    docs = docs.drop("piece_ids")

    def run(batches):
        vocabulary = shared.value
        store = kept(key, lambda: WordIds(vocabulary.encode_words, KEPT_WORDS))
        for batch in batches:
            first = 0
            for ids, at in vocabulary.encode(batch["text"], store):
                own = batch.slice(first, len(at) - 1)
                first += len(at) - 1
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.ListArray.from_arrays(at.astype(np.int32), ids)],
                    names=[*own.schema.names, "piece_ids"])

    return docs.mapInArrow(run, T.StructType(
        [*docs.schema.fields, T.StructField("piece_ids", T.ArrayType(T.IntegerType()))]))


def decode(rows: DataFrame, model: bytes, column: str = "decoded") -> DataFrame:
    """``rows`` with the text of their piece_ids as ``column``; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(Pieces.read(model))
    rows = rows.drop(column)

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                own = batch.slice(first, 500)
                lists = own["piece_ids"]
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, shared.value.decode(lists.flatten().to_numpy(), at)],
                    names=[*own.schema.names, column])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(column, T.StringType())]))
