"""Token ids of a corpus in Huffman-coded files.

A file set is a folder with two Parquet tables:

- ``code``: every id that occurs and the length of its code word. The code is canonical:
  words of one length are consecutive numbers in order of id, so lengths are all it takes.
- ``blocks``: the ids, in ascending order of doc_id over all files. A block holds whole
  documents and decodes on its own: file, block, start (ids of the file before it), doc_ids,
  counts (ids of each document), bits, and checkpoints, the bit at which every 256th id
  begins. Checkpoints let a reader decode many places at once, or begin at any of them.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .graph import sized
from .vocabulary import WordIds, in_order, joined_ids, kept, pieces, text_blocks

BLOCK_IDS = 1 << 16
CHECKPOINT = 256
#: Longest code word; a table with an entry for every word of this length decodes an id.
LONGEST = 18
_BLOCKS = ("file int, block int, start long, doc_ids array<long>, counts array<int>, "
           "checkpoints binary, bits binary")


_SPACE, _BREAK, _LETTER, _MARK, _APOSTROPHE, _BEYOND = 1, 2, 3, 4, 5, 6
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = _MARK
_KIND[[i for i in range(128) if chr(i).isalnum()]] = _LETTER
_KIND[39], _KIND[32], _KIND[9:14] = _APOSTROPHE, _SPACE, _BREAK
_KIND[0xC3:0xF5] = _BEYOND
_KIND[[0xE1, 0xE2, 0xE3]] = 0  # white space beyond ASCII begins with these bytes or 0xC2


def byte_level_cuts(data: np.ndarray) -> np.ndarray:
    """Places where a byte-level tokenizer always cuts, whatever surrounds them: before a space
    that a visible character follows, between ASCII letters or digits and punctuation other
    than an apostrophe, and after a single line break or tab."""
    kind = _KIND[data]
    cut = np.zeros(len(data), bool)
    cut[:-1] = (kind[:-1] == _SPACE) & (kind[1:] >= _LETTER)
    before, here = kind[:-1], kind[1:]
    cut[1:] |= (before ^ here == _LETTER ^ _MARK) & (before >= _LETTER) & (here >= _LETTER) & (
        before <= _MARK)
    alone = (before[1:] == _BREAK) & (kind[:-2] >= _LETTER)
    cut[2:] |= alone & (here[1:] >= _LETTER) & (here[1:] <= _APOSTROPHE)
    return cut


class Encoder:
    """Ids of texts by a tokenizer file, with ``end`` after each text.

    Texts are encoded by distinct pieces if the tokenizer is byte-level, else as a whole."""

    def __init__(self, tokenizer: str, end: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks run side by side
        from tokenizers import Tokenizer
        self.model, self.end = Tokenizer.from_str(tokenizer), end
        made = json.loads(tokenizer)
        cut = made.get("pre_tokenizer") or {}
        self.by_word = (cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space")
                        and cut.get("use_regex", True) and not made.get("normalizer"))
        self.added = [x["content"] for x in made.get("added_tokens") or []]
        self.store = WordIds(self.encode_pieces)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, one after the other, and how many each has."""
        found = [x.ids for x in self.model.encode_batch(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for x in found for i in x), np.int32, int(count.sum())), count

    def encode_pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces of texts, many in one call."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for i in range(0, len(words), 1000):
            some = words[i:i + 1000]
            found = self.model.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.int32))
            counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(some)))
        return np.concatenate(ids), np.concatenate(counts)

    def plain(self, texts: pa.Array) -> np.ndarray:
        """Texts that can be encoded in pieces: those without added tokens."""
        if not self.by_word:
            return np.zeros(len(texts), bool)
        other = np.zeros(len(texts), bool)
        for token in self.added:
            other |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return ~other

    def blocks(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of a few megabytes of texts at a time, and where each text's begin."""
        for texts in text_blocks(column):
            plain = self.plain(texts)
            parts = [joined_ids(self.store, *pieces(texts.filter(pa.array(plain)),
                                                    byte_level_cuts, self.store))]
            ids, count = self.encode(texts.filter(pa.array(~plain)).to_pylist())
            parts.append((ids, np.concatenate([[0], np.cumsum(count)])))
            ids, at = in_order(plain, parts)
            yield np.insert(ids, at[1:], self.end), at + np.arange(len(at))


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code with words of ``longest`` bits at most (package-merge).

    A single symbol gets one bit."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols don't fit code words of {longest} bits")
    order = np.argsort(counts, kind="stable")
    coins = counts[order].astype(np.float64)
    levels, row = [], coins
    for _ in range(longest - 1):
        levels.append(row)
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        row = np.concatenate([coins, pairs])
        place = np.argsort(row, kind="stable")
        row, levels[-1] = row[place], place < n
    # levels[k] says which entries of row k + 1 are single symbols; row 0 has only those
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for single in reversed(levels):
        symbols = int(single[:take].sum())
        lengths[:symbols] += 1
        take = 2 * (take - symbols)
    lengths[:take] += 1
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """A canonical code: ``ids`` in rising order and the length of each one's word."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        size = np.int64(1) << (LONGEST - self.lengths)
        begin = np.cumsum(size) - size
        self.words = begin >> (LONGEST - self.lengths)
        #: the id that begins with these LONGEST bits, and the length of its word
        self.id_of = np.zeros(1 << LONGEST, np.int32)
        self.length_of = np.ones(1 << LONGEST, np.uint8)
        self.id_of[:size.sum()] = np.repeat(self.ids, size)
        self.length_of[:size.sum()] = np.repeat(self.lengths, size)
        top = int(self.ids.max(initial=0)) + 1
        self.word_by_id, self.length_by_id = np.zeros(top, np.uint64), np.zeros(top, np.int64)
        self.word_by_id[self.ids], self.length_by_id[self.ids] = self.words, self.lengths

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, and the bit at which every CHECKPOINT-th id begins."""
        length = self.length_by_id[ids]
        end = np.cumsum(length)
        begin = end - length
        # each word goes to the 64-bit cell in which it begins, and what is left over to the next
        cell, room = begin >> 6, 64 - (begin & 63) - length
        word = self.word_by_id[ids]
        own = np.where(room >= 0, word << np.maximum(room, 0).astype(np.uint64),
                       word >> np.maximum(-room, 0).astype(np.uint64))
        cells = np.zeros(int(end[-1] >> 6) + 2 if len(ids) else 1, np.uint64)
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        if len(ids):
            cells[cell[first]] = np.bitwise_or.reduceat(own, first)
        over = np.flatnonzero(room < 0)
        cells[cell[over] + 1] |= word[over] << (64 + room[over]).astype(np.uint64)
        used = -(-int(end[-1]) // 8) if len(ids) else 0
        return cells.astype(">u8").tobytes()[:used], begin[::CHECKPOINT]

    def decode(self, blocks: list[tuple[bytes, np.ndarray, int]]) -> np.ndarray:
        """The ids of blocks (bits, checkpoints, number of ids), one after the other.

        All runs between checkpoints advance together, an id at a time."""
        data = np.frombuffer(b"".join(x[0] for x in blocks) + bytes(8), np.uint8)
        shift = np.cumsum([0] + [len(x[0]) for x in blocks])[:-1] * 8
        bit = np.concatenate([x[1] + s for x, s in zip(blocks, shift)]).astype(np.int64)
        left = np.concatenate([np.minimum(x[2] - np.arange(0, x[2], CHECKPOINT), CHECKPOINT)
                               for x in blocks])
        four = np.ndarray((len(data) - 3,), ">u4", data, 0, (1,))
        out = np.zeros((CHECKPOINT, len(bit)), np.int32)
        full = left == CHECKPOINT
        for k in range(CHECKPOINT):
            seen = (four[bit >> 3].astype(np.uint32) << (bit & 7).astype(np.uint32)) >> np.uint32(
                32 - LONGEST)
            out[k] = self.id_of[seen]
            bit = bit + self.length_of[seen]
            if not full.all():
                bit = np.minimum(bit, 8 * (len(data) - 8))
        return out.T[np.arange(CHECKPOINT) < left[:, None]]


def write_ids(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write a file set to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizer file. A null text has only the end id. A null
    doc_id comes first; rows of one doc_id are in order of a hash of their text."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def encode(batches):
        encoder = kept(f"{zlib.crc32(tokenizer.encode())} {end}", lambda: Encoder(tokenizer, end))
        start = block = 0
        for batch in batches:
            first = 0
            for found, at in encoder.blocks(batch["text"]):
                texts = len(at) - 1
                doc_ids = batch["doc_id"].slice(first, texts)
                first += texts
                low, rows = 0, []
                while low < texts:
                    high = int(np.searchsorted(at, at[low] + BLOCK_IDS, "right")) - 1
                    high = min(max(high, low + 1), texts)
                    own = found[at[low]:at[high]].astype(np.uint32)
                    # the two halves of an id, each compressed with its like
                    halves = own.view(np.uint16).reshape(-1, 2).T.tobytes()
                    rows.append({
                        "file": batch["file"][0].as_py(), "block": block, "start": start,
                        "doc_ids": doc_ids.slice(low, high - low).to_pylist(),
                        "counts": np.diff(at[low:high + 1]).tolist(),
                        "checkpoints": None, "bits": pa.compress(halves, "zstd", asbytes=True)})
                    start, block, low = start + len(own), block + 1, high
                yield pa.RecordBatch.from_pylist(rows, schema=_block_schema())

    plain = materialize(spark, docs.repartitionByRange("doc_id")
                        .sortWithinPartitions("doc_id", F.xxhash64("text"))
                        .withColumn("file", F.spark_partition_id()).mapInArrow(encode, _BLOCKS),
                        "token-ids")

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts, bits in zip(batch["counts"], batch["bits"]):
                found = np.bincount(_plain_ids(counts, bits), minlength=len(total))
                found[:len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(total[ids])],
                                         names=["id", "n"])

    counts = (plain.select("counts", "bits").mapInArrow(count, "id int, n long").groupBy("id")
              .agg(F.sum("n").alias("n")).orderBy("id").toArrow())  # a row per id of the vocabulary
    ids, lengths = counts["id"].to_numpy(), code_lengths(counts["n"].to_numpy())
    (spark.createDataFrame(pa.table({"id": ids, "length": lengths.astype(np.int32)}))
     .coalesce(1).write.parquet(f"{path}/code"))
    shared = spark.sparkContext.broadcast((ids, lengths))

    def pack(batches):
        code = Code(*shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                bits, checkpoints = code.encode(_plain_ids(row["counts"][0], row["bits"][0]))
                yield pa.RecordBatch.from_arrays(
                    [*(row[c] for c in ("file", "block", "start", "doc_ids", "counts")),
                     pa.array([checkpoints.astype("<i8").tobytes()]), pa.array([bits])],
                    schema=_block_schema())

    plain.mapInArrow(pack, _BLOCKS).write.parquet(f"{path}/blocks")


def _plain_ids(counts: pa.ListScalar, halves: pa.BinaryScalar) -> np.ndarray:
    n = int(counts.values.to_numpy().sum(dtype=np.int64))
    halves = np.frombuffer(pa.decompress(halves.as_buffer(), 4 * n, "zstd"), np.uint16)
    return halves[:n] | halves[n:].astype(np.int64) << 16


def _block_schema() -> pa.Schema:
    return pa.schema([("file", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
                      ("checkpoints", pa.binary()), ("bits", pa.binary())])


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: doc_id, start (ids of all documents before it) and ids, as
    little-endian unsigned 32-bit integers."""
    code = spark.read.parquet(f"{path}/code").toArrow()
    shared = spark.sparkContext.broadcast((code["id"].to_numpy(), code["length"].to_numpy()))
    blocks = spark.read.parquet(f"{path}/blocks")
    files = blocks.groupBy("file").agg(F.sum(F.expr(
        "aggregate(counts, 0L, (a, n) -> a + n)")).alias("n"))
    files = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n"))
                         .alias("before"))

    def decode(batches):
        code = Code(*shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 16):
                part = batch.slice(first, 16)
                counts = [x.values.to_numpy() for x in part["counts"]]
                ids = code.decode([
                    (bits.as_py(), np.frombuffer(at.as_py(), "<i8"), int(n.sum()))
                    for bits, at, n in zip(part["bits"], part["checkpoints"], counts)])
                n = np.concatenate(counts).astype(np.int64)
                end = np.cumsum(n)
                blocks = np.repeat(np.arange(len(counts)), [len(x) for x in counts])
                start = part["start"].to_numpy()
                total = np.array([x.sum() for x in counts])
                start = (start - np.cumsum(total) + total)[blocks] + end - n
                data = pa.py_buffer(ids.astype("<u4"))
                at = pa.py_buffer(np.concatenate([[0], 4 * end]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["file"].take(pa.array(blocks)), part["doc_ids"].flatten(),
                     pa.array(start), pa.Array.from_buffers(pa.binary(), len(n), [None, at, data])],
                    names=["file", "doc_id", "start", "ids"])

    rows = (blocks.select("file", "start", "doc_ids", "counts", "checkpoints", "bits")
            .mapInArrow(decode, "file int, doc_id long, start long, ids binary"))
    return (rows.join(sized(files), "file")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))
