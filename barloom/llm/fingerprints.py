"""I-Match fingerprints of documents.

A text's words are looked up in a lexicon: the words whose inverse document frequency lies
in a chosen band, so neither the words of every text nor those of hardly any count. The
text's distinct words of the lexicon are hashed once for each of several random subsets of
the lexicon. An edit changes only the subsets that hold a word it adds or removes, so the
share of equal hashes tells how alike two texts are.

Long texts need sparse subsets and short ones dense ones. Subsets therefore come in levels,
each half as dense as the one before; a fingerprint holds the hashes of the level that suits
its number of words and of the next, so texts of neighbouring levels can be compared. One
more hash stands for the whole lexicon, so that no word of a long text goes unnoticed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .textscan import ALPHANUMERIC, Words, blocks, mix, utf8

#: Words are counted by their hash's first bits, so the lexicon's size has a fixed bound.
LEXICON_BITS = 22
SUBSETS = 32


def distinct_words(column: pa.Array):
    """For each block of texts: its texts' distinct word hashes in order, and where each begin."""
    data, offsets = utf8(column)
    for first, last in blocks(offsets):
        words = Words(data[offsets[first]:offsets[last]],
                      offsets[first:last + 1] - offsets[first], ALPHANUMERIC)
        text = np.repeat(np.arange(last - first), np.diff(words.first))
        order = np.lexsort((words.hash, text))
        h, text = words.hash[order], text[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
        yield h[new], np.searchsorted(text[new], np.arange(last - first + 1))


def _entry(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - LEXICON_BITS)).astype(np.int64)


def lexicon(docs: DataFrame, idf: tuple[float, float] = (2.0, 10.0)) -> np.ndarray:
    """Which hashed words have an inverse document frequency, ln(texts / texts with the word),
    within ``idf``, over all of ``docs`` (text): a packed bit for each of 2**LEXICON_BITS."""

    def count(batches):
        total, texts = np.zeros(1 << LEXICON_BITS, np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for h, _ in distinct_words(batch["text"]):
                entry, n = np.unique(_entry(h), return_counts=True)
                total[entry] += n
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, -1).astype(np.int32)), pa.array(np.append(total[found], texts))],
            names=["entry", "n"])

    counts = (docs.select("text").mapInArrow(count, "entry int, n long")
              .groupBy("entry").agg(F.sum("n").alias("n")))
    texts = docs.count()
    low, high = (texts / np.exp(x) for x in reversed(idf))
    inside = (counts.where((F.col("entry") >= 0) & F.col("n").between(low, high))
              .select("entry").toArrow()["entry"].to_numpy())
    bits = np.zeros(1 << LEXICON_BITS, bool)
    bits[inside] = True
    return np.packbits(bits)


def text_fingerprints(column: pa.Array, known: np.ndarray) -> list[str]:
    """The fingerprint of each text; ``known`` has a flag for each hashed word."""
    out = []
    for h, at in distinct_words(column):
        n = len(at) - 1
        text = np.repeat(np.arange(n), np.diff(at))
        inside = known[_entry(h)]
        inside |= (np.bincount(text[inside], minlength=n) == 0)[text]
        text, key = text[inside], mix(h[inside] ^ np.uint64(0x5851F42D4C957F2D))
        size = np.bincount(text, minlength=n)
        level = np.ceil(np.log2(np.maximum(size, SUBSETS))).astype(np.int64)
        whole = np.zeros(n, np.uint64)
        np.add.at(whole, text, mix(key))
        slots = np.zeros((n, 2 * SUBSETS), np.uint64)
        for k in (0, 1):
            subset = (key >> (64 - level[text] - k).astype(np.uint64)).astype(np.int64)
            own = subset < SUBSETS
            np.add.at(slots, (text[own], subset[own] + k * SUBSETS), mix(key[own]))
        short = (mix(slots) >> np.uint64(48)) | np.uint64(1)
        short[slots == 0] = 0
        lines = short.astype(">u2").tobytes().hex()
        width = 8 * SUBSETS
        out += [f"{level[i]:02x}{whole[i]:016x}{lines[i * width:(i + 1) * width]}" if size[i] else ""
                for i in range(n)]
    return out


def fingerprint(docs: DataFrame, known: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """``docs`` with fingerprints by the lexicon ``known`` in place of text columns.

    ``columns`` maps each text column to the name of its fingerprint. Texts have the same
    fingerprint if they have the same words of the lexicon, however long they are; those with
    none are known by all their words. Null texts and texts without words have an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(known)
    docs = docs.drop(*columns.values())
    kept = [c for c in docs.columns if c not in columns]

    def run(batches):
        bits = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept),
                 *(pa.array(text_fingerprints(batch[c], bits), pa.string()) for c in columns)],
                names=[*kept, *columns.values()])

    return docs.select(*kept, *columns).mapInArrow(run, T.StructType(
        [docs.schema[c] for c in kept] + [T.StructField(c, T.StringType()) for c in columns.values()]))


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprints are, 0 to 1: the share of equal hashes among the subsets that
    hold a word of either text, the whole lexicon being one of them. Equal fingerprints, two
    empty ones too, give 1; others give less."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    level_a, level_b = (F.conv(F.substring(x, 1, 2), 16, 10).cast("int") for x in (a, b))

    def slots(x: Column, own: Column, other: Column) -> Column:
        later = F.when(own < other, F.lit(4 * SUBSETS)).otherwise(F.lit(0))
        text = x.substr(later + 19, F.lit(4 * SUBSETS))
        return F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)),
                           lambda i: text.substr(i * 4 + 1, F.lit(4)))

    pairs = F.filter(F.arrays_zip(slots(a, level_a, level_b).alias("a"),
                                  slots(b, level_b, level_a).alias("b")),
                     lambda p: (p["a"] != "0000") | (p["b"] != "0000"))
    same = F.filter(pairs, lambda p: p["a"] == p["b"])
    return (F.when(a == b, 1.0)
            .when((a == "") | (b == "") | (F.abs(level_a - level_b) > 1), 0.0)
            .otherwise(F.size(same) / (F.size(pairs) + 1)))
