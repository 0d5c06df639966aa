"""Toxicity scores from a factorization machine over hashed terms.

Each distinct word of a text adds its weight to the score, and each pair of words adds the
product of their factors, so a pair such as an insult and the name of a group can count for
more than its words do alone. The model is fitted on a bounded sample of labelled documents
and is a few thousand numbers; scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .textscan import ALPHANUMERIC, Words, blocks, utf8

HASH_BITS = 20
#: Labelled documents that the model is fitted on, at most.
SAMPLE = 20_000
FACTORS = 4
BATCH = 256
STEPS = 700


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed words, one text after the other, and where they begin."""
    data, offsets = utf8(column)
    terms, counts = [np.zeros(0, np.int64)], []
    for first, last in blocks(offsets):
        words = Words(data[offsets[first]:offsets[last]],
                      offsets[first:last + 1] - offsets[first], ALPHANUMERIC)
        key = (words.hash >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        text = np.repeat(np.arange(last - first), np.diff(words.first))
        distinct = np.unique(text << HASH_BITS | key)
        terms.append(distinct & ((1 << HASH_BITS) - 1))
        counts.append(np.bincount(distinct >> HASH_BITS, minlength=last - first))
    at = np.concatenate([[0], np.cumsum(np.concatenate(counts or [[]]))]).astype(np.int64)
    return np.concatenate(terms), at


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of rows at[i] to at[i + 1]; an empty range gives 0."""
    running = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])
    return running[at[1:]] - running[at[:-1]]


@dataclass
class Model:
    """terms: hashed words in rising order; weights and factors: theirs, then a row of zeros."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def known(self, terms: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts' terms that the model has, as their places in it."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros_like(at)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        has = self.terms[place] == terms
        return place[has], np.concatenate([[0], np.cumsum(has)])[at]

    def logits(self, place: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        v = self.factors[place]
        total = _sums(v, at)
        pairs = 0.5 * (total ** 2 - _sums(v ** 2, at)).sum(axis=1)
        return self.bias + _sums(self.weights[place], at) + pairs, total

    def scores(self, column: pa.Array) -> np.ndarray:
        place, at = self.known(*text_terms(column))
        return 1 / (1 + np.exp(-np.clip(self.logits(place, at)[0], -500, 500)))


def telling_terms(terms: np.ndarray, at: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Terms that one label has clearly more often, or that many texts have."""
    text = np.repeat(np.arange(len(label)), np.diff(at))
    n = np.bincount(terms, minlength=1 << HASH_BITS)
    toxic = np.bincount(terms, weights=label[text], minlength=1 << HASH_BITS)
    share = label.mean()
    z = (toxic - n * share) / np.sqrt(np.maximum(n * share * (1 - share), 1e-9))
    return np.flatnonzero((n >= 3) & ((np.abs(z) > 3) | (n >= 0.02 * len(label))))


def fit(terms: np.ndarray, at: np.ndarray, label: np.ndarray) -> Model:
    """Penalised logistic loss, minimised by Adam over batches of texts.

    Labels of one kind only, or none, give a model that scores their smoothed share."""
    label = label.astype(float)
    share = (label.sum() + 0.5) / (len(label) + 1)
    model = Model(np.zeros(0, np.int64), float(np.log(share / (1 - share))), np.zeros(1),
                  np.zeros((1, FACTORS)))
    if len(np.unique(label)) < 2:
        return model
    model.terms = telling_terms(terms, at, label)
    m = len(model.terms)
    model.weights = np.zeros(m + 1)
    model.factors = np.random.default_rng(1).normal(0, 0.01, (m + 1, FACTORS))
    place, at = model.known(terms, at)
    state = [np.zeros((m + 1, FACTORS + 1)) for _ in range(2)]
    bias_state = [0.0, 0.0]
    random, step = np.random.default_rng(2), 0
    while step < STEPS:
        texts = random.permutation(len(label))
        for chosen in np.array_split(texts, max(1, len(texts) // BATCH)):
            step += 1
            n = at[chosen + 1] - at[chosen]
            ends = np.concatenate([[0], np.cumsum(n)])
            own = place[np.arange(ends[-1]) + np.repeat(at[chosen] - ends[:-1], n)]
            text = np.repeat(np.arange(len(chosen)), n)
            logit, total = model.logits(own, ends)
            error = 1 / (1 + np.exp(-np.clip(logit, -500, 500))) - label[chosen]
            error /= len(chosen)
            slope = np.empty((m + 1, FACTORS + 1))
            slope[:, 0] = np.bincount(own, error[text], m + 1) + 1e-5 * model.weights
            v = model.factors[own]
            for f in range(FACTORS):
                slope[:, f + 1] = np.bincount(own, error[text] * (total[text, f] - v[:, f]),
                                              m + 1) + 1e-4 * model.factors[:, f]
            change = []
            for held, g in ((state, slope), (bias_state, error.sum())):
                held[0] = 0.9 * held[0] + 0.1 * g
                held[1] = 0.99 * held[1] + 0.01 * g ** 2
                change.append(0.02 * held[0] / (1 - 0.9 ** step)
                              / (np.sqrt(held[1] / (1 - 0.99 ** step)) + 1e-6))
            model.weights -= change[0][:, 0]
            model.factors -= 0.2 * change[0][:, 1:]
            model.bias -= float(change[1])
    model.weights[m] = model.factors[m] = 0
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a fifth, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model of ``labels`` (doc_id, toxic) over the texts of ``docs`` (doc_id, text).

    It learns from ``sample`` labelled documents at most, picked by a hash of their id, and
    from none that is held out. Labels that are null, or whose document is missing, are left
    out; of several labels of a document the highest counts. The labels that are picked are
    few, so they are sent to the texts."""
    picked = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches):
        for batch in batches:
            terms, at = text_terms(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"],
                 pa.array([terms[i:j].astype(np.int32).tobytes() for i, j in zip(at[:-1], at[1:])],
                          pa.binary())], names=["doc_id", "toxic", "terms"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "toxic", "text")
            .mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                             "toxic int, terms binary").toArrow()
            .sort_by([("doc_id", "ascending"), ("terms", "ascending")]))
    held = [np.frombuffer(x, np.int32) for x in rows["terms"].to_pylist()]
    at = np.concatenate([[0], np.cumsum([len(x) for x in held])]).astype(np.int64)
    terms = np.concatenate([np.zeros(0, np.int64), *held]).astype(np.int64)
    return fit(terms, at, rows["toxic"].to_numpy())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with toxicity (0 to 1, from the text alone) in place of any such column.

    Null texts, and texts without known words, get the score of an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            arrays = [batch[i] for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(shared.value.scores(batch["text"]))],
                names=[*batch.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    return docs.mapInArrow(run, T.StructType(
        [*docs.schema.fields, T.StructField("toxicity", T.DoubleType())]))
