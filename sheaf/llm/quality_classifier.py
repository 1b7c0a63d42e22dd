"""Text quality from random-indexing word vectors and a small neural network.

Every word bucket has a fixed random vector of a few +1 and -1.  A word's own vector is the sum
of the random vectors of its neighbours over the whole corpus, so words used alike come out
alike.  The mean and spread of the vectors in a text go, with its rate of repeated words, to a
two-layer network, whose outputs a temperature turns into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.shared_tables import one_text_each
from sheaf.llm.text_arrays import running, slices, stretch_hash, utf8

BUCKETS = 1 << 14
DIMS = 24
NONZERO = 4
WINDOW = 2
FEATURES = 2 * DIMS + 3

_rng = np.random.default_rng(5)
#: Random vectors: NONZERO places and signs per bucket.
_PLACES = _rng.integers(0, DIMS, (BUCKETS, NONZERO))
_SIGNS = _rng.choice([-1, 1], (BUCKETS, NONZERO))
#: Bytes by class: white space, symbols, and letters with digits.
_KIND = np.ones(256, np.uint8)
_KIND[[32, 9, 10, 11, 12, 13]] = 0
_KIND[48:58] = _KIND[65:91] = _KIND[97:123] = _KIND[128:] = 2
_BYTE = np.random.default_rng(6).integers(1, 1 << 63, 256, dtype=np.uint64)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the tokens of each text, words and runs of symbols apart, and each text's first token."""
    data, offsets = utf8(column)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = _KIND[data]
    change = np.append(True, kind[1:] != kind[:-1])
    change[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(change)
    end = np.append(start[1:], len(data))
    seen = kind[start] > 0
    start, end = start[seen], end[seen]
    bucket = stretch_hash(running(_BYTE[data]), start, end) % np.uint64(BUCKETS)
    return bucket.astype(np.int64), np.searchsorted(start, offsets)


def neighbour_sums(docs: DataFrame, text: str = "text") -> DataFrame:
    """``bucket`` and ``v0``..: the random vectors of all neighbours of each word bucket, summed over the corpus."""
    names = [f"v{i}" for i in range(DIMS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS * DIMS)
        for batch in slices(batches, "text"):
            bucket, first = tokens(batch.column(0))
            text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for step in range(1, WINDOW + 1):
                near = text_of[step:] == text_of[:-step]
                left, right = bucket[:-step][near], bucket[step:][near]
                for word, other in ((left, right), (right, left)):
                    for j in range(NONZERO):
                        sums += np.bincount(word * DIMS + _PLACES[other, j], _SIGNS[other, j], BUCKETS * DIMS)
        table = sums.reshape(BUCKETS, DIMS).astype(np.int64)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used)] + [pa.array(table[used, i]) for i in range(DIMS)], ["bucket", *names])

    parts = docs.select(F.col(text).alias("text")).mapInArrow(count, ", ".join(f"{c} long" for c in ["bucket", *names]))
    return parts.groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all word buckets, from every text: a table of fixed size, whatever the corpus."""
    out = np.zeros((BUCKETS, DIMS), np.float32)
    rows = neighbour_sums(docs, text).toPandas().to_numpy(np.float64)
    if len(rows):
        vectors = rows[:, 1:]
        out[rows[:, 0].astype(np.int64)] = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return out


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Features of each text: mean and spread of its word vectors, repetition and length; zeros without words."""
    bucket, first = tokens(column)
    n = np.diff(first)
    out = np.zeros((len(n), FEATURES), np.float32)
    full = n > 0
    if not full.any():
        return out
    own, start, size = vectors[bucket], first[:-1][full], n[full][:, None]
    mean = np.add.reduceat(own, start) / size
    out[full, :DIMS] = mean
    out[full, DIMS : 2 * DIMS] = np.sqrt(np.maximum(np.add.reduceat(own * own, start) / size - mean**2, 0))
    text_of = np.repeat(np.arange(len(n)), n)
    for i, step in enumerate((1, 2)):
        same = np.zeros(len(bucket))
        same[step:] = (bucket[step:] == bucket[:-step]) & (text_of[step:] == text_of[:-step])
        out[full, 2 * DIMS + i] = (np.add.reduceat(same, start)[:, None] / size)[:, 0]
    out[full, -1] = np.log1p(n[full]) / 10
    return out


@dataclass
class Network:
    """Two layers over standardised features; ``temperature`` divides the output before the logistic."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        logit = np.tanh(z @ self.hidden + self.hidden_bias) @ self.out + self.out_bias
        return 1 / (1 + np.exp(-np.clip(logit / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, width: int = 24, epochs: int = 60, seed: int = 3) -> Network:
    """Train by Adam on four fifths of the rows, then choose the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held = max(1, len(x) // 5)
    check, train = order[:held], order[held:] if len(x) > 5 else order
    net = Network(
        x.mean(0), x.std(0) + 1e-3, rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], width)), np.zeros(width),
        rng.normal(0, width**-0.5, width), 0.0,
    )
    z, t = np.clip((x - net.mean) / net.spread, -8, 8), y.astype(float)
    weights = [net.hidden, net.hidden_bias, net.out, np.array(0.0)]
    state = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            step += 1
            h = np.tanh(z[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -30, 30))) - t[rows]) / len(rows)
            back = error[:, None] * weights[2] * (1 - h**2)
            slopes = [z[rows].T @ back + 1e-4 * weights[0], back.sum(0), h.T @ error + 1e-4 * weights[2], error.sum()]
            for w, g, m, v in zip(range(4), slopes, *state):
                m[...] = 0.9 * m + 0.1 * g
                v[...] = 0.999 * v + 0.001 * g * g
                weights[w] = weights[w] - 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.hidden, net.hidden_bias, net.out, net.out_bias = weights[0], weights[1], weights[2], float(weights[3])

    def loss(temperature: float) -> float:
        net.temperature = temperature
        p = np.clip(net.probabilities(x[check]), 1e-6, 1 - 1e-6)
        return -np.mean(t[check] * np.log(p) + (1 - t[check]) * np.log(1 - p))

    net.temperature = min(np.geomspace(0.5, 5, 24), key=loss)
    return net


def labelled_features(docs: DataFrame, ids: DataFrame, vectors: np.ndarray, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the documents in ``ids`` (a bounded sample of ``doc_id`` and ``label``)."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = pooled(batch.column(0), vectors)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), batch.column(1)], ["x", "y"])

    drawn = one_text_each(docs, ids, label).select("text", F.col(label).cast("int").alias("y"))
    rows = drawn.mapInArrow(features, "x binary, y int").toPandas()
    return np.array([np.frombuffer(b, np.float32) for b in rows["x"]]).reshape(-1, FEATURES), rows["y"].to_numpy()


def scored(docs: DataFrame, vectors: np.ndarray, net: Network | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (an earlier column of that name is replaced), the probability (0 to 1) that each whole text is of good quality.

    Null and empty texts score by the features of a text without words; without a network,
    because nothing was labelled, every score is 0.5.
    """
    docs = docs.drop("score")
    if net is None:
        return docs.withColumn("score", F.lit(0.5))
    names = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            score = net.probabilities(pooled(batch.column(names.index(text)), vectors))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*names, "score"])

    return docs.mapInArrow(predict, docs.withColumn("score", F.lit(0.0)).schema)
