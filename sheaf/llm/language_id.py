"""Language identification with a string kernel.

The kernel of two texts is the number of byte n-grams of one to four bytes that both hold, over
the root of the numbers each holds: a blended-spectrum presence kernel.  Landmark texts give a
Nyström map, and one ridge regression per language separates that language from the rest.
Presence is a 0/1 vector over hashed n-grams, so landmarks, map and regressions multiply out
to one matrix, and a batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.text_arrays import slices, utf8

GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 15
LANDMARKS = 160
RIDGE = 1e-3
BATCH_BYTES = 256 << 10
#: Rows scored at once; each takes 128 KB in the matrix of n-grams.
BATCH_ROWS = 512


def presence(column: pa.Array) -> np.ndarray:
    """0/1 matrix of texts by hashed n-grams; n-grams ignore case and never cross texts."""
    data, offsets = utf8(pc.utf8_lower(column))
    out = np.zeros((len(column), BUCKETS), np.float32)
    flat, row = out.reshape(-1), np.repeat(np.arange(len(column)) * BUCKETS, np.diff(offsets))
    code = np.zeros(len(data), np.uint32)
    for n in GRAMS:
        size = len(data) - n + 1
        if size <= 0:
            break
        code = code[:size] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(1)
        bucket = ((code * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)
        same = row[:size] == row[n - 1 :]
        flat[(row[:size] + bucket)[same]] = 1
    return out


@dataclass
class LanguageModel:
    """``weights`` (n-grams by languages) and ``bias`` applied to normalised presence."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Share of each language for each text; rows sum to 1."""
        x = presence(column)
        margins = x @ self.weights / np.sqrt(np.maximum(x.sum(axis=1), 1))[:, None] + self.bias
        odds = np.exp(8 * (margins - margins.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(texts: list[str], languages: list[str], seed: int = 7) -> LanguageModel:
    """Fit on a list of texts and their languages; at least one of each is needed."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    packed = np.concatenate([np.packbits(presence(pa.array([t])) > 0, axis=1) for t in texts])

    def rows(which: np.ndarray) -> np.ndarray:
        x = np.unpackbits(packed[which], axis=1).astype(np.float32)
        return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))

    order = np.random.default_rng(seed).permutation(len(texts))
    each = max(1, LANDMARKS // len(names))
    chosen = np.concatenate([order[label[order] == k][:each] for k in range(len(names))])
    landmarks = rows(chosen)
    kernel = np.concatenate([rows(np.arange(a, min(a + 128, len(texts)))) @ landmarks.T for a in range(0, len(texts), 128)])
    value, vector = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = value > 1e-6 * value.max()
    to_map = vector[:, keep] / np.sqrt(value[keep])
    x = kernel @ to_map
    y = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    weight = 1 / np.bincount(label)[label][:, None]  # each language counts alike
    mean_x, mean_y = (x * weight).sum(0) / weight.sum(), (y * weight).sum(0) / weight.sum()
    xc, yc = x - mean_x, y - mean_y
    scale = weight * len(texts) / weight.sum()
    coefficients = np.linalg.solve(xc.T @ (xc * scale) + RIDGE * len(texts) * np.eye(x.shape[1]), xc.T @ (yc * scale))
    weights = landmarks.T @ (to_map @ coefficients)
    return LanguageModel(names, weights.astype(np.float32), (mean_y - mean_x @ coefficients).astype(np.float32))


def labelled_sample(docs: DataFrame, per_language: int = 300, longest: int = 20_000) -> tuple[list[str], list[str]]:
    """Texts and languages to fit on: at most ``per_language`` of each language, in hash order.

    ``docs`` has ``doc_id``, ``text`` and ``lang``.  Texts over ``longest`` characters are not
    drawn, so the driver holds a bounded number of bytes.  Languages are assumed to be few.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.length("text").between(1, longest))
    languages = sorted(r[0] for r in usable.select("lang").distinct().collect())
    texts, labels = [], []
    for language in languages:
        own = usable.where(F.col("lang") == language)
        ids = own.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(per_language).distinct()
        drawn = own.join(F.broadcast(ids), "doc_id").select("text").limit(per_language).collect()
        texts += [r[0] for r in drawn]
        labels += [language] * len(drawn)
    return texts, labels


def identified(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every text, read whole.

    A null text, and one without a letter, is ``und`` with score 0, as is every text when there
    is no model because nothing was labelled.
    """
    rows = docs.select("doc_id", F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES, BATCH_ROWS):
            score = model.scores(batch.column(1))
            best = score.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.languages[i] for i in best]), pa.array(score.max(axis=1).astype(float)), batch.column(2)],
                ["doc_id", "lang_pred", "score", "lettered"],
            )

    rows = rows.withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    if model is None:
        found = rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("lettered"))
    else:
        found = rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, lettered boolean")
    return found.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )
