"""Toxicity by a subsequence string kernel and a support vector machine.

The kernel of two words sums, over four letters that stand in both in the same order with at
most three others between them, the decay of the gaps, so ``idiot`` stays close to ``idxiot``,
``idxxiot`` and ``i.d.i.o.t``.  A
Nyström map over landmark words turns the machine into a linear one; landmarks, map and machine
multiply out to one weight per letter group, and a text is scored whole by array lookups.

Labels belong to documents, so training finds the words at fault first: within the labelled
sentences, a word is a witness if it stands in many different settings of toxic sentences and
hardly any clean one.  A document is as toxic as its worst word.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.text_arrays import slices, utf8

DECAY = 0.9
#: At most so many other letters stand between the four of a group.
BETWEEN = 3
#: Distances from the first letter of a group to the others, nearest first.
STEPS = sorted(combinations(range(1, 4 + BETWEEN), 3), key=lambda step: step[2])
CODES = 64
GROUPS = 1 << 20
#: Lengths of the beginnings of words that training looks at.
BEGINNINGS = (4, 5, 6, 7)
#: At most so many landmarks from the words at fault, and as many clean ones.
LANDMARKS = 200
TRAINING_WORDS = 10_000
SENTENCE = re.compile(r"[.!?\n]+\s")

#: 0 drops a byte, 1 is a space, 2-27 are a-z, the rest the last bytes of letters beyond those.
_CODE = np.zeros(256, np.int64)
_CODE[[32, 9, 10, 11, 12, 13]] = 1
_CODE[97:123] = np.arange(2, 28)
_CODE[128:192] = 28 + np.arange(64) % (CODES - 28)


@dataclass
class Letters:
    """Letter codes of texts; each word is led by a space, which counts as its first letter."""

    code: np.ndarray
    word: np.ndarray  # start of each word
    first: np.ndarray  # first word of each text


def letters(column: pa.Array) -> Letters:
    """Words of each text without case, digits and punctuation; letters set apart singly are joined."""
    data, offsets = utf8(pc.utf8_lower(column))
    marked = np.insert(_CODE[data], offsets[:-1], 1)
    text = np.insert(np.repeat(np.arange(len(column)), np.diff(offsets)), offsets[:-1], np.arange(len(column)))
    keep = marked > 0
    code, text = marked[keep], text[keep]
    space = code == 1
    follows_space = np.append(True, space[:-1])
    before_space = np.append(space[1:], True)
    single = ~space & follows_space & before_space
    new_text = np.append(True, text[1:] != text[:-1]) if len(text) else np.zeros(0, bool)
    joined = space & np.append(False, single[:-1]) & np.append(single[1:], False) & ~new_text
    empty = space & before_space & ~new_text  # of several spaces the last one leads the word
    code, text, new_text = (x[~(joined | empty)] for x in (code, text, new_text))
    word = np.flatnonzero(code == 1)
    return Letters(code, word, np.searchsorted(text[word], np.arange(len(column))))


def groups(x: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(place, group number, decay) of every four letters of one word, nearest first."""
    n = len(x.code)
    word = np.cumsum(x.code == 1)
    for a, b, c in STEPS:
        if n <= c:
            return
        at = np.flatnonzero(word[: n - c] == word[c:])
        number = ((x.code[at] * CODES + x.code[at + a]) * CODES + x.code[at + b]) * CODES + x.code[at + c]
        yield at, number * 0x9E3779B1 % (1 << 32) >> 12, DECAY ** (c - 3)


def _norms(x: Letters) -> np.ndarray:
    """Root of each word's number of groups without gaps, so that inserted letters weigh little."""
    length = np.diff(np.append(x.word, len(x.code)))
    return np.sqrt(np.maximum(length - 3, 1))


@dataclass
class ToxicityModel:
    """``weights`` of letter groups and ``bias`` give a word's margin; ``slope`` and ``shift`` its probability."""

    weights: np.ndarray
    bias: float
    slope: float = 4.0
    shift: float = 0.0

    def word_margins(self, x: Letters) -> np.ndarray:
        sums = np.zeros(len(x.code))
        for at, group, decay in groups(x):
            sums[at] += decay * self.weights[group]
        return np.add.reduceat(sums, x.word) / _norms(x) + self.bias if len(x.word) else sums[:0]

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic, from its worst word."""
        x = letters(column)  # every text has at least its leading space
        worst = np.maximum.reduceat(self.word_margins(x), x.first)
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30)))


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, group, value) of the normalised group vectors of words without spaces."""
    x = letters(pa.array(words))
    owner = np.cumsum(x.code == 1) - 1
    norm = _norms(x)
    parts = [(owner[at], t, np.full(len(at), d) / norm[owner[at]]) for at, t, d in groups(x)]
    row, group, value = (np.concatenate([p[i] for p in parts]) for i in range(3))
    return row, group, value


def witnesses(texts: list[str], toxic: list[int]) -> tuple[list[str], list[str]]:
    """(words at fault, clean words) of labelled texts.

    A word's settings are its pairs of neighbours within a sentence, so copies of a passage
    count once.  A word is at fault if nearly all its settings are toxic, and so many that
    chance would hardly give one such word in the vocabulary.  The rest are then judged by
    their beginnings in the same way, which finds insults with many endings.
    """
    number: dict[str, int] = {}
    seen = array("Q")  # word, label and setting of every place, packed into 64 bits
    for text, label in zip(texts, toxic):
        for sentence in SENTENCE.split(text.lower()):
            words = ["", *re.findall(r"[^\W\d_]+", sentence), ""]
            for before, word, after in zip(words, words[1:], words[2:]):
                own = number.setdefault(word, len(number)) << 1 | int(label)
                seen.append(own << 32 | crc32(f"{before} {after}".encode()))
    once = np.unique(np.frombuffer(seen, np.uint64)) >> np.uint64(32)
    totals = np.bincount(once.astype(np.int64), minlength=2 * len(number)).reshape(-1, 2)
    counts = dict(zip(number, totals.tolist()))
    rate = max(sum(k for _, k in counts.values()), 1) / max(sum(n + k for n, k in counts.values()), 2)
    at_fault = _one_sided(counts, rate)
    beginnings: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for word, (n, k) in counts.items():
        if word not in at_fault:
            for size in BEGINNINGS:
                if len(word) > size:
                    beginnings[word[:size]][0] += n
                    beginnings[word[:size]][1] += k
    begun = _one_sided(beginnings, rate)
    at_fault |= {w for w, (_, k) in counts.items() if k and any(w[:size] in begun for size in BEGINNINGS)}
    return sorted(at_fault), sorted(w for w, (n, _) in counts.items() if n and w not in at_fault)


def _one_sided(counts: Mapping[str, Sequence[int]], rate: float) -> set[str]:
    """Keys whose (clean, toxic) counts are nearly all toxic, beyond chance at ``rate``."""
    out, needed = set(), np.log(len(counts) + 1) + 3
    for key, (n, k) in counts.items():
        if k >= 3 and k >= 0.85 * (n + k):
            share = k / (n + k)
            if k * np.log(share / rate) + (n * np.log((1 - share) / (1 - rate)) if n else 0) > needed:
                out.add(key)
    return out


def fit(texts: list[str], toxic: list[int], seed: int = 11) -> ToxicityModel | None:
    """Fit on texts labelled 0 or 1; None if no word sets the toxic ones apart.

    Words at fault are also learned with a letter inserted.  A first machine learns from random
    clean words; the second from the clean words that the first finds hardest, so that near
    misses are learned as clean.
    """
    bad, clean = witnesses(texts, toxic)
    if not bad or not clean:
        return None
    order = np.random.default_rng(seed)
    bad = [bad[i] for i in order.permutation(len(bad))[:1_000]]
    bad += [w[:i] + "bcdfgjkmpqvwxz"[order.integers(14)] + w[i:] for w in bad if len(w) > 4 for i in (2, 3)]
    clean = [clean[i] for i in order.permutation(len(clean))]
    model = _machine(bad, clean[:TRAINING_WORDS])
    hardest = [clean[i] for i in np.argsort(-_margins(model, clean))]
    return _calibrated(_machine(bad, hardest[:TRAINING_WORDS]), texts, toxic)


def _margins(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """The worst word's margin in each text."""
    x = letters(pa.array(texts))
    return np.maximum.reduceat(model.word_margins(x), x.first)


def _machine(bad: list[str], clean: list[str]) -> ToxicityModel:
    """Support vector machine between two lists of words, over a Nyström map of the kernel."""
    words = bad + clean
    row, group, value = _features(words)
    chosen = np.append(np.arange(len(bad))[:LANDMARKS], len(bad) + np.arange(len(clean))[:LANDMARKS])
    place = np.full(len(words), -1)
    place[chosen] = np.arange(len(chosen))
    used = np.unique(group[place[row] >= 0])  # other groups add nothing to a kernel with a landmark
    shared = np.isin(group, used)
    row, group, value = row[shared], group[shared], value[shared].astype(np.float32)
    column, own = np.searchsorted(used, group), place[row] >= 0
    landmarks = np.zeros((len(used), len(chosen)), np.float32)
    np.add.at(landmarks, (column[own], place[row[own]]), value[own])
    by_row = np.argsort(row, kind="stable")
    first = np.searchsorted(row[by_row], np.arange(len(words) + 1))
    kernel = np.zeros((len(words), len(chosen)))
    for low in range(0, len(words), 250):
        high = min(low + 250, len(words))
        part = by_row[first[low] : first[high]]
        if len(part):
            full = low + np.flatnonzero(np.diff(first[low : high + 1]))
            kernel[full] = np.add.reduceat(value[part, None] * landmarks[column[part]], first[full] - first[low])
    size, vector = np.linalg.eigh((landmarks.T @ landmarks).astype(np.float64))
    keep = size > 1e-5 * size.max()
    to_map = vector[:, keep] / np.sqrt(size[keep])
    x = np.column_stack([kernel @ to_map, np.ones(len(words))])
    y = np.where(np.arange(len(words)) < len(bad), 1.0, -1.0)
    w = _squared_hinge(x, y, np.where(y > 0, np.sqrt(len(clean) / len(bad)), 1.0))
    weights = np.zeros(GROUPS, np.float32)
    weights[used] = landmarks @ (to_map @ w[:-1])
    return ToxicityModel(weights, float(w[-1]))


def _squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps over its active rows."""
    w, penalty = np.zeros(x.shape[1]), ridge * cost.sum() * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-9
    for _ in range(30):
        active = y * (x @ w) < 1
        if not active.any():
            break
        xa = x[active] * cost[active, None]
        new = np.linalg.solve(xa.T @ x[active] + penalty, xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _calibrated(model: ToxicityModel, texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Logistic curve from the texts' worst margins to their labels, with softened targets."""
    worst = np.concatenate([_margins(model, texts[i : i + 200]) for i in range(0, len(texts), 200)])
    x = np.column_stack([worst, np.ones(len(texts))])
    y = np.array(toxic, float)
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
        w = w - np.clip(step, -2, 2)
    model.slope, model.shift = float(w[0]), float(w[1])
    return model


def scored(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (an earlier column of that name is replaced), the probability (0 to 1) that each whole text is toxic.

    Null and empty texts score like a text without words.  Without a model, because the labels
    show no toxic words, every score is 0.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    names = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            score = model.scores(batch.column(names.index(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*names, "score"])

    return docs.mapInArrow(predict, docs.withColumn("score", F.lit(0.0)).schema)
