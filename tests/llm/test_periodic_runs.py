"""Runs against a plain search over all periods; all texts are made up."""

import random

import numpy as np
import pytest

from sheaf.llm.periodic_runs import lyndon_lengths, periodic_runs, runs_of


def plain_runs(words):
    """Every maximal stretch that repeats with its smallest period, of 6 words and 4 periods or more."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            end = i
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - i >= max(6, 4 * p):
                found.setdefault((i, end + p - i), p)
            i = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = []
    while len(words) < rng.randrange(1, 120):
        unit = [rng.choice("abcdef"[: rng.randrange(1, 7)]) for _ in range(rng.randrange(1, 9))]
        words += (unit * rng.randrange(1, 8))[: rng.randrange(1, 60)]
    return words


def test_lyndon_lengths_match_all_suffixes():
    rng = random.Random(1)
    for _ in range(400):
        codes = np.unique([rng.randrange(rng.randrange(1, 5)) for _ in range(rng.randrange(1, 40))], return_inverse=True)[1]
        values = codes.tolist()
        want = [
            next((j - i for j in range(i + 1, len(values)) if values[j:] < values[i:]), len(values) - i) for i in range(len(values))
        ]
        assert lyndon_lengths(codes).tolist() == want


def test_runs_match_a_plain_search():
    rng = random.Random(2)
    for _ in range(1500):
        words = made_up_words(rng)
        assert runs_of(np.array([ord(w) for w in words])) == plain_runs(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    rows = [None, "", " \t\n", "one", "x " * 5, "x " * 6, "x " * 5000, "a b a b a b a b", "a b a b a b a b", "long " + "w" * 9000]
    rows += [" ".join(f"v{rng.randrange(3000)}" for _ in range(500)) + "\n" + "p q r s t u v " * 300 + "end"]
    # Runs that end and begin side by side in neighbouring rows.
    rows += ["z " * 7, "z " * 8, "é " * 6 + "  x"]
    return rows + [rng.choice(" \n\t").join(made_up_words(rng)) for _ in range(400)]


def test_texts_keep_the_first_period_of_each_run(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "doc_id AS runs")
    rows = periodic_runs(docs.repartition(3)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for doc_id, runs, collapsed in rows:
        words = (texts[doc_id] or "").encode().split()
        want = plain_runs(words)
        assert [tuple(r) for r in runs] == want
        dropped = {i for s, n, p in want for i in range(s + p, s + n)}
        assert collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
