"""The manifest against a tree that one plain function folds; all rows are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sheaf.llm.merkle_manifest import manifest, row_digest

SCHEMA = "id long, text string, lang string, leaf string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def folded(nodes):
    """Levels of a tree from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, i):
    found = []
    for level in levels[:-1]:
        found += level[i ^ 1 : (i ^ 1) + 1]
        i //= 2
    return found


def leaf_of(doc_id, text, lang):
    values = [None if v is None else str(v) for v in (doc_id, text, lang)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def made_up_rows():
    langs = {None: 1, "": 3, "de": 40, "en": 173, "é": 2, "z": 1}
    rows = [(n, None if n % 9 == 0 else "é" * (n % 5), lang) for lang, count in langs.items() for n in range(count)]
    rows = [(100 * i - 500, text, lang) for i, (_, text, lang) in enumerate(rows)]
    return rows + [rows[60], rows[60], (None, "no id", "en")]


@pytest.mark.parametrize("height", [3, 12])
def test_matches_a_plain_tree(spark, height):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)
    altered = F.when(F.col("id") % 700 == 0, row_digest("id", F.concat("text", F.lit("!")), "lang"))
    found = manifest(docs, "lang", "id", row_digest("id", "text", "lang"), altered, height).collect()
    assert len(found) == len(rows)

    groups = {}
    for doc_id, text, lang in rows:
        changed = None
        if doc_id is not None and doc_id % 700 == 0:
            changed = leaf_of(doc_id, None if text is None else text + "!", lang)
        groups.setdefault(lang, []).append(((doc_id is not None, doc_id or 0), leaf_of(doc_id, text, lang), changed, doc_id))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [folded([leaf for _, leaf, *_ in sorted(groups[g], key=lambda r: r[:2])]) for g in order]
    top = folded([t[-1][0] for t in trees])
    want = []
    for g, lang in enumerate(order):
        for i, (_, leaf, changed, doc_id) in enumerate(sorted(groups[lang], key=lambda r: r[:2])):
            leaves = list(trees[g][0])
            leaves[i] = changed or leaf
            roots = list(top[0])
            roots[g] = folded(leaves)[-1][0]
            way = siblings(trees[g], i) + siblings(top, g)
            want.append((doc_id, leaf, trees[g][-1][0], top[-1][0], way, folded(roots)[-1][0]))
    got = [(r.id, r.leaf, r.subroot, r.root, [s[1:] for s in r.way if s], r.folded) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_one_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, None, None)], "id long, text string, lang string")
    (row,) = manifest(docs, "lang", "id", row_digest("id", "text")).collect()
    assert row.leaf == row.subroot == row.root == row.folded and row.way == []


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id long, text string, lang string")
    assert manifest(docs, "lang", "id", row_digest("id", "text")).collect() == []
