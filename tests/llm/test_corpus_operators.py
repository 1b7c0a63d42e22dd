"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sheaf.llm import (
    byte_bpe, html_extraction, jaccard_join, language_id, packing, quality_classifier, quality_rules, shared_tables,
    substring_dedup, topk_search, toxicity,
)
from sheaf.llm.shared_tables import labelled_texts
from sheaf.llm.text_arrays import slices
from sheaf.session import ensure_checkpoint_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ids and texts: copies, edited copies, shared passages, odd and repeated rows."""
    rng = random.Random(4)
    base, passage = sentence(rng, 160), sentence(rng, 70)
    rows = [(1, base), (2, base), (3, None), (4, ""), (5, " \n\t "), (6, "one two"), (7, "ONE  two"), (8, "a  b c \n d ")]
    for i in range(10, 40):
        words = base.split()
        for _ in range(rng.randrange(1, 7)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10_000)}"
        rows.append((i, " ".join(words)))
    rows += [(i, f"{sentence(rng, 60)} {passage}\n{sentence(rng, 30)}") for i in range(40, 60)]
    rows += [(i, sentence(rng, rng.randrange(1, 300))) for i in range(60, 90)]
    rows += [(90, "ab " * 3000), (91, "x" * 30_000), (60, rows[-30][1]), (None, sentence(rng, 80))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA).repartition(3)


def shingles(text, n):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_rule_measurements_match_a_plain_count(docs, texts):
    got = Counter(tuple(r) for r in quality_rules.measured(docs).select("text", "n_words", "n_repeat_words", "n_dup_lines").collect())
    want = Counter()
    for _, text in texts:
        words = WORD.findall(text or "")
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want[text, len(words), len(covered), len(lines) - len(set(lines))] += 1
    assert got == want


def test_ablation_counts_what_only_one_rule_removes(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,)], "failures long")
    got = {r["rule"]: (r["n_failed"], r["n_only_this_rule"]) for r in quality_rules.ablation(rows, "base-v1").collect()}
    assert got == {"few_words": (3, 2), "repeated_windows": (2, 1)}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(docs, texts, size, percent):
    sets = [(i, shingles(t, size)) for i, t in texts]
    parent = list(range(len(sets)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                parent[top(a)] = top(b)
    smallest = {}
    for k, (i, _) in enumerate(sets):
        if i is not None:
            smallest[top(k)] = min(smallest.get(top(k), i), i)
    want = Counter((i, len(s), smallest.get(top(k))) for k, (i, s) in enumerate(sets))
    groups = jaccard_join.similar_groups(docs, size, percent)
    assert Counter(tuple(r) for r in groups.select("doc_id", "n_shingles", "component_id").collect()) == want


def test_large_group_just_below_the_threshold(spark):
    """Edited copies of a text that is not in the table itself: some pairs are linked, most barely not."""
    rng = random.Random(8)
    base, texts = sentence(rng, 120, 5000).split(), []
    for i in range(220):
        words = list(base)
        for at in rng.sample(range(120), 2 + i % 3):
            words[at] = f"edit{rng.randrange(10_000)}"
        texts.append((i, " ".join(words)))
    sets = [shingles(t, 4) for _, t in texts]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"), 4, 85)
    assert 1 < len(set(label)) < 200
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(label))


def test_copies_that_share_an_edit_are_not_all_compared(spark, monkeypatch):
    """Six versions of a text, just below the threshold, each with 25 copies that have an edit of their own."""
    rng = random.Random(3)
    base, texts = sentence(rng, 120, 5000).split(), []
    for i in range(150):
        words = list(base)
        words[5 + 18 * (i % 6)] = f"version{i % 6}"
        words[14 + 18 * rng.randrange(6)] = f"edit{i}"
        texts.append((i, " ".join(words)))
    rows, stored = {}, jaccard_join.stored

    def counted(df, name, folder=None):
        table = stored(df, name, folder)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(jaccard_join, "stored", counted)
    found = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"), 4, 85)
    sets = [shingles(t, 4) for _, t in texts]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(label))
    assert len(set(label)) > 1
    assert rows["missed"] < len(texts)


def test_repeated_passages_go_from_later_documents(docs, texts):
    first = {}
    for i, text in texts:
        words = (text or "").encode().split()
        for at in range(len(words) - 49):
            key, own = tuple(words[at : at + 50]), 1 << 63 if i is None else i
            first[key] = min(first.get(key, own), own)
    want = Counter()
    for i, text in texts:
        words, until, kept = (text or "").encode().split(), 0, []
        for at, word in enumerate(words):
            if at + 50 <= len(words) and first[tuple(words[at : at + 50])] < (1 << 63 if i is None else i):
                until = at + 50
            if at >= until:
                kept.append(word)
        want[i, len(words), len(words) - len(kept), b" ".join(kept).decode()] += 1
    found = substring_dedup.without_repeats(docs.withColumn("kept", F.lit("clashing name")))
    assert Counter(tuple(r) for r in found.select("doc_id", "n_words", "n_removed", "kept").collect()) == want


def test_byte_pairs_equal_the_public_encoder_and_decode_back(docs, texts):
    import base64

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, f)}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.PRETOKEN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode_and_decode(docs, path).collect()
    got = Counter((bytes(r["decoded"]).decode(), tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows)
    assert got == Counter((t or "", tuple(public.encode_ordinary(t or ""))) for _, t in texts)


def test_packed_pieces_join_to_whole_documents_without_gaps(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.packed(docs, path, size=64).collect()
    ends = Counter(r["doc_id"] for r in rows if r["start"] + r["length"] == r["doc_tokens"])
    assert ends == Counter(i for i, _ in texts)
    places = sorted((r["sequence_id"] * 64 + r["offset"], r["length"]) for r in rows)
    assert places[0][0] == 0
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert all(len(r["ids"]) == 4 * r["length"] and r["offset"] + r["length"] <= 64 for r in rows)


def test_known_words_take_little_memory():
    text = " ".join(f"word{i}" for i in range(100_000))
    ids_of = byte_bpe.ChunkIds(lambda chunks: [[len(c), 1000, 2000] for c in chunks])
    ids_of(pa.array(["warm up"]))
    tracemalloc.start()
    try:
        before = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
        ids_of(pa.array([text]))
        taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert taken < 100 * 100_000


def test_known_words_are_told_apart_when_their_hashes_are_equal(monkeypatch):
    monkeypatch.setattr(byte_bpe, "text_hashes", lambda column: np.zeros(len(column), np.uint64), raising=False)
    ids_of = byte_bpe.ChunkIds(lambda chunks: [list(c.encode()) for c in chunks])
    texts = ["one two", "two one  ", None, "three one " + "x" * 100, "", " one", "two one  "]
    for _ in range(3):
        assert [np.frombuffer(i, "<u4").tolist() for i in ids_of(pa.array(texts))] == [list((t or "").encode()) for t in texts]


def test_top_k_equals_a_full_ranking(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 12)).round(2)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 12), (902, [None] * 12), (None, [1.0] * 12)]
    found = topk_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk_search.top_k(found, F.col("vec_id") % 50 == 0, 5).collect()}
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float))
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        assert [got[q, r + 1] for r in range(5)] == [(i, -s) for s, i in best]


def test_top_k_with_a_repeated_query_row(spark):
    rows = [(i, [float(i % 7), float(i)]) for i in range(30)]
    found = spark.createDataFrame(rows + [rows[0], rows[5]], "vec_id long, vector array<double>")
    got = topk_search.top_k(found, F.col("vec_id") == 5, 10).orderBy("rank").collect()
    scores = sorted(((-int(5 * (i % 7) + 5 * i), i) for i in range(30) if i != 5))[:10]
    assert [(r["vec_id"], r["score"]) for r in got] == [(i, -s) for s, i in scores]


@pytest.mark.parametrize(
    "page, want",
    [
        ("<article><p>Text, whole.</p><p>More text of it.</p><form><label>Your email</label></form></article>", "Text, whole.|More text of it."),
        ("<div><p>Text, whole.</p><p>More text of it.</p></div><form>Your email <p>Join us</p></form>", "Text, whole.|More text of it."),
        ("<form><div><p>Text, whole.</p><p>More text of it.</p></div></form>", "Text, whole.|More text of it."),
        ("<header><p>Site of all news</p></header><div><p>Text, whole.</p><p>More text of it.</p></div>", "Text, whole.|More text of it."),
        ("<div><p>Text, whole.</p><p>More text of it.</p></div><div class='cookie-banner'>We use them.</div>", "Text, whole.|More text of it."),
        ("<div><p>Text, whole.</p><p>More text of it.</p></div><div class='site-footer'>Ours.</div><div id='ad-slot'>Buy.</div>", "Text, whole.|More text of it."),
        ("<div><p>Text, whole.</p><p>More text of it.</p></div><div class='user-comments'><p>No.</p></div>", "Text, whole.|More text of it."),
        ("<div class='has-sidebar'><p>Text, whole.</p><p>More text of it.</p></div>", "Text, whole.|More text of it."),
        ("<article><p>First part, whole.</p></article><article><p>Second part.</p></article>", "First part, whole.|Second part."),
        ("<article><p>First part, whole.</p></article><article><h3><a href=x>Other</a></h3><p>Its start</p></article>", "First part, whole."),
    ],
)
def test_forms_headers_compound_names_and_split_articles(page, want):
    assert html_extraction.main_text(f"<html><body>{page}</body></html>").split("\n\n") == want.split("|")


def test_article_text_without_surroundings():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Home</a></ul></nav>
    <div class="sidebar">Related things, many of them, all here.</div>
    <article><h1>A title</h1><p>First  part, with <b>bold</b> text &amp; more,<br>and a line.<p>Second part, long enough to count, too.</p>
    <div class="comments"><p>I disagree, strongly, with all of it.</p></div></article><footer>&copy; us</footer></body></html>"""
    assert html_extraction.main_text(page) == (
        "A title\n\nFirst part, with bold text & more, and a line.\n\nSecond part, long enough to count, too."
    )
    assert html_extraction.main_text("") == ""
    assert html_extraction.main_text("<nav><a href=x>Home</a></nav>") == ""


@pytest.mark.parametrize("before", [
    "<html><head><title>T</title><meta charset=utf-8><body>",
    '<ul><li class="menu">Home<li class="menu">About</ul>',
    '<table><tr><td class="menu">Home<td>',
])
def test_dropped_elements_without_end_tags_leave_the_article(before):
    assert html_extraction.main_text(f"{before}<article><p>First part, whole.<p>Second part.</article>") == "First part, whole.\n\nSecond part."


@pytest.mark.parametrize("page, want", [
    ('<article><section id="search-algorithms"><h2 id="related-work">Older work</h2><p id="side-effects">One.</section><p>Two.</article>', "Older work|One.|Two."),
    ('<article><p>One.<section id="search"><h2>Search</h2><p>Two.</section><div class="wide ad">Buy</div></article>', "One.|Search|Two."),
    ('<div class="content has-sidebar"><p>One.<p>Two.</div>', "One.|Two."),
    ('<div class="ad">Buy</div><div class="content sidebar"><h2 class="header">A title</h2><p>One.<p>Two.</div>', "A title|One.|Two."),
    ('<main><p>One.</main><div id="comments"><h2>Comments</h2><p>No, no, no.<p>Yes, yes, yes.</div>', "One."),
])
def test_names_drop_only_what_they_describe(page, want):
    assert html_extraction.main_text(page).split("\n\n") == want.split("|")


def test_everything_beside_the_best_container_stays_in_order():
    long = "A long part, with commas, and more. " * 9
    page = f"""<ul><li><a href=a>Home</a><li><a href=b>About</a></ul><div><a href=c>Older</a> | <a href=d>Newer</a></div>
    <div><div><h4>First</h4>Bare <a href=e>text</a>.<div><p>{long}<p>{long}</div><figure><figcaption>A figure</figcaption></figure>
    <div><p>Short end.</div></div><div><div><p>Next row.</div></div></div>"""
    want = ["First", "Bare text.", long.strip(), long.strip(), "A figure", "Short end.", "Next row."]
    assert html_extraction.main_text(page).split("\n\n") == want


def test_languages_held_out(spark):
    rng = random.Random(1)
    sounds = {"xx": ["ka", "ro", "mi", "tu"], "yy": ["sch", "ei", "lt", "un"], "zz": ["ou", "re", "qu", "ent"]}

    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30))

    train = [(text(k), k) for k in sounds for _ in range(20)]
    model = language_id.fit(*map(list, zip(*train)))
    rows = [(i, text(k), k) for i, k in enumerate(list(sounds) * 10)] + [(99, None, "und"), (98, "12 34", "und")]
    found = language_id.identified(spark.createDataFrame(rows, "doc_id long, text string, want string"), model)
    want = {i: k for i, _, k in rows}
    assert all(r["lang_pred"] == want[r["doc_id"]] and 0 <= r["score"] <= 1 for r in found.collect())


def test_toxicity_held_out_with_gaps_and_inserted_letters(spark):
    rng = random.Random(3)

    def text(toxic):
        words = [f"{a}{b}" for a, b in zip(rng.choices(["mel", "tor", "lin", "sap"], k=60), rng.choices(["an", "ow", "ery", "ish"], k=60))]
        return " ".join(words[:30] + ["blorfgast"] * toxic + words[30:])

    labels = [i % 4 == 0 for i in range(200)]
    model = toxicity.fit([text(t) for t in labels], [int(t) for t in labels])
    rows = [(text(0), 0), (text(1), 1), (text(0) + " b.l.o.r.f.g.a.s.t", 1), (text(0) + " blorxfgast", 1), (None, 0), ("", 0)]
    for r in toxicity.scored(spark.createDataFrame(rows, "text string, toxic int"), model).collect():
        assert (r["score"] >= 0.3) == bool(r["toxic"]), r


@pytest.mark.parametrize("disguised", ["blqorf", "blqxorf", "bloqxrf", "bqlxorf"])
def test_short_insults_with_letters_inserted_are_toxic(disguised):
    rng = random.Random(3)

    def text(insult):
        return " ".join([f"{a}{b}" for a, b in zip(rng.choices(["mel", "tor", "lin", "sap"], k=60), rng.choices(["an", "ow", "ery", "ish"], k=60))] + [insult])

    labels = [i % 4 == 0 for i in range(200)]
    model = toxicity.fit([text("blorf" * t) for t in labels], [int(t) for t in labels])
    clean, toxic = model.scores(pa.array([text(""), text(disguised)]))
    assert clean < 0.3 <= toxic


def test_quality_held_out(spark):
    rng = random.Random(5)

    def text(good):
        return sentence(rng, 60, 50) if good else " ".join(f"w{rng.randrange(50)}%%%" for _ in range(60))

    rows = spark.createDataFrame([(i, text(i % 2), i % 2) for i in range(240)], "doc_id long, text string, quality int")
    vectors = quality_classifier.word_vectors(rows)
    x, y = quality_classifier.labelled_features(rows.select("doc_id", "text"), rows.where("doc_id < 160").select("doc_id", "quality"), vectors, "quality")
    found = quality_classifier.scored(rows, vectors, quality_classifier.fit(x, y)).where("doc_id >= 160")
    assert found.where("(score >= 0.5) != (quality = 1)").isEmpty()


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    tokenizers = os.environ["TOKENIZER_DIR"]
    assert quality_rules.ledger(none).isEmpty()
    assert jaccard_join.similar_groups(none).isEmpty()
    assert substring_dedup.without_repeats(none).isEmpty()
    assert packing.packed(none, os.path.join(tokenizers, "byte_bpe_50k.json")).isEmpty()
    assert quality_classifier.scored(none, quality_classifier.word_vectors(none), None).isEmpty()


def test_many_short_texts_are_scored_in_small_batches():
    batch = pa.RecordBatch.from_pydict({"text": ["ab"] * 5000})
    pieces = list(slices([batch], "text", language_id.BATCH_BYTES, language_id.BATCH_ROWS))
    assert max(p.num_rows for p in pieces) <= language_id.BATCH_ROWS
    assert sum(p.num_rows for p in pieces) == 5000


def test_a_repeated_id_gives_one_text_to_learn_from(spark):
    rows = spark.createDataFrame([(1, f"text {i}") for i in range(200)] + [(2, "other")], "doc_id long, text string")
    ids = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    texts, labels = labelled_texts(rows, ids, "toxic")
    assert sorted(zip(texts, labels)) == [("other", 1), ("text 0", 0)]


def test_similar_groups_leave_only_their_result_behind(spark, docs):
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    jaccard_join.similar_groups(docs)
    assert [name.split("-")[0] for name in set(os.listdir(folder)) - before] == ["groups"]


def test_sketches_differ_in_no_more_bits_than_sets_in_elements():
    rng = np.random.default_rng(3)
    for n in (0, 1, 40, 300, 5000):
        a, b = (np.unique(rng.integers(0, 2 * n + 1, n, dtype=np.uint64)) for _ in range(2))
        bits = sum(int(x).bit_count() for x in (jaccard_join.parity_sketch(a) ^ jaccard_join.parity_sketch(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_joins_on_a_keyed_table_shuffle_only_the_other_side(spark, tmp_path):
    rows = spark.range(100).select(F.col("id").alias("key"), F.lit("x").alias("elements"))
    others = spark.range(50).select(F.col("id").alias("key")).hint("merge")
    with shared_tables.keyed_table(rows, "key", "elements", str(tmp_path)) as table:
        joined = table.join(others, "key")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert joined.count() == 50
        name = table.inputFiles()[0].split("/")[-2]
    assert not spark.catalog.tableExists(name)


def test_sets_are_shuffled_once_for_their_differences(spark, tmp_path):
    rows = spark.range(100).select(F.col("id").alias("key"), F.lit(b"elements").alias("elements"))
    pairs = spark.range(50).select((F.col("id") % 5).alias("a"), F.col("id").alias("b"), F.col("id").alias("component"))
    common = spark.range(9).select(F.col("id").alias("a"), F.lit(b"").alias("common"))
    with shared_tables.keyed_table(rows, "key", "elements", str(tmp_path)) as sets:
        found = jaccard_join._differences(pairs.hint("merge"), sets.hint("merge"), 80, common.hint("merge"))
        plan = found._jdf.queryExecution().executedPlan().toString().split("\n")
    shuffled = [line for line in plan if "Exchange hashpartitioning" in line]
    assert len(shuffled) == 3  # the pairs, what is common, and the pairs with one set each


def test_repeated_passages_leave_only_the_removed_spans_behind(spark, docs):
    """Paths and windows are larger than the texts, so they go before the texts are read again."""
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    substring_dedup.without_repeats(docs).count()
    assert [name.split("-")[0] for name in set(os.listdir(folder)) - before] == ["removed"]


def test_query_matrices_are_never_broadcast(spark):
    rows = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.rand(2)).alias("embedding"))
    found = topk_search.top_k(topk_search.integer_vectors(rows), F.col("vec_id") % 10 == 0, 3)
    assert found.count() == 90
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rightHint=(strategy=merge)") == 2
