"""SentencePiece ids against the library's own encoder, over made-up texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from sheaf.llm import sentence_pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(5)
    parts = [" ", "  ", "▁", "\n", "\t", "\0", "the", "The", "ing", "é", "漢字", "\U0001f600", "<s>", "<0x0A>", "12345", "a", "́"]
    texts = [None, "", " ", "  ", "a ", " a", "▁", "same text", "same text", "x" * 5000, "word " * 3000]
    return texts + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(3000)]


def test_ids_and_decoded_texts_are_the_library_s(spark, model_file):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "ids long, text string").selectExpr("ids AS doc_id", "text", "ids", "1 AS decoded")
    model = SentencePieceProcessor(model_file=model_file)
    rows = sentence_pieces.encode_and_decode(docs, model_file).collect()
    assert len(rows) == len(texts)
    for doc_id, ids, decoded in rows:
        want = model.encode(texts[doc_id] or "")
        assert (ids, decoded) == (want, model.decode(want) if want else "")


def test_long_texts_are_encoded_in_stretches(model_file, monkeypatch):
    with open(model_file, "rb") as f:
        table = sentence_pieces.WordTable(f.read())
    monkeypatch.setattr(sentence_pieces, "TABLE_CHARACTERS", 100)
    monkeypatch.setattr(sentence_pieces.stretches, "__defaults__", (7,))
    for text in odd_texts()[1:600]:
        want = table.model.encode(text or "")
        ids, decoded = table.long_text(text or "")
        assert list(memoryview(ids).cast("i")) == want
        assert decoded == (table.model.decode(want) if want else "")


def test_empty_table(spark, model_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sentence_pieces.encode_and_decode(docs, model_file).collect() == []
