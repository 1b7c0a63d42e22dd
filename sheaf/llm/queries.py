"""Corpus jobs over the tables of a folder; each takes (spark, base_dir) and returns one result table."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm import (
    byte_bpe,
    html_extraction,
    jaccard_join,
    language_id,
    packing,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    substring_dedup,
    topk_search,
    toxicity,
)
from sheaf.llm.shared_tables import labelled_texts, sampled_ids


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements of every document and whether the base and the prose policy keep it."""
    rows = quality_rules.ledger(_table(spark, base_dir, "documents"))
    return rows.withColumns(
        {"base_failed": quality_rules.fails("base-v1"), "kept": ~quality_rules.fails("prose-v1")}
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, with a checksum of each piece."""
    pieces = packing.packed(_table(spark, base_dir, "documents"), _vocabulary("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    rows = byte_bpe.encode_and_decode(_table(spark, base_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))
    return rows.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sentence_pieces_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece counts of every document, with digests of its ids and of the text they decode to."""
    rows = sentence_pieces.encode_and_decode(_table(spark, base_dir, "documents"), _vocabulary("piece_bpe_32k.model"))
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page and its length."""
    return html_extraction.extracted(_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector among all others."""
    rows = topk_search.integer_vectors(_table(spark, base_dir, "embeddings"))
    return topk_search.top_k(rows, F.col("vec_id") % 100 == 0, 10)


def _fold(folds: int) -> Column:
    """A document's fold by its id, the same on every run; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def quality_model(
    docs: DataFrame, labels: DataFrame, per_label: int = 3000
) -> tuple[np.ndarray, quality_classifier.Network | None]:
    """Word vectors of all ``docs`` and a network fitted on at most ``per_label`` documents of each label."""
    vectors = quality_classifier.word_vectors(docs)
    x, y = quality_classifier.labelled_features(docs, sampled_ids(labels, "quality", per_label), vectors, "quality")
    return vectors, quality_classifier.fit(x, y) if len(set(y)) == 2 else None


def toxicity_model(
    docs: DataFrame, labels: DataFrame, per_label: int = 2500
) -> toxicity.ToxicityModel | None:
    """Fitted on at most ``per_label`` documents of each label."""
    return toxicity.fit(*labelled_texts(docs, sampled_ids(labels, "toxic", per_label), "toxic"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality probability of every document; a third of the ids is held out from the labels."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    labels = _table(spark, base_dir, "labels").where(_fold(3) != 1)
    found = quality_classifier.scored(docs, *quality_model(docs, labels))
    return found.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity probability of every document; a quarter of the ids is held out from the labels."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    labels = _table(spark, base_dir, "labels").where(_fold(4) != 2)
    found = toxicity.scored(docs, toxicity_model(docs, labels))
    return found.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from the labels."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    texts, languages = language_id.labelled_sample(docs.where(_fold(4) != 2))
    found = language_id.identified(docs, language_id.fit(texts, languages) if texts else None)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles are at least 85 % the same."""
    found = jaccard_join.similar_groups(_table(spark, base_dir, "documents"), size=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's words left after passages of 50 words or more that an earlier document has."""
    found = substring_dedup.without_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
