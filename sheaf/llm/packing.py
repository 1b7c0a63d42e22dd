"""Packing documents into token sequences of one length: concatenate everything, then cut.

The token ids are written once with each document's offset inside its input partition.  Prefix
sums over the partitions' totals turn those into offsets in one endless row of tokens, which
is cut every ``size`` tokens; a document that crosses cuts leaves one piece in each sequence.
Only the last sequence of all can be short.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.llm.byte_bpe import SLICE_BYTES, ChunkIds
from sheaf.llm.shared_tables import stored
from sheaf.llm.text_arrays import slices

END_ID = (0).to_bytes(4, "little")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ChunkIds:
    """One per worker process and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # names of special tokens inside a text are ordinary text
    return ChunkIds(lambda chunks: [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)])


def token_rows(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Each document's ids and an end id 0, its partition and the tokens before it in that partition."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, before = _tokenizer(definition), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", SLICE_BYTES):
            ids = [i + END_ID for i in ids_of(batch.column(1))]
            at = []
            for row in ids:
                at.append(before)
                before += len(row) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(at, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "part", "before", "ids"],
            )

    rows = docs.select("doc_id", docs[text].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, part int, before long, ids binary")


def packed(docs: DataFrame, tokenizer_file: str, size: int = 1024, text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``size`` tokens.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece; ``length``; ``ids``
    (binary, little-endian unsigned 32-bit); ``doc_tokens``, with the end id; ``sequence_id``;
    ``offset``, the piece's place in its sequence.  A null or empty text is a single end id, so
    every row of ``docs`` has a piece; an empty table has none.
    """
    rows = stored(token_rows(docs, tokenizer_file, text), "tokens")
    tokens = F.length("ids") / 4
    totals = rows.groupBy("part").agg(F.max(F.col("before") + tokens.cast("long")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One small row per input partition, whatever the number of documents: safe to broadcast.
    placed = rows.join(F.broadcast(bases), "part").select(
        "doc_id", "ids", (F.col("base") + F.col("before")).alias("at"), tokens.cast("long").alias("doc_tokens")
    )

    def piece(sequence: F.Column) -> F.Column:
        start = F.greatest(sequence * size - F.col("at"), F.lit(0))
        end = F.least((sequence + 1) * size - F.col("at"), F.col("doc_tokens"))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * size).alias("offset"),
        )

    first, last = F.floor(F.col("at") / size), F.floor((F.col("at") + F.col("doc_tokens") - 1) / size)
    pieces = placed.select("doc_id", "doc_tokens", F.explode(F.transform(F.sequence(first, last), piece)).alias("p"))
    return pieces.select("doc_id", "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset")
