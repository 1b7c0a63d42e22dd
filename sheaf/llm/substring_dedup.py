"""Removal of long passages that an earlier document already has, by runs of windows with the same smallest k-mer.

Each window of ``size`` words belongs to the smallest hashed k-mer in it.  Consecutive windows
with the same k-mer form a path, and equal paths are the same stretch of words wherever they
occur.  So one row per path, not one per window, tells which stretches repeat:

- a path that an earlier document has is removed whole;
- a k-mer with a single path, or in a single document, needs nothing more;
- where a k-mer has several paths, the first document of each path compares its
  windows one by one, since the paths may still share some of them.

The coordinates kept with each path (document, first word, number of windows) then mark the
words to remove in the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.llm.shared_tables import scratch_folder, stored, unused
from sheaf.llm.text_arrays import running, slices, stretch_hash, windows, words

KMER = 12
LAST_ID = (1 << 63) - 1


def _paths(docs: DataFrame, size: int) -> DataFrame:
    """Paths of each row of ``docs`` (``id, text_key, text``): k-mer, path hash, first word and number of windows."""
    k = min(KMER, size)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            w = words(batch.column(2))
            n = len(w.hash) - size + 1
            if n <= 0:
                continue
            at, kmer = windows(w, k)
            least = np.full(len(w.hash), np.iinfo(np.uint64).max, np.uint64)
            least[at] = kmer
            span, need = 1, size - k + 1
            while span < need:  # smallest of ever wider stretches of k-mers
                step = min(span, need - span)
                least = np.minimum(least[:-step], least[step:])
                span += step
            start = np.flatnonzero(w.row[:n] == w.row[size - 1 :])
            if not len(start):
                continue
            own = least[start]
            new = np.append(True, (own[1:] != own[:-1]) | (np.diff(start) != 1))
            first = np.flatnonzero(new)
            n_windows = np.diff(np.append(first, len(start)))
            begin = start[first]
            path = stretch_hash(running(w.hash), begin, begin + n_windows + size - 1)
            row = w.row[begin]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(own[first].view(np.int64)),
                 pa.array(path.view(np.int64)), pa.array((begin - w.first[row]).astype(np.int32)), pa.array(n_windows.astype(np.int32))],
                ["id", "text_key", "kmer", "path", "start", "n"],
            )

    return docs.mapInArrow(follow, "id long, text_key long, kmer long, path long, start int, n int")


def _windows_of(docs: DataFrame, size: int) -> DataFrame:
    """Hash and first word of every window in the ``spans`` of each row of ``docs`` (``id, text_key, text, spans``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            w = words(batch.column(2))
            sums = running(w.hash)
            spans = batch.column(3)
            flat = spans.flatten()
            row = np.repeat(np.arange(batch.num_rows), np.diff(spans.offsets.to_numpy()))
            n = flat.field("n").to_numpy().astype(np.int64)
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            row, start = np.repeat(row, n), np.repeat(flat.field("start").to_numpy(), n) + within
            begin = w.first[row] + start
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array(stretch_hash(sums, begin, begin + size).view(np.int64)), pa.array(start.astype(np.int32))],
                ["id", "text_key", "window", "start"],
            )

    return docs.mapInArrow(read, "id long, text_key long, window long, start int")


def _without(docs: DataFrame, spans_name: str, size: int) -> DataFrame:
    """Each row of ``docs`` with ``n_words``, ``n_removed`` and the ``kept`` words, given the column of spans to remove."""
    names = docs.columns
    text_at, spans_at = names.index("text"), names.index(spans_name)
    out = [n for n in names if n != spans_name]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(batch.column(text_at), batch.column(spans_at)):
                own = (text.as_py() or "").encode().split()  # bytes split at exactly the separators of words
                n_words.append(len(own))
                if spans.is_valid:
                    change = np.zeros(len(own) + 1, np.int64)
                    start = spans.values.field("start").to_numpy()
                    np.add.at(change, start, 1)
                    np.add.at(change, start + spans.values.field("n").to_numpy() + size - 1, -1)
                    own = [own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(own))
                kept.append(b" ".join(own).decode())
            columns = [batch.column(names.index(n)) for n in out]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                [*out, "n_words", "n_removed", "kept"],
            )

    schema = docs.drop(spans_name).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "kept": F.lit("")}).schema
    return docs.mapInArrow(remove, schema)


def _removed(texts: DataFrame, size: int, folder: str) -> DataFrame:
    """``spans`` of windows to remove for each ``id`` and ``text_key`` of ``texts`` (``id, text_key, text``) that has any."""
    rows = stored(_paths(texts, size), "paths", folder)

    paths = rows.groupBy("kmer", "path").agg(F.min("id").alias("source"), F.max("id").alias("last"))
    branches = paths.groupBy("kmer").agg(
        F.min("source").alias("lowest"), F.max("last").alias("highest"), F.count(F.lit(1)).alias("n_paths")
    )
    shared = branches.where("lowest < highest").select("kmer", "n_paths")
    repeated = stored(
        rows.join(paths.join(shared, "kmer").select("kmer", "path", "source", "n_paths"), ["kmer", "path"])
        .where("source < id or n_paths > 1")
        .select("id", "text_key", "start", "n", (F.col("source") < F.col("id")).alias("whole")),
        "repeated",
        folder,
    )

    span = F.collect_set(F.struct("start", "n")).alias("spans")  # repeated rows have the same spans
    undecided = repeated.where("not whole").groupBy("id", "text_key").agg(span)
    # Stored on its own, so that the shuffled texts are gone before the next ones are shuffled.
    compared = stored(_windows_of(texts.join(undecided, ["id", "text_key"]), size), "windows", folder)
    later = compared.withColumn("source", F.min("id").over(Window.partitionBy("window"))).where("source < id")
    return (
        repeated.where("whole").select("id", "text_key", "start", "n")
        .unionByName(later.select("id", "text_key", "start", F.lit(1).alias("n")))
        .groupBy("id", "text_key")
        .agg(span)
    )


def without_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the words that remain, joined by single spaces.

    A word goes if a window of ``size`` words that covers it also starts in a document with a
    smaller ``doc_id``; windows are those of the given texts, not of what is left.  ``docs`` has
    ``doc_id`` (an integer) and ``text``; other columns pass through, and three of these names
    (``n_words``, ``n_removed``, ``kept``) are replaced.  A null text has no words.  A null id
    counts as later than all others.  Rows with the same id never remove each other's words.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    id_name, key_name, spans_name = (unused(docs, name) for name in ("_id", "_key", "_spans"))
    keyed = docs.withColumns({id_name: F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)), key_name: F.xxhash64("text")})
    with scratch_folder(docs.sparkSession) as folder:
        removed = stored(_removed(keyed.select(F.col(id_name).alias("id"), F.col(key_name).alias("text_key"), "text"), size, folder), "removed")
    removed = removed.select(F.col("id").alias(id_name), F.col("text_key").alias(key_name), F.col("spans").alias(spans_name))
    return _without(keyed.join(removed, [id_name, key_name], "left").drop(id_name, key_name), spans_name, size)
