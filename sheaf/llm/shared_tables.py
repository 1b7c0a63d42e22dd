"""Intermediate tables in the cluster's shared folder, and bounded samples of labelled rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.session import ensure_checkpoint_dir


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the cluster's shared folder, deleted with its tables when the block ends.

    A table that is read later must be stored elsewhere before that.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Python tasks started in the block take at most ``size`` bytes of rows at once, so long texts don't fill their memory."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def keyed_table(df: DataFrame, key: str, name: str, folder: str) -> Iterator[DataFrame]:
    """``df`` written once to ``folder`` in buckets of ``key``: joins on ``key`` read it in place, without a shuffle of it.

    The table is known to the catalog until the block ends.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.option("compression", "zstd").option("path", f"{folder}/{table}")
    with small_batches(spark):
        writer.bucketBy(buckets, key).saveAsTable(table)
    spark.sparkContext._jvm.System.gc()
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` once to ``folder``, by default that of ``spark.checkpoint.dir``, and return a reader of it.

    The rows are computed a single time and survive the loss of any executor.  Spark deletes the
    shuffle files behind them when the driver collects garbage, which is asked for here because
    a driver with little work of its own may not do so for half an hour.
    """
    path = f"{folder or ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled_ids(labels: DataFrame, label: str, per_value: int) -> DataFrame:
    """At most ``per_value`` distinct ids (``doc_id``, ``label``) of each value 0 and 1 of ``label``.

    Ids are taken in hash order, so the sample is the same on every run and at most
    ``2 * per_value`` rows long.
    """
    rows = labels.select("doc_id", label).dropna()
    parts = [
        rows.where(F.col(label) == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_value)
        for value in (0, 1)
    ]
    return parts[0].unionByName(parts[1])


def one_text_each(docs: DataFrame, ids: DataFrame, label: str) -> DataFrame:
    """``text`` and ``label`` for each row of ``ids`` that ``docs`` has; of a repeated id's texts, the first in order."""
    found = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    return found.groupBy("doc_id", label).agg(F.min("text").alias("text")).select("text", label)


def labelled_texts(docs: DataFrame, ids: DataFrame, label: str, longest: int = 20_000) -> tuple[list[str], list[int]]:
    """Texts and labels of the documents in ``ids``, a bounded sample.

    Texts over ``longest`` characters are left out and a repeated id gives one text, so the
    driver holds a bounded number of bytes.
    """
    drawn = one_text_each(docs.where(F.length("text") <= longest), ids, label)
    rows = drawn.orderBy(F.xxhash64("text"), "text").collect()
    return [r[0] for r in rows], [int(r[1]) for r in rows]
