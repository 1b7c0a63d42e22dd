"""Exact top-k inner products by a three-phase uniform threshold.

Each vector is cut into slices of its dimensions, and each slice ranks the vectors by its own
part of the score.  First, every block of rows sends the k best of each slice's list; the k-th
best whole score among them is a safe cutoff, since the answer cannot be worse.  Second, a
score that reaches the cutoff has some slice with at least ``cutoff / slices`` of it, so each
block keeps the rows over that uniform threshold.  Third, their whole scores are summed
exactly and those below the cutoff go.

Queries and rows meet in blocks of thousands, as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4
ROWS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024
BLOCK = "dims int, ids binary, vectors binary, cutoffs binary"


def integer_vectors(rows: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector`` (array<double> of whole numbers): ``floor(scale * x)`` of each component.

    Vectors that are null or empty, or hold a null, NaN or infinite component, are left out.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")
    )


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed into matrices of at most ``size`` vectors of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            ids, cutoffs = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            flat, ends = batch.column(1).flatten().to_numpy(), np.cumsum(lengths)
            for dims in np.unique(lengths):
                own = np.flatnonzero(lengths == dims)
                for at in range(0, len(own), size):
                    some = own[at : at + size]
                    matrix = flat[(ends[some] - dims - (ends[0] - lengths[0]))[:, None] + np.arange(dims)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dims], pa.int32())]
                        + [pa.array([x.tobytes()], pa.binary()) for x in (ids[some], matrix, cutoffs[some])],
                        ["dims", "ids", "vectors", "cutoffs"],
                    )

    return rows.select("vec_id", "vector", "cutoff").mapInArrow(pack, BLOCK)


def _scored(row_blocks: DataFrame, query_blocks: DataFrame, k: int, final: bool) -> DataFrame:
    """(query_id, vec_id, score) of the rows that each block sends: local lists, or all that may reach the cutoff."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, ids, vectors, q_ids, q_vectors, cutoffs in zip(*(c.to_pylist() for c in batch.columns)):
                ids, q_ids = np.frombuffer(ids, np.int64), np.frombuffer(q_ids, np.int64)
                x, q = (np.frombuffer(v, np.float64).reshape(-1, dims) for v in (vectors, q_vectors))
                cuts = np.array_split(np.arange(dims), SLICES)
                parts = [q[:, c] @ x[:, c].T for c in cuts]  # whole numbers below 2**53: exact
                others = q_ids[:, None] != ids[None, :]
                sent = np.zeros(others.shape, bool)
                if final:
                    cutoff = np.frombuffer(cutoffs, np.float64)[:, None]
                    for part in parts:
                        sent |= part >= cutoff / len(parts)
                    total = sum(parts)
                    sent &= total >= cutoff
                else:
                    total = sum(parts)
                    best = min(k + 1, len(ids))  # one more, as the query itself may be among them
                    for part in parts:
                        top = np.argpartition(part, len(ids) - best, axis=1)[:, len(ids) - best :]
                        np.put_along_axis(sent, top, True, axis=1)
                    # Only a block's k best whole scores can be among the k best of all.
                    total = np.where(sent & others, total, -np.inf)
                    top = np.argpartition(total, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)) :]
                    sent = np.zeros(others.shape, bool)
                    np.put_along_axis(sent, top, True, axis=1)
                    sent &= total > -np.inf
                at_q, at_x = np.nonzero(sent & others)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[at_q]), pa.array(ids[at_x]), pa.array(total[at_q, at_x].astype(np.int64))],
                    ["query_id", "vec_id", "score"],
                )

    q = query_blocks.select(F.col("dims").alias("q_dims"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("cutoffs").alias("q_cutoffs"))
    # Vectors mostly have one length, so blocks are dealt over all tasks and meet a copy of the queries in each.
    parts = int(row_blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = row_blocks.drop("cutoffs").withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).repartition(parts, "part")
    copies = q.withColumn("q_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # Spark takes the copies for small, as it counts neither their number nor the size of a matrix; a broadcast would fill the driver.
    met = dealt.join(copies.hint("merge"), (F.col("part") == F.col("q_part")) & (F.col("dims") == F.col("q_dims")))
    met = met.drop("q_dims", "part", "q_part")
    found = met.mapInArrow(score, "query_id long, vec_id long, score long")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def top_k(rows: DataFrame, is_query: F.Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows: ``query_id, rank, vec_id, score``.

    ``rows`` has ``vec_id`` (long) and ``vector`` (whole numbers as array<double>, products
    below 2**53); ``is_query`` picks the queries.  Ties go to the smaller ``vec_id``; a query with fewer
    than ``k`` partners returns them all.  Only vectors of the same length are compared, and
    rows with the query's own id never are.  Rows with a null id take no part.  Rows that share an id
    count as one partner or query, with the highest of their scores.
    """
    rows = rows.where(F.col("vec_id").isNotNull())
    queries = rows.where(is_query)
    n_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    lowest = F.lit(float("-inf"))
    row_blocks = _blocks(rows.withColumn("cutoff", lowest), ROWS_PER_BLOCK)
    local = _scored(row_blocks, _blocks(queries.withColumn("cutoff", lowest).repartition(n_blocks), QUERIES_PER_BLOCK), k, False)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = (
        local.withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") == k)
        .select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("cutoff"))
    )
    bounded = queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest))
    sent = _scored(row_blocks, _blocks(bounded.repartition(n_blocks), QUERIES_PER_BLOCK), k, True)
    return (
        sent.withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
