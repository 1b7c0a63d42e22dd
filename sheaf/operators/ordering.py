"""Order-dependent operators that never put a whole group into one task.

A window partitioned only by a sheet or a parent puts that whole group into a single task,
and one sheet or parent may hold a large share of all rows.  These helpers split each group
into fixed-width buckets of its order key, run the window inside each bucket, reduce every
bucket to a one-row summary, run the cross-bucket part of the window on that small summary,
and join the carried value back.  Every shuffle is on (group, bucket), so no task receives
more than one bucket of a group.

The bucket is ``floor(order / width)`` of the first, numeric order column, so the rows of a
bucket are contiguous in the group's order and a bucket never holds more than ``width``
distinct order values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.session import cut_lineage

DEFAULT_BUCKET_WIDTH = 1 << 16


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def dense_position(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    out: str,
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: 1-based position of each row within ``keys`` ordered by ``order_cols``.

    The order columns must be unique within each group; the first one must be numeric and
    picks the bucket.
    """
    keys = list(keys)
    order_cols = list(order_cols)
    b = "_pos_bucket"
    with_b = df.withColumn(b, _bucket(order_cols[0], width))
    inner = with_b.withColumn(
        "_pos_inner", F.row_number().over(Window.partitionBy(*keys, b).orderBy(*order_cols))
    )
    sizes = inner.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_pos_n"))
    offsets = sizes.withColumn(
        "_pos_offset",
        F.coalesce(
            F.sum("_pos_n").over(
                Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_pos_n")
    return (
        inner.join(offsets, keys + [b], "left")
        .withColumn(out, (F.col("_pos_offset") + F.col("_pos_inner")).cast("long"))
        .drop(b, "_pos_inner", "_pos_offset")
    )


def last_earlier(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket_col: str,
    values: dict[str, Column],
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """For each ``name -> expr`` add ``name``: the last non-NULL ``expr`` of a strictly earlier row.

    Rows are ordered within ``keys`` by ``order_cols`` (unique within a group); the first
    order column ``bucket_col`` must be numeric and picks the bucket.  To carry the previous
    row's value even when it is NULL, wrap it in a struct.
    """
    keys = list(keys)
    order_cols = list(order_cols)
    b = "_le_bucket"
    tmp = {name: f"_le_v_{i}" for i, name in enumerate(values)}
    base = df.withColumn(b, _bucket(bucket_col, width)).withColumns({tmp[name]: expr for name, expr in values.items()})
    inside = Window.partitionBy(*keys, b).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    within = base.withColumns({f"_le_in_{tmp[name]}": F.last(tmp[name], ignorenulls=True).over(inside) for name in values})
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    summary = within.groupBy(*keys, b).agg(
        *[F.max_by(F.col(tmp[name]), F.when(F.col(tmp[name]).isNotNull(), order_struct)).alias(tmp[name])
          for name in values]
    )
    across = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *keys, b, *[F.last(tmp[name], ignorenulls=True).over(across).alias(f"_le_c_{tmp[name]}") for name in values]
    )
    joined = within.join(carried, keys + [b], "left")
    joined = joined.withColumns(
        {name: F.coalesce(F.col(f"_le_in_{tmp[name]}"), F.col(f"_le_c_{tmp[name]}")) for name in values}
    )
    drop = [b] + [c for name in values for c in (tmp[name], f"_le_in_{tmp[name]}", f"_le_c_{tmp[name]}")]
    return joined.drop(*drop)


def rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 1-based position within ``keys`` ordered by ``order_cols`` (any sortable types).

    The rows are range-partitioned on (keys, order) from a sample, so a group may span
    several partitions and no partition holds more than its share of all rows.  Each
    partition ranks its slice of a group locally; a per-(group, partition) count summary
    gives the offsets of earlier partitions.  The order columns must be unique within a group.
    """
    keys = list(keys)
    order_cols = list(order_cols)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: each new range shuffle would draw its own boundaries, and counts and ranks
    # must speak of the same partitions.
    ranged = cut_lineage(
        df.repartitionByRange(n, *[F.col(c) for c in keys + order_cols]).withColumn("_rk_pid", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_rk_local", F.row_number().over(Window.partitionBy(*keys, "_rk_pid").orderBy(*order_cols))
    )
    counts = local.groupBy(*keys, "_rk_pid").agg(F.count(F.lit(1)).alias("_rk_n"))
    offsets = counts.select(
        *keys,
        "_rk_pid",
        F.coalesce(
            F.sum("_rk_n").over(Window.partitionBy(*keys).orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_rk_off"),
    )
    return (
        local.join(offsets, keys + ["_rk_pid"])
        .withColumn(out, (F.col("_rk_off") + F.col("_rk_local")).cast("long"))
        .drop("_rk_pid", "_rk_local", "_rk_off")
    )
