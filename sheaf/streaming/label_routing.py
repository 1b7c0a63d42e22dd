"""Route each label file arriving in a hot folder exactly once.

Candidates are files directly in ``folder`` whose name starts with ``prefix`` and ends in
'.pdf' (or '.zpl' in thermal mode), both ignoring case.  Thermal mode sends an exact 'pdf'
ending to rendering, an exact 'zpl' ending to raw printing and other case forms to
'unprinted'; plain mode sends everything to the default printer.

Each micro-batch keeps the earliest listing of every path, drops paths routed by earlier
batches, and writes its rows to ``<sink>/batch_id=<n>/route=<route>``.  An earlier time that a
later batch lists for a routed path does not route it again: it goes to
``<sink>-earlier-times/batch_id=<n>``, and ``read_routed`` reports it.  A replayed batch overwrites
its own folders, so restarts neither lose nor repeat a routing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

THERMAL = "thermal"
PLAIN = "plain"


def label_candidates(entries: DataFrame, folder: str, prefix: str, mode: str) -> DataFrame:
    name = F.col("name")
    lower = F.lower(name)
    wanted = lower.endswith(".pdf")
    if mode == THERMAL:
        wanted = wanted | lower.endswith(".zpl")
    return entries.filter(
        (~F.col("is_dir")) & (F.col("dir") == F.lit(folder)) & lower.startswith(prefix.lower()) & wanted
    )


def route_of(name: Column, mode: str) -> Column:
    if mode == PLAIN:
        return F.lit("default")
    return F.when(name.endswith("pdf"), "render").when(name.endswith("zpl"), "raw").otherwise("unprinted")


def routed_rows(candidates: DataFrame, mode: str) -> DataFrame:
    """One row per path with its earliest listed modification time."""
    earliest = candidates.groupBy("path", "name").agg(F.min("modified").alias("modified"))
    return earliest.select("path", "name", route_of(F.col("name"), mode).alias("route"), "modified")


def _read_if_written(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _times_folder(sink: str) -> str:
    return f"{sink.rstrip('/')}-earlier-times"


def _router(sink: str, mode: str):
    def route_batch(batch: DataFrame, batch_id: int) -> None:
        rows = routed_rows(batch, mode)
        written = _read_if_written(batch.sparkSession, sink)
        if written is not None:
            done = written.filter(F.col("batch_id") < batch_id).select("path", F.col("modified").alias("known"))
            earlier = rows.join(done, "path").filter("modified < known or known is null and modified is not null")
            earlier.select("path", "modified").write.mode("overwrite").parquet(f"{_times_folder(sink)}/batch_id={batch_id}")
            rows = rows.join(done, "path", "left_anti")
        rows.write.mode("overwrite").partitionBy("route").parquet(f"{sink}/batch_id={batch_id}")

    return route_batch


def start_label_routing(
    entries: DataFrame, sink: str, checkpoint: str, folder: str, prefix: str = "label", mode: str = THERMAL
) -> StreamingQuery:
    if mode not in (THERMAL, PLAIN):
        raise ValueError(f"mode must be '{THERMAL}' or '{PLAIN}', not {mode!r}")
    return (
        label_candidates(entries, folder, prefix, mode)
        .writeStream.foreachBatch(_router(sink, mode))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName("label_routing")
        .start()
    )


def read_routed(spark: SparkSession, sink: str) -> DataFrame:
    """The routed rows written so far, each with its earliest listed time: ``path, name, route, modified``."""
    written = _read_if_written(spark, sink)
    if written is None:
        return spark.createDataFrame([], "path string, name string, route string, modified timestamp")
    times = _read_if_written(spark, _times_folder(sink))
    if times is None:
        return written.select("path", "name", "route", "modified")
    earliest = times.groupBy("path").agg(F.min("modified").alias("earlier"))
    return written.join(earliest, "path", "left").select("path", "name", "route", F.least("modified", "earlier").alias("modified"))


# the default thermal routing of the 'F:/spool/labels' hot folder, stated over the whole inventory
LABEL_ROUTING_SQL = """
SELECT path, name,
       CASE WHEN ends_with(name, 'pdf') THEN 'render' WHEN ends_with(name, 'zpl') THEN 'raw' ELSE 'unprinted' END AS route,
       min(modified) AS modified
FROM file_entries
WHERE NOT is_dir AND dir = 'F:/spool/labels' AND starts_with(lower(name), 'label')
  AND (ends_with(lower(name), '.pdf') OR ends_with(lower(name), '.zpl'))
GROUP BY path, name
"""
