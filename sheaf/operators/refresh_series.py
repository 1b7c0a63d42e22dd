"""Refresh runs as series in time: outages, load peaks and recurring faults."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.numbers import utc_date
from sheaf.operators.monitoring import RUN_COLUMNS, run_error_details

DATASET = ["workspace_id", "dataset_id"]
MICROS_PER_HOUR = 3_600_000_000
#: A task takes the runs of such a dataset at once, whatever share of all runs they are.
FEW_RUNS = 10_000


def _with_earlier_count(rows: DataFrame, counted: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``: how many earlier rows of the same dataset meet ``counted``.

    Days are counted side by side and only their totals are added up per dataset, so a dataset
    with a large share of all runs spreads over as many tasks as it has days.
    """
    hit = F.when(counted, 1).otherwise(0)
    keys = [*DATASET, "day"]
    before = Window.unboundedPreceding, -1
    totals = rows.groupBy(*keys).agg(F.sum(hit).alias("_n"))
    earlier_days = F.sum("_n").over(Window.partitionBy(*DATASET).orderBy("day").rowsBetween(*before))
    bases = totals.select(*[F.col(k).alias(f"_{k}") for k in keys], F.coalesce(earlier_days, F.lit(0)).alias("_base"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    in_day = F.sum(hit).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(*before))
    counts = rows.join(bases, same).withColumn(name, F.coalesce(in_day, F.lit(0)) + F.col("_base"))
    return counts.drop("_base", *[f"_{k}" for k in keys])


def _busy_datasets(runs: DataFrame) -> DataFrame:
    """Datasets with more runs than an even share of a shuffle partition, so there are fewer of them than partitions."""
    partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = runs.groupBy(*DATASET).agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum("n").alias("total"))
    share = F.greatest(F.col("total") / partitions, F.lit(FEW_RUNS))
    return sizes.crossJoin(F.broadcast(total)).where(F.col("n") > share).select(*[F.col(k).alias(f"_{k}") for k in DATASET])


def _outages_at_once(ended: DataFrame) -> DataFrame:
    """Numbered outages, from one shuffle and one sort that put all runs of a dataset in order.

    The row of an outage's last failed run becomes the outage.  A run that is listed again has the
    same place in the order, so the places from the first to the last failed run count each run once.
    """
    failed = F.col("status") == "Failed"
    order = ["end_time", "request_id", "status"]
    details = [c for c in RUN_COLUMNS if c not in order + DATASET]
    # Details only tell failed runs apart; how often a completed run is listed makes no difference.
    slim = ended.withColumns({c: F.when(failed, F.col(c)) for c in details})
    runs = Window.partitionBy(*DATASET).orderBy(*order, *details)
    so_far = runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = slim.withColumns({
        "place": F.dense_rank().over(runs).cast("long"),
        "starts": failed & ~F.lag(failed, 1, False).over(runs),
        "stops": failed & ~F.lead(failed, 1, False).over(runs),
        "recovered_at": F.lead("end_time").over(runs),
    })
    start = F.when(F.col("starts"), F.struct("place", "end_time"))
    numbered = placed.withColumns({
        "outage_no": F.count(start).over(so_far),
        "start": F.last(start, ignorenulls=True).over(so_far),
    })
    return numbered.where("stops").select(
        *DATASET,
        "outage_no",
        (F.col("place") - F.col("start.place") + 1).alias("n_failed"),
        F.col("start.end_time").alias("first_failed_at"),
        F.col("end_time").alias("last_failed_at"),
        "recovered_at",
    )


def _outages_by_day(ended: DataFrame) -> DataFrame:
    """The same outages, with the runs of a dataset spread over as many tasks as it has days.

    The failed runs of one outage, and the completed run after it, have the same number of completed
    runs before them, which is what groups them.
    """
    failed = F.col("status") == "Failed"
    by_day = ended.distinct().withColumn("day", utc_date(F.col("end_time")))
    series = _with_earlier_count(by_day, ~failed, ["end_time", "request_id", "status"], "series")
    found = series.groupBy(*DATASET, "series").agg(
        F.count_if(failed).alias("n_failed"),
        F.min(F.when(failed, F.col("end_time"))).alias("first_failed_at"),
        F.max(F.when(failed, F.col("end_time"))).alias("last_failed_at"),
        F.max(F.when(~failed, F.col("end_time"))).alias("recovered_at"),
    )
    found = found.where("n_failed > 0").withColumn("day", utc_date(F.col("first_failed_at")))
    numbered = _with_earlier_count(found, F.lit(True), ["series"], "earlier")
    return numbered.withColumn("outage_no", (F.col("earlier") + 1).cast("long"))


def outages(runs: DataFrame) -> DataFrame:
    """Unbroken series of failed runs of each dataset, with their length and the recovery that ended them.

    Only completed and failed runs with an end count, ordered by end, request and status.  Only
    datasets with a large share of all runs are worked on day by day, which takes several more shuffles.
    """
    ended = runs.select(*RUN_COLUMNS).where("status in ('Completed', 'Failed') and end_time is not null")
    busy = F.broadcast(_busy_datasets(runs))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in DATASET])
    lasted = (F.unix_micros("recovered_at") - F.unix_micros("first_failed_at")) / F.lit(1_000_000.0)
    columns = [*DATASET, "outage_no", "n_failed", "first_failed_at", "last_failed_at", "recovered_at", lasted.alias("outage_s")]
    return _outages_at_once(ended.join(busy, same, "left_anti")).select(*columns).unionByName(
        _outages_by_day(ended.join(busy, same, "left_semi")).select(*columns)
    )


def concurrency_peaks(runs: DataFrame) -> DataFrame:
    """Per UTC day: runs active on it, the most at one instant, and when that many were first active.

    Starts and ends are summed per instant, then added up within each hour on top of the total
    of all hours before.  The only window without a partition holds one row per hour of the calendar.
    """
    active = runs.select(*RUN_COLUMNS).distinct().where("end_time > start_time")
    active = active.select(F.unix_micros("start_time").alias("start"), F.unix_micros("end_time").alias("end"))
    first = utc_date(F.timestamp_micros("start"))
    last = utc_date(F.timestamp_micros(F.col("end") - 1))
    days = active.select(F.explode(F.sequence(first, last)).alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("n_runs"))

    changes = active.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")),
    )).alias("c")).select("c.*")
    # Every day also starts with an instant of its own, for runs carried over midnight.
    midnights = days.select((F.unix_date("day") * F.lit(24 * MICROS_PER_HOUR)).alias("at"), F.lit(0).alias("change"))
    instants = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    instants = instants.withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR))
    earlier = F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = instants.groupBy("hour").agg(F.sum("change").alias("change"))
    hours = hours.select("hour", F.coalesce(earlier, F.lit(0)).alias("carried"))
    within = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    levels = instants.join(hours, "hour").select("at", (within + F.col("carried")).alias("active"))
    highest = F.max(F.struct("active", (-F.col("at")).alias("sooner"))).alias("top")
    peaks = levels.groupBy(utc_date(F.timestamp_micros("at")).alias("day")).agg(highest)
    return days.join(peaks, "day").select(
        "day", "n_runs", F.col("top.active").alias("peak"), F.timestamp_micros(-F.col("top.sooner")).alias("peak_at")
    )


def error_patterns(runs: DataFrame) -> DataFrame:
    """Failed runs by error code and message, with every run of digits in the message read as '#'."""
    pattern = F.regexp_replace("error_description", "[0-9]+", "#")
    return run_error_details(runs, "start_time").groupBy("error_code", pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_distinct("dataset_id").alias("n_datasets"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
