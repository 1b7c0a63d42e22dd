"""Outages, load peaks and error patterns of refresh runs, on runs made up for the test and against plain SQL."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from sheaf.jobs import monitoring
from sheaf.operators import refresh_series
from sheaf.tables import read_table
from table_checks import assert_same_rows, duck_rows, spark_rows

RUNS = (
    "request_id string, workspace_id string, dataset_id string, refresh_type string, start_time timestamp, "
    "end_time timestamp, status string, service_exception_json string"
)

#: Outages by a plain window over each dataset's whole history.
OUTAGES_SQL = """
WITH runs AS (SELECT DISTINCT * FROM refresh_runs WHERE status IN ('Completed', 'Failed') AND end_time IS NOT NULL),
series AS (SELECT *, count(*) FILTER (status = 'Completed') OVER (
    PARTITION BY workspace_id, dataset_id ORDER BY end_time, request_id, status
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS k FROM runs),
found AS (SELECT workspace_id, dataset_id, k, count(*) FILTER (status = 'Failed') AS n,
    min(end_time) FILTER (status = 'Failed') AS a, max(end_time) FILTER (status = 'Failed') AS b,
    max(end_time) FILTER (status = 'Completed') AS c FROM series GROUP BY ALL)
SELECT workspace_id, dataset_id, row_number() OVER (PARTITION BY workspace_id, dataset_id ORDER BY k), n, a, b, c,
    (epoch_us(c) - epoch_us(a)) / 1e6 FROM found WHERE n > 0
"""


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def test_outages_run_over_days_and_skip_other_states(spark):
    states = ["Failed", "Failed", "Cancelled", "Failed", "Completed", "Failed"]
    rows = [(str(i), "w", None, "", at(1 + i, 1), at(1 + i, 2), s, None) for i, s in enumerate(states)]
    got = refresh_series.outages(spark.createDataFrame(rows + rows[:1], RUNS))
    want = [
        ("w", None, 1, 3, at(1, 2), at(4, 2), at(5, 2), 4 * 86400.0),
        ("w", None, 2, 1, at(6, 2), at(6, 2), None, None),
    ]
    spark_got = [tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in got.collect()]
    assert_same_rows(spark_got, want)


def test_outages_equal_a_plain_window(spark, data_root):
    base = f"{data_root}/sf0.01"
    assert_same_rows(spark_rows(monitoring.refresh_outages(spark, base)), duck_rows(OUTAGES_SQL, base, ["refresh_runs"]))


@pytest.mark.parametrize("few", [0, 10_000])
def test_outages_are_the_same_for_datasets_with_few_and_many_runs(spark, monkeypatch, few):
    monkeypatch.setattr(refresh_series, "FEW_RUNS", few)  # with 0, the first dataset is worked on day by day
    ends = [at(1 + i // 4, 2 + i % 4) for i in range(80)]
    many = [("r", None, "d", "", None, e, "Completed" if i % 10 == 9 else "Failed", None) for i, e in enumerate(ends)]
    # Made up for the test: runs that end at once, one listed again, and one listed with another message.
    runs = [("b", "Failed", None), ("a", "Completed", None), ("a", "Completed", "{}"), ("b", "Failed", None), ("b", "Failed", "{}"), (None, "Failed", None)]
    odd = [(r, "w", "d", None, None, at(1, 2), s, e) for r, s, e in runs] + [("c", "w", "d", None, None, None, "Completed", None)]
    got = refresh_series.outages(spark.createDataFrame(many + many[:9] + odd, RUNS)).select("workspace_id", "outage_no", "n_failed", "outage_s")
    want = [(None, i + 1, 9, (ends[10 * i + 9] - ends[10 * i]).total_seconds()) for i in range(8)]
    assert_same_rows(spark_rows(got), want + [("w", 1, 1, 0.0), ("w", 2, 2, None)])


def test_one_shuffle_brings_the_runs_of_a_dataset_together(spark, data_root):
    found = monitoring.refresh_outages(spark, f"{data_root}/sf0.001")
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("+- Exchange hashpartitioning") <= 3  # the runs, and the sizes of datasets for two sums
    assert re.search(r"WHEN \(status#\d+ = Failed\) THEN service_exception_json", plan)  # completed runs travel without details


def test_peaks_equal_a_count_at_every_start(spark, data_root):
    base = f"{data_root}/sf0.001"
    runs = read_table(spark, base, "refresh_runs").distinct().where("end_time > start_time").collect()
    spans = [(r.start_time, r.end_time) for r in runs]
    # Runs made up for the test: one lasts three days, and one starts just as another ends.
    extra = [(at(1, 10), at(4, 0)), (at(1, 12), at(1, 13)), (at(1, 13), at(1, 14))]
    spans += [(a.replace(tzinfo=None), b.replace(tzinfo=None)) for a, b in extra]
    rows = [(str(i), "w", "d", "", a.replace(tzinfo=dt.timezone.utc), b.replace(tzinfo=dt.timezone.utc), "Failed", None) for i, (a, b) in enumerate(spans)]
    want, day = [], min(a for a, _ in spans).replace(hour=0, minute=0, second=0, microsecond=0)
    while day <= max(b for _, b in spans):
        own = [(a, b) for a, b in spans if b > day and a < day + dt.timedelta(days=1)]
        if own:
            moments = {max(a, day) for a, _ in own}
            peak, moment = min((-sum(a <= m < b for a, b in own), m) for m in moments)
            want.append((day.date(), len(own), -peak, moment))
        day += dt.timedelta(days=1)
    assert_same_rows(spark_rows(refresh_series.concurrency_peaks(spark.createDataFrame(rows, RUNS))), want)


def test_messages_that_differ_in_numbers_are_one_pattern(spark):
    texts = ['{"errorCode":"E","errorDescription":"row %d"}' % n for n in (12, 7045)] + ["{}", None]
    rows = [(str(i), "w", "d", "", at(1, i), None, "Failed", t) for i, t in enumerate(texts)]
    got = refresh_series.error_patterns(spark.createDataFrame(rows, RUNS)).select("error_code", "pattern", "n_runs", "n_datasets")
    assert_same_rows(spark_rows(got), [("E", "row #", 2, 1), (None, None, 1, 1), ("Unknown", "No details available", 1, 1)])
