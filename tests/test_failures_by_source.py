"""Failed refreshes by the gateway source that their datasets use."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from sheaf.jobs import monitoring
from sheaf.operators import monitoring as M
from table_checks import assert_same_rows, spark_rows


def test_only_known_datasets_and_days_with_a_failure_count(spark):
    day, later = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    at = [dt.datetime(2025, 1, 1, h) for h in range(5)]
    latest = spark.createDataFrame(
        [("w", "a", day, at[3], "Failed"), ("w", "b", day, at[2], "Failed"), ("w", "c", day, at[1], "Completed"),
         ("other", "a", day, at[0], "Failed"), ("w", "a", later, at[4], "Completed")],
        "workspace_id string, dataset_id string, day date, end_time timestamp, status string",
    )
    datasets = spark.createDataFrame([("w", d) for d in "abcd"], "workspace_id string, dataset_id string")
    sources = spark.createDataFrame([("g", s, "G", s.upper()) for s in "stu"], "gateway_id string, source_id string, gateway_name string, name string")
    matches = spark.createDataFrame(
        [("a", "g", "s"), ("b", "g", "s"), ("c", "g", "s"), ("d", "g", "s"), ("a", "g", "t"), ("c", "g", "u")],
        "dataset_id string, gateway_id string, source_id string",
    )
    want = [(day, "g", "s", "G", "S", 3, 2, at[2]), (day, "g", "t", "G", "T", 1, 1, at[3])]
    assert_same_rows(spark_rows(M.failures_by_source(latest, datasets, sources, matches)), want)


def test_job_equals_a_plain_count(spark, data_root):
    base = f"{data_root}/sf0.001"
    users = defaultdict(set)
    for m in monitoring.connection_matches(spark, base).collect():
        users[m.dataset_id].add((m.gateway_id, m.source_id))
    known = {(r.workspace_id, r.dataset_id) for r in spark.read.parquet(f"{base}/bi_datasets.parquet").collect()}
    counts = defaultdict(lambda: [0, 0])
    for r in monitoring.latest_run_per_day(spark, base).collect():
        for source in users[r.dataset_id] if (r.workspace_id, r.dataset_id) in known else ():
            counts[(r.day, *source)][0] += 1
            counts[(r.day, *source)][1] += r.status == "Failed"
    want = [(*key, n, failed) for key, (n, failed) in counts.items() if failed]
    got = monitoring.failures_by_source(spark, base).select("day", "gateway_id", "source_id", "n_datasets", "n_failed")
    assert want
    assert_same_rows(spark_rows(got), want)


def test_sources_of_one_connection_share_their_first_match(spark):
    sources = spark.createDataFrame(
        [("g", "s", '{"server": "A", "database": "d"}'), ("h", "t", '{"database": "D", "server": "a"}'), ("g", "u", '{"path": "p"}'),
         ("g", "v", "not json"), ("g", "w", None)],
        "gateway_id string, source_id string, connection_details string",
    )
    found = {r.source_id: (r.first_gateway, r.first_source) for r in M.alike_sources(sources).collect()}
    assert found == {"s": ("g", "s"), "t": ("g", "s"), "u": ("g", "u"), "v": ("g", "v"), "w": ("g", "v")}
