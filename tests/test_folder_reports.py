"""Folder sizes, the log snapshot and take-over requests."""

from __future__ import annotations

import datetime as dt

from sheaf.jobs import inventory, monitoring
from sheaf.operators import inventory as V
from sheaf.operators import monitoring as M
from sheaf.tables import read_table
from table_checks import assert_same_rows, spark_rows


def test_folder_sizes_equal_a_plain_sum(spark, data_root):
    files = read_table(spark, f"{data_root}/sf0.001", "file_entries")
    rows = files.select("root", "path", "is_dir", "size", "modified").collect()
    roots, sizes, times = {r.root for r in rows}, {}, {}
    for r in rows:
        if not r.is_dir:
            sizes[r.path] = max(sizes.get(r.path, 0), r.size or 0)
            times[r.path] = max(times.get(r.path, r.modified), r.modified)
    want = {r.path: [0, 0, 0, 0, None] for r in rows if r.is_dir}
    for path, size in sizes.items():
        parts = path.split("/")
        for i in range(1, len(parts)):
            own = i == len(parts) - 1
            t = want.setdefault("/".join(parts[:i]), [0, 0, 0, 0, None])
            t[:] = t[0] + 1, t[1] + size, t[2] + own, t[3] + own * size, max(t[4] or times[path], times[path])
    inside = {f: t for f, t in want.items() if any(f == r or f.startswith(r + "/") for r in roots)}
    assert_same_rows(spark_rows(V.folder_sizes(files)), [(f, *t) for f, t in inside.items()])


def test_snapshot_rerun_replaces_only_its_day(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = inventory.gateway_log_snapshot(spark, base)
    assert len({(r.day, r.root, r.path) for r in got.collect()}) == got.count()
    for as_of in (dt.datetime(2025, 12, 25, 12, tzinfo=dt.timezone.utc), inventory.DEFAULT_AS_OF):
        want = inventory.recent_log_files(spark, base, as_of).select("root", "path").distinct()
        assert_same_rows(spark_rows(got.where(got.day == as_of.date()).select("root", "path")), spark_rows(want))


def test_takeover_requests_in_order(spark):
    datasets = spark.createDataFrame([("d", "w"), ("e", "w")], "dataset_id string, workspace_id string")
    matches = spark.createDataFrame([("d", "g", "t"), ("d", "g", "s")], "dataset_id string, gateway_id string, source_id string")
    got = M.takeover_requests(datasets, matches).orderBy("dataset_id", "seq").collect()
    assert [(r.dataset_id, r.seq, r.request, r.source_id) for r in got] == [
        ("d", 1, "take_over", None), ("d", 2, "bind", None), ("d", 3, "credentials", "s"), ("d", 4, "credentials", "t"),
        ("e", 1, "take_over", None),
    ]
    assert got[0].url == "groups/w/datasets/d/Default.TakeOver" and got[2].url == "gateways/g/datasources/s"


def test_access_gaps_ignore_case_and_include_untried_sources(spark):
    sources = spark.createDataFrame([("g", "s", "S", "Sql"), ("g", "t", "T", "File")], "gateway_id string, source_id string, name string, source_type string")
    users = spark.createDataFrame([("g", "s", "APP")], "gateway_id string, source_id string, identifier string")
    log = spark.createDataFrame(
        [("g", "s", "app", dt.datetime(2025, 1, 1), None, None), ("g", "t", "Other", dt.datetime(2025, 1, 2), "no", None)],
        "gateway_id string, source_id string, identifier string, attempted_at timestamp, grant_error string, verify_error string",
    )
    got = M.access_gaps(log, sources, users, log).select("identifier", "source_id", "status")
    assert_same_rows(spark_rows(got), [("app", "t", "not_tried"), ("other", "s", "not_tried"), ("other", "t", "warning")])


def test_jobs_run_on_the_tables(spark, data_root):
    base = f"{data_root}/sf0.001"
    assert monitoring.dataset_takeover_plan(spark, base).count() >= read_table(spark, base, "bi_datasets").select("dataset_id").distinct().count()
    assert set(monitoring.source_access_gaps(spark, base).columns) >= {"identifier", "last_attempt", "status"}
