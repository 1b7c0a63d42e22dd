"""Queries whose result SQL can state are compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from table_checks import assert_same_rows, duck_rows, spark_rows
from sheaf.jobs import inventory, monitoring
from sheaf.operators import inventory as V
from sheaf.operators import monitoring as M

CASES = [
    ("latest_run_per_day", monitoring.latest_run_per_day, M.LATEST_RUN_PER_DAY_SQL, ["refresh_runs"]),
    (
        "dataset_refresh_health",
        monitoring.dataset_refresh_health,
        M.DATASET_REFRESH_HEALTH_SQL,
        ["refresh_runs", "bi_datasets"],
    ),
    ("inventory_volume_by_type", inventory.inventory_volume_by_type, V.INVENTORY_VOLUME_BY_TYPE_SQL, ["file_entries"]),
    ("duplicate_listed_paths", inventory.duplicate_listed_paths, V.DUPLICATE_LISTED_PATHS_SQL, ["file_entries"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql, tables):
    base = os.path.join(data_root, folder)
    got = job(spark, base)
    want = duck_rows(sql, base, tables)
    assert_same_rows(spark_rows(got), want)
