"""Refresh failure risk: exact history features, held-out accuracy and the per-dataset score."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

from table_checks import assert_same_rows

from sheaf.operators.refresh_risk import (
    daily_outcomes,
    history_features,
    holdout_auc,
    refresh_failure_risk,
)
from sheaf.tables import BI_DATASETS, REFRESH_RUNS, read_table

DAY0 = dt.datetime(2025, 1, 1)
EPOCH_DAY = (DAY0.date() - dt.date(1970, 1, 1)).days


def run(rid, ds, day, hour, status, ws="w1"):
    start = DAY0 + dt.timedelta(days=day, hours=hour)
    end = None if status == "Unknown" else start + dt.timedelta(minutes=5)
    return (rid, ws, ds, "Scheduled", start, end, status, None)


# Made-up refresh history with odd rows: a repeated run, a run still going, a cancelled
# run, a run without a dataset id and a run that ends just after midnight.
ODD_RUNS = [
    run("r1", "a", 0, 1, "Completed"),
    run("r1", "a", 0, 1, "Completed"),
    run("r2", "a", 0, 2, "Failed"),
    run("r3", "a", 3, 2, "Completed"),
    run("r4", "a", 9, 2, "Failed"),
    run("r5", "a", 40, 2, "Completed"),
    run("r6", "a", 40, 3, "Unknown"),
    run("r7", "a", 41, 3, "Cancelled"),
    run("r8", None, 1, 2, "Failed"),
    run("r9", "b", 2, 23.96, "Completed"),
    run("r10", "b", 5, 1, "Completed"),
]


def brute_force_features(rows):
    """Per (dataset, day) including each dataset's next day: counts before it and some rates."""
    seen = {}
    for rid, ws, ds, _, _, end, status, _ in rows:
        if ds is None or end is None or status not in ("Completed", "Failed"):
            continue
        seen[rid] = (ws, ds, (end.date() - dt.date(1970, 1, 1)).days, status == "Failed")
    days = defaultdict(lambda: [0, 0])
    for ws, ds, d, failed in seen.values():
        days[(ws, ds, d)][0] += 1
        days[(ws, ds, d)][1] += int(failed)
    out = []
    for ws, ds in {(k[0], k[1]) for k in days}:
        mine = sorted((k[2], v) for k, v in days.items() if k[:2] == (ws, ds))
        for d, _ in mine + [(mine[-1][0] + 1, None)]:
            before = [(e, v) for e, v in mine if e < d]
            week = [v for e, v in before if e >= d - 7]
            runs_all, fails_all = sum(v[0] for _, v in before), sum(v[1] for _, v in before)
            runs_7, fails_7 = sum(v[0] for v in week), sum(v[1] for v in week)
            failed_days = [e for e, v in before if v[1] > 0]
            since = d - max(failed_days) if failed_days else 0
            out.append(
                (
                    ds,
                    d,
                    runs_all,
                    fails_all,
                    (fails_7 + 1.0) / (runs_7 + 2.0),
                    (fails_all + 1.0) / (runs_all + 2.0),
                    math.log1p(since),
                    0.0 if failed_days else 1.0,
                )
            )
    return out


def test_history_features_match_brute_force(spark):
    runs = spark.createDataFrame(ODD_RUNS, REFRESH_RUNS)
    got = history_features(daily_outcomes(runs)).select(
        "dataset_id",
        "day_num",
        "runs_before",
        "failures_before",
        "rate_7d",
        "rate_all",
        "log_days_since_failure",
        "never_failed",
    )
    assert_same_rows([tuple(r) for r in got.collect()], brute_force_features(ODD_RUNS))


def synthetic_history(n_datasets=40, n_days=150, seed=7):
    """Made-up runs: each dataset has a base failure rate and spells of repeated failure."""
    rng = random.Random(seed)
    rows, rid = [], 0
    for k in range(n_datasets):
        base = rng.choice([0.02, 0.05, 0.2, 0.5])
        outage = 0
        for day in range(n_days):
            if outage == 0 and rng.random() < 0.03:
                outage = rng.randint(4, 10)
            p = 0.9 if outage > 0 else base
            outage = max(0, outage - 1)
            for _ in range(rng.randint(1, 4)):
                rid += 1
                status = "Failed" if rng.random() < p else "Completed"
                rows.append(run(f"q{rid}", f"d{k}", day, rng.randint(0, 22), status))
    return rows


def test_holdout_auc_beats_chance_and_the_plain_rate(spark):
    runs = spark.createDataFrame(synthetic_history(), REFRESH_RUNS)
    scores = holdout_auc(runs, cutoff_day=EPOCH_DAY + 110)
    assert scores["model_auc"] > 0.75, scores
    assert scores["model_auc"] >= scores["rate_auc"] - 0.01, scores


def test_score_per_dataset(spark):
    rows = synthetic_history(n_datasets=6, n_days=60, seed=3)
    # a made-up dataset that always fails and one that never does
    rows += [run(f"bad{i}", "bad", i, 1, "Failed") for i in range(30)]
    rows += [run(f"good{i}", "good", i, 1, "Completed") for i in range(30)]
    runs = spark.createDataFrame(rows, REFRESH_RUNS)
    datasets = spark.createDataFrame(
        [("bad", "w1", "ws", "Bad model", True, None, None), ("good", "w1", "ws", "Good model", True, None, None)],
        BI_DATASETS,
    )
    got = {r["dataset_id"]: r for r in refresh_failure_risk(runs, datasets).collect()}
    assert set(got) == {f"d{k}" for k in range(6)} | {"bad", "good"}
    assert got["bad"]["name"] == "Bad model" and got["d0"]["name"] is None
    assert got["bad"]["n_decided"] == 30 and got["bad"]["n_failed"] == 30
    assert got["good"]["n_failed"] == 0
    assert got["bad"]["last_day"] == (DAY0 + dt.timedelta(days=29)).date()
    assert all(0.0 < r["failure_score"] < 1.0 for r in got.values())
    assert got["bad"]["failure_score"] > 0.8 > 0.2 > got["good"]["failure_score"]


def test_score_on_given_tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(base, "refresh_runs.parquet")):
        base = os.path.join(data_root, "sf0.001")
    runs = read_table(spark, base, "refresh_runs")
    got = refresh_failure_risk(runs, read_table(spark, base, "bi_datasets")).collect()
    keys = [(r["workspace_id"], r["dataset_id"]) for r in got]
    assert len(keys) == len(set(keys))
    want = {
        (r["workspace_id"], r["dataset_id"])
        for r in daily_outcomes(runs).select("workspace_id", "dataset_id").distinct().collect()
    }
    assert set(keys) == want
    assert all(0.0 <= r["failure_score"] <= 1.0 for r in got)
