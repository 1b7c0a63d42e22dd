"""Operations queries: refresh history, data-source matching, grants and credential expiry."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators import monitoring as M
from sheaf.operators import refresh_series
from sheaf.session import cut_lineage
from sheaf.sources.sinks import output_root, write_days, write_report
from sheaf.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "refresh_runs")


def _datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bi_datasets")


def latest_run_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset and UTC day, the run that ended last."""
    return M.latest_run_per_day(_runs(spark, base_dir))


def run_error_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error code and description of every distinct failed run."""
    return M.run_error_details(_runs(spark, base_dir))


def refreshable_dataset_selection(
    spark: SparkSession, base_dir: str, workspaces: Sequence[str] = (), refreshable_only: bool = True
) -> DataFrame:
    """Datasets of the chosen workspaces (all by default), refreshable ones only by default."""
    chosen = M.select_datasets(_datasets(spark, base_dir), workspaces, refreshable_only)
    return chosen.select("dataset_id", "workspace_id", "workspace_name", "name")


def latest_finished_day(runs: DataFrame) -> dt.date:
    """The last UTC day on which any run ended (a one-row aggregate)."""
    row = runs.agg(F.max(F.to_date("end_time")).alias("d")).first()
    return row["d"]


def failed_refresh_report(
    spark: SparkSession,
    base_dir: str,
    day: dt.date | None = None,
    workspaces: Sequence[str] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Failed refreshes of ``day`` (default: the last day any run ended); writes a stamped report if non-empty."""
    runs = _runs(spark, base_dir)
    day = day or latest_finished_day(runs)
    report = M.failed_refresh_report(_datasets(spark, base_dir), runs, day, workspaces)
    folder = out_dir or f"{output_root(spark)}/failed_refresh_report"
    write_report(report, folder, f"failed_refreshes_{day:%Y%m%d}", dt.datetime.now(dt.timezone.utc))
    return report


def failed_refresh_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The failed-refresh report of every day, written partitioned by day (a rerun replaces its days)."""
    runs = _runs(spark, base_dir)
    report = cut_lineage(M.failed_refresh_backfill(_datasets(spark, base_dir), runs))
    path = out_dir or f"{output_root(spark)}/failed_refresh_backfill"
    write_days(report, path, M.finished_runs(runs))
    return report


def dataset_refresh_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset: run counts, failure rate, mean duration and last finished status."""
    return M.dataset_refresh_health(_runs(spark, base_dir), _datasets(spark, base_dir))


def refresh_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile duration of completed refreshes per dataset."""
    return M.refresh_duration_quantiles(_runs(spark, base_dir))


def approx_failing_datasets_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: failed runs and an estimate of distinct failing datasets."""
    return M.approx_failing_datasets_per_day(_runs(spark, base_dir))


def _matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.match_connections(_datasets(spark, base_dir), read_table(spark, base_dir, "gateway_sources"))


def connection_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dataset and gateway data sources on the same server and database, or the same path."""
    return _matches(spark, base_dir)


def gateway_binding_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset and gateway, the matching source ids and the bind request body."""
    return M.binding_sets(_matches(spark, base_dir))


def unmatched_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasets without sources, or whose sources match no gateway source."""
    return M.unmatched_datasets(_datasets(spark, base_dir), _matches(spark, base_dir))


def gateway_source_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gateway: sources, unusable details, matched sources and datasets served."""
    return M.gateway_source_coverage(read_table(spark, base_dir, "gateway_sources"), _matches(spark, base_dir))


def failures_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gateway sources behind the failed refreshes of each day."""
    datasets, sources = read_table(spark, base_dir, "bi_datasets"), read_table(spark, base_dir, "gateway_sources")
    alike = M.alike_sources(sources)
    firsts = alike.select(F.col("first_gateway").alias("gateway_id"), F.col("first_source").alias("source_id")).distinct()
    matches = M.match_connections(datasets, sources.join(firsts, ["gateway_id", "source_id"], "left_semi"))
    return M.failures_by_source(latest_run_per_day(spark, base_dir), datasets, sources, matches, alike)


def grant_plan(spark: SparkSession, base_dir: str, principals: Sequence[str] | None = None) -> DataFrame:
    """User grants on every gateway and Read grants on every source for each principal."""
    if principals is None:
        names = read_table(spark, base_dir, "grant_log").select("identifier").distinct()
    else:
        names = spark.createDataFrame([(p,) for p in principals], "identifier string")
    return M.plan_grants(names, read_table(spark, base_dir, "gateway_sources"))


def access_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of each attempted grant and whether the principal is on the source's user list."""
    return M.audit_access(read_table(spark, base_dir, "grant_log"), read_table(spark, base_dir, "source_users"))


def credential_expiry_notices(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    notify: int = 3,
    recent: int = 3,
) -> DataFrame:
    """Password status, day counts and notice text of every local admin account."""
    return M.expiry_status(read_table(spark, base_dir, "logon_accounts"), as_of, notify, recent)


def expiring_accounts_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host (case-insensitive), accounts by password status."""
    return M.accounts_by_host(credential_expiry_notices(spark, base_dir))


def refresh_failure_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset: a learned chance that its next refresh fails, with its finished history."""
    from sheaf.operators.refresh_risk import refresh_failure_risk as score

    return score(_runs(spark, base_dir), _datasets(spark, base_dir))


def refresh_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unbroken series of failed refreshes, how long it lasted and when the dataset recovered."""
    return refresh_series.outages(_runs(spark, base_dir))


def refresh_concurrency_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the most refreshes that ran at the same time, and when."""
    return refresh_series.concurrency_peaks(_runs(spark, base_dir))


def refresh_error_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which faults recur, how often and in how many datasets."""
    return refresh_series.error_patterns(_runs(spark, base_dir))


def source_access_gaps(spark: SparkSession, base_dir: str, principals: Sequence[str] | None = None) -> DataFrame:
    """Gateway sources that a principal (default: all of the grant log) still cannot read."""
    log = read_table(spark, base_dir, "grant_log")
    names = log if principals is None else spark.createDataFrame([(p,) for p in principals], "identifier string")
    return M.access_gaps(names, read_table(spark, base_dir, "gateway_sources"), read_table(spark, base_dir, "source_users"), log)


def dataset_takeover_plan(
    spark: SparkSession, base_dir: str, workspaces: Sequence[str] = (), out_dir: str | None = None
) -> DataFrame:
    """Requests that take over the datasets of the chosen workspaces; writes a report of those that match no gateway."""
    chosen = M.select_datasets(_datasets(spark, base_dir), workspaces, refreshable_only=False)
    matches = M.match_connections(chosen, read_table(spark, base_dir, "gateway_sources"))
    folder = out_dir or f"{output_root(spark)}/dataset_takeover"
    write_report(M.unmatched_datasets(chosen, matches), folder, "skipped_datasets", dt.datetime.now(dt.timezone.utc))
    return M.takeover_requests(chosen, matches)
