"""Operations records: refresh history, data-source matching, access grants and credential expiry.

Per-group choices ("the run that ended last", "the latest attempt") are aggregates of a
struct ordered the way the choice is made, so Spark combines them map-side and a hot
dataset never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.numbers import utc_date
from sheaf.functions import json as J

RUN_COLUMNS = [
    "request_id",
    "workspace_id",
    "dataset_id",
    "refresh_type",
    "start_time",
    "end_time",
    "status",
    "service_exception_json",
]

MICROS_PER_DAY = 86_400_000_000
INVALID_PRINCIPAL = "PrincipalsAreInvalid"  # service error text of a refused grant to an unknown principal


def select_datasets(datasets: DataFrame, workspaces: Sequence[str] = (), refreshable_only: bool = True) -> DataFrame:
    """Datasets whose workspace id or name equals a listed value ignoring case (all when empty)."""
    out = datasets
    wanted = [w.lower() for w in workspaces]
    if wanted:
        out = out.filter(F.lower("workspace_id").isin(wanted) | F.lower("workspace_name").isin(wanted))
    if refreshable_only:
        out = out.filter(F.col("is_refreshable"))
    return out


def finished_runs(runs: DataFrame) -> DataFrame:
    """Runs that have ended, with ``day`` = the UTC date of ``end_time``."""
    return runs.filter(F.col("end_time").isNotNull()).withColumn("day", utc_date(F.col("end_time")))


def latest_run_per_day(runs: DataFrame) -> DataFrame:
    """Per (workspace_id, dataset_id, day) the run with the greatest end_time, then request_id.

    A max over a struct led by (end_time, request_id) picks the run; exact repeated rows
    collapse on their own.  The aggregate is combined map-side, so a dataset with a large
    share of all runs is pre-reduced in every task before the shuffle.
    """
    rest = [c for c in RUN_COLUMNS if c not in ("workspace_id", "dataset_id", "end_time", "request_id")]
    pick = F.max(F.struct("end_time", "request_id", *rest)).alias("_run")
    chosen = finished_runs(runs).groupBy("workspace_id", "dataset_id", "day").agg(pick)
    return chosen.select(
        "workspace_id",
        "dataset_id",
        "day",
        F.col("_run.request_id").alias("request_id"),
        F.col("_run.refresh_type").alias("refresh_type"),
        F.col("_run.start_time").alias("start_time"),
        F.col("_run.end_time").alias("end_time"),
        F.col("_run.status").alias("status"),
        F.col("_run.service_exception_json").alias("service_exception_json"),
    )


def parse_run_errors(runs: DataFrame, payload: str = "service_exception_json") -> DataFrame:
    """Add ``error_code`` and ``error_description`` parsed tolerantly from the payload.

    No payload: Unknown / No details available.  Invalid JSON: Unknown / Error parsing JSON.
    Valid JSON: its top-level errorCode and errorDescription, NULL when absent.
    """
    text = F.col(payload)
    v = J.parse(text, "errorCode", "errorDescription")
    missing = text.isNull() | (text == F.lit(""))
    bad = v.isNull()
    code = F.when(missing | bad, F.lit("Unknown")).otherwise(J.field(v, "errorCode"))
    desc = (
        F.when(missing, F.lit("No details available"))
        .when(bad, F.lit("Error parsing JSON"))
        .otherwise(J.field(v, "errorDescription"))
    )
    return runs.withColumns({"error_code": code, "error_description": desc})


def run_error_details(runs: DataFrame, *more: str) -> DataFrame:
    """Error code and description of every distinct failed run, with ``more`` of its columns."""
    failed = runs.select(*RUN_COLUMNS).distinct().filter(F.col("status") == F.lit("Failed"))
    return parse_run_errors(failed).select("request_id", "dataset_id", "error_code", "error_description", *more)


REPORT_COLUMNS = [
    "dataset_id",
    "dataset_name",
    "start_time",
    "end_time",
    "error_code",
    "error_description",
    "request_id",
    "refresh_type",
]


def failed_refreshes(datasets: DataFrame, latest: DataFrame) -> DataFrame:
    """Selected datasets whose chosen run failed; status is tested after the choice, so a later success clears it."""
    picked = datasets.select("dataset_id", "workspace_id", F.col("name").alias("dataset_name"))
    failed = latest.filter(F.col("status") == F.lit("Failed")).join(picked, ["dataset_id", "workspace_id"])
    return parse_run_errors(failed)


def failed_refresh_report(
    datasets: DataFrame, runs: DataFrame, day: dt.date, workspaces: Sequence[str] = ()
) -> DataFrame:
    """Refreshable datasets whose latest run that ended on UTC ``day`` failed."""
    chosen = select_datasets(datasets, workspaces, refreshable_only=True)
    on_day = runs.filter(
        (F.col("end_time") >= F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc)))
        & (F.col("end_time") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
    )
    return failed_refreshes(chosen, latest_run_per_day(on_day)).select(*REPORT_COLUMNS)


def failed_refresh_backfill(datasets: DataFrame, runs: DataFrame, workspaces: Sequence[str] = ()) -> DataFrame:
    """The failed-refresh report of every UTC day at once, keyed by (day, dataset_id)."""
    chosen = select_datasets(datasets, workspaces, refreshable_only=True)
    return failed_refreshes(chosen, latest_run_per_day(runs)).select("day", *REPORT_COLUMNS)


def dataset_refresh_health(runs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset over all distinct runs: counts, failure rate, mean duration, last finished status."""
    distinct = runs.select(*RUN_COLUMNS).distinct()
    completed = F.col("status") == F.lit("Completed")
    failed = F.col("status") == F.lit("Failed")
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    stats = distinct.groupBy("workspace_id", "dataset_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(completed).alias("n_completed"),
        F.count_if(failed).alias("n_failed"),
        F.avg(F.when(completed & F.col("end_time").isNotNull(), seconds)).alias("mean_duration_s"),
        F.max("end_time").alias("last_end_time"),
        F.max(F.when(F.col("end_time").isNotNull(), F.struct("end_time", "request_id", "status"))).alias("_last"),
    )
    names = datasets.select("dataset_id", "name")
    decided = F.col("n_completed") + F.col("n_failed")
    return stats.join(names, "dataset_id", "left").select(
        "workspace_id",
        "dataset_id",
        "name",
        F.col("n_runs").cast("long"),
        F.col("n_completed").cast("long"),
        F.col("n_failed").cast("long"),
        F.when(decided > 0, F.col("n_failed") / decided).cast("double").alias("failure_rate"),
        F.col("mean_duration_s").cast("double"),
        "last_end_time",
        F.col("_last.status").alias("last_status"),
    )


def refresh_durations(runs: DataFrame) -> DataFrame:
    """Distinct completed runs with ``duration_s``."""
    done = runs.select(*RUN_COLUMNS).distinct().filter(
        (F.col("status") == F.lit("Completed")) & F.col("end_time").isNotNull()
    )
    return done.withColumn(
        "duration_s", (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    )


def refresh_duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of refresh duration per dataset (mergeable sketch)."""
    q = F.percentile_approx("duration_s", [0.5, 0.95], accuracy)
    return (
        refresh_durations(runs)
        .groupBy("workspace_id", "dataset_id")
        .agg(F.count(F.lit(1)).alias("n_runs"), q.alias("_q"))
        .select(
            "workspace_id",
            "dataset_id",
            F.col("n_runs").cast("long"),
            F.col("_q")[0].alias("p50_s"),
            F.col("_q")[1].alias("p95_s"),
        )
    )


def approx_failing_datasets_per_day(runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact failed-run count and a HyperLogLog estimate of distinct failing datasets."""
    failed = finished_runs(runs.select(*RUN_COLUMNS).distinct().filter(F.col("status") == F.lit("Failed")))
    return failed.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("n_failed_runs"),
        F.approx_count_distinct("dataset_id", rsd).cast("long").alias("approx_datasets"),
    )


# --- data-source matching -------------------------------------------------------------


def connection_parts(details: Column, blank: str | None = "") -> dict[str, Column]:
    """server, database, path and validity of a connection-details JSON text.

    Absent or null values become ``blank`` ('' for matching, NULL for reporting).
    """
    keys = ("server", "database", "path")
    v = J.parse(details, *keys)
    ok = J.is_object(v)
    parts = {}
    for key in keys:
        value = J.field(v, key)
        parts[key] = F.when(ok, F.coalesce(value, F.lit(blank)) if blank is not None else value)
    parts["parsable"] = ok
    return parts


def dataset_sources(datasets: DataFrame) -> DataFrame:
    """One row per element of ``sources``: dataset_id, pos, source_type, connection parts."""
    exploded = datasets.select("dataset_id", F.posexplode("sources").alias("pos", "src"))
    parts = connection_parts(F.col("src.connection_details"))
    return exploded.select(
        "dataset_id",
        "pos",
        F.col("src.source_type").alias("source_type"),
        *[parts[k].alias(k) for k in ("server", "database", "path", "parsable")],
    )


def _gateway_side(gateway_sources: DataFrame) -> DataFrame:
    parts = connection_parts(F.col("connection_details"))
    return gateway_sources.select(
        "gateway_id", "source_id", *[parts[k].alias(k) for k in ("server", "database", "path", "parsable")]
    )


def match_connections(datasets: DataFrame, gateway_sources: DataFrame) -> DataFrame:
    """Distinct (dataset_id, gateway_id, source_id) pointing at the same server and database or path.

    The OR condition is split into two equi-joins on lower-cased keys (a join on an OR would
    be planned as a nested loop) and the results are unioned and de-duplicated.
    """
    ds = dataset_sources(datasets).filter(F.col("parsable"))
    gw = _gateway_side(gateway_sources).filter(F.col("parsable"))

    def keyed(df: DataFrame, cols: list[str]) -> DataFrame:
        cond = F.lit(True)
        for c in cols:
            cond = cond & (F.col(c) != F.lit(""))
        return df.filter(cond).select("*", *[F.lower(c).alias(f"_k_{c}") for c in cols])

    by_db = keyed(ds, ["server", "database"]).join(
        keyed(gw, ["server", "database"]).select("gateway_id", "source_id", "_k_server", "_k_database"),
        ["_k_server", "_k_database"],
    )
    by_path = keyed(ds, ["path"]).join(keyed(gw, ["path"]).select("gateway_id", "source_id", "_k_path"), ["_k_path"])
    cols = ["dataset_id", "gateway_id", "source_id"]
    return by_db.select(*cols).unionByName(by_path.select(*cols)).distinct()


def binding_sets(matches: DataFrame) -> DataFrame:
    """Per (dataset, gateway): sorted distinct source ids and the JSON body of the bind request."""
    grouped = matches.groupBy("dataset_id", "gateway_id").agg(F.sort_array(F.collect_set("source_id")).alias("source_ids"))
    return grouped.select(
        "dataset_id",
        "gateway_id",
        "source_ids",
        F.size("source_ids").cast("int").alias("n_sources"),
        F.to_json(
            F.struct(F.col("gateway_id").alias("gatewayObjectId"), F.col("source_ids").alias("datasourceObjectIds"))
        ).alias("body"),
    )


def unmatched_datasets(datasets: DataFrame, matches: DataFrame) -> DataFrame:
    """Datasets that cannot be bound: no sources at all, or sources that match nothing."""
    no_sources = datasets.filter(F.coalesce(F.size("sources"), F.lit(0)) <= 0).select(
        "dataset_id",
        "name",
        F.lit("no sources").alias("reason"),
        F.lit(None).cast("int").alias("pos"),
        *[F.lit(None).cast("string").alias(c) for c in ("source_type", "server", "database", "path")],
    )
    with_sources = datasets.filter(F.size("sources") > 0).join(
        matches.select("dataset_id").distinct(), "dataset_id", "left_anti"
    )
    exploded = with_sources.select("dataset_id", "name", F.posexplode("sources").alias("pos", "src"))
    parts = connection_parts(F.col("src.connection_details"), blank=None)
    no_match = exploded.select(
        "dataset_id",
        "name",
        F.lit("no match").alias("reason"),
        F.col("pos").cast("int"),
        F.col("src.source_type").alias("source_type"),
        parts["server"].alias("server"),
        parts["database"].alias("database"),
        parts["path"].alias("path"),
    )
    return no_sources.unionByName(no_match)


def gateway_source_coverage(gateway_sources: DataFrame, matches: DataFrame) -> DataFrame:
    """Per gateway: sources, unusable connection details, matched sources and datasets served."""
    parsable = connection_parts(F.col("connection_details"))["parsable"]
    base = gateway_sources.groupBy("gateway_id").agg(
        F.min("gateway_name").alias("gateway_name"),
        F.count(F.lit(1)).alias("n_sources"),
        F.count_if(~parsable).alias("n_unparsable"),
    )
    served = matches.groupBy("gateway_id").agg(
        F.count_distinct("source_id").alias("n_matched_sources"),
        F.count_distinct("dataset_id").alias("n_datasets"),
    )
    zero = F.lit(0).cast("long")
    return base.join(served, "gateway_id", "left").select(
        "gateway_id",
        "gateway_name",
        F.col("n_sources").cast("long"),
        F.col("n_unparsable").cast("long"),
        F.coalesce("n_matched_sources", zero).cast("long").alias("n_matched_sources"),
        F.coalesce("n_datasets", zero).cast("long").alias("n_datasets"),
    )


# --- access grants ---------------------------------------------------------------------


def alike_sources(gateway_sources: DataFrame) -> DataFrame:
    """Every gateway source with the first one of the same connection, ``first_gateway`` and ``first_source``.

    Datasets use either all sources of one connection or none of them.
    """
    parts = connection_parts(F.col("connection_details"))
    connection = F.when(parts["parsable"], F.struct(*[F.lower(parts[k]).alias(k) for k in ("server", "database", "path")]))
    sources = gateway_sources.groupBy("gateway_id", "source_id").agg(F.sort_array(F.collect_set(connection)).alias("connections"))
    firsts = sources.groupBy("connections").agg(F.min(F.struct("gateway_id", "source_id")).alias("first"))
    return sources.join(firsts, "connections").select(
        "gateway_id", "source_id", F.col("first.gateway_id").alias("first_gateway"), F.col("first.source_id").alias("first_source")
    )


def failures_by_source(
    latest: DataFrame, datasets: DataFrame, gateway_sources: DataFrame, matches: DataFrame, alike: DataFrame | None = None
) -> DataFrame:
    """Per day and gateway source with a failure: the datasets that use it, how many failed, and when first.

    ``latest`` has one run per dataset and day; a dataset counts on the days on which it has one.
    With ``alike`` (see ``alike_sources``), ``matches`` need only hold the first source of each
    connection, and the others take its counts.
    """
    known = datasets.select("workspace_id", "dataset_id").distinct()
    results = latest.select("workspace_id", "dataset_id", "day", "end_time", "status").join(known, ["workspace_id", "dataset_id"])
    failed = F.col("status") == "Failed"
    counted = (
        results.join(matches, "dataset_id")
        .groupBy("day", "gateway_id", "source_id")
        .agg(
            F.count(F.lit(1)).alias("n_datasets"),
            F.count_if(failed).alias("n_failed"),
            F.min(F.when(failed, F.col("end_time"))).alias("first_failed_at"),
        )
        .where("n_failed > 0")
    )
    if alike is not None:
        firsts = counted.withColumnsRenamed({"gateway_id": "first_gateway", "source_id": "first_source"})
        counted = firsts.join(alike, ["first_gateway", "first_source"]).drop("first_gateway", "first_source")
    names = gateway_sources.groupBy("gateway_id", "source_id").agg(
        F.min(F.struct("gateway_name", F.col("name").alias("source_name"))).alias("named")
    )
    return counted.join(names, ["gateway_id", "source_id"]).select(
        "day", "gateway_id", "source_id", "named.*", "n_datasets", "n_failed", "first_failed_at"
    )


def plan_grants(principals: DataFrame, gateway_sources: DataFrame) -> DataFrame:
    """Each principal as 'User' on every gateway and as 'Read' on every gateway data source.

    The result is the product of principals and sources by definition; Spark chooses from the
    sizes whether the principals are broadcast.
    """
    side = principals.select("identifier").distinct()
    gateways = gateway_sources.select("gateway_id").distinct()
    users = gateways.crossJoin(side).select(
        "identifier",
        "gateway_id",
        F.lit(None).cast("string").alias("source_id"),
        F.lit("App").alias("principal_type"),
        F.lit("User").alias("access"),
    )
    reads = gateway_sources.select("gateway_id", "source_id").crossJoin(side).select(
        "identifier", "gateway_id", "source_id", F.lit("App").alias("principal_type"), F.lit("Read").alias("access")
    )
    return users.unionByName(reads)


def latest_attempts(grant_log: DataFrame) -> DataFrame:
    """The latest grant attempt per (gateway, source, identifier), as the struct ``_a``."""
    order = F.struct(
        (-F.unix_micros("attempted_at")).alias("t"),
        F.col("grant_error").isNotNull().alias("ge_set"),
        F.coalesce("grant_error", F.lit("")).alias("ge"),
        F.col("verify_error").isNotNull().alias("ve_set"),
        F.coalesce("verify_error", F.lit("")).alias("ve"),
        F.col("grant_error").alias("grant_error"),
        F.col("verify_error").alias("verify_error"),
    )
    return grant_log.groupBy("gateway_id", "source_id", "identifier").agg(F.min(order).alias("_a"))


def grant_outcome(error: Column) -> Column:
    """'granted', 'skip' for a refusal of an unknown principal, or 'warning' for any other error."""
    return (
        F.when(error.isNull(), F.lit("granted"))
        .when(F.lower(error).contains(INVALID_PRINCIPAL.lower()), F.lit("skip"))
        .otherwise(F.lit("warning"))
    )


def audit_access(grant_log: DataFrame, source_users: DataFrame) -> DataFrame:
    """Latest attempt per (gateway, source, identifier), its grant outcome and its confirmation."""
    latest = latest_attempts(grant_log)
    rights = source_users.groupBy("gateway_id", "source_id", F.lower("identifier").alias("_who")).agg(
        F.min("access_right").alias("_right")
    )
    joined = latest.withColumn("_who", F.lower("identifier")).join(rights, ["gateway_id", "source_id", "_who"], "left")
    ve = F.col("_a.verify_error")
    verify_status = (
        F.when(ve.isNotNull(), F.lit("unverifiable"))
        .when(F.col("_right").isNotNull(), F.lit("confirmed"))
        .otherwise(F.lit("not_found"))
    )
    return joined.select(
        "gateway_id",
        "source_id",
        "identifier",
        grant_outcome(F.col("_a.grant_error")).alias("grant_status"),
        verify_status.alias("verify_status"),
        F.when(verify_status == F.lit("confirmed"), F.col("_right")).alias("access_right"),
    )


def access_gaps(
    principals: DataFrame, gateway_sources: DataFrame, source_users: DataFrame, grant_log: DataFrame
) -> DataFrame:
    """Gateway sources that a principal (ignoring case) cannot read, with the outcome of its last attempt."""
    lower = F.lower("identifier").alias("identifier")
    sources = gateway_sources.select("gateway_id", "source_id", F.col("name").alias("source_name"), "source_type")
    key = ["identifier", "gateway_id", "source_id"]
    missing = sources.crossJoin(principals.select(lower).dropna().distinct()).join(
        source_users.select(lower, "gateway_id", "source_id"), key, "left_anti"
    )
    tried = latest_attempts(grant_log.withColumn("identifier", F.lower("identifier")))
    outcome = F.when(F.col("_a").isNull(), "not_tried").otherwise(grant_outcome(F.col("_a.grant_error")))
    return missing.join(tried, key, "left").select(
        *key, "source_name", "source_type", F.timestamp_micros(-F.col("_a.t")).alias("last_attempt"), outcome.alias("status")
    )


def takeover_requests(datasets: DataFrame, matches: DataFrame) -> DataFrame:
    """The service requests that take over each dataset, bind it to its gateways and renew its credentials.

    ``seq`` orders a dataset's requests.  Requests are only listed, never sent, and no secret is in them.
    """
    base = F.concat(F.lit("groups/"), "workspace_id", F.lit("/datasets/"), "dataset_id")
    chosen = datasets.select("dataset_id", base.alias("base")).distinct()
    none = F.lit(None).cast("string")

    def requests(rows: DataFrame, step: int, name: str, method: str, url: Column, **known: Column) -> DataFrame:
        rest = [known.get(c, none).alias(c) for c in ("gateway_id", "source_id", "body")]
        return rows.select("dataset_id", F.lit(step).alias("step"), F.lit(name).alias("request"), F.lit(method).alias("method"), url.alias("url"), *rest)

    gateway, source = F.col("gateway_id"), F.col("source_id")
    binds = binding_sets(matches).join(chosen, "dataset_id")
    renewals = matches.join(chosen, "dataset_id")
    rows = (
        requests(chosen, 1, "take_over", "POST", F.concat("base", F.lit("/Default.TakeOver")))
        .unionByName(requests(binds, 2, "bind", "POST", F.concat("base", F.lit("/Default.BindToGateway")), gateway_id=gateway, body=F.col("body")))
        .unionByName(requests(
            renewals, 3, "credentials", "PATCH", F.concat(F.lit("gateways/"), gateway, F.lit("/datasources/"), source),
            gateway_id=gateway, source_id=source,
        ))
    )
    order = Window.partitionBy("dataset_id").orderBy("step", "gateway_id", "source_id")
    return rows.select("dataset_id", F.row_number().over(order).alias("seq"), "request", "method", "url", "gateway_id", "source_id", "body")


# --- credential expiry -----------------------------------------------------------------


def _floor_div(x: Column, d: int) -> Column:
    return F.expr("0").cast("long") + ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def expiry_status(accounts: DataFrame, as_of: dt.datetime, notify: int = 3, recent: int = 3) -> DataFrame:
    """Password status per account; the first matching rule wins.

    no_expiry (no expiry date) -> recently_changed (changed within ``recent`` days, inclusive)
    -> notify (0..``notify`` days left) -> expired (below 0) -> fine.
    Day counts use exact microsecond differences: days since change rounded down, days until
    expiry rounded up.
    """
    now = F.lit(as_of).cast("timestamp")
    now_us = F.unix_micros(now)
    since = _floor_div(now_us - F.unix_micros("last_set"), MICROS_PER_DAY)
    until = -_floor_div(now_us - F.unix_micros("expires"), MICROS_PER_DAY)
    recent_edge = now_us - F.lit(recent * MICROS_PER_DAY)
    status = (
        F.when(F.col("expires").isNull(), F.lit("no_expiry"))
        .when(F.unix_micros("last_set") >= recent_edge, F.lit("recently_changed"))
        .when((until >= 0) & (until <= notify), F.lit("notify"))
        .when(until < 0, F.lit("expired"))
        .otherwise(F.lit("fine"))
    )
    out = accounts.select(
        "account_id",
        "host",
        "user_name",
        "enabled",
        since.alias("days_since"),
        until.alias("days_until"),
        status.alias("status"),
    )
    message = F.when(
        F.col("status") == F.lit("notify"),
        F.concat(
            F.lit("Warning! Password for user "),
            F.col("user_name"),
            F.lit(" on "),
            F.col("host"),
            F.lit(" expires in "),
            F.col("days_until").cast("string"),
            F.lit(" day(s)"),
        ),
    )
    return out.withColumn("message", message)


def accounts_by_host(statuses: DataFrame) -> DataFrame:
    """Per lower-cased host: account count and one count per status."""
    s = F.col("status")
    return statuses.groupBy(F.lower("host").alias("host_key")).agg(
        F.count(F.lit(1)).cast("long").alias("n_accounts"),
        F.count_if(s == F.lit("notify")).cast("long").alias("n_notify"),
        F.count_if(s == F.lit("expired")).cast("long").alias("n_expired"),
        F.count_if(s == F.lit("recently_changed")).cast("long").alias("n_recent"),
        F.count_if(s == F.lit("no_expiry")).cast("long").alias("n_no_expiry"),
        F.count_if(s == F.lit("fine")).cast("long").alias("n_fine"),
    )


# --- reference SQL (DuckDB) stating what the history reports return --------------------
# Runs tied on (end_time, request_id) fall to the greater remaining fields, as the struct max does.

LATEST_RUN_PER_DAY_SQL = """
WITH runs AS (SELECT DISTINCT * FROM refresh_runs WHERE end_time IS NOT NULL),
ranked AS (
    SELECT *, CAST(timezone('UTC', end_time) AS DATE) AS day,
           row_number() OVER (PARTITION BY workspace_id, dataset_id, CAST(timezone('UTC', end_time) AS DATE)
                              ORDER BY end_time DESC, request_id DESC, refresh_type DESC NULLS LAST,
                                       start_time DESC NULLS LAST, status DESC NULLS LAST,
                                       service_exception_json DESC NULLS LAST) AS rn
    FROM runs)
SELECT workspace_id, dataset_id, day, request_id, refresh_type, start_time, end_time, status,
       service_exception_json
FROM ranked WHERE rn = 1
"""

DATASET_REFRESH_HEALTH_SQL = """
WITH runs AS (SELECT DISTINCT * FROM refresh_runs),
last_run AS (
    SELECT workspace_id, dataset_id, status AS last_status,
           row_number() OVER (PARTITION BY workspace_id, dataset_id
                              ORDER BY end_time DESC, request_id DESC, status DESC NULLS LAST) AS rn
    FROM runs WHERE end_time IS NOT NULL),
totals AS (
    SELECT workspace_id, dataset_id, count(*) AS n_runs,
           count(*) FILTER (WHERE status = 'Completed') AS n_completed,
           count(*) FILTER (WHERE status = 'Failed') AS n_failed,
           avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) FILTER (WHERE status = 'Completed' AND end_time IS NOT NULL)
               AS mean_duration_s,
           max(end_time) AS last_end_time
    FROM runs GROUP BY workspace_id, dataset_id)
SELECT t.workspace_id, t.dataset_id, d.name, t.n_runs, t.n_completed, t.n_failed,
       CASE WHEN t.n_completed + t.n_failed = 0 THEN NULL
            ELSE t.n_failed::DOUBLE / (t.n_completed + t.n_failed) END AS failure_rate,
       t.mean_duration_s, t.last_end_time, l.last_status
FROM totals t
LEFT JOIN (SELECT DISTINCT dataset_id, name FROM bi_datasets) d ON d.dataset_id = t.dataset_id
LEFT JOIN last_run l ON l.workspace_id = t.workspace_id AND l.dataset_id = t.dataset_id AND l.rn = 1
"""
