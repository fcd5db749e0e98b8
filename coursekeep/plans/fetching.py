"""Fetch pages from vendor APIs and reports from vendor file servers.

A fetch only appends its attempts, batch by batch, to the ``responses`` or ``report_downloads`` log.
The ingestion jobs then validate and land the results, including those of an interrupted fetch.
Fetches with the same ``now`` belong to the same runs, and later attempts take precedence.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.outcomes import is_successful_response, size_bytes
from coursekeep.functions.text import percent_encode
from coursekeep.functions.times import (
    timestamp_literal,
    local_date,
    timestamp_at_local_hour,
    seconds_between,
)
from coursekeep.operators import calendars, loading
from coursekeep.operators.downloads import verdict
from coursekeep.operators.joins import hinted, lookup, hint_sort_merge, union_all
from coursekeep.operators.pulling import (
    PageFetcher,
    RequestSender,
    build_initial_requests,
    parse_filters,
)
from coursekeep.operators.sizes import is_small
from coursekeep.schemas import RUN_KEY, RUN_DOMAIN_KEY, RUN_REPORT_KEY
from coursekeep.session import materialize
from coursekeep.settings import TIME_ZONE
from coursekeep.sources.attempt_logs import AttemptLog
from coursekeep.sources.file_servers import download_files
from coursekeep.sources.file_system import resolve_arrow_uri
from coursekeep.sources.web import MAX_RETRY_AFTER_SECONDS, send_requests
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import business

POLL_SECONDS = 300
MAX_WAIT_SECONDS = 7200


def plan_fetch_requests(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    now: datetime,
    filters: Sequence[str] | None = None,
) -> DataFrame:
    """Return the initial request parameters, or the skip reason, for each account and domain.

    ``problem`` is not_configured, invalid_filters or bad_history_start. A filter has the form
    KIND.DOMAIN.NAME=VALUE, such as codelab.learning_history.eventType=completed.
    """
    runs = _create_runs(Workspace(spark, input_dir, lake_dir).read("feeds"), now)
    initial_requests = build_initial_requests(
        loading.validate_settings(runs), parse_filters(filters or ())
    )
    return initial_requests.select("vendor", "data_domain", "problem", "parameters")


def vendor_api_fetch(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    now: datetime,
    vendors: Sequence[str] | None = None,
    filters: Sequence[str] | None = None,
) -> DataFrame:
    """Fetch all pages for each account from its ``api_endpoints``; see ``fetch_pages``."""
    tables = Workspace(spark, input_dir, lake_dir)
    feeds = _filter_vendors(tables.read("feeds"), vendors)
    return fetch_pages(
        tables, feeds, tables.read("api_endpoints"), now, filters=filters or ()
    )


def remote_report_fetch(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    now: datetime,
    vendors: Sequence[str] | None = None,
    max_wait_seconds: int = MAX_WAIT_SECONDS,
) -> DataFrame:
    """Download outstanding reports from each account's ``file_servers``; see ``fetch_reports``."""
    tables = Workspace(spark, input_dir, lake_dir)
    feeds = _filter_vendors(tables.read("feeds"), vendors)
    servers = tables.read("file_servers")
    return fetch_reports(tables, feeds, servers, now, max_wait_seconds=max_wait_seconds)


def fetch_pages(
    tables: Workspace,
    feeds: DataFrame,
    endpoints: DataFrame,
    now: datetime,
    *,
    filters: Sequence[str] = (),
    send: RequestSender = send_requests,
) -> DataFrame:
    """Start a run for each feed, fetch its domains and courses, and log every attempt.

    Initial requests match ``plan_fetch_requests``, and the filters are sent with every page
    request. Returns request, attempt, failed request and byte counts per run and domain. Skipped
    domains have the ``problem`` reported by the plan, or no_endpoint.
    """
    runs = materialize(loading.validate_settings(_create_runs(feeds, now, endpoints)))
    parsed_filters = parse_filters(filters)
    endpoint_errors = runs.select(
        "vendor", F.when(~F.col("is_reachable"), "no_endpoint").alias("lack")
    )
    initial_requests = build_initial_requests(runs, parsed_filters).join(
        endpoint_errors, "vendor"
    )
    initial_requests = materialize(
        initial_requests.withColumn("problem", F.coalesce("problem", "lack"))
    )

    log = AttemptLog(tables, "responses", "fetched_at", runs, now)
    accounts = _build_accounts(feeds, endpoints)
    throttled_dfs = []

    def send_with_credentials(requests: DataFrame) -> DataFrame:
        eligible_requests = reduce(
            lambda acc, df: acc.join(df, "vendor", "left_anti"), throttled_dfs, requests
        )
        return send(_with_accounts(materialize(eligible_requests), accounts))

    def record_attempts(attempts: DataFrame) -> None:
        log.record(attempts)
        throttled_vendors = attempts.where(
            F.col("retry_after") > MAX_RETRY_AFTER_SECONDS
        ).select("vendor")
        if not throttled_vendors.isEmpty():
            throttled_dfs.append(throttled_vendors)

    fetcher = PageFetcher(runs, parsed_filters, send_with_credentials, record_attempts)
    attempts = fetcher.attempts(initial_requests.where("problem IS NULL"))
    skipped_domains = initial_requests.where("problem IS NOT NULL").select(
        *RUN_DOMAIN_KEY, "problem"
    )
    return (
        union_all(attempts, skipped_domains)
        .groupBy(RUN_DOMAIN_KEY)
        .agg(
            F.count_if("is_answer").alias("requests"),
            F.count("attempt").alias("attempts"),
            F.count_if(F.col("is_answer") & ~is_successful_response()).alias(
                "failed_requests"
            ),
            F.sum(size_bytes()).alias("payload_bytes"),
            F.max("problem").alias("problem"),
        )
    )


def fetch_reports(
    tables: Workspace,
    feeds: DataFrame,
    servers: DataFrame,
    now: datetime,
    *,
    max_wait_seconds: int = MAX_WAIT_SECONDS,
    poll_seconds: int = POLL_SECONDS,
    download: RequestSender = download_files,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Download each report that has not been ingested yet, and log every attempt.

    Older reports are requested once. If the latest report is missing, it is polled every
    ``poll_seconds`` until the morning cutoff or until ``max_wait_seconds`` have elapsed; no executor
    is blocked between polls. Returns each report's attempt count and final outcome. A skipped
    account has one row with the outcome not_configured, no_server or bad_history_start.
    """
    time_zone = TIME_ZONE.get(tables.spark)
    accounts = _build_accounts(feeds, _with_qualified_uris(servers))
    skip_reason = (
        F.when(~F.col("configured"), "not_configured")
        .when(~F.col("is_reachable"), "no_server")
        .when(F.isnotnull("calendar_problem"), "bad_history_start")
    )
    runs = calendars.build_business_calendars(_create_runs(feeds, now, servers), now)
    pending_reports = calendars.find_outstanding_reports(
        runs.where(skip_reason.isNull()),
        tables.read_or_empty("ingested_files"),
        "run_id",
        "last_report_date",
    )
    cutoff = timestamp_at_local_hour(
        local_date(timestamp_literal(now), time_zone), business.CUTOFF_HOUR, time_zone
    )
    timeout_seconds = F.least(
        seconds_between(timestamp_literal(now), cutoff), F.lit(max_wait_seconds)
    )
    is_latest_missing = F.expr(
        "error_kind = 'not_found' AND report_date = last_report_date"
    )

    log = AttemptLog(tables, "report_downloads", "downloaded_at", runs, now)
    poll_results = []
    start_time = time.monotonic()
    elapsed_seconds = 0.0
    while True:
        requests = lookup(
            pending_reports, accounts, ["vendor"], salt_by=["requested_path"]
        )
        poll_results.append(
            materialize(download(requests.withColumn("poll", F.lit(len(poll_results)))))
        )
        log.record(poll_results[-1])
        pending_reports = (
            poll_results[-1].where(is_latest_missing).select(pending_reports.columns)
        )
        elapsed_seconds = max(elapsed_seconds, time.monotonic() - start_time)
        (remaining_seconds,) = pending_reports.agg(
            F.max(timeout_seconds - elapsed_seconds)
        ).first()
        if remaining_seconds is None or remaining_seconds <= 0:
            break
        sleep(min(poll_seconds, remaining_seconds))
        elapsed_seconds += poll_seconds

    outcome = F.coalesce(
        "error_kind", F.when(verdict() == "landed", "sound").otherwise(verdict())
    )
    attempted_reports = (
        union_all(*poll_results)
        .groupBy(*RUN_REPORT_KEY, "report_date")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by(outcome, F.struct("poll", "attempt")).alias("outcome"),
            F.max(size_bytes()).alias("size_bytes"),
        )
    )
    skipped_runs = runs.select(*RUN_KEY, skip_reason.alias("outcome")).where(
        "outcome IS NOT NULL"
    )
    return union_all(attempted_reports, skipped_runs).fillna(0)


def _filter_vendors(feeds: DataFrame, vendors: Sequence[str] | None) -> DataFrame:
    return (
        feeds if vendors is None else feeds.where(F.col("vendor").isin(list(vendors)))
    )


def _build_accounts(feeds: DataFrame, settings: DataFrame) -> DataFrame:
    """Combine each vendor's connection settings and secrets into an ``account`` struct."""
    secrets = feeds.select("vendor", "secrets")
    return settings.join(secrets, "vendor").select(
        "vendor", F.struct("*").alias("account")
    )


def _with_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join requests to their accounts.

    Account rows are wide and most accounts finish within a few batches, so accounts without
    pending requests are filtered out before the join.
    """
    active_accounts = accounts.join(
        hinted(requests.select("vendor").distinct()), "vendor", "left_semi"
    )
    if is_small(requests):
        return requests.join(hint_sort_merge(active_accounts), "vendor")
    salt_columns = ["course_id", "page_offset"]
    return lookup(
        requests, active_accounts, ["vendor"], salt_by=salt_columns, may_broadcast=False
    )


def _with_qualified_uris(servers: DataFrame) -> DataFrame:
    """Resolve absolute paths against Spark's default file system, not executor-local disk."""
    address = F.col("address")
    root = resolve_arrow_uri(servers.sparkSession, "/").removesuffix("/")
    uri = F.concat(
        F.lit(root), F.replace(percent_encode(address), F.lit("%2F"), F.lit("/"))
    )
    return servers.withColumn(
        "address", F.when(address.startswith("/"), uri).otherwise(address)
    )


def _create_runs(
    feeds: DataFrame, now: datetime, settings: DataFrame | None = None
) -> DataFrame:
    """Create a run per feed at ``now``; ``is_reachable`` flags those with connection settings."""
    run_id_suffix = F.regexp_replace(
        timestamp_literal(now).cast("string"), "[^0-9]", ""
    )
    runs = feeds.drop("secrets").withColumns(
        {
            "run_id": F.concat_ws("-", "vendor", run_id_suffix),
            "started_at": timestamp_literal(now),
        }
    )
    if settings is None:
        return runs
    reachable_vendors = settings.select("vendor", F.lit(True).alias("is_reachable"))
    return runs.join(reachable_vendors, "vendor", "left").fillna(
        {"is_reachable": False}
    )
