"""Shared run ledger logic: row builders, retention and stale lock handling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursekeep.functions.common import is_true
from coursekeep.functions.outcomes import has_status, is_completed
from coursekeep.functions.times import (
    SECONDS_PER_DAY,
    timestamp_literal,
    parse_iso_timestamp,
    seconds_between,
)
from coursekeep.schemas import ENDED_RUN_STATUSES, RUN_KEY
from coursekeep.vendors.business import REPORT_DOMAIN, report_offset

# Defaults for vendors with no configured feed.
DEFAULT_RETENTION_DAYS = 30
DEFAULT_LOCK_TTL_SECONDS = 3600

RECLAIMED_MESSAGE = "Stale vendor lock was reclaimed"


def find_expired_runs(runs: DataFrame, locks: DataFrame, now: Column) -> DataFrame:
    """Return runs that ended more than ``retention_days`` ago and hold no lock."""
    retention_days = F.coalesce("retention_days", F.lit(DEFAULT_RETENTION_DAYS)).cast(
        "bigint"
    )
    is_expired = (
        seconds_between(F.col("finished_at"), now) > retention_days * SECONDS_PER_DAY
    )
    return runs.where(has_status(*ENDED_RUN_STATUSES) & is_expired).join(
        locks, RUN_KEY, "left_anti"
    )


def flag_stale_locks(locks: DataFrame, feeds: DataFrame, now: datetime) -> DataFrame:
    """Add the holder's ``last_seen_at`` timestamp and a ``stale`` flag to each lock.

    A lock whose timestamp is unparseable or has no time zone is treated as stale.
    """
    last_seen = parse_iso_timestamp(
        F.coalesce("heartbeat_at", "acquired_at"), zone_required=True
    )
    idle_seconds = seconds_between(F.col("last_seen_at"), timestamp_literal(now))
    ttl = F.coalesce("lock_ttl_seconds", F.lit(DEFAULT_LOCK_TTL_SECONDS))
    return (
        locks.join(feeds.select("vendor", "lock_ttl_seconds"), "vendor", "left")
        .withColumn("last_seen_at", last_seen)
        .withColumn("stale", ~is_true(idle_seconds <= ttl))
        .drop("lock_ttl_seconds")
    )


def fail_abandoned_runs(
    runs: DataFrame, stale_locks: DataFrame, now: datetime
) -> DataFrame:
    """Return all runs, marking those still running with a stale lock as failed at ``now``."""
    abandoned = stale_locks.select("run_id", F.lit(True).alias("abandoned")).distinct()
    should_fail = F.col("abandoned") & has_status("running")
    updates = {
        "status": "failed",
        "finished_at": timestamp_literal(now),
        "error_message": RECLAIMED_MESSAGE,
    }
    flagged_runs = runs.join(abandoned, "run_id", "left")
    return update_where(flagged_runs, should_fail, updates).drop("abandoned")


def update_where(
    df: DataFrame, condition: Column, updates: dict[str, Column | str]
) -> DataFrame:
    """Apply ``updates`` to rows matching ``condition``, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def build_page_checkpoints(requests: DataFrame) -> DataFrame:
    """Build checkpoints from requests with status and error_message. Failures get 0 records."""
    return requests.select(
        *RUN_KEY,
        "data_domain",
        "page_offset",
        "status",
        "error_message",
        F.coalesce("course_id", F.lit("")).alias("course_id"),
        F.col("fetched_at").alias("started_at"),
        F.col("fetched_at").alias("finished_at"),
        F.when(is_completed(), F.col("records_count"))
        .otherwise(0)
        .alias("records_count"),
    )


def build_report_checkpoints(reports: DataFrame) -> DataFrame:
    """Build checkpoints from reports with status and error_message. The record count is 0."""
    request_columns = {
        "data_domain": F.lit(REPORT_DOMAIN),
        "course_id": F.lit(""),
        "page_offset": report_offset(F.col("report_date")),
        "fetched_at": F.col("downloaded_at"),
        "records_count": F.lit(0).cast("bigint"),
    }
    return build_page_checkpoints(reports.withColumns(request_columns))


def build_ingested_file_rows(files: DataFrame) -> DataFrame:
    """Build ``ingested_files`` rows from successfully ingested downloads."""
    return files.select(
        "vendor",
        F.lit(REPORT_DOMAIN).alias("data_domain"),
        F.col("requested_path").alias("source_key"),
        "run_id",
        F.col("downloaded_at").alias("completed_at"),
    )
