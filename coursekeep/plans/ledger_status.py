"""Read-only views of the run ledger: summaries, pending work, freshness and anomalies."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.common import is_true, integer_divide, sum_if
from coursekeep.functions.outcomes import (
    has_status,
    is_completed,
    is_failure,
    is_pending_or_retryable,
)
from coursekeep.functions.times import timestamp_literal
from coursekeep.operators.joins import lookup, union_all
from coursekeep.operators.ordering import OrderedGroups, keep_last
from coursekeep.operators.sizes import with_size_stats
from coursekeep.schemas import RUN_ORDER
from coursekeep.sources.workspace import Workspace

_RECORD_COUNTS = ("catalog_records", "enrollment_records")
_COURSE_COUNTS = ("courses_succeeded", "courses_failed")


def latest_run_status(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each feed's latest run with record and course counts, or nulls if it has no runs."""
    tables = Workspace(spark, input_dir, lake_dir)
    record_counts = (
        _read_completed_checkpoints(tables)
        .groupBy("run_id")
        .agg(*_record_counts(), F.sum("records_count").alias("total_records"))
    )
    summaries = (
        keep_last(tables.read("runs"), ["vendor"], RUN_ORDER)
        .drop("catalog_completed")
        .join(record_counts, "run_id", "left")
        .join(_count_courses_by_run(tables), "run_id", "left")
        .fillna(0)
    )
    return tables.read("feeds").select("vendor").join(summaries, "vendor", "left")


def run_summaries(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Return course counts and completed record counts by domain for all runs or for ``run_id``."""
    tables = Workspace(spark, input_dir, lake_dir)
    domain_counts = F.sort_array(
        F.collect_list(F.struct("data_domain", "records_count"))
    )
    record_counts = (
        _count_records_by_domain(tables)
        .groupBy("run_id")
        .agg(domain_counts.alias("domains"), *_record_counts())
    )
    summaries = (
        tables.read("runs")
        .join(record_counts, "run_id", "left")
        .join(_count_courses_by_run(tables), "run_id", "left")
        .withColumn("records_by_domain", F.coalesce("domains", F.array()))
        .select(
            "run_id",
            "vendor",
            "status",
            "records_by_domain",
            *_RECORD_COUNTS,
            *_COURSE_COUNTS,
        )
        .fillna(0)
    )
    return summaries if run_id is None else summaries.where(F.col("run_id") == run_id)


def pending_work(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List each run's pending or retryable domains and courses, and flag terminal failures."""
    tables = Workspace(spark, input_dir, lake_dir)

    def summarize_unfinished(table: str, item_col: str) -> DataFrame:
        is_terminal = has_status("terminal_failed")
        summary = F.struct(
            F.sort_array(
                F.collect_list(F.when(is_pending_or_retryable(), F.col(item_col)))
            ).alias("to_do"),
            F.bool_or(is_terminal).alias("has_terminal"),
        )
        unfinished = tables.read(table).where(is_pending_or_retryable() | is_terminal)
        return unfinished.groupBy("run_id").agg(summary.alias(table))

    return (
        tables.read("runs")
        .join(summarize_unfinished("run_domains", "data_domain"), "run_id", "left")
        .join(summarize_unfinished("run_courses", "course_id"), "run_id", "left")
        .select(
            "run_id",
            "vendor",
            F.coalesce("run_domains.to_do", F.array()).alias("domains_to_process"),
            F.coalesce("run_courses.to_do", F.array()).alias("courses_to_process"),
            is_true(F.col("run_domains.has_terminal")).alias("has_terminal_domain"),
            is_true(F.col("run_courses.has_terminal")).alias("has_terminal_course"),
        )
    )


def resume_offsets(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the resume offset for each unfinished page chain of an LMS or skills run."""
    tables = Workspace(spark, input_dir, lake_dir)
    chain_key = ["run_id", "data_domain", "course_id"]

    def read_chains(table: str, condition: Column, **constants: str) -> DataFrame:
        literal_cols = {name: F.lit(value) for name, value in constants.items()}
        return (
            tables.read(table)
            .where(condition)
            .withColumns(literal_cols)
            .select(*chain_key, "kind")
        )

    catalog_incomplete = ~F.col("catalog_completed")
    unfinished_chains = union_all(
        read_chains(
            "runs",
            catalog_incomplete,
            kind="lms",
            data_domain="course_catalog",
            course_id="",
        ),
        read_chains(
            "run_courses",
            is_pending_or_retryable(),
            kind="lms",
            data_domain="learning_history",
        ),
        read_chains(
            "run_domains", is_pending_or_retryable(), kind="skills", course_id=""
        ),
    )
    feeds = tables.read("feeds").select("vendor", "kind", "page_size")
    runs = lookup(
        tables.read("runs"), with_size_stats(feeds), ["vendor"], salt_by=["run_id"]
    )
    chain_progress = (
        _read_completed_checkpoints(tables)
        .groupBy(chain_key)
        .agg(
            F.count("*").alias("pages_done"), F.max("page_offset").alias("last_offset")
        )
    )
    last_offset = F.col("last_offset")
    next_record_offset = F.coalesce(last_offset + F.col("page_size"), F.lit(0))
    next_page_number = F.coalesce(last_offset + 1, F.lit(1))
    next_offset = F.when(F.col("kind") == "lms", next_record_offset).otherwise(
        next_page_number
    )
    return (
        lookup(unfinished_chains, runs, ["run_id", "kind"], salt_by=chain_key)
        .join(chain_progress, chain_key, "left")
        .select(*chain_key, "pages_done", next_offset.alias("next_offset"))
        .fillna(0)
    )


def orphan_row_audit(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count rows that reference a missing run or feed, grouped by table and missing key."""
    tables = Workspace(spark, input_dir, lake_dir)

    def count_references(table: str, key: str) -> DataFrame:
        row_count = (
            F.count_distinct("response_id") if table == "responses" else F.count("*")
        )
        counts = tables.read(table).groupBy(key).agg(row_count.alias("row_count"))
        return counts.withColumn("table_name", F.lit(table))

    def find_orphans(
        problem: str, parent_table: str, key: str, *child_tables: str
    ) -> DataFrame:
        return (
            union_all(*(count_references(table, key) for table in child_tables))
            .join(tables.read(parent_table), key, "left_anti")
            .withColumns({"problem": F.lit(problem), "missing_key": F.col(key)})
            .select("table_name", "problem", "missing_key", "row_count")
        )

    run_child_tables = ("checkpoints", "run_courses", "run_domains", "vendor_locks")
    feed_child_tables = ("runs", "checkpoints", "vendor_locks", "responses")
    return union_all(
        find_orphans("unknown_run", "runs", "run_id", *run_child_tables),
        find_orphans("unknown_vendor", "feeds", "vendor", *feed_child_tables),
    )


def vendor_freshness(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    now: datetime,
    overdue_after_hours: int = 24,
) -> DataFrame:
    """Return each configured vendor's last success, subsequent failure count and overdue flag."""
    tables = Workspace(spark, input_dir, lake_dir)
    runs = tables.read("runs")
    sort_key = F.struct(*RUN_ORDER)
    last_success = F.col("success")
    latest_successes = (
        runs.where(has_status("succeeded"))
        .groupBy("vendor")
        .agg(F.max(sort_key).alias("success"))
    )
    failed_since_success = has_status("failed", "partial_failure") & (
        last_success.isNull() | (sort_key > last_success)
    )
    run_stats = (
        lookup(
            runs,
            with_size_stats(latest_successes),
            ["vendor"],
            salt_by=["run_id"],
            how="left",
        )
        .groupBy("vendor", "success")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(failed_since_success).alias("failures_since"),
        )
    )
    is_fresh = last_success["started_at"] >= timestamp_literal(
        now - timedelta(hours=overdue_after_hours)
    )
    return (
        tables.read("feeds")
        .where("configured")
        .join(run_stats, "vendor", "left")
        .select(
            "vendor",
            "run_count",
            last_success["run_id"].alias("last_success_run_id"),
            last_success["started_at"].alias("last_success_at"),
            "failures_since",
            (~is_true(is_fresh)).alias("overdue"),
        )
        .fillna(0)
    )


def chronic_course_failures(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    min_failures: int = 2,
) -> DataFrame:
    """Return courses that failed repeatedly, with their longest and current failure streaks."""
    tables = Workspace(spark, input_dir, lake_dir)
    attempts = lookup(
        tables.read("run_courses").where(is_completed() | is_failure()),
        tables.read("runs").select("vendor", *RUN_ORDER),
        ["run_id"],
        salt_by=["course_id"],
    )
    course_key = ["vendor", "course_id"]
    failure = F.when(is_failure(), F.struct(*RUN_ORDER, "error_message"))
    # Gaps and islands: each success starts a new group containing the failures that follow it.
    with_streak_ids = OrderedGroups.of(attempts, course_key, RUN_ORDER).running_sum(
        "streak", is_completed()
    )
    return (
        with_streak_ids.rows.groupBy(*course_key, "streak")
        .agg(
            F.count("*").alias("tries"),
            F.count_if(is_failure()).alias("length"),
            F.max(failure).alias("last_failure"),
        )
        .groupBy(course_key)
        .agg(
            F.sum("tries").alias("tries"),
            F.sum("length").alias("failures"),
            F.max("length").alias("longest_streak"),
            F.max_by("length", "streak").alias("current_streak"),
            F.max("last_failure")["error_message"].alias("last_error"),
        )
        .where(F.col("failures") >= min_failures)
    )


def record_volume_anomalies(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    baseline_runs: int = 7,
    min_baseline_runs: int = 3,
) -> DataFrame:
    """Flag domains of successful runs whose record count is under half or over twice the baseline.

    The baseline is the domain's median record count over the vendor's preceding successful runs.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    successful_runs = (
        tables.read("runs").where(has_status("succeeded")).select("vendor", *RUN_ORDER)
    )
    volumes = OrderedGroups.of(
        _count_records_by_domain(tables).join(successful_runs, "run_id"),
        ["vendor", "data_domain"],
        RUN_ORDER,
    ).preceding("earlier", "records_count", baseline_runs)
    sorted_counts = F.sort_array("earlier").cast("array<double>")
    sample_size = F.size("earlier")
    median = (
        F.get(sorted_counts, integer_divide(sample_size - 1, 2))
        + F.get(sorted_counts, integer_divide(sample_size, 2))
    ) / 2
    volume = F.col("records_count")
    baseline = F.col("baseline")
    verdict = (
        F.when(baseline.isNull(), "unknown")
        .when(volume < baseline / 2, "drop")
        .when(volume > baseline * 2, "spike")
        .otherwise("normal")
    )
    return volumes.rows.withColumn(
        "baseline", F.when(sample_size >= min_baseline_runs, median)
    ).select(
        "run_id", "data_domain", "vendor", volume, baseline, verdict.alias("verdict")
    )


def _read_completed_checkpoints(tables: Workspace) -> DataFrame:
    return tables.read("checkpoints").where(is_completed())


def _count_records_by_domain(tables: Workspace) -> DataFrame:
    total_records = F.sum("records_count").alias("records_count")
    return (
        _read_completed_checkpoints(tables)
        .groupBy("run_id", "data_domain")
        .agg(total_records)
    )


def _record_counts() -> list[Column]:
    return [
        sum_if(F.col("data_domain") == data_domain, "records_count").alias(name)
        for name, data_domain in zip(
            _RECORD_COUNTS, ("course_catalog", "learning_history")
        )
    ]


def _count_courses_by_run(tables: Workspace) -> DataFrame:
    return (
        tables.read("run_courses")
        .groupBy("run_id")
        .agg(
            F.count_if(is_completed()).alias("courses_succeeded"),
            F.count_if(is_failure()).alias("courses_failed"),
        )
    )
