"""Convert the steps of a load into ledger writes, each stamped with its event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursekeep.functions.outcomes import has_status, is_completed
from coursekeep.operators.joins import union_all
from coursekeep.operators.loading import LoadResult
from coursekeep.schemas import RUN_KEY, RUN_COURSE_KEY
from coursekeep.vendors.business import REPORT_DOMAIN, report_offset

# Tie-break order for writes in the same run with the same timestamp.
STEP_ORDER = (
    *("start_run", "add_domain", "page_completed", "page_failed", "file_done"),
    *("add_course", "catalog_done", "mark_course", "mark_domain", "finish_run"),
)
_PAGE = ("data_domain", "course_id", "page_offset")
_OUTCOME = ("status", "error_message")


def build_run_start_writes(load: LoadResult) -> DataFrame:
    """Build the writes that start each run and register its domains."""
    return union_all(
        _build_writes(load.runs, "start_run", "started_at"),
        _build_writes(load.domains(), "add_domain", "started_at", "data_domain"),
    )


def build_page_writes(load: LoadResult) -> DataFrame:
    """Build the writes for page outcomes, completed catalogs, and listed and finished courses.

    A page with an invalid cursor is still stored, so it is first marked completed, then failed
    because pagination cannot continue.
    """
    requests = load.requests
    has_cursors = F.col("kind").isin("mooc", "video")
    completed_pages = requests.where(
        F.col("well_formed") | (F.col("storable") & has_cursors)
    )
    last_requests = requests.where("ending IS NOT NULL")
    completed_catalogs = last_requests.where(
        "kind = 'lms' AND data_domain = 'course_catalog'"
    ).where(is_completed())
    courses = (
        completed_pages.withColumn("course_id", F.explode("course_ids"))
        .groupBy(*RUN_COURSE_KEY, "started_at")
        .agg(F.min("fetched_at").alias("listed_at"))
    )
    finished_courses = last_requests.join(courses, [*RUN_COURSE_KEY, "started_at"])
    ended_at = F.greatest("listed_at", "fetched_at")
    return union_all(
        _build_writes(
            completed_pages, "page_completed", "fetched_at", *_PAGE, "records_count"
        ),
        _build_writes(
            last_requests.where(~is_completed()),
            "page_failed",
            "fetched_at",
            *_PAGE,
            *_OUTCOME,
        ),
        _build_writes(completed_catalogs, "catalog_done", "fetched_at"),
        _build_writes(courses, "add_course", "listed_at", "course_id"),
        _build_writes(
            finished_courses, "mark_course", ended_at, "course_id", *_OUTCOME
        ),
    )


def build_file_writes(load: LoadResult, validated_runs: DataFrame) -> DataFrame:
    """Build the writes for ingested and failed reports, plus a failure per invalid calendar."""
    reports = load.reports.withColumns(
        {
            "page_offset": report_offset(F.col("report_date")),
            "records_count": F.lit(0),
            "source_key": F.col("requested_path"),
        }
    )
    ingested = reports.where(is_completed())
    failed = reports.where(~is_completed())
    invalid_runs = validated_runs.where(
        "kind = 'business' AND settings_problem IS NOT NULL"
    ).withColumns(
        {
            "data_domain": F.lit(REPORT_DOMAIN),
            "page_offset": F.lit(0),
            "status": F.lit("terminal_failed"),
            "error_message": F.col("settings_problem"),
        }
    )
    page_columns = ("data_domain", "page_offset")
    return union_all(
        _build_writes(
            ingested, "page_completed", "downloaded_at", *page_columns, "records_count"
        ),
        _build_writes(
            ingested, "file_done", "downloaded_at", "data_domain", "source_key"
        ),
        _build_writes(failed, "page_failed", "downloaded_at", *page_columns, *_OUTCOME),
        _build_writes(
            invalid_runs, "page_failed", "started_at", *page_columns, *_OUTCOME
        ),
    )


def build_run_finish_writes(load: LoadResult) -> DataFrame:
    """Build the writes that set each processed domain's status and finish each run."""
    processed_domains = load.domains().where(~has_status("pending"))
    return union_all(
        _build_writes(
            processed_domains, "mark_domain", "finished_at", "data_domain", *_OUTCOME
        ),
        _build_writes(
            load.runs,
            "finish_run",
            "finished_at",
            "run_status AS status",
            "error_message",
        ),
    )


def _build_writes(
    df: DataFrame, operation: str, event_time: Column | str, *columns: str
) -> DataFrame:
    write_metadata = {
        "op": F.lit(operation),
        "written_at": F.greatest(event_time, "started_at"),
    }
    return df.withColumns(write_metadata).selectExpr(
        *RUN_KEY, *write_metadata, *columns
    )
