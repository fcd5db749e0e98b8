"""Filtered extracts of the latest records.

Vendors don't always honour request filters, so the filters are applied here to the latest version
of each record. Each job applies only the filters that are provided.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.text import contains_ignoring_case
from coursekeep.functions.times import timestamp_literal
from coursekeep.operators.pages import get_latest_records, read_records
from coursekeep.schemas import REQUEST_KEY
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import business, classroom, codelab, skills
from coursekeep.vendors.envelope import Envelope

INVALID_CLASS_FILTERS = Table("invalid_class_filters")


def filtered_training_data(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each classroom page's classes that match the account's filters, with student IDs.

    Accounts with invalid filters are written to ``invalid_class_filters`` and excluded.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    classroom_feeds = tables.read("feeds").where("kind = 'classroom'")
    feeds = classroom_feeds.withColumn("problem", classroom.filter_validation_error())
    invalid_feeds = feeds.where("problem IS NOT NULL").select("vendor", "problem")
    tables.commit(INVALID_CLASS_FILTERS.replace(invalid_feeds))

    records = read_records(
        tables.read("responses"),
        feeds.where("problem IS NULL"),
        [classroom.TRAINING_DATA],
        list(classroom.TRAINING_DATA.fields),
        ["load_mode", *classroom.FILTERS.values()],
        class_count=classroom.TRAINING_DATA.class_count(),
    )
    is_class = F.col("position") < F.col("class_count")
    matches_filters = classroom.passes_filters(
        F.col("status"), F.col("site"), F.col("start_date")
    )
    student_id = F.when(~is_class, F.col("student_id"))
    return (
        records.where("class_id IS NOT NULL")
        .withColumnRenamed("requested_course_id", "course_id")
        # Records are already partitioned by request key, so this aggregation needs no shuffle.
        .groupBy(*REQUEST_KEY, "response_id", "class_id")
        .agg(
            F.count_if(is_class & matches_filters).alias("class_records"),
            F.sort_array(F.collect_set(student_id)).alias("student_ids"),
        )
        .where("class_records > 0")
        .drop(*REQUEST_KEY)
    )


def employee_profile_search(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    search_text: str | None = None,
    modified_since: datetime | None = None,
) -> DataFrame:
    """Filter the latest skill profiles by case-insensitive name substring and modification time."""
    profiles = _current(spark, input_dir, lake_dir, skills.INVENTORY, "employee_id")
    if search_text is not None:
        profiles = profiles.where(
            contains_ignoring_case(F.col("employee_name"), search_text)
        )
    skill_count = F.coalesce(F.array_size("skills"), F.lit(0)).cast("bigint")
    return _filter_time_range(profiles, "modified_at", modified_since, None).select(
        "vendor",
        "employee_id",
        "employee_name",
        "modified_at",
        skill_count.alias("skill_count"),
    )


def assessments_in_range(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    now: datetime,
    start: datetime = skills.ASSESSMENTS_SINCE,
    end: datetime | None = None,
    include_sections: bool = False,
) -> DataFrame:
    """Return the latest assessment reports completed in ``[start, end or now]``."""
    reports = _current(spark, input_dir, lake_dir, skills.ASSESSMENTS, "report_id")
    section_columns = ["sections"] if include_sections else []
    return _filter_time_range(reports, "completed_at", start, end or now).select(
        "vendor", "report_id", "employee_id", "score", "completed_at", *section_columns
    )


def filter_learning_events(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    content_type: str | None = None,
    event_type: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Filter deduplicated codelab events by content type, event type and inclusive time range."""
    events = _current(spark, input_dir, lake_dir, codelab.HISTORY, "record_id")
    if content_type is not None:
        events = events.where(F.col("content_type") == content_type)
    if event_type is not None:
        events = events.where(F.col("event_type") == event_type)
    return (
        _filter_time_range(events, "occurred_at", start, end)
        .select("vendor", "record_id", "user_id", "course_id", "occurred_at")
        .withColumnsRenamed({"record_id": "event_id", "course_id": "content_id"})
    )


def catalog_delta(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    start_date: date | None = None,
) -> DataFrame:
    """Return courses in each business account's catalog, updated since ``start_date`` if set."""
    tables = Workspace(spark, input_dir, lake_dir)
    listings = read_records(
        tables.read("responses"),
        tables.read("feeds"),
        [business.CATALOG],
        list(business.CATALOG.fields),
        ["catalog_code"],
        requested_catalog=js.text(js.get_field(F.col("parameters"), "catalogs")),
    )
    courses = get_latest_records(
        listings.where("requested_catalog = catalog_code"), "course_id"
    )
    if start_date is not None:
        courses = courses.where(F.col("updated_on") >= start_date)
    return courses.select("vendor", "course_id", "catalog_code", "title", "updated_on")


def _current(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None,
    envelope: Envelope,
    id_column: str,
) -> DataFrame:
    tables = Workspace(spark, input_dir, lake_dir)
    responses = tables.read("responses")
    feeds = tables.read("feeds")
    return get_latest_records(
        read_records(responses, feeds, [envelope], list(envelope.fields)), id_column
    )


def _filter_time_range(
    df: DataFrame, column: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter rows to the inclusive range ``[start, end]``, ignoring any bound that is None."""
    if start is not None:
        df = df.where(F.col(column) >= timestamp_literal(start))
    return df if end is None else df.where(F.col(column) <= timestamp_literal(end))
