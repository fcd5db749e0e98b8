"""Catalog jobs: course selection, detail lookups, enrollment counts and snapshot diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.text import not_blank
from coursekeep.operators.joins import lookup, hint_sort_merge
from coursekeep.operators.ordering import OrderedGroups, keep_last
from coursekeep.operators.pages import (
    explode_records,
    course_ids_to_fetch,
    read_latest_attempts,
    read_pages,
    read_records,
    parse_records,
    with_feeds,
    with_runs,
)
from coursekeep.operators.walk import LinkedResponses, first_offset
from coursekeep.schemas import (
    CHAIN_KEY,
    RECORD_ORDER,
    RUN_KEY,
    RUN_COURSE_KEY,
    RUN_ORDER,
)
from coursekeep.session import materialize
from coursekeep.settings import RESOLD_PROVIDER
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import FOLLOWED_CATALOGS, PAGED_CATALOGS, lms, mooc, video
from coursekeep.vendors.envelope import Envelope


def select_catalog_courses(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the distinct courses to fetch for each run, numbered in order of first occurrence.

    New courses are inserted into ``run_courses`` as pending; existing ones keep their status.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    courses = (
        _read_catalog_listings(tables, *FOLLOWED_CATALOGS)
        .groupBy(RUN_COURSE_KEY)
        .agg(
            F.count("*").alias("occurrences"),
            F.min(F.struct("page_offset", "response_id", "position")).alias(
                "first_listed"
            ),
        )
    )
    numbered_courses = OrderedGroups.of(courses, RUN_KEY, ["first_listed"]).numbered(
        "list_position"
    )
    selected_courses = materialize(numbered_courses.rows.drop("first_listed"))

    join_key = ["run_id", "course_id"]
    new_courses = (
        selected_courses.select(join_key)
        .join(
            hint_sort_merge(tables.read_or_empty("run_courses")), join_key, "left_anti"
        )
        .distinct()
        .withColumns(
            {"status": F.lit("pending"), "error_message": F.lit(None).cast("string")}
        )
    )
    tables.commit(tables.upsert_ledger("run_courses", new_courses))
    return selected_courses


def _read_catalog_listings(tables: Workspace, *envelopes: Envelope) -> DataFrame:
    """Return one row per catalog record that has a course id and is not resold."""
    course_ids = course_ids_to_fetch(tables.spark, envelopes)
    pages = read_pages(
        tables.read("responses"), tables.read("feeds"), envelopes, course_ids=course_ids
    )
    listing = F.posexplode("course_ids").alias("position", "course_id")
    return pages.where("well_formed").select(
        *RUN_KEY, "page_offset", "response_id", listing
    )


def catalog_selection_counts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the received and non-resold courses on each LMS catalog page.

    Requests ask the vendor to exclude resold courses, so a mismatch means it ignored the filter.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    selected_courses = F.filter(
        parse_records([lms.CATALOG], ["course_id", "provider"]),
        lambda course: ~lms.is_resold(course["provider"], RESOLD_PROVIDER.get(spark)),
    )
    pages = read_pages(
        tables.read("responses"),
        tables.read("feeds"),
        [lms.CATALOG],
        ids=selected_courses["course_id"],
    )
    blank_ids = F.filter("ids", lambda course_id: ~not_blank(course_id))
    return pages.where("well_formed").select(
        "response_id",
        *RUN_KEY,
        "page_offset",
        F.col("records_count").alias("courses_received"),
        F.size("ids").cast("bigint").alias("courses_selected"),
        F.size(blank_ids).cast("bigint").alias("selected_without_id"),
    )


def catalog_detail_lookup(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join each listed MOOC or video course to the result of its detail request in the same run.

    ``lookup`` is found, empty, not_found (HTTP 404), failed or not_requested.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    responses = tables.read("responses")
    feeds = tables.read("feeds")
    listings = read_records(
        responses, feeds, [mooc.CATALOG, video.CATALOG], ["course_id", "title"]
    )
    courses = keep_last(
        listings.where(not_blank("course_id")), RUN_COURSE_KEY, RECORD_ORDER
    )

    envelopes = [mooc.DETAIL, video.DETAIL]
    matching_records = F.filter(
        parse_records(envelopes, ["course_id", "duration_minutes"]),
        lambda record: record["course_id"] == F.col("course_id"),
    )
    lookup_status = (
        F.when(F.col("http_status") == 404, "not_found")
        .when(~F.col("well_formed"), "failed")
        .when(F.isnull("detail"), "empty")
        .otherwise("found")
    )
    attempts = with_feeds(responses.where("page_offset = 1"), feeds, envelopes)
    details = read_latest_attempts(
        attempts, envelopes, detail=F.get(matching_records, 0)
    ).select(*RUN_COURSE_KEY, lookup_status.alias("lookup"), "detail.duration_minutes")
    return (
        courses.select(*RUN_COURSE_KEY, "title")
        .join(details, RUN_COURSE_KEY, "left")
        .fillna({"lookup": "not_requested"})
    )


def course_enrollment_counts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate enrollments, learners, completions and mean progress per run and selected course."""
    tables = Workspace(spark, input_dir, lake_dir)
    courses = (
        _read_catalog_listings(tables, lms.CATALOG).select(RUN_COURSE_KEY).distinct()
    )
    fields = ["record_id", "user_id", "progress", "date_completed"]
    records = (
        read_records(
            tables.read("responses"), tables.read("feeds"), [lms.HISTORY], fields
        )
        .withColumnRenamed("requested_course_id", "course_id")
        .where(not_blank("record_id"))
    )
    counts = (
        keep_last(records, [*RUN_COURSE_KEY, "record_id"], RECORD_ORDER)
        .groupBy(RUN_COURSE_KEY)
        .agg(
            F.count("*").alias("enrollments"),
            F.count_distinct("user_id").alias("learners"),
            F.count("date_completed").alias("completions"),
            F.avg("progress").alias("mean_progress"),
        )
    )
    return courses.join(counts, RUN_COURSE_KEY, "left").fillna(
        0, ["enrollments", "learners", "completions"]
    )


def catalog_changes(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the courses added, removed or renamed between consecutive complete catalog snapshots.

    Incomplete snapshots are skipped so that courses on a missing page are not reported as removed.
    """
    listings = _read_snapshot_listings(Workspace(spark, input_dir, lake_dir))
    # Each snapshot is the new side of its own diff and the old side of the next one.
    new_side = ("run_id", "before", F.lit(True))
    old_side = ("after", "run_id", F.lit(False))
    diff_sides = F.stack(F.lit(2), *new_side, *old_side).alias(
        "run_id", "previous_run_id", "is_new"
    )
    listing = F.struct(*RECORD_ORDER, "title")
    is_new = F.col("is_new")
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(~F.equal_null("old.title", "new.title"), "renamed")
    )
    return (
        listings.select("vendor", "course_id", *RECORD_ORDER, "title", diff_sides)
        .where("run_id IS NOT NULL AND previous_run_id IS NOT NULL")
        .groupBy(*RUN_COURSE_KEY, "previous_run_id")
        .agg(
            F.max(F.when(~is_new, listing)).alias("old"),
            F.max(F.when(is_new, listing)).alias("new"),
        )
        .select(
            *RUN_COURSE_KEY,
            "previous_run_id",
            change_type.alias("change"),
            F.col("old.title").alias("old_title"),
            F.col("new.title").alias("new_title"),
        )
        .where("change IS NOT NULL")
    )


def _read_snapshot_listings(tables: Workspace) -> DataFrame:
    """Return the course listings of complete catalog snapshots.

    ``before`` and ``after`` are the run ids of the vendor's previous and next complete snapshots.
    """
    attempts = with_runs(tables.read("responses"), tables.read("feeds")).where(
        "course_id IS NULL"
    )
    records = parse_records(PAGED_CATALOGS, ["course_id", "title"])
    linked_responses = LinkedResponses.read(attempts, PAGED_CATALOGS, records=records)
    start_requests = linked_responses.answers.select(
        *CHAIN_KEY, first_offset(PAGED_CATALOGS).alias("page_offset")
    )
    pages = materialize(linked_responses.walk(start_requests))

    complete_runs = pages.where("ending = 'complete'").select("vendor", *RUN_ORDER)
    ordered_runs = OrderedGroups.of(complete_runs, ["vendor"], RUN_ORDER)
    snapshots = (
        ordered_runs.lag("before", "run_id")
        .lead("after", "run_id")
        .rows.drop("started_at")
    )
    listings = explode_records(
        lookup(pages, snapshots, RUN_KEY, salt_by=["page_offset"])
    )
    return listings.where(not_blank("course_id"))
