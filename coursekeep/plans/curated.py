"""Build typed, current-state tables from raw pages: courses, enrollments, skills and histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.text import not_blank
from coursekeep.operators.closure import shortest_distances
from coursekeep.operators.joins import lookup
from coursekeep.operators.ordering import OrderedGroups, keep_last
from coursekeep.operators.pages import (
    Attempts,
    explode_records,
    get_latest_records,
    read_latest_attempts,
    read_records,
    parse_records,
    with_feeds,
    with_runs,
    in_run_id_range,
)
from coursekeep.operators.sizes import with_size_stats
from coursekeep.schemas import RECORD_ORDER, RUN_KEY
from coursekeep.session import materialize
from coursekeep.settings import RESOLD_PROVIDER
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import CATALOGS, HISTORIES, codelab, lms, skills
from coursekeep.vendors.envelope import Envelope

COURSES = Table("curated_courses", sort_by=("vendor", "course_id"))
# Partition by vendor hash so that merges read and write only the affected vendors' buckets.
_BUCKET = "pmod(xxhash64(vendor), 16)"
ENROLLMENTS = Table(
    "curated_enrollments",
    (f"{_BUCKET} AS bucket",),
    sort_by=("vendor", "enrollment_id"),
)
UNIFIED_COURSES = Table("unified_course_catalog", sort_by=("vendor", "course_id"))
UNIFIED_HISTORY = Table("unified_learning_history", sort_by=("vendor", "user_id"))


def curated_courses(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the last edited version of each LMS course, excluding resold courses."""
    tables = Workspace(spark, input_dir, lake_dir)
    detail_columns = [
        "course_type",
        "category_id",
        "active_status",
        "provider",
        "tag_ids",
        "expire_duration",
        "date_added",
        "date_edited",
    ]
    listings = _read_envelope_records(
        tables, lms.CATALOG, "course_id", "title", *detail_columns
    )
    courses = (
        get_latest_records(listings, "course_id", "date_edited")
        .where(~lms.is_resold(F.col("provider"), RESOLD_PROVIDER.get(spark)))
        .select("vendor", "course_id", F.col("title").alias("name"), *detail_columns)
    )
    return tables.publish(COURSES, courses)


def curated_enrollments(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    ingestion_date: date | None = None,
) -> DataFrame:
    """Upsert records from one ingestion date, or all dates, into the current enrollments table.

    Keep the last edited version of each enrollment, breaking ties by the latest record. The table
    stores the ordering columns, so merges are idempotent and dates can be merged in any order.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    responses = tables.read("responses")
    feeds = tables.read("feeds")
    attempts = with_feeds(responses, feeds, [lms.HISTORY])
    if ingestion_date is not None:
        runs = with_runs(responses, feeds).accounts
        runs = materialize(runs.where(F.col("ingestion_date") == ingestion_date))
        attempts = Attempts(responses.where(in_run_id_range(runs)), runs, RUN_KEY)
    fields = [
        "record_id",
        "course_id",
        "user_id",
        "status",
        "progress",
        "score",
        "time_spent",
        "is_active",
        "occurred_at",
        "date_completed",
        "date_edited",
    ]
    pages = read_latest_attempts(
        attempts, [lms.HISTORY], records=parse_records([lms.HISTORY], fields)
    )
    versions = (
        explode_records(pages)
        .where(not_blank("record_id"))
        .select("vendor", *fields, *RECORD_ORDER)
        .withColumnsRenamed(
            {"record_id": "enrollment_id", "occurred_at": "date_started"}
        )
    )
    merge_key = ["vendor", "enrollment_id"]
    order_columns = ["date_edited", *RECORD_ORDER]
    updates = keep_last(versions, merge_key, order_columns)
    if tables.lake.has(ENROLLMENTS.name):
        updates = materialize(updates)
        existing = tables.lake.read_partitions(
            ENROLLMENTS.name, updates.selectExpr(_BUCKET)
        )
        joined = updates.join(
            existing.select(*merge_key, F.struct(*order_columns).alias("held")),
            merge_key,
            "left",
        )
        is_newer = F.isnull("held") | (F.struct(*order_columns) > F.col("held"))
        updates = materialize(joined.where(is_newer).drop("held"))
    rebalanced_updates = updates.withColumn("bucket", F.expr(_BUCKET)).hint(
        "rebalance", "bucket"
    )
    tables.commit(
        ENROLLMENTS.upsert(rebalanced_updates.drop("bucket"), updates.select(merge_key))
    )
    return tables.lake.read(ENROLLMENTS.name).drop(*RECORD_ORDER)


def enrollment_status_history(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each enrollment's status and progress, based on edit time."""
    tables = Workspace(spark, input_dir, lake_dir)
    records = _read_envelope_records(
        tables, lms.HISTORY, "record_id", "status", "progress", "date_edited"
    )
    edit_key = ["vendor", "record_id", "date_edited"]
    edits = keep_last(
        records.where(not_blank("record_id")), edit_key, RECORD_ORDER
    ).select(
        "vendor",
        F.col("record_id").alias("enrollment_id"),
        F.col("date_edited").alias("valid_from"),
        F.struct("status", "progress").alias("state"),
    )
    versions = (
        OrderedGroups.of(edits, ["vendor", "enrollment_id"], ["valid_from"])
        .lag("state_before", "state")
        .where(~F.equal_null("state", "state_before"))
        .numbered("version_number")
        .lead("valid_to", "valid_from")
    )
    return versions.rows.select(
        "vendor", "enrollment_id", "version_number", "state.*", "valid_from", "valid_to"
    )


def employee_skills(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return one row per skill in each employee's latest profile, joined to the account taxonomy."""
    tables = Workspace(spark, input_dir, lake_dir)
    profiles = _read_envelope_records(tables, skills.INVENTORY, "employee_id", "skills")
    taxonomy = _read_envelope_records(tables, skills.TAXONOMY, "skill_id", "skill_name")
    skill_key = ["vendor", "skill_id"]
    skill_names = get_latest_records(taxonomy, "skill_id").select(
        *skill_key, "skill_name", F.lit(True).alias("in_taxonomy")
    )
    profile_skills = (
        get_latest_records(profiles, "employee_id")
        .select(
            "vendor", "employee_id", F.inline("skills").alias("skill_id", "proficiency")
        )
        .where(not_blank("skill_id"))
        .groupBy("vendor", "employee_id", "skill_id")
        .agg(F.max("proficiency").alias("proficiency"))
    )
    return (
        lookup(
            with_size_stats(profile_skills),
            with_size_stats(skill_names),
            skill_key,
            salt_by=["employee_id"],
            how="left",
        )
        .select(
            "vendor",
            "employee_id",
            "skill_id",
            "proficiency",
            "in_taxonomy",
            "skill_name",
        )
        .fillna({"in_taxonomy": False})
    )


def unified_course_catalog(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return courses of all vendor kinds, with first/last seen dates and run counts."""
    tables = Workspace(spark, input_dir, lake_dir)
    attempts = with_runs(tables.read("responses"), tables.read("feeds"))
    records = parse_records(CATALOGS, ["course_id", "title"])
    latest_listing = F.max(F.struct(*RECORD_ORDER, "title", "data_domain"))
    courses = (
        explode_records(read_latest_attempts(attempts, CATALOGS, records=records))
        .where(not_blank("course_id"))
        .groupBy("vendor", "course_id", "kind")
        .agg(
            latest_listing["title"].alias("title"),
            (
                latest_listing["data_domain"] == codelab.ARCHIVED_CATALOG.data_domain
            ).alias("archived"),
            F.min("ingestion_date").alias("first_seen"),
            F.max("ingestion_date").alias("last_seen"),
            F.count_distinct("run_id").alias("run_count"),
        )
    )
    return tables.publish(UNIFIED_COURSES, courses)


def unified_learning_history(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return a summary of enrollments, events and activity per user and course."""
    tables = Workspace(spark, input_dir, lake_dir)
    fields = ["record_id", "user_id", "course_id", "occurred_at"]
    records = read_records(
        tables.read("responses"), tables.read("feeds"), HISTORIES, fields
    )
    history = (
        get_latest_records(records, "record_id")
        .where(not_blank("user_id") & not_blank("course_id"))
        .groupBy("vendor", "user_id", "course_id", "kind")
        .agg(
            F.count("*").alias("records"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
        )
    )
    return tables.publish(UNIFIED_HISTORY, history)


def prerequisite_closure(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the transitive closure of course prerequisites, with shortest-path distances.

    A course in a cycle is its own prerequisite. ``in_catalog`` is false for unknown prerequisites.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    listings = _read_envelope_records(
        tables, lms.CATALOG, "course_id", "prerequisite_ids"
    )
    courses = materialize(
        get_latest_records(listings, "course_id").select(
            "vendor", "course_id", "prerequisite_ids"
        )
    )
    course_id = F.col("course_id")
    edges = courses.select(
        "vendor",
        course_id.alias("source"),
        F.explode("prerequisite_ids").alias("target"),
    )
    catalog_courses = courses.select(
        "vendor", course_id.alias("target"), F.lit(True).alias("in_catalog")
    )
    distances = shortest_distances(edges.where(not_blank("target")), ["vendor"])
    return (
        lookup(
            distances,
            catalog_courses,
            ["vendor", "target"],
            salt_by=["source"],
            how="left",
        )
        .select("vendor", "source", "target", "distance", "in_catalog")
        .withColumnsRenamed({"source": "course_id", "target": "prerequisite_id"})
        .fillna({"in_catalog": False})
    )


def _read_envelope_records(
    tables: Workspace, envelope: Envelope, *fields: str
) -> DataFrame:
    return read_records(
        tables.read("responses"), tables.read("feeds"), [envelope], fields
    )
