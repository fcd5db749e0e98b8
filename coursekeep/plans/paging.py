"""Pagination analysis: next-page offsets and cursors, and extract completeness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.common import is_true, sum_if
from coursekeep.functions.text import not_blank
from coursekeep.operators import walk
from coursekeep.operators.joins import union_all
from coursekeep.operators.ordering import OrderedGroups
from coursekeep.operators.pages import read_pages, parse_records, with_runs
from coursekeep.schemas import (
    ATTEMPT_ORDER,
    CHAIN_KEY,
    REQUEST_KEY,
    RUN_KEY,
    RUN_COURSE_KEY,
)
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import ENVELOPES, PAGED_CATALOGS, business, envelopes_of, video
from coursekeep.vendors.cursors import CursorEnvelope
from coursekeep.vendors.envelope import dispatch_by_envelope, integer_parameter


def next_page_offsets(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the next offset for each well-formed page with count- or flag-based pagination."""
    tables = Workspace(spark, input_dir, lake_dir)
    responses = tables.read("responses")
    feeds = tables.read("feeds")
    envelopes = envelopes_of("lms", "skills", "codelab")
    return (
        read_pages(responses, feeds, envelopes)
        .where("well_formed")
        .withColumn("next_offset", walk.next_offset(envelopes))
        .select("response_id", "kind", "data_domain", "page_offset", "next_offset")
        .withColumn("is_last", F.isnull("next_offset"))
    )


def next_page_cursors(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Classify each cursor-paginated page as last, malformed, not_advancing or next."""
    tables = Workspace(spark, input_dir, lake_dir)
    envelopes = [
        envelope for envelope in ENVELOPES if isinstance(envelope, CursorEnvelope)
    ]
    current_start = dispatch_by_envelope(
        envelopes, lambda envelope: envelope.current_start()
    )
    return (
        read_pages(
            tables.read("responses"),
            tables.read("feeds"),
            envelopes,
            current_start=current_start,
        )
        .where("is_object")
        .select("response_id", "current_start", "cursor.*")
    )


def catalog_running_totals(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the cumulative record count and stop flag for each business catalog page.

    Pagination stops at an empty page or at the declared count; later pages are ``past_end``.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    responses = tables.read("responses")
    feeds = tables.read("feeds")
    declared_total = business.CATALOG.declared_total()
    pages = (
        read_pages(responses, feeds, [business.CATALOG], declared_count=declared_total)
        .where("well_formed")
        .select(*REQUEST_KEY, "response_id", "records_count", "declared_count")
    )
    should_stop = is_true(
        (F.col("records_count") == 0) | (F.col("received") >= F.col("declared_count"))
    )
    running_totals = walk.with_cumulative_record_count(pages).running_sum(
        "stops_so_far", should_stop
    )
    return running_totals.rows.select(
        "response_id",
        *RUN_KEY,
        "page_offset",
        "records_count",
        "received",
        "declared_count",
        should_stop.alias("stops"),
        (F.col("stops_so_far") > should_stop.cast("int")).alias("past_end"),
    )


def page_chain_audit(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Traverse each page chain and report whether it is complete, or where and why it breaks.

    The verdict is complete, missing_page, failed_fetch or ill_formed. ``stray_pages`` counts
    fetched pages that are unreachable from the first page, e.g. past the end or after a gap.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    attempts = with_runs(tables.read("responses"), tables.read("feeds"))
    linked_responses = walk.LinkedResponses.read(attempts, ENVELOPES)
    start_offsets = linked_responses.answers.select(
        *CHAIN_KEY, walk.first_offset(ENVELOPES).alias("page_offset")
    )
    fetched_pages = linked_responses.answers.select(
        *CHAIN_KEY, F.col("is_json").alias("is_page")
    )
    return (
        union_all(linked_responses.walk(start_offsets), fetched_pages)
        .groupBy(CHAIN_KEY)
        .agg(
            F.max("ending").alias("verdict"),
            F.max("page_offset").alias("end_offset"),
            F.count_if("well_formed").alias("good_pages"),
            sum_if(F.col("well_formed"), "records_count").alias("records_count"),
            (F.count_if("is_page") - F.count_if("is_json")).alias("stray_pages"),
        )
    )


def declared_total_check(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare each catalog extract's latest declared total with the distinct courses received.

    Records can be skipped or duplicated if the catalog changes during pagination; ``shortfall``
    and ``repeats`` report those counts.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    pages = read_pages(
        tables.read("responses"),
        tables.read("feeds"),
        PAGED_CATALOGS,
        records=parse_records(PAGED_CATALOGS, ["course_id"]),
        declared_total=dispatch_by_envelope(
            PAGED_CATALOGS, lambda envelope: envelope.declared_total()
        ),
    )
    courses = (
        pages.where("well_formed")
        .select(
            *RUN_KEY,
            F.struct(*ATTEMPT_ORDER, "declared_total").alias("page"),
            F.posexplode_outer("records.course_id").alias("position", "course_id"),
        )
        .groupBy(RUN_COURSE_KEY)
        .agg(F.max("page").alias("page"), F.count("position").alias("listings"))
    )
    has_id = not_blank("course_id")
    declared_total = F.max("page")["declared_total"]
    return courses.groupBy(RUN_KEY).agg(
        declared_total.alias("declared_total"),
        F.sum("listings").alias("records_count"),
        sum_if(~has_id, "listings").alias("without_id"),
        F.count_if(has_id).alias("distinct_ids"),
        (sum_if(has_id, "listings") - F.count_if(has_id)).alias("repeats"),
        F.try_subtract(declared_total, F.count_if(has_id)).alias("shortfall"),
    )


def activity_sequence_audit(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check that a run's activity pages are numbered 1, 2, 3, ... across its request windows.

    Pages are ordered by window, then by start offset within the window. A page stored under the
    wrong number may have overwritten another page.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    sort_key = F.struct(
        integer_parameter("startedAt").alias("window"),
        integer_parameter("start").alias("start"),
    )
    pages = (
        read_pages(
            tables.read("responses"),
            tables.read("feeds"),
            [video.HISTORY],
            place=sort_key,
        )
        .where("storable AND place.window IS NOT NULL AND place.start IS NOT NULL")
        .select(*RUN_KEY, "page_offset", "place")
    )
    numbered_pages = (
        OrderedGroups.of(pages, RUN_KEY, ["place", "page_offset"])
        .lag("before", "place")
        .running_sum("number", ~F.equal_null("place", "before"))
    )
    misnumbered_offset = F.when(
        F.col("page_offset") != F.col("number"), F.col("page_offset")
    )
    return numbered_pages.rows.groupBy(RUN_KEY).agg(
        F.count("*").alias("pages"),
        F.count_if(~F.equal_null("place.window", "before.window")).alias(
            "window_count"
        ),
        F.max("number").alias("last_number"),
        F.count(misnumbered_offset).alias("misnumbered"),
        F.min(misnumbered_offset).alias("first_misnumbered"),
    )
