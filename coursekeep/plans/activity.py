"""Jobs that aggregate viewing activity by request window and paginate learning events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.common import integer_divide
from coursekeep.functions.text import not_blank
from coursekeep.functions.times import epoch_millis, format_iso_timestamp
from coursekeep.operators import calendars
from coursekeep.operators.joins import union_all
from coursekeep.operators.ordering import OrderedGroups
from coursekeep.operators.pages import get_latest_records, read_records
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import codelab, video

# Each line matches the coding-course vendor's event page schema, so it can be replayed.
EVENT_PAGES = Table("event_pages", file_format="json")


def activity_request_windows(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Return the request windows covering each video account's history from its start to ``now``.

    An account with an invalid start gets window 0, with the reason in ``problem``.
    """
    spans = calendars.build_activity_spans(
        Workspace(spark, input_dir, lake_dir).read("feeds"), now
    )
    windows = calendars.split_into_activity_windows(spans).select(
        "vendor",
        "window_number",
        "window_start",
        epoch_millis(F.col("window_start")).alias("started_at_ms"),
        "duration_days",
    )
    invalid_spans = spans.where("span_problem IS NOT NULL").select(
        "vendor",
        F.lit(0).alias("window_number"),
        F.col("span_problem").alias("problem"),
    )
    return union_all(windows, invalid_spans)


def activity_per_window(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Aggregate distinct activities, learners and seconds viewed per window, including empty ones."""
    tables = Workspace(spark, input_dir, lake_dir)
    spans = calendars.build_activity_spans(tables.read("feeds"), now)
    records = read_records(
        tables.read("responses"),
        spans,
        [video.HISTORY],
        ["record_id", "user_id", "occurred_at", "seconds_viewed"],
        ["span_start", "span_days"],
    )
    window_key = ["vendor", "window_number"]
    totals = (
        get_latest_records(records, "record_id")
        .withColumn("window_number", calendars.window_number(F.col("occurred_at")))
        .groupBy(window_key)
        .agg(
            F.count("*").alias("activities"),
            F.count_distinct(F.when(not_blank("user_id"), F.col("user_id"))).alias(
                "learners"
            ),
            F.sum("seconds_viewed").alias("seconds_viewed"),
        )
    )
    return (
        calendars.split_into_activity_windows(spans)
        .join(totals, window_key, "left")
        .select("vendor", "window_start", "activities", "learners", "seconds_viewed")
        .fillna(0)
    )


def repack_event_pages(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate each account's events and paginate them by its page size, oldest first.

    Write the pages as JSON envelopes and return the event ids on each page.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    responses = tables.read("responses")
    feeds = tables.read("feeds")
    fields = list(codelab.HISTORY.fields)
    events = get_latest_records(
        read_records(responses, feeds, [codelab.HISTORY], fields), "record_id"
    )
    ordered_events = OrderedGroups.of(
        events.select(
            "vendor", "page_size", *fields, F.isnull("occurred_at").alias("undated")
        ),
        ["vendor"],
        ["undated", "occurred_at", "record_id"],
    )
    event = F.struct(
        F.col("record_id").alias("id"),
        F.col("event_type").alias("type"),
        F.col("content_type").alias("contentType"),
        F.col("course_id").alias("contentId"),
        F.col("user_id").alias("userId"),
        format_iso_timestamp(F.col("occurred_at")).alias("occurredAt"),
    )
    page = F.col("page")
    page_size = F.col("page_size")
    total_items = F.col("total_items")
    meta = F.struct(
        page,
        (integer_divide(total_items - 1, page_size) + 1).alias("numberOfPages"),
        total_items.alias("totalItems"),
        F.when(page * page_size < total_items, page * page_size).alias("nextStart"),
    )
    numbered_events = ordered_events.numbered("number").size("total_items").rows
    pages = (
        numbered_events.withColumn(
            "page", integer_divide(F.col("number") - 1, page_size) + 1
        )
        .groupBy("vendor", page, page_size, total_items)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("number", event.alias("event")))
            ).alias("listed")
        )
        .select("vendor", F.col("listed.event").alias("events"), meta.alias("meta"))
    )
    return tables.publish(EVENT_PAGES, pages).select(
        "vendor",
        F.col("meta.page").alias("page_number"),
        F.col("events.id").alias("event_ids"),
        F.col("meta.totalItems").alias("total_items"),
        F.col("meta.numberOfPages").alias("total_pages"),
        F.col("meta.nextStart").alias("next_start"),
    )
