"""Calendars of due report dates and time windows for activity requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursekeep.functions.common import integer_divide
from coursekeep.functions.times import (
    SECONDS_PER_DAY,
    timestamp_literal,
    local_date,
    seconds_between,
)
from coursekeep.schemas import REPORT_KEY
from coursekeep.settings import REPORT_LAG_DAYS, TIME_ZONE
from coursekeep.vendors import business, video
from coursekeep.vendors.video import WINDOW_DAYS


def with_report_calendar(feeds: DataFrame, now: Column) -> DataFrame:
    """Add the ``first_report_date`` and ``last_report_date`` that are due as of ``now``.

    ``calendar_problem`` is "unreadable" or "future" if a feed's start date yields no valid range.
    """
    spark = feeds.sparkSession
    last_date = F.date_sub(
        local_date(now, TIME_ZONE.get(spark)), REPORT_LAG_DAYS.get(spark)
    )
    first_date = F.col("first_report_date")
    return feeds.withColumns(
        {
            "first_report_date": business.first_report_date(last_date),
            "last_report_date": last_date,
        }
    ).withColumn(
        "calendar_problem",
        F.when(first_date.isNull(), "unreadable").when(
            first_date > last_date, "future"
        ),
    )


def build_business_calendars(feeds: DataFrame, now: datetime) -> DataFrame:
    """Return the business feeds with their report calendars as of ``now``."""
    return with_report_calendar(
        feeds.where("kind = 'business'"), timestamp_literal(now)
    )


def get_ingested_paths(ingested_files: DataFrame) -> DataFrame:
    """Return the vendor and requested_path of every ingested report."""
    reports = ingested_files.where(F.col("data_domain") == business.REPORT_DOMAIN)
    return reports.select("vendor", F.col("source_key").alias("requested_path"))


def find_outstanding_reports(
    calendars: DataFrame, ingested_files: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per valid calendar and ``report_date`` whose path is not yet ingested."""
    path = business.report_path(F.col("report_date"))
    return (
        calendars.where("calendar_problem IS NULL")
        .withColumn(
            "report_date",
            F.explode(F.sequence("first_report_date", "last_report_date")),
        )
        .select("vendor", *extra_cols, "report_date", path.alias("requested_path"))
        .join(get_ingested_paths(ingested_files), REPORT_KEY, "left_anti")
    )


def with_activity_span(feeds: DataFrame, now: Column) -> DataFrame:
    """Add ``span_start``, its validation error ``span_problem``, and ``span_days`` to now, rounded up."""
    start = F.col("span_start")
    days = integer_divide(
        F.ceil(seconds_between(start, now)) + (SECONDS_PER_DAY - 1), SECONDS_PER_DAY
    )
    return feeds.withColumn("span_start", video.history_start()).withColumns(
        {
            "span_problem": video.validate_history_start(start, now),
            "span_days": F.when(start <= now, days).otherwise(0),
        }
    )


def build_activity_spans(feeds: DataFrame, now: datetime) -> DataFrame:
    """Return the video feeds with their activity spans as of ``now``."""
    return with_activity_span(feeds.where("kind = 'video'"), timestamp_literal(now))


def split_into_activity_windows(spans: DataFrame) -> DataFrame:
    """Split each span into consecutive windows of ``WINDOW_DAYS``; the last may be shorter."""
    span_days = F.col("span_days")
    day_offset = F.col("day")
    return (
        spans.where(span_days > 0)
        .withColumn(
            "day", F.explode(F.sequence(F.lit(0), span_days - 1, F.lit(WINDOW_DAYS)))
        )
        .select(
            "vendor",
            (integer_divide(day_offset, WINDOW_DAYS) + 1).alias("window_number"),
            F.timestamp_add("DAY", day_offset, "span_start").alias("window_start"),
            F.least(span_days - day_offset, F.lit(WINDOW_DAYS))
            .cast("int")
            .alias("duration_days"),
        )
    )


def window_number(timestamp: Column) -> Column:
    """Return a timestamp's 1-based window number, or null if it is outside the row's span."""
    start = F.col("span_start")
    day_offset = integer_divide(seconds_between(start, timestamp), SECONDS_PER_DAY)
    return F.when(
        (timestamp >= start) & (day_offset < F.col("span_days")),
        integer_divide(day_offset, WINDOW_DAYS) + 1,
    )
