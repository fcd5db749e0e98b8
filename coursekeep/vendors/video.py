"""Video course platform envelopes: a catalog, per-course details and activity by time window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions import times
from coursekeep.functions.common import bind_once
from coursekeep.functions.text import parse_digits, matches
from coursekeep.vendors.cursors import (
    CursorEnvelope,
    DetailEnvelope,
    parse_start_parameter,
)
from coursekeep.vendors.envelope import (
    at,
    field,
    id_field,
    integer_parameter,
    next_page_if,
)

# Maximum number of days of activity that the vendor APIs return per request.
WINDOW_DAYS = 14

_COURSE_FIELDS = {
    "course_id": id_field("urn"),
    "title": field("title"),
    "duration_minutes": field("durationMinutes", js.integer),
}


class _PaginatedEnvelope(CursorEnvelope):
    kind = "video"

    def request_parameters(self) -> dict[str, Column]:
        return {
            "q": F.lit("criteria"),
            "start": F.col("page_offset"),
            "count": F.col("page_size"),
        }

    def cursor(self) -> Column:
        """Parse the cursor from the first ``next`` link in the required ``paging.links`` array."""

        def parse_cursor(next_links: Column) -> Column:
            start = parse_start_parameter(js.text(F.get(next_links, 0)["href"]))
            return self.judged_cursor(F.size(next_links) == 0, start)

        links = at("paging.links", f"ARRAY<{js.shape(('rel', 'href'))}>")
        return bind_once(
            F.filter(links, lambda link: js.text(link["rel"]) == "next"), parse_cursor
        )


class Catalog(_PaginatedEnvelope):
    data_domain = "course_catalog"
    fields = _COURSE_FIELDS


class CourseDetail(DetailEnvelope):
    kind = "video"
    fields = _COURSE_FIELDS


class LearningHistory(_PaginatedEnvelope):
    """Offsets are page numbers across all windows; cursors are record offsets within a window."""

    data_domain = "learning_history"
    first_offset = 1
    fields = {
        "record_id": id_field("id"),
        "user_id": id_field("userId"),
        "course_id": id_field("urn"),
        "occurred_at": field("startedAt", js.epoch_time),
        "seconds_viewed": field("secondsViewed", js.integer),
    }

    def current_start(self) -> Column:
        return F.coalesce(integer_parameter("start"), F.lit(0))

    def findings(self) -> dict[str, Column]:
        start_millis, duration_days = (
            integer_parameter(name).cast("decimal(19)")
            for name in ("startedAt", "timeOffset.duration")
        )
        return {
            **super().findings(),
            "window_end": start_millis / 1000 + duration_days * times.SECONDS_PER_DAY,
        }

    def next_offset(self) -> Column:
        run_start = times.seconds_between(
            times.timestamp_literal(times.EPOCH), F.col("started_at")
        )
        has_next_window = F.col("window_end") < run_start
        return next_page_if((F.col("cursor.verdict") == "next") | has_next_window)


class ActivityWindow(_PaginatedEnvelope):
    """Envelope for fetching learning history, where each ``window`` is paginated independently."""

    data_domain = "learning_history"

    def request_parameters(self) -> dict[str, Column]:
        return {
            **super().request_parameters(),
            "startedAt": times.epoch_millis(F.col("window.window_start")),
            "timeOffset.unit": F.lit("DAY"),
            "timeOffset.duration": F.col("window.duration_days"),
        }


CATALOG = Catalog()
DETAIL = CourseDetail()
HISTORY = LearningHistory()
ACTIVITY_WINDOW = ActivityWindow()
ENVELOPES = (CATALOG, DETAIL, HISTORY)


def history_start() -> Column:
    """Parse a feed's ``history_start``: epoch milliseconds or an ISO timestamp with a time zone."""
    setting = F.col("history_start")
    from_millis = times.from_epoch_millis(parse_digits(setting))
    return F.coalesce(
        from_millis, times.parse_iso_timestamp(setting, zone_required=True)
    )


def validate_history_start(start: Column, now: Column) -> Column:
    """Return null if ``history_start()`` is valid, otherwise future, no_zone or unreadable."""
    setting = F.col("history_start")
    return (
        F.when(start <= now, None)
        .when(start.isNotNull() | matches(setting, "[0-9]+"), "future")
        .when(matches(setting, times.ISO_TIME), "no_zone")
        .otherwise("unreadable")
    )
