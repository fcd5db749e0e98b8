"""MOOC platform envelopes: a catalog, per-course detail pages and an enrollment report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.common import bind_once
from coursekeep.functions.text import parse_digits
from coursekeep.vendors.cursors import (
    CursorEnvelope,
    DetailEnvelope,
    parse_start_parameter,
)
from coursekeep.vendors.envelope import at, field, id_field

_COURSE_FIELDS = {
    "course_id": id_field("contentId"),
    "title": field("name"),
    "duration_minutes": field("durationMinutes", js.integer),
}


class _PaginatedEnvelope(CursorEnvelope):
    kind = "mooc"

    def request_parameters(self) -> dict[str, Column]:
        return {"start": F.col("page_offset"), "limit": F.col("page_size")}

    def cursor(self) -> Column:
        """Parse ``paging.next``: an integer, a digit string or a URL with a ``start`` parameter."""

        def parse_cursor(raw_cursor: Column) -> Column:
            text = js.text(raw_cursor)
            is_unset = raw_cursor.isNull() | F.to_json(raw_cursor).isin(
                "null", "false", '""'
            )
            start = F.coalesce(
                js.integer(raw_cursor), parse_digits(text), parse_start_parameter(text)
            )
            return self.judged_cursor(is_unset, start)

        return bind_once(at("paging.next"), parse_cursor)


class Catalog(_PaginatedEnvelope):
    data_domain = "course_catalog"
    fields = _COURSE_FIELDS


class Detail(DetailEnvelope):
    kind = "mooc"
    fields = _COURSE_FIELDS


class History(_PaginatedEnvelope):
    data_domain = "learning_history"
    fields = {
        "record_id": id_field("id"),
        "user_id": id_field("userId"),
        "course_id": id_field("contentId"),
        "occurred_at": field("enrolledAt", js.iso_time),
    }

    def request_parameters(self) -> dict[str, Column]:
        return {**super().request_parameters(), "includeS12n": F.lit(True)}


CATALOG = Catalog()
DETAIL = Detail()
HISTORY = History()
ENVELOPES = (CATALOG, DETAIL, HISTORY)
