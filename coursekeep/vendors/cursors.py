"""Cursor pagination and course detail envelopes shared by online-course and video vendors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.common import bind_once
from coursekeep.functions.text import parse_digits, get_query_param_values
from coursekeep.vendors.envelope import Envelope, at

_NOT_AN_OBJECT_ERROR = "the payload is no object"


class CursorEnvelope(Envelope):
    """Envelope for cursor pagination, where each page gives the start offset of the next."""

    first_offset = 0
    list_paths = ("elements",)

    def cursor(self) -> Column:
        """Return a struct of ``verdict`` (last, malformed, not_advancing or next) and ``next_start``."""
        raise NotImplementedError

    def current_start(self) -> Column:
        """Return the start offset requested for this page, which the next cursor must exceed."""
        return F.col("page_offset")

    def findings(self) -> dict[str, Column]:
        return {"cursor": self.cursor()}

    def flaw(self) -> Column:
        cursor_status = F.col("cursor.verdict")
        return self.content_flaw().when(
            ~cursor_status.isin("last", "next"),
            F.concat(F.lit("the cursor is "), cursor_status),
        )

    def content_flaw(self) -> Column:
        return F.when(~F.col("is_object"), _NOT_AN_OBJECT_ERROR)

    def sign_of_more(self, next_offset: Column, is_declared: Column) -> Column:
        return F.format_string(r'(?:"next"\s*:\s*"?|\bstart=)%d\b', next_offset)

    def keeps_ill_formed(self) -> Column:
        return F.col("is_object")

    def next_offset(self) -> Column:
        return F.col("cursor.next_start")

    def declared_total(self) -> Column:
        return js.integer(at("paging.total"))

    def judged_cursor(self, is_last: Column, start: Column) -> Column:
        """Build the cursor struct, validating the next start offset unless this is the last page."""

        def build_cursor(next_start: Column) -> Column:
            cursor_status = (
                F.when(is_last, "last")
                .when(next_start.isNull(), "malformed")
                .when(next_start <= self.current_start(), "not_advancing")
                .otherwise("next")
            )
            return F.struct(
                cursor_status.alias("verdict"), next_start.alias("next_start")
            )

        return bind_once(start, build_cursor)


class DetailEnvelope(Envelope):
    """Envelope for a single-page course detail response."""

    data_domain = "course_detail"
    list_paths = ("elements",)
    per_course = True

    def flaw(self) -> Column:
        return F.when(~F.col("is_object"), _NOT_AN_OBJECT_ERROR)


def parse_start_parameter(url: Column) -> Column:
    """Parse a URL's ``start`` query parameter as an integer.

    Repeated parameters are rejected: their values are joined with "&" and fail the digit check.
    """
    return parse_digits(F.array_join(get_query_param_values(url, "start"), "&"))
