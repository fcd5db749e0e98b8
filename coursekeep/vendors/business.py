"""Business-course publishers: a paginated catalog and daily CSV reports on a file server."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.text import not_blank, trimmed
from coursekeep.functions.times import format_compact_date, parse_iso_date
from coursekeep.vendors.envelope import Envelope, at, field, id_field, next_offset_if

REPORT_DOMAIN = "learning_history"
# Each daily report is due at this local hour on the following day.
CUTOFF_HOUR = 7


class Catalog(Envelope):
    kind, data_domain = "business", "course_catalog"
    first_offset = 0
    list_paths = ("list",)
    ends_at_total = True
    filter_names = ("startDate",)
    fields = {
        "course_id": id_field("id"),
        "title": field("title"),
        "updated_on": field("updated", js.compact_date),
    }

    def request_parameters(self) -> dict[str, Column]:
        return {
            "catalogs": F.col("catalog_code"),
            "start": F.col("page_offset"),
            "limit": F.col("page_size"),
        }

    def keeps_ill_formed(self) -> Column:
        return F.col("is_object")

    def next_offset(self) -> Column:
        return next_offset_if(F.col("records_count") > 0)

    def declared_total(self) -> Column:
        return js.integer(at("count"))

    def sign_of_more(self, next_offset: Column, is_declared: Column) -> Column:
        """Return the next-page pattern. Without a count, pagination ends only on an empty page."""
        has_records = self.sign_of_records(
            F.lit(1), unless=r'"count"\s*:\s*-?\d+\s*[,}]'
        )
        return super().sign_of_more(next_offset, is_declared).otherwise(has_records)


CATALOG = Catalog()
ENVELOPES = (CATALOG,)


def first_report_date(last_date: Column) -> Column:
    """Return a feed's first report date, or null if ``history_start`` is not a valid date.

    If ``history_start`` is blank, there is no backfill and the calendar covers only ``last_date``.
    """
    configured_start = parse_iso_date(trimmed("history_start"))
    return F.when(not_blank("history_start"), configured_start).otherwise(last_date)


def report_path(report_date: Column) -> Column:
    """Return the path of a feed's report for the given date on the vendor's file server."""
    remote_dir = F.col("remote_dir")
    separator = F.when((remote_dir == "") | remote_dir.endswith("/"), "").otherwise("/")
    date_suffix = format_compact_date(report_date)
    return F.concat(remote_dir, separator, "report_prefix", date_suffix, F.lit(".csv"))


def report_offset(report_date: Column) -> Column:
    """Return a report's checkpoint offset: its date as a YYYYMMDD integer."""
    return format_compact_date(report_date).cast("bigint")
