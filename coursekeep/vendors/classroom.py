"""Classroom training: a single, optionally filtered response listing classes and their students."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.common import is_true
from coursekeep.functions.text import split_comma_list, not_blank
from coursekeep.functions.times import parse_compact_date
from coursekeep.vendors.envelope import Envelope, at, field, id_field

# Valid class statuses.
CLASS_STATUSES = (
    "PLANNING",
    "ASSIGNED",
    "REVIEWING",
    "CANCELLED",
    "DECLINED",
    "INPROGRESS",
    "TRAINING_COMPLETED",
    "PENDING_CLOSE",
    "CLOSED",
)
# Maps each request parameter of a filtered load to the feed setting that supplies its value.
FILTERS = {
    "status": "filter_status",
    "site": "filter_site",
    "actualStartDateFrom": "filter_from",
    "actualStartDateTo": "filter_to",
}


class TrainingData(Envelope):
    kind, data_domain = "classroom", "training_data"
    fields = {
        "class_id": id_field("classId"),
        "student_id": id_field("studentId"),
        "status": field("status"),
        "site": field("site"),
        "start_date": field("actualStartDate"),
    }

    def request_parameters(self) -> dict[str, Column]:
        is_filtered = F.col("load_mode") == "filtered"
        return {
            parameter: F.when(is_filtered & _is_set(setting), F.col(setting))
            for parameter, setting in FILTERS.items()
        }

    def record_list(self, element_type: str) -> Column:
        classes = at("data.classList", f"ARRAY<{element_type}>")
        students = at("data.studentList", f"ARRAY<{element_type}>")
        return F.when(js.boolean(at("success")), F.concat(classes, students))

    def findings(self) -> dict[str, Column]:
        return {
            "classes": F.array_size(
                at("data.classList", f"ARRAY<{js.SKIP_PARSE_TYPE}>")
            )
        }

    def flaw(self) -> Column:
        return F.when(~F.col("has_list"), "success is not true or a list is missing")

    def keeps_ill_formed(self) -> Column:
        return F.lit(True)

    def record_id(self, record: Column, position: Column) -> Column:
        is_class = position < F.col("classes")
        id_value = F.when(is_class, js.get_field(record, "classId"))
        return js.identifier(id_value.otherwise(js.get_field(record, "studentId")))

    def class_count(self) -> Column:
        """Return the number of class records in a well-formed page, or 0 for any other row."""
        return F.when(
            self.applies & F.col("well_formed"), self.findings()["classes"]
        ).otherwise(0)


TRAINING_DATA = TrainingData()
ENVELOPES = (TRAINING_DATA,)


def filter_validation_error() -> Column:
    """Return the first error in a feed's filters, or null. Full loads have no filters to validate."""

    def is_invalid_date(setting: str) -> Column:
        return _is_set(setting) & parse_compact_date(F.col(setting)).isNull()

    unknown_statuses = F.array_except(
        split_comma_list("filter_status"), F.lit(list(CLASS_STATUSES))
    )
    has_blank_site = F.array_contains(split_comma_list("filter_site"), "")
    is_reversed = F.col("filter_from") > F.col("filter_to")
    return (
        F.when(F.col("load_mode") != "filtered", None)
        .when(~not_blank(F.concat(*FILTERS.values())), "no_filter")
        .when(_is_set("filter_status") & (F.size(unknown_statuses) > 0), "bad_status")
        .when(_is_set("filter_site") & has_blank_site, "blank_site")
        .when(is_invalid_date("filter_from") | is_invalid_date("filter_to"), "bad_date")
        .when(_is_set("filter_to") & is_reversed, "reversed_dates")
    )


def passes_filters(status: Column, site: Column, start_date: Column) -> Column:
    """Return whether a class matches all filters configured for its feed."""

    def matches_filter(setting: str, condition: Column) -> Column:
        return ~_is_set(setting) | is_true(condition)

    return (F.col("load_mode") != "filtered") | (
        matches_filter(
            "filter_status", F.array_contains(split_comma_list("filter_status"), status)
        )
        & matches_filter(
            "filter_site", F.array_contains(split_comma_list("filter_site"), site)
        )
        & matches_filter("filter_from", start_date >= F.col("filter_from"))
        & matches_filter("filter_to", start_date <= F.col("filter_to"))
    )


def _is_set(setting: str) -> Column:
    return F.col(setting) != ""
