"""Learning management system envelopes: a strictly typed catalog and per-course enrollments."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.common import is_true, bind_once
from coursekeep.functions.text import equals_ignoring_case, matches, trimmed
from coursekeep.functions.times import parse_validated_iso_timestamp
from coursekeep.vendors import lms_schema
from coursekeep.vendors.envelope import (
    Envelope,
    Field,
    at,
    field,
    has_more,
    next_offset_if,
)


def _validated_field(key: str, sql_type: str = "STRING") -> Field:
    """Define a field that needs only a cast because the schema has already validated its type."""
    return Field(lms_schema.key_aliases(key), F.coalesce, sql_type)


def _validated_time_field(key: str) -> Field:
    """Define a timestamp field. camelCase takes precedence over snake_case, even if JSON null."""

    def parse_timestamp(*alias_values: Column) -> Column:
        return parse_validated_iso_timestamp(F.coalesce(*alias_values).cast("string"))

    return Field(lms_schema.key_aliases(key), parse_timestamp)


def _course_id(own: Column, fallback: Column) -> Column:
    id_text = js.text(own)
    return F.when(id_text != "", id_text).otherwise(js.identifier(fallback))


def _page_count(key: str) -> Column:
    return js.integer(lms_schema.get_aliased_member(F.col("document"), key))


class StrictEnvelope(Envelope):
    """An envelope with schema validation. One invalid record makes the whole page malformed."""

    kind = "lms"
    first_offset = 0
    schema: lms_schema.ObjectSchema

    def request_parameters(self) -> dict[str, Column]:
        return {"_limit": F.col("page_size"), "_offset": F.col("page_offset")}

    def findings(self) -> dict[str, Column]:
        payload_text = F.col("raw_payload").cast("string")
        # Only the camelCase count fields drive pagination.
        unreturned_count = F.try_subtract(
            js.integer(at("totalItems")), js.integer(at("returnedItems"))
        )
        return {
            "is_regular": matches(payload_text, rf"\s*+{self.schema.pattern}\s*+"),
            "says_more": F.col("page_offset") < unreturned_count,
        }

    def flaw(self) -> Column:
        """Return all violations, depth first. Counts are checked only on otherwise valid pages."""
        returned_count = _page_count("returnedItems")
        count_mismatch = (returned_count != F.col("records_count")) | (
            returned_count > self.declared_total()
        )
        return F.coalesce(
            F.when(~F.col("is_regular"), self._violations),
            F.when(count_mismatch, ":value_error"),
        )

    def next_offset(self) -> Column:
        return next_offset_if((F.col("records_count") > 0) & has_more())

    def declared_total(self) -> Column:
        return _page_count("totalItems")

    @cached_property
    def extra_key_paths(self) -> Column:
        """The sorted paths of a well-formed page's extra keys; null or empty if there are none."""
        paths = F.concat(*self.schema.extra_keys(F.col("document"), ()))
        return F.when(F.col("well_formed") & ~F.col("is_regular"), F.sort_array(paths))

    @cached_property
    def _violations(self) -> Column:
        start_position = F.lit(len(lms_schema.SEPARATOR) + 1)
        return bind_once(
            self.schema.violations(F.col("document"), ()),
            lambda violations: F.when(
                violations != "", F.substr(violations, start_position)
            ),
        )


class Catalog(StrictEnvelope):
    data_domain = "course_catalog"
    schema = lms_schema.COURSE_PAGE
    list_paths = ("courses",)
    fields = {
        "course_id": Field(("id", "courseId"), _course_id),
        "title": _validated_field("name"),
        "provider": field("vendor"),
        "course_type": _validated_field("courseType"),
        "category_id": _validated_field("categoryId"),
        "active_status": _validated_field("activeStatus", "BIGINT"),
        "tag_ids": _validated_field("tagIds", "ARRAY<STRING>"),
        "prerequisite_ids": _validated_field("prerequisiteCourseIds", "ARRAY<STRING>"),
        "expire_duration": _validated_field(
            "expireDuration",
            "STRUCT<years: BIGINT, months: BIGINT, days: BIGINT, hours: BIGINT>",
        ),
        "date_added": _validated_time_field("dateAdded"),
        "date_edited": _validated_time_field("dateEdited"),
    }

    def request_parameters(self) -> dict[str, Column]:
        exclude_resold_filter = F.format_string("vendor ne '%s'", "resold_provider")
        return {**super().request_parameters(), "_filter": exclude_resold_filter}


class History(StrictEnvelope):
    data_domain = "learning_history"
    schema = lms_schema.ENROLLMENT_PAGE
    list_paths = ("enrollments",)
    per_course = True
    fields = {
        "record_id": _validated_field("id"),
        "user_id": _validated_field("userId"),
        "course_id": _validated_field("courseId"),
        "occurred_at": _validated_time_field("dateStarted"),
        "status": _validated_field("status", "BIGINT"),
        "progress": _validated_field("progress", "DOUBLE"),
        "score": _validated_field("score", "DOUBLE"),
        "time_spent": _validated_field("timeSpent"),
        "is_active": _validated_field("isActive", "BOOLEAN"),
        "job_title": _validated_field("jobTitle"),
        "accepted_terms": _validated_field("acceptedTermsAndConditions", "BOOLEAN"),
        "date_added": _validated_time_field("dateAdded"),
        "date_due": _validated_time_field("dateDue"),
        "date_completed": _validated_time_field("dateCompleted"),
        "date_edited": _validated_time_field("dateEdited"),
    }


CATALOG, HISTORY = Catalog(), History()
ENVELOPES = (CATALOG, HISTORY)


def is_resold(provider: Column, resold_provider: str) -> Column:
    """Return whether a course comes from the resold provider, which has its own feed."""
    return is_true(equals_ignoring_case(trimmed(provider), resold_provider))
