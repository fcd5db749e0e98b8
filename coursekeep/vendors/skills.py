"""Skills platform envelopes: a taxonomy, employee profiles and assessments, paginated by number."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.common import bind_once
from coursekeep.functions.times import timestamp_literal, format_utc_timestamp
from coursekeep.vendors.envelope import (
    Envelope,
    at,
    field,
    has_more,
    id_field,
    next_page_if,
    struct_array_reader,
)

# Start of the assessment history. Without a date range, vendors return only the last week.
ASSESSMENTS_SINCE = datetime(2000, 1, 1)
# Tenant-specific keys for employee profiles, holding either an array or an object with `items`.
_PROFILE_KEYS = ("items", "employees", "skillProfiles", "profiles", "data")
# Tenant-specific keys for pagination metadata, when it is not at the top level of the payload.
_PAGING_KEYS = ("pagination", "metadata", "meta")


class _NextPageFlagEnvelope(Envelope):
    """Page-number pagination, where most responses include a ``hasNextPage`` flag."""

    kind = "skills"
    # If true, a page without the flag is malformed and a full page does not imply a next page.
    needs_flag = False

    def next_offset(self) -> Column:
        return next_page_if(has_more())

    def declared_last_offset(self) -> Column:
        return js.integer(at("totalPages"))

    def sign_of_more(self, next_offset: Column, is_declared: Column) -> Column:
        pattern = F.lit(r'"hasNextPage"\s*:\s*true')
        if not self.needs_flag:
            metadata_pattern = (
                r'(?:"hasNextPage"\s*:\s*false|"totalPages"\s*:\s*-?\d+\s*[,}])'
            )
            pattern = F.concat_ws(
                "|",
                pattern,
                self.sign_of_records(F.col("page_size"), unless=metadata_pattern),
            )
        return super().sign_of_more(next_offset, is_declared).otherwise(pattern)


class Taxonomy(_NextPageFlagEnvelope):
    data_domain = "skill_taxonomy"
    list_paths = ("items",)
    needs_flag = True
    fields = {"skill_id": id_field("skillId"), "skill_name": field("skillName")}

    def request_parameters(self) -> dict[str, Column]:
        return {"PageNumber": F.col("page_offset"), "PageSize": F.col("page_size")}

    def takes_filter(self, name: str) -> bool:
        """Accept any name except pagination parameters, as taxonomy filters are tenant-defined."""
        return name not in self.request_parameters()

    def findings(self) -> dict[str, Column]:
        return {"says_more": js.boolean(at("hasNextPage"))}

    def flaw(self) -> Column:
        return super().flaw().when(F.isnull("says_more"), "hasNextPage is no boolean")


class Inventory(_NextPageFlagEnvelope):
    data_domain = "skill_inventory"
    filter_names = ("SkillProfileModifiedSince", "searchText")
    list_paths = tuple(path for key in _PROFILE_KEYS for path in (key, f"{key}.items"))
    fields = {
        "employee_id": id_field("employeeId"),
        "employee_name": field("employeeName"),
        "modified_at": field("modifiedAt", js.iso_time),
        "skills": field(
            "skills", struct_array_reader(skillId=js.identifier, proficiency=js.integer)
        ),
    }

    def request_parameters(self) -> dict[str, Column]:
        return {"pageNumber": F.col("page_offset"), "pageSize": F.col("page_size")}

    def findings(self) -> dict[str, Column]:
        def has_next_page(paging: Column) -> Column:
            reported_page = paging["pageNumber"]
            page_number = F.when(
                reported_page.isNull(), F.col("page_offset")
            ).otherwise(js.integer(reported_page))
            is_before_last_page = page_number < js.integer(paging["totalPages"])
            return F.coalesce(js.boolean(paging["hasNextPage"]), is_before_last_page)

        return {"says_more": bind_once(self._paging(), has_next_page)}

    def declared_last_offset(self) -> Column:
        return js.integer(self._paging()["totalPages"])

    def _paging(self) -> Column:
        paging_schema = js.shape(("hasNextPage", "pageNumber", "totalPages"))
        top_level_paging = js.get_field(F.col("document"), as_type=paging_schema)
        return F.coalesce(
            *(at(key, paging_schema) for key in _PAGING_KEYS), top_level_paging
        )


class Assessments(_NextPageFlagEnvelope):
    data_domain = "assessment_history"
    filter_names = ("includeSections", "startDate", "endDate")
    list_paths = ("reports",)
    fields = {
        "report_id": id_field("reportId"),
        "employee_id": id_field("employeeId"),
        "score": field("score", js.integer),
        "completed_at": field("completedAt", js.iso_time),
        "sections": field(
            "sections", struct_array_reader(name=js.text, score=js.integer)
        ),
    }

    def request_parameters(self) -> dict[str, Column]:
        return {
            "PageNo": F.col("page_offset"),
            "PageSize": F.col("page_size"),
            "startDate": format_utc_timestamp(timestamp_literal(ASSESSMENTS_SINCE)),
            "endDate": format_utc_timestamp(F.col("started_at")),
        }

    def findings(self) -> dict[str, Column]:
        has_next_page = js.boolean(at("hasNextPage"))
        is_before_last_page = F.col("page_offset") < self.declared_last_offset()
        return {
            "says_more": ~has_next_page.eqNullSafe(False)
            & F.coalesce(is_before_last_page, has_next_page)
        }


TAXONOMY = Taxonomy()
INVENTORY = Inventory()
ASSESSMENTS = Assessments()
ENVELOPES = (TAXONOMY, INVENTORY, ASSESSMENTS)
