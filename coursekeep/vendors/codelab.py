"""Coding-course platforms: two single-page catalogs, and learning events paginated by page number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.common import is_true
from coursekeep.vendors.envelope import Envelope, at, field, id_field, next_page_if


class Catalog(Envelope):
    kind = "codelab"
    list_paths = ("data",)
    fields = {"course_id": id_field("id"), "title": field("title")}

    def __init__(self, data_domain: str) -> None:
        self.data_domain = data_domain

    def flaw(self) -> Column:
        """Accept any valid JSON; a missing record list only produces a warning."""
        return F.lit(None).cast("string")


class History(Envelope):
    kind, data_domain = "codelab", "learning_history"
    list_paths = ("events", "data")
    filter_names = ("contentType", "eventType", "from", "to")
    fields = {
        "record_id": id_field("id"),
        "user_id": id_field("userId"),
        "course_id": id_field("contentId"),
        "occurred_at": field("occurredAt", js.iso_time),
        "event_type": field("type"),
        "content_type": field("contentType"),
    }

    def request_parameters(self) -> dict[str, Column]:
        return {"page": F.col("page_offset"), "pageSize": F.col("page_size")}

    def findings(self) -> dict[str, Column]:
        return {"says_more": F.col("page_offset") < self.declared_last_offset()}

    def flaw(self) -> Column:
        return F.when(
            ~is_true(self.declared_last_offset() >= 0), "meta.numberOfPages is no count"
        )

    def next_offset(self) -> Column:
        return next_page_if(F.col("says_more"))

    def declared_last_offset(self) -> Column:
        return js.integer(at("meta.numberOfPages"))


LIVE_CATALOG = Catalog("course_catalog_live")
ARCHIVED_CATALOG = Catalog("course_catalog_archived")
HISTORY = History()
ENVELOPES = (LIVE_CATALOG, ARCHIVED_CATALOG, HISTORY)
