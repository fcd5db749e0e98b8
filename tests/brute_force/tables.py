"""In-memory input tables, with helpers for final attempts, pages and pagination."""

import re
from functools import cached_property
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pyarrow.parquet as pq

from tests.brute_force import lms
from tests.brute_force.values import (
    EPOCH,
    NOT_JSON,
    blank,
    get,
    get_id,
    group_by_key,
    to_local_date,
    micros,
    parse_json,
    trim,
)

FIRST_OFFSETS = {
    "lms": {"course_catalog": 0, "learning_history": 0},
    "skills": {"skill_taxonomy": 1, "skill_inventory": 1, "assessment_history": 1},
    "codelab": {
        "course_catalog_live": 1,
        "course_catalog_archived": 1,
        "learning_history": 1,
    },
    "mooc": {"course_catalog": 0, "course_detail": 1, "learning_history": 0},
    "video": {"course_catalog": 0, "course_detail": 1, "learning_history": 1},
    "business": {"course_catalog": 0},
    "classroom": {"training_data": 1},
}


def get_first_list(document, *keys):
    return next(
        (document[key] for key in keys if get(document, key, list) is not None), None
    )


def parse_start_param(url):
    starts = parse_qs(urlsplit(url).query).get("start", []) if type(url) is str else []
    return (
        int(starts[0])
        if len(starts) == 1 and re.fullmatch("[0-9]+", starts[0])
        else None
    )


def is_resold(record):
    return trim(get(record, "vendor", str) or "").casefold() == "reelwise learning"


class FinalAttempt:
    """The last attempt of a request."""

    def __init__(self, row, tables):
        vars(self).update(vars(row))
        self.tables = tables
        self.feed = tables.feed.get(row.vendor)
        self.kind = self.feed and self.feed.kind
        self.run = (row.vendor, row.run_id)
        self.chain = (*self.run, row.data_domain, row.course_id)
        self.replied = row.http_status is not None and 200 <= row.http_status <= 299
        self.document = parse_json(row.raw_payload) if self.replied else NOT_JSON
        self.parameters = parse_json(row.request_parameters)
        self.listed = row.data_domain in FIRST_OFFSETS.get(self.kind, ())
        self.is_page = self.listed and self.document is not NOT_JSON
        self.ingestion_date = to_local_date(tables.run_starts[self.run])

    @cached_property
    def record_list(self):
        document, domain = self.document, self.data_domain
        if self.kind == "lms":
            return get_first_list(document, lms.LIST_KEYS[domain])
        if domain == "skill_inventory":
            for key in ("items", "employees", "skillProfiles", "profiles", "data"):
                for candidate in (
                    get(document, key, list),
                    get(get(document, key), "items", list),
                ):
                    if candidate is not None:
                        return candidate
            return None
        if self.kind == "skills":
            return get_first_list(
                document, "items" if domain == "skill_taxonomy" else "reports"
            )
        if self.kind == "codelab":
            return get_first_list(
                document, *(["events"] if domain == "learning_history" else []), "data"
            )
        if self.kind == "classroom":
            lists = [
                get(get(document, "data"), key, list)
                for key in ("classList", "studentList")
            ]
            is_valid = get(document, "success") is True and None not in lists
            return lists[0] + lists[1] if is_valid else None
        return get_first_list(
            document, "list" if self.kind == "business" else "elements"
        )

    @property
    def records(self):
        return self.record_list or []

    @cached_property
    def violations(self):
        return lms.violations(self.document, self.data_domain)

    @property
    def current_start(self):
        if (self.kind, self.data_domain) == ("video", "learning_history"):
            return get(self.parameters, "start", int) or 0
        return self.page_offset

    @cached_property
    def cursor(self):
        paging = get(self.document, "paging")
        if self.kind == "mooc":
            next_cursor = get(paging, "next")
            if next_cursor is None or next_cursor is False or next_cursor == "":
                return "last", None
            is_digits = type(next_cursor) is str and re.fullmatch("[0-9]+", next_cursor)
            start = (
                int(next_cursor)
                if type(next_cursor) is int or is_digits
                else parse_start_param(next_cursor)
            )
        else:
            links = get(paging, "links", list)
            if links is None:
                return "malformed", None
            next_links = [link for link in links if get(link, "rel") == "next"]
            if not next_links:
                return "last", None
            start = parse_start_param(next_links[0].get("href"))
        if start is None:
            return "malformed", None
        return "next" if start > self.current_start else "not_advancing", start

    @property
    def number_of_pages(self):
        return get(get(self.document, "meta"), "numberOfPages", int)

    @cached_property
    def well_formed(self):
        if not self.is_page:
            return False
        if self.kind == "lms":
            return not self.violations
        if self.kind == "codelab":
            total_pages = self.number_of_pages
            return (
                self.data_domain != "learning_history"
                or total_pages is not None
                and total_pages >= 0
            )
        if self.kind in ("mooc", "video"):
            has_valid_cursor = self.data_domain == "course_detail" or self.cursor[
                0
            ] in ("last", "next")
            return type(self.document) is dict and has_valid_cursor
        if (
            self.data_domain == "skill_taxonomy"
            and get(self.document, "hasNextPage", bool) is None
        ):
            return False
        return self.record_list is not None

    @property
    def storable(self):
        if self.kind in ("lms", "skills", "codelab"):
            return self.well_formed
        return self.is_page and (
            self.kind == "classroom" or type(self.document) is dict
        )

    @property
    def retried_in_place(self):
        if self.http_status is None:
            return self.error_kind in ("timeout", "network")
        return self.http_status == 429 or self.http_status >= 500

    @property
    def retryable(self):
        is_retryable_for_kind = self.kind != "classroom" and self.http_status in (
            None,
            408,
        )
        return self.retried_in_place or is_retryable_for_kind

    @property
    def received(self):
        attempts = self.tables.chains[self.chain].values()
        return sum(
            len(a.records)
            for a in attempts
            if a.is_page and a.page_offset <= self.page_offset
        )

    @property
    def next_offset(self):
        if self.data_domain == "course_detail" or self.kind == "classroom":
            return None
        if self.kind == "mooc" or (self.kind, self.data_domain) == (
            "video",
            "course_catalog",
        ):
            return self.cursor[1]
        step = self.feed.page_size if self.kind in ("lms", "business") else 1
        return self.page_offset + step if self._has_next() else None

    def _has_next(self):
        document, offset = self.document, self.page_offset
        is_full_page = len(self.records) >= self.feed.page_size
        has_next_page = get(document, "hasNextPage", bool)
        total_pages = get(document, "totalPages", int)
        if self.kind == "lms":
            if "returnedItems" not in document or "totalItems" not in document:
                return is_full_page
            returned_count = document["returnedItems"]
            return (
                returned_count != 0 and offset + returned_count < document["totalItems"]
            )
        if self.kind == "business":
            total_count = get(document, "count", int)
            return bool(self.records) and (
                total_count is None or total_count > self.received
            )
        if self.kind == "codelab":
            return (
                self.data_domain == "learning_history" and offset < self.number_of_pages
            )
        if self.kind == "video":
            start_millis, days = (
                get(self.parameters, k, int)
                for k in ("startedAt", "timeOffset.duration")
            )
            run_start_micros = micros(self.tables.run_starts[self.run] - EPOCH)
            has_next_window = (
                None not in (start_millis, days)
                and (start_millis + days * 86_400_000) * 1000 < run_start_micros
            )
            return self.cursor[0] == "next" or has_next_window
        if self.data_domain == "skill_taxonomy":
            return has_next_page
        if self.data_domain == "assessment_history":
            if (
                has_next_page is False
                or total_pages is not None
                and total_pages <= offset
            ):
                return False
            return has_next_page or total_pages is not None or is_full_page
        candidates = (
            get(document, key, dict) for key in ("pagination", "metadata", "meta")
        )
        paging = next(
            (candidate for candidate in candidates if candidate is not None), document
        )
        if get(paging, "hasNextPage", bool) is not None:
            return paging["hasNextPage"]
        page_number = paging.get("pageNumber", offset)
        total_pages = paging.get("totalPages")
        return (
            page_number < total_pages
            if type(page_number) is int and type(total_pages) is int
            else is_full_page
        )

    def course_id_of(self, record):
        if self.kind == "lms":
            return record["id"] or get_id(record, "courseId")
        return get_id(
            record, {"mooc": "contentId", "video": "urn"}.get(self.kind, "id")
        )

    def title_of(self, record):
        return get(record, "name" if self.kind in ("lms", "mooc") else "title", str)

    @property
    def followed_ids(self):
        selected = (
            r for r in self.records if not (self.kind == "lms" and is_resold(r))
        )
        return [
            course_id
            for course_id in map(self.course_id_of, selected)
            if not blank(course_id)
        ]


class Tables:
    """Lazily load each table in an input directory as an attribute holding its list of rows."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        setattr(self, name, [SimpleNamespace(**row) for row in rows])
        return getattr(self, name)

    @cached_property
    def feed(self):
        return {feed.vendor: feed for feed in self.feeds}

    @cached_property
    def attempts(self):
        deduplicated = {row.response_id: row for row in self.responses}.values()
        return sorted(deduplicated, key=lambda row: (row.fetched_at, row.response_id))

    @cached_property
    def run_starts(self):
        """The start time of each run, in chronological order."""
        attempts_by_run = group_by_key(
            self.attempts, lambda row: (row.vendor, row.run_id)
        )
        start_times = {run: rows[0].fetched_at for run, rows in attempts_by_run.items()}
        return dict(sorted(start_times.items(), key=lambda item: (item[1], item[0][1])))

    @cached_property
    def chains(self):
        chains = {}
        for row in self.attempts:
            attempt = FinalAttempt(row, self)
            chains.setdefault(attempt.chain, {})[row.page_offset] = attempt
        return chains

    @cached_property
    def answers(self):
        """The final attempt of each request, oldest first."""
        final_attempts = (
            attempt for chain in self.chains.values() for attempt in chain.values()
        )
        return sorted(
            final_attempts,
            key=lambda attempt: (attempt.fetched_at, attempt.response_id),
        )

    def pages(self, kinds="", domains=""):
        """Return pages oldest first, optionally filtered by space-separated kinds and domains."""
        return [
            attempt
            for attempt in self.answers
            if attempt.is_page
            and (not kinds or attempt.kind in kinds.split())
            and (not domains or attempt.data_domain in domains.split())
        ]

    def good_pages(self, kinds="", domains=""):
        return [page for page in self.pages(kinds, domains) if page.well_formed]

    def records(self, kinds="", domains=""):
        """Return (page, record) pairs from the well-formed pages, oldest first."""
        return [
            (page, record)
            for page in self.good_pages(kinds, domains)
            for record in page.records
        ]

    def walk(self, run, data_domain, course_id=None):
        attempts_by_offset = self.chains.get((*run, data_domain, course_id), {})
        offset, pages = FIRST_OFFSETS[self.feed[run[0]].kind][data_domain], []

        def build_result(outcome, status):
            return SimpleNamespace(
                verdict=outcome, status=status, offset=offset, pages=pages
            )

        while offset in attempts_by_offset:
            attempt = attempts_by_offset[offset]
            if not attempt.is_page:
                status = "retryable_failed" if attempt.retryable else "terminal_failed"
                return build_result("failed_fetch", status)
            pages.append(attempt)
            if not attempt.well_formed:
                return build_result("ill_formed", "terminal_failed")
            if attempt.next_offset is None:
                return build_result("complete", "completed")
            offset = attempt.next_offset
        return build_result("missing_page", "retryable_failed")
