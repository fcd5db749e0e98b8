"""Tests for fetching and ingestion against fake vendors, with no network access."""

import json
import re
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path
from urllib.parse import parse_qsl, unquote, urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from coursekeep.operators.pulling import parse_filters
from coursekeep.plans import fetching, ingestion, paging
from coursekeep.session import ship_modules_with_tasks
from coursekeep.sources.web import Reply, WebSession, send_requests
from coursekeep.sources.workspace import Workspace
from coursekeep.streaming import fetch_health
from coursekeep.vendors import ENVELOPES, KINDS, business, skills
from tests import inputs
from tests.comparing import values
from tests.inputs import (
    RUN_START,
    course,
    enrollment,
    feed,
    make_lms_page,
    make_response,
    write_tables,
)

COURSES = ["a/b", "007", "c", "d", "resold"]
RECORD_COUNT = 21
PAGE_NUMBER_PARAMS = ("page", "pageno", "pagenumber")


def make_vendor_page(kind, data_domain, course_id, query):
    """Build a page, usually of two records, from five courses or 21 records in other domains."""
    page_number = int(
        next((query[key] for key in query if key.lower() in PAGE_NUMBER_PARAMS), 1)
    )
    start = int(query.get("start", query.get("_offset", 2 * page_number - 2)))
    all_ids = (
        COURSES
        if data_domain == "course_catalog"
        else list(map(str, range(RECORD_COUNT)))
    )
    # Vary this vendor's page size so that its offsets cannot be reliably predicted.
    page_size = (
        1 + start % 3 if (kind, data_domain) == ("mooc", "learning_history") else 2
    )
    ids = (
        [course_id]
        if data_domain == "course_detail"
        else all_ids[start : start + page_size]
    )
    has_more = start + page_size < len(all_ids)
    match kind, data_domain:
        case "lms", "course_catalog":
            providers = {"resold": "Reelwise Learning"}
            return make_lms_page(
                "courses",
                [course(i, vendor=providers.get(i)) for i in ids],
                len(all_ids),
            )
        case "lms", _:
            return make_lms_page(
                "enrollments", list(map(enrollment, ids)), len(all_ids)
            )
        case "skills", _:
            return {"items": ids, "reports": ids, "hasNextPage": has_more}
        case "codelab", _:
            return {"data": ids, "meta": {"numberOfPages": 11}}
        case "mooc" | "video", _:
            links = (
                [{"rel": "next", "href": f"?start={start + page_size}"}]
                if has_more
                else []
            )
            cursor = {
                "next": has_more and start + page_size,
                "links": links,
                "total": len(all_ids),
            }
            return {
                "elements": [{"contentId": i, "urn": i} for i in ids],
                "paging": cursor,
            }
        case "business", _:
            return {"list": ids, "count": len(all_ids)}
    return {"success": True, "data": {"classList": [query], "studentList": []}}


class MadeUpVendors(WebSession):
    """Fake HTTP session that throttles each request once and logs every call to a file.

    After the first page, vendor "broken" returns a 404 for one page, "jammed" always returns 429,
    and "resting" returns 429 with a Retry-After of one day.
    """

    is_throttled = False

    def __init__(self, calls_file, account):
        super().__init__(account)
        self.calls_file = calls_file

    def exchange(self, request):
        vendor = self.account["vendor"]
        with open(self.calls_file, "a") as call_log:
            call_log.write(f"{vendor}\n")
        url = urlsplit(request.full_url)
        query = dict(parse_qsl(url.query))
        self.is_throttled = not self.is_throttled
        if self.is_throttled:
            return Reply(429, retry_after=0)
        if vendor == "broken" and query.get("start") in ("1", "2"):
            return Reply(404)
        if vendor in ("jammed", "resting") and query["start"] != "0":
            return Reply(429, retry_after=86_400 * (vendor == "resting"))
        page = make_vendor_page(*map(unquote, url.path.split("/")[1:]), query)
        return Reply(200, json.dumps(page).encode())


def make_endpoint(account):
    kind = account["kind"]
    urls = {
        envelope.data_domain: f"https://vendor.invalid/{kind}/{envelope.data_domain}/{{course_id}}"
        for envelope in ENVELOPES
    }
    return {"vendor": account["vendor"], "urls": urls}


def fetch_pages(spark, input_dir, feeds, *, filters=(), before_wave=lambda: None):
    """Run a fetch and return its workspace and result. Vendor "unreachable" gets no endpoint."""

    def send(requests_df):
        before_wave()
        return send_requests(
            requests_df, partial(MadeUpVendors, str(input_dir / "calls"))
        )

    ship_modules_with_tasks(__name__, inputs.__name__)
    endpoints = [
        make_endpoint(account)
        for account in feeds
        if account["vendor"] != "unreachable"
    ]
    write_tables(input_dir, feeds=feeds, api_endpoints=endpoints)
    workspace = Workspace(spark, input_dir, input_dir / "lake")
    account_dfs = workspace.read("feeds"), workspace.read("api_endpoints")
    return workspace, fetching.fetch_pages(
        workspace, *account_dfs, RUN_START, filters=filters, send=send
    )


@pytest.fixture(scope="module")
def pull(spark, tmp_path_factory):
    """Run one fetch covering every vendor kind."""
    history_start = (RUN_START - timedelta(days=20)).isoformat() + "Z"
    feeds = [
        *(
            feed(kind, history_start=history_start if kind == "video" else "")
            for kind in KINDS
        ),
        feed("mooc", "broken"),
        feed("classroom", "filtered", load_mode="filtered", filter_site="A, B"),
        feed("classroom", "misfiltered", load_mode="filtered"),
        feed("classroom", "unconfigured", configured=False),
        feed("classroom", "unreachable"),
    ]
    filters = ["codelab.learning_history.eventType=completed"]
    return fetch_pages(spark, tmp_path_factory.mktemp("fetch"), feeds, filters=filters)


@pytest.fixture(scope="module")
def fetched(pull):
    return pull[0]


def count_calls(workspace):
    return Counter(Path(workspace.input_dir, "calls").read_text().split())


def test_fetch_records_full_page_chains_without_extra_pages(spark, fetched):
    chains_df = paging.page_chain_audit(spark, fetched.input_dir, fetched.lake.root)
    assert set(values(chains_df, "vendor = 'broken'", "verdict", "stray_pages")) == {
        (False, "complete", 0),
        (True, "failed_fetch", 0),
    }
    history_df = chains_df.where(
        "data_domain = 'learning_history' AND vendor <> 'broken'"
    )
    assert set(values(history_df, "vendor", "records_count")) == {
        *((vendor, RECORD_COUNT) for vendor in ("lms", "codelab", "mooc")),
        # Two windows reach exactly to the run start, so a third covers the first response's time.
        ("video", 3 * RECORD_COUNT),
    }


def test_per_course_requests_require_complete_catalog(fetched):
    course_responses_df = fetched.read("responses").where("course_id IS NOT NULL")
    expected = {
        (vendor, course_id)
        for vendor in ("lms", "mooc", "video")
        for course_id in COURSES
    }
    assert set(values(course_responses_df, "vendor", "course_id")) == expected - {
        ("lms", "resold")
    }


def test_every_attempt_is_recorded_with_unique_id(fetched):
    statuses = dict(values(fetched.read("responses"), "response_id", "http_status"))
    assert len(statuses) == fetched.read("responses").count()
    assert list(statuses.values()).count(429) == len(statuses) / 2
    assert Counter(values(fetched.read("responses"), "vendor")) == count_calls(fetched)


def test_pagination_stops_at_persistently_throttled_page(spark, tmp_path):
    existing_response = make_response("earlier", "course_catalog", 0)
    write_tables(tmp_path, responses=[existing_response])
    feeds = [feed("business", "jammed"), feed("business", "resting")]
    workspace, result_df = fetch_pages(spark, tmp_path, feeds)

    # Page 1 takes two calls. Page 2 takes one call plus three retries, or aborts on the second call.
    assert dict(values(result_df, "vendor", "attempts")) == count_calls(workspace)
    assert count_calls(workspace) == {"jammed": 2 + 4, "resting": 2 + 2}
    health_df = fetch_health.stream_fetch_health(
        spark, workspace.input_dir, workspace.lake.root
    )
    assert (
        sum(values(health_df, "attempts"))
        == workspace.read("responses").count()
        == 1 + 6 + 4
    )


def test_completed_request_batches_survive_interruption(spark, tmp_path):
    def interrupt_after_first_write():
        if (tmp_path / "lake/responses.parquet").exists():
            raise InterruptedError

    with pytest.raises(InterruptedError):
        fetch_pages(
            spark, tmp_path, [feed("business")], before_wave=interrupt_after_first_write
        )
    audit_chains = partial(paging.page_chain_audit, spark, tmp_path, tmp_path / "lake")
    assert values(audit_chains(), "verdict", "good_pages") == [("missing_page", 1)]

    workspace, _ = fetch_pages(spark, tmp_path, [feed("business")])
    assert values(audit_chains(), "verdict", "good_pages") == [("complete", 3)]
    assert (
        len(set(values(workspace.read("responses"), "response_id")))
        == count_calls(workspace).total()
    )


def test_skipped_accounts_are_reported_with_reason(pull):
    assert dict(values(pull[1].where("attempts = 0"), "vendor", "problem")) == {
        "misfiltered": "invalid_filters",
        "unconfigured": "not_configured",
        "unreachable": "no_endpoint",
    }


def test_pagination_without_totals_or_flags_continues_within_batch(spark):
    def detect_next_page(envelope, *pages):
        pattern_col = envelope.sign_of_more(F.lit(2), F.lit(False))
        (pattern,) = spark.sql("SELECT 2 AS page_size").select(pattern_col).first()
        payloads = (
            json.dumps(page, indent=indent).encode()
            for page in pages
            for indent in (None, 1)
        )
        return {bool(re.search(pattern.encode(), payload)) for payload in payloads}

    records = [{"name": 'a, "]}', "skills": [{"id": 1}, {"id": 2}]}]
    assert detect_next_page(
        business.CATALOG, {"list": records}, {"count": "9", "list": [0]}
    ) == {True}
    assert detect_next_page(
        business.CATALOG, {"list": []}, {"list": records, "count": 1}, {}
    ) == {False}
    for envelope, key in (
        (skills.INVENTORY, "profiles"),
        (skills.ASSESSMENTS, "reports"),
    ):
        full_page = {key: records * 2}
        short_page = {key: records}
        assert detect_next_page(
            envelope, full_page, short_page | {"hasNextPage": True}
        ) == {True}
        last_pages = (
            short_page,
            full_page | {"hasNextPage": False},
            full_page | {"totalPages": 1},
        )
        assert detect_next_page(envelope, *last_pages) == {False}
    assert detect_next_page(skills.TAXONOMY, {"items": records * 2}) == {False}


def test_fetch_summary_does_not_join_payloads(pull, capsys):
    pull[1].explain()
    assert "Join" not in capsys.readouterr().out


def test_filter_applies_to_all_pages_of_target_domain_only(fetched):
    is_filtered = """contains(request_parameters, '"eventType":"completed"')"""
    is_target_domain = "vendor = 'codelab' AND data_domain = 'learning_history'"
    actual = set(values(fetched.read("responses"), is_filtered, is_target_domain))
    assert actual == {(True, True), (False, False)}


@pytest.mark.parametrize(
    "text",
    [
        "x=",
        "lms.course_catalog.x=",
        "skills.skill_taxonomy.PageSize=",
        "skills.skill_taxonomy.x",
    ],
)
def test_malformed_or_unsupported_filter_is_rejected(text):
    with pytest.raises(ValueError, match="KIND.DOMAIN.NAME=VALUE"):
        parse_filters(["skills.skill_taxonomy.any.name=a=b", text])


def test_classroom_fetch_applies_filters_and_skips_invalid_accounts(fetched):
    responses_df = fetched.read("responses").where(
        "data_domain = 'training_data' AND http_status = 200"
    )
    expected = [("classroom", "{}"), ("filtered", '{"site":"A, B"}')]
    assert values(responses_df, "vendor", "request_parameters") == expected


def test_requests_respect_account_max_concurrency(spark):
    class PartitionIdSession(WebSession):
        def attempts(self, request):
            yield {"http_status": TaskContext.get().partitionId()}

    requests_df = spark.range(400).selectExpr(
        "if(id < 200, 'gentle', 'eager') AS vendor",
        "named_struct('max_concurrency', if(id < 200, 1, 3)) AS account",
        "id AS pull",
        "1 AS place",
    )
    tasks_df = (
        send_requests(requests_df, PartitionIdSession)
        .select("vendor", "http_status")
        .distinct()
    )
    task_counts = dict(values(tasks_df.groupBy("vendor").count(), "vendor", "count"))
    assert task_counts["gentle"] == 1 and task_counts["eager"] <= 3


class TestReports:
    @pytest.fixture
    def server(self, tmp_path, input_dir):
        """Create a directory with reports for 8 March (already ingested) and 9 March."""
        server_dir = tmp_path / "server"
        server_dir.mkdir()
        for day in ("08", "09"):
            (server_dir / f"202603{day}.csv").write_text(f"day\n{day}\n")
        ingested = dict(
            vendor="business", data_domain="learning_history", source_key="20260308.csv"
        )
        write_tables(
            input_dir,
            feeds=[feed("business", history_start="2026-03-08")],
            file_servers=[{"vendor": "business", "address": str(server_dir)}],
            ingested_files=[ingested],
        )
        return server_dir

    @pytest.fixture
    def fetch(self, spark, server, input_dir, lake_dir):
        workspace = Workspace(spark, input_dir, lake_dir)
        account_dfs = workspace.read("feeds"), workspace.read("file_servers")
        return partial(fetching.fetch_reports, workspace, *account_dfs)

    def test_polls_only_for_latest_report(self, fetch, server):
        def write_reports(_seconds):
            for day in ("10", "11"):
                (server / f"202603{day}.csv").write_text("late")

        assert values(
            fetch(RUN_START, sleep=write_reports),
            "requested_path",
            "attempts",
            "outcome",
        ) == [
            ("20260309.csv", 1, "sound"),
            ("20260310.csv", 1, "not_found"),
            ("20260311.csv", 2, "sound"),
        ]

    @pytest.mark.parametrize(
        ("minutes_to_cutoff", "max_wait_seconds", "polls"),
        [(8, 7200, 2), (120, 200, 1), (-1, 7200, 0)],
    )
    def test_polling_stops_by_deadline(
        self, fetch, minutes_to_cutoff, max_wait_seconds, polls
    ):
        delays = []
        now = RUN_START + timedelta(minutes=120 - minutes_to_cutoff)
        fetch(now, max_wait_seconds=max_wait_seconds, sleep=delays.append)
        assert len(delays) == polls
        assert sum(delays) <= max(min(minutes_to_cutoff * 60, max_wait_seconds), 0)

    def test_pages_and_reports_with_same_fetch_time_load_as_one_run(
        self, spark, server, fetched, input_dir, lake_dir, stored
    ):
        responses_df = fetched.read("responses").where("vendor = 'business'")
        responses_df.write.parquet(f"{input_dir}/responses.parquet")
        for _ in range(2):
            fetching.remote_report_fetch(
                spark, input_dir, lake_dir, now=RUN_START, max_wait_seconds=0
            )
        result_df = ingestion.business_ingestion(
            spark, input_dir, lake_dir, now=RUN_START
        )

        assert (
            Workspace(spark, input_dir, lake_dir).read("report_downloads").count()
            == 2 * 3
        )
        assert values(result_df, "catalog_records", "files_taken", "files_failed") == [
            (5, 1, 2)
        ]
        assert values(stored("raw_files"), "raw_payload") == [b"day\n09\n"]
