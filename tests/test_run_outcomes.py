"""Test run outcomes for each vendor kind against manually computed expected results.

Each scenario is a separate account in a single daily load. All pages are synthetic test data.
"""

from collections import Counter
from dataclasses import dataclass, field
from datetime import UTC, timedelta

import pytest

from coursekeep.plans import ingestion, ledger_status
from coursekeep.sources.lake import Lake
from tests.comparing import values
from tests.inputs import (
    RUN_START,
    course,
    make_download,
    enrollment,
    feed,
    make_lms_page,
    make_response,
    write_tables,
)

CATALOG = "course_catalog"
DETAIL = "course_detail"
HISTORY = "learning_history"
SKILLS_DOMAINS = ("skill_taxonomy", "skill_inventory", "assessment_history")
RETRYABLE = "retryable_failed"
TERMINAL = "terminal_failed"


@dataclass
class Scenario:
    kind: str
    responses: list[dict]
    run_status: str
    pages_landed: int = 0
    records: dict[str, int] = field(default_factory=dict)
    unfinished_domains: dict[str, str] = field(default_factory=dict)
    settings: dict = field(default_factory=dict)
    downloads: list[dict] = field(default_factory=list)


def page(data_domain, offset, payload=None, **columns):
    return make_response("", data_domain, offset, payload, **columns)


def listed(*ids, **paging):
    return {
        "elements": [{"contentId": id_, "urn": id_} for id_ in ids],
        "paging": paging,
    }


def window(days_ago, days):
    start = (RUN_START - timedelta(days=days_ago)).replace(tzinfo=UTC)
    return {
        "startedAt": int(start.timestamp() * 1000),
        "timeOffset.duration": days,
        "start": 0,
    }


CLASS_AND_STUDENT = {"success": True, "data": {"classList": [1], "studentList": [2]}}
TWO_COURSES = page(
    CATALOG, 0, make_lms_page("courses", [course("a"), course("", courseId=7)])
)

SCENARIOS = {
    "a course that nobody takes succeeds": Scenario(
        "lms",
        [
            TWO_COURSES,
            page(HISTORY, 0, make_lms_page("enrollments", []), course_id="7"),
            page(
                HISTORY,
                0,
                make_lms_page("enrollments", [enrollment("e")] * 2, 3),
                course_id="a",
            ),
            page(
                HISTORY,
                2,
                make_lms_page("enrollments", [enrollment("f")], 3),
                course_id="a",
            ),
        ],
        run_status="succeeded",
        pages_landed=4,
        records={CATALOG: 2, HISTORY: 3},
    ),
    "failed courses never fail a run": Scenario(
        "lms",
        [TWO_COURSES],
        run_status="partial_failure",
        pages_landed=1,
        records={CATALOG: 2},
    ),
    "an invalid catalog page fails the run before any course": Scenario(
        "lms",
        [
            page(CATALOG, 0, make_lms_page("courses", [course("a"), course("b")], 3)),
            page(CATALOG, 2, make_lms_page("courses", [course("c", name=None)], 3)),
            page(
                HISTORY,
                0,
                make_lms_page("enrollments", [enrollment("e")]),
                course_id="a",
            ),
        ],
        run_status="failed",
        pages_landed=1,
        records={CATALOG: 2},
    ),
    "a miscounted page does not land": Scenario(
        "lms",
        [page(CATALOG, 0, make_lms_page("courses", [], 5, returnedItems=1))],
        run_status="failed",
    ),
    "each skills domain pages in its own way": Scenario(
        "skills",
        [
            page("skill_taxonomy", 1, {"items": [1, 2], "hasNextPage": False}),
            page(
                "skill_inventory",
                1,
                {"data": {"items": [1]}, "meta": {"totalPages": 2}},
            ),
            page("skill_inventory", 2, {"employees": [2]}),
            page(
                "assessment_history",
                1,
                {"reports": [1], "hasNextPage": True, "totalPages": 1},
            ),
        ],
        run_status="succeeded",
        pages_landed=4,
        records=dict(zip(SKILLS_DOMAINS, (2, 2, 1))),
    ),
    "three passing failures fail a skills run": Scenario(
        "skills",
        [page(domain, 1, http_status=503) for domain in SKILLS_DOMAINS],
        run_status="failed",
        unfinished_domains=dict.fromkeys(SKILLS_DOMAINS, RETRYABLE),
    ),
    "three final failures are only a partial failure": Scenario(
        "skills",
        [page(domain, 1, http_status=403) for domain in SKILLS_DOMAINS],
        run_status="partial_failure",
        unfinished_domains=dict.fromkeys(SKILLS_DOMAINS, TERMINAL),
    ),
    "any JSON is a coding catalog but events need a page count": Scenario(
        "codelab",
        [
            page("course_catalog_live", 1, {"data": [1, 2, 3]}),
            page("course_catalog_archived", 1, "nothing here"),
            page(HISTORY, 1, {"events": [1], "meta": {"numberOfPages": True}}),
        ],
        run_status="partial_failure",
        pages_landed=2,
        records={"course_catalog_live": 3, "course_catalog_archived": 0},
        unfinished_domains={HISTORY: TERMINAL},
    ),
    "a page with a bad cursor lands but counts no records": Scenario(
        "mooc",
        [
            page(CATALOG, 0, http_status=500),
            page(HISTORY, 0, listed("a", next="?start=0")),
        ],
        run_status="failed",
        pages_landed=1,
        unfinished_domains={CATALOG: RETRYABLE, DETAIL: TERMINAL, HISTORY: TERMINAL},
    ),
    "one final failure decides the details": Scenario(
        "mooc",
        [
            page(CATALOG, 0, listed("a", "b", next="5")),
            page(CATALOG, 5, listed("c", "a")),
            page(DETAIL, 1, listed("a"), course_id="a"),
            page(DETAIL, 1, course_id="b", http_status=503),
            page(DETAIL, 1, course_id="c", http_status=404),
            page(HISTORY, 0, {"elements": "no list"}),
        ],
        run_status="partial_failure",
        pages_landed=4,
        records={CATALOG: 4, DETAIL: 1, HISTORY: 0},
        unfinished_domains={DETAIL: TERMINAL},
    ),
    "activity goes on until a window reaches the run": Scenario(
        "video",
        [
            page(CATALOG, 0, listed(links=[])),
            page(HISTORY, 1, listed("a", links=[]), parameters=window(20, 14)),
            page(HISTORY, 2, listed("b", links=[]), parameters=window(6, 7)),
            page(HISTORY, 3, listed("stray", links=[])),
        ],
        run_status="succeeded",
        pages_landed=3,
        records={CATALOG: 0, HISTORY: 2},
        settings={"history_start": str(window(20, 14)["startedAt"])},
    ),
    "a history that starts in the future stays unread": Scenario(
        "video",
        [page(CATALOG, 0, listed(links=[])), page(HISTORY, 1, listed("a", links=[]))],
        run_status="partial_failure",
        pages_landed=1,
        records={CATALOG: 0},
        unfinished_domains={HISTORY: "pending"},
        settings={"history_start": "2030-01-01T00:00:00Z"},
    ),
    "one passing failure decides the reports": Scenario(
        "business",
        [
            page(CATALOG, 0, {"list": [1], "count": 3}),
            page(CATALOG, 2, {"list": [2, 3], "count": 3}),
        ],
        run_status="partial_failure",
        pages_landed=2,
        records={CATALOG: 3},
        unfinished_domains={HISTORY: RETRYABLE},
        settings={"history_start": "2026-03-10"},
        downloads=[
            make_download("", "20260310.csv", error_kind="not_found"),
            make_download("", "20260311.csv", error_kind="timeout"),
        ],
    ),
    "reports are kept when the catalog has no list": Scenario(
        "business",
        [page(CATALOG, 0, {"list": {}})],
        run_status="partial_failure",
        pages_landed=1,
        records={HISTORY: 0},
        unfinished_domains={CATALOG: TERMINAL},
        downloads=[make_download("", "20260311.csv")],
    ),
    "a request timeout is final for a classroom": Scenario(
        "classroom",
        [page("training_data", 1, http_status=408)],
        run_status="failed",
        unfinished_domains={"training_data": TERMINAL},
    ),
    "a full classroom load ignores its filters": Scenario(
        "classroom",
        [page("training_data", 1, CLASS_AND_STUDENT)],
        run_status="succeeded",
        pages_landed=1,
        records={"training_data": 2},
        settings={"filter_status": "NO SUCH STATUS"},
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Ingest all scenarios and return run summaries, unfinished domains and landed page counts."""

    def build_rows(attribute):
        return [
            row
            | {
                "vendor": name,
                "run_id": name,
                "response_id": scenario_index * 1000 + row_index,
            }
            for scenario_index, (name, scenario) in enumerate(SCENARIOS.items())
            for row_index, row in enumerate(getattr(scenario, attribute))
        ]

    input_dir = write_tables(
        tmp_path_factory.mktemp("scenarios"),
        feeds=[
            feed(case.kind, name, **case.settings) for name, case in SCENARIOS.items()
        ],
        responses=build_rows("responses"),
        report_downloads=build_rows("downloads"),
    )
    lake_dir = f"{input_dir}/lake"
    ingestion.daily_ingestion(spark, input_dir, lake_dir, now=RUN_START)
    lake = Lake(spark, lake_dir)
    summaries = ledger_status.run_summaries(spark, input_dir, lake_dir).collect()
    return (
        {row.run_id: row for row in summaries},
        lake.read("run_domains").where("status <> 'completed'").collect(),
        Counter(values(lake.read("raw_pages"), "run_id")),
    )


@pytest.mark.parametrize("name", SCENARIOS)
def test_run_outcome_matches_expected(outcomes, name):
    summaries, domains, page_counts = outcomes
    expected = SCENARIOS[name]
    unfinished = {row.data_domain: row.status for row in domains if row.run_id == name}

    assert summaries[name].status == expected.run_status
    assert dict(summaries[name].records_by_domain) == expected.records
    assert unfinished == expected.unfinished_domains
    assert page_counts[name] == expected.pages_landed
