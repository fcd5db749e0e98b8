"""Test extract filter parameters and incremental enrollment merges by ingestion date."""

from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pytest

from coursekeep.plans import curated, extracts
from coursekeep.sources.lake import Lake
from tests.comparing import (
    assert_same_rows,
    compute_expected_rows,
    left_alone,
    collect_rows,
    values,
)
from tests.inputs import enrollment, feed, make_lms_page, make_response, write_tables
from tests.sample_jobs import NOW

NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)
assessments = partial(extracts.assessments_in_range, now=NOW)


@pytest.fixture(scope="module")
def records_dir(tmp_path_factory):
    profiles = [
        {"employeeId": "a", "employeeName": "Strauß", "modifiedAt": "2025-12-31"},
        {"employeeId": "b", "modifiedAt": "2026-01-01T07:00+07:00"},
        {"employeeId": "c"},
    ]
    reports = [
        {"reportId": "a", "completedAt": "1999-12-31"},
        {"reportId": "b", "completedAt": "2026-01-01"},
        {"reportId": "c", "completedAt": "2026-01-02"},
    ]
    events = [
        {
            "id": "a",
            "type": "started",
            "contentType": "course",
            "occurredAt": "2025-12-31",
        },
        {"id": "b", "type": "completed", "occurredAt": "2026-01-01"},
        {"id": "c"},
    ]
    courses = [
        {"id": "a", "updated": "20251231"},
        {"id": "b", "updated": "20260101"},
        {"id": "c"},
    ]
    return write_tables(
        tmp_path_factory.mktemp("records"),
        feeds=[
            *(
                feed(kind, catalog_code="OWN")
                for kind in ("skills", "codelab", "business")
            ),
            feed("classroom", load_mode="filtered", filter_from="2026"),
        ],
        responses=[
            make_response("skills", "skill_inventory", 1, {"items": profiles}),
            make_response("skills", "assessment_history", 1, {"reports": reports}),
            make_response(
                "codelab",
                "learning_history",
                1,
                {"data": events, "meta": {"numberOfPages": 1}},
            ),
            make_response(
                "business",
                "course_catalog",
                0,
                {"list": courses},
                parameters={"catalogs": "OWN"},
            ),
        ],
    )


@pytest.mark.parametrize(
    ("extract", "parameters", "expected"),
    [
        (extracts.employee_profile_search, {}, "abc"),
        (extracts.employee_profile_search, {"search_text": "AUSS"}, "a"),
        (extracts.employee_profile_search, {"modified_since": NEW_YEAR}, "b"),
        (assessments, {}, "bc"),
        (assessments, {"now": NEW_YEAR}, "b"),
        (assessments, {"start": datetime(1999, 12, 31), "end": NEW_YEAR}, "ab"),
        (extracts.filter_learning_events, {}, "abc"),
        (extracts.filter_learning_events, {"content_type": "course"}, "a"),
        (extracts.filter_learning_events, {"event_type": "completed"}, "b"),
        (extracts.filter_learning_events, {"start": NEW_YEAR}, "b"),
        (extracts.filter_learning_events, {"end": NEW_YEAR}, "ab"),
        (extracts.catalog_delta, {}, "abc"),
        (extracts.catalog_delta, {"start_date": date(2026, 1, 1)}, "b"),
    ],
)
def test_applies_only_specified_filters(
    spark, records_dir, extract, parameters, expected
):
    result_df = extract(spark, records_dir, **parameters)
    _, id_column, *other_columns = result_df.columns
    assert values(result_df, id_column) == list(expected)
    assert "sections" not in other_columns


def test_accounts_with_invalid_class_filters_are_reported(
    spark, records_dir, lake_dir, stored
):
    extracts.filtered_training_data(spark, records_dir, lake_dir)
    reported = values(stored("invalid_class_filters"), "vendor", "problem")
    assert reported == [("classroom", "bad_date")]


def test_enrollment_merge_is_order_independent_and_idempotent(
    spark, tiny_tables, lake_dir
):
    first_date, *later_dates = sorted(
        {page.ingestion_date for page in tiny_tables.pages("lms")}
    )
    assert later_dates
    for ingestion_date in (*reversed(later_dates), first_date, first_date):
        merged_df = curated.curated_enrollments(
            spark, tiny_tables.folder, lake_dir, ingestion_date=ingestion_date
        )
    assert_same_rows(
        collect_rows(merged_df),
        compute_expected_rows("curated_enrollments", tiny_tables),
    )


def test_merge_rewrites_only_changed_buckets(spark, input_dir, lake_dir, stored):
    def merge(*pages):
        write_tables(
            input_dir, feeds=[feed("lms", "a"), feed("lms", "b")], responses=pages
        )
        curated.curated_enrollments(spark, input_dir, lake_dir)
        return Lake(spark, lake_dir).folders("curated_enrollments")

    def make_page(vendor, progress):
        payload = make_lms_page("enrollments", [enrollment("e", progress=progress)])
        return make_response(vendor, "learning_history", 0, payload, course_id="c1")

    stale_page = make_page("b", 10)
    latest_page = make_page("b", 20)
    (unchanged_bucket,) = merge(make_page("a", 5))
    with left_alone(spark, lake_dir, Path(unchanged_bucket).name):
        assert merge(stale_page) != (bucket_dirs := merge(latest_page))
        assert merge(stale_page, latest_page) == bucket_dirs
    assert values(stored("curated_enrollments"), "vendor", "progress") == [
        ("a", 5),
        ("b", 20),
    ]
