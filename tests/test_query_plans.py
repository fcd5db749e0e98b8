"""Tests for physical plan properties that affect performance at scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from coursekeep.settings import SMALL_INPUT_BYTES
from tests.sample_jobs import JOBS

PAGE_READERS = [
    "page_verdicts",
    "payload_parse_check",
    "course_contract_errors",
    "schema_drift_paths",
    "record_field_profile",
    "next_page_offsets",
    "declared_total_check",
    "catalog_selection_counts",
    "approx_distinct_learners",
    "filter_learning_events",
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def with_small_feeds(spark):
    """Return a session that treats the sample feeds table as small and responses as large."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES.key, "8000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


@pytest.fixture
def written_plans(plan_of, monkeypatch):
    """Provide a function that returns the plans of all DataFrames the test has written so far."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return lambda: "".join(map(plan_of, written_dfs))


def find_join_strategies(plans, join_type):
    return set(re.findall(rf"(\w+)Join .*, {join_type}\b", plans))


def find_payload_shuffles(formatted_plan):
    return re.findall(
        r"\) Exchange\nInput.*raw_payload.*\nArguments: (\w+)", formatted_plan
    )


@pytest.mark.parametrize("session", ["with_small_feeds", "as_if_huge"])
@pytest.mark.parametrize("name", PAGE_READERS)
def test_payloads_are_parsed_once_and_not_shuffled(
    request, sample_tables, plan_of, name, session
):
    df = JOBS[name](request.getfixturevalue(session), sample_tables.folder)
    parsed_columns = sorted(re.findall(r"from_json\([^#]*?(\w+)#", plan_of(df)))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan_of(df, "formatted"))

    assert parsed_columns in (["raw_payload"], ["raw_payload", "request_parameters"])
    assert shuffle_inputs and not any(
        "raw_payload" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize("name", ["classroom_ingestion"])
def test_ingestion_shuffles_payloads_once_with_range_partitioning(
    as_if_huge, tiny_tables, plan_of, monkeypatch, name
):
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    JOBS[name](as_if_huge, tiny_tables.folder)

    plans = "".join(plan_of(df, "formatted") for df in written_dfs)
    assert find_payload_shuffles(plans) == ["rangepartitioning"]


@pytest.mark.parametrize(
    "name", ["retry_recovery", "orphan_row_audit", "redact_error_text"]
)
def test_unused_payload_column_is_pruned(spark, sample_tables, plan_of, name):
    assert "raw_payload" not in plan_of(
        JOBS[name](spark, sample_tables.folder), "formatted"
    )


def test_domain_filter_is_pushed_down(spark, sample_tables, plan_of):
    plan = plan_of(
        JOBS["assessments_in_range"](spark, sample_tables.folder), "formatted"
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(data_domain,assessment_history\)", plan
    )


@pytest.mark.parametrize(
    "name", ["page_verdicts", "resume_offsets", "vendor_freshness"]
)
def test_large_feeds_and_runs_are_not_broadcast(
    as_if_huge, sample_tables, plan_of, name
):
    assert "Broadcast" not in plan_of(JOBS[name](as_if_huge, sample_tables.folder))


@pytest.mark.parametrize(
    ("limit", "join"), [(4000, "BroadcastHash"), (500, "ShuffledHash")]
)
def test_feeds_join_strategy_uses_column_pruned_size(
    spark, sample_tables, plan_of, limit, join
):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES.key, limit)
    assert Path(sample_tables.folder, "feeds.parquet").stat().st_size > limit
    assert join in plan_of(JOBS["page_verdicts"](session, sample_tables.folder))


def test_merge_anti_join_does_not_broadcast_ledger(spark, tiny_tables, written_plans):
    JOBS["merge_ledger"](spark, tiny_tables.folder)
    assert find_join_strategies(written_plans(), "LeftAnti") == {"SortMerge"}


def test_incremental_merge_does_not_broadcast_existing_tables(
    spark, tiny_tables, lake_dir, written_plans
):
    for _ in range(2):
        JOBS["merge_run_courses"](spark, tiny_tables.folder, lake_dir)
    assert find_join_strategies(written_plans(), "Left(?:Anti|Outer)") == {"SortMerge"}


def test_course_selection_does_not_broadcast_run_courses(
    spark, tiny_tables, written_plans
):
    JOBS["select_catalog_courses"](spark, tiny_tables.folder)
    assert find_join_strategies(written_plans(), "LeftAnti") == {"SortMerge"}


def test_initial_load_sorts_each_ledger_write_batch_once(
    spark, tiny_tables, written_plans
):
    JOBS["emit_ledger_writes"](spark, tiny_tables.folder)
    plans = written_plans()
    assert not re.search(r"Join .*written_at.*LeftAnti|Window .*step#", plans)
    assert len(re.findall(r"Sort \[step#", plans)) == 3
