"""Test streaming jobs with out-of-order rows, multiple micro-batches and restarts."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from coursekeep.sources.lake import Lake
from tests.comparing import (
    assert_same_rows,
    compute_expected_rows,
    left_alone,
    collect_rows,
    values,
    wait_until,
)
from tests.inputs import (
    RUN_START,
    append_file,
    make_download,
    feed,
    make_response,
    write,
    write_tables,
)
from tests.sample_jobs import JOBS

SOURCES = {
    "stream_fetch_health": "responses",
    "stream_page_landing": "responses",
    "stream_run_progress": "ledger_writes",
    "stream_report_files": "report_downloads",
}


def crash_after_commit(monkeypatch, run_stream):
    """Fail between the lake commit and the checkpoint commit, so a restart replays the batch."""
    original_commit = Lake.commit

    def commit_then_fail(lake, *changes):
        original_commit(lake, *changes)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Lake, "commit", commit_then_fail)
        run_stream()


@pytest.mark.parametrize("name", SOURCES)
def test_result_is_unaffected_by_arrival_order_and_restart(
    spark, odd_tables, input_dir, lake_dir, monkeypatch, name
):
    def run_stream():
        return JOBS[name](spark, input_dir, lake_dir, files_per_batch=1)

    static_tables = {
        table: getattr(odd_tables, table) for table in ("feeds", "ingested_files")
    }
    write_tables(
        input_dir,
        **{table: list(map(vars, rows)) for table, rows in static_tables.items()},
    )
    rows = list(map(vars, getattr(odd_tables, SOURCES[name])))
    random.Random(3).shuffle(rows)

    append_file(input_dir, SOURCES[name], rows[0::3])
    run_stream()
    os.utime(append_file(input_dir, SOURCES[name], rows[1::3]), times=(0, 0))
    append_file(input_dir, SOURCES[name], rows[2::3] + rows[:50])
    crash_after_commit(monkeypatch, run_stream)
    actual = collect_rows(run_stream())
    expected = compute_expected_rows(name, odd_tables)

    if name == "stream_report_files":
        # Which valid copy of a file is ingested depends on arrival order, so compare only the keys.
        get_file_key = itemgetter("vendor", "requested_path")
        actual = map(get_file_key, actual)
        expected = map(get_file_key, expected)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", SOURCES)
def test_empty_source_returns_empty_result(spark, input_dir, lake_dir, name):
    write_tables(input_dir, feeds=[feed("lms")])
    Path(input_dir, f"{SOURCES[name]}.parquet").mkdir()
    assert JOBS[name](spark, input_dir, lake_dir).isEmpty()


def make_daily_log_rows(day):
    """Build one row per log table for a separate run `day` days after the first."""
    written_at = RUN_START + timedelta(days=day)
    return {
        "responses": make_response("mooc", "course_catalog", 0, {}, day=day),
        "report_downloads": make_download("v", f"/{day}.csv", day=day),
        "ledger_writes": write(
            "start_run", f"run-{day}", vendor="v", written_at=written_at
        ),
    }


@pytest.mark.parametrize("name", SOURCES)
def test_micro_batch_reads_only_affected_partitions(spark, input_dir, lake_dir, name):
    def ingest_day(day):
        append_file(input_dir, SOURCES[name], [make_daily_log_rows(day)[SOURCES[name]]])
        return JOBS[name](spark, input_dir, lake_dir)

    write_tables(input_dir, feeds=[feed("mooc")])
    ingest_day(0)
    first_partition = (
        "day=2026-03-11"
        if name == "stream_fetch_health"
        else "ingestion_date=2026-03-12"
    )
    with left_alone(spark, lake_dir, first_partition):
        ingest_day(5)
    assert JOBS[name](spark, input_dir, lake_dir).count() == 2


def test_latest_attempt_is_used_regardless_of_arrival_order(
    spark, input_dir, lake_dir, stored
):
    oldest, older, latest = (
        make_response("mooc", "course_catalog", 0, {"try": n}) for n in range(3)
    )
    failure = make_response("mooc", "course_catalog", 0, http_status=500)
    write_tables(input_dir, feeds=[feed("mooc")])

    for batch, expected in (
        ([older], [older]),
        ([latest, oldest], [latest]),
        ([failure], []),
    ):
        append_file(input_dir, "responses", batch)
        totals_df = JOBS["stream_page_landing"](spark, input_dir, lake_dir)
        assert values(stored("live_pages"), "raw_payload") == [
            r["raw_payload"] for r in expected
        ]
        assert totals_df.count() == len(expected)
    assert (
        values(stored("rejected_attempts"), "reason")
        == ["http_error"] + ["superseded"] * 3
    )


def test_invalid_download_does_not_block_later_valid_download(
    spark, input_dir, lake_dir, stored
):
    for payload in (b"", b"first", b"second"):
        append_file(
            input_dir, "report_downloads", [make_download("v", "/a.csv", payload)]
        )
        JOBS["stream_report_files"](spark, input_dir, lake_dir)

    assert values(stored("raw_files"), "raw_payload") == [b"first"]
    assert values(stored("ingested_files"), "source_key") == ["/a.csv"]
    assert values(stored("rejected_downloads"), "verdict") == ["empty_payload"]


def test_interval_trigger_processes_new_files(spark, input_dir, lake_dir, stored):
    def count_attempts():
        has_table = Lake(spark, lake_dir).has("fetch_health")
        return has_table and sum(values(stored("fetch_health"), "attempts"))

    append_file(input_dir, "responses", [make_response("v", "d", 0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_fetch_health"], spark, input_dir, lake_dir, interval="1 second"
        )
        try:
            wait_until(lambda: count_attempts() == 1)
            append_file(input_dir, "responses", [make_response("v", "d", 1)])
            wait_until(lambda: count_attempts() == 2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sum(values(future.result(), "attempts")) == 2
