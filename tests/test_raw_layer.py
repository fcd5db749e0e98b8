"""Tests for raw layer ingestion, audit and repair. The malformed pages and files are synthetic."""

import json
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from coursekeep.plans import activity, profiling, raw_audit, reports, validation
from tests.comparing import assert_same_rows, collect_rows, values
from tests.inputs import (
    course,
    make_download,
    feed,
    make_lms_page,
    make_response,
    write_tables,
)
from tests.sample_jobs import NOW

DEEPLY_NESTED_JSON = b'{"a":' * 3000 + b"1" + b"}" * 3000


def test_deeply_nested_pages_are_parsed_or_report_top_level_type(spark, input_dir):
    nested = b'{"elements": [{"contentId": ' + b'{"a":[' * 740 + b"]}" * 740 + b"}]}"
    pages = [
        make_response("mooc", "course_catalog", *page)
        for page in enumerate([nested, DEEPLY_NESTED_JSON])
    ]
    write_tables(input_dir, feeds=[feed("mooc")], responses=pages)

    assert values(validation.payload_parse_check(spark, input_dir), "shape") == [
        "object"
    ]
    assert values(profiling.record_field_profile(spark, input_dir), "json_type") == [
        "object"
    ]


def test_repeated_replay_overwrites_run_records(spark, tiny_tables, lake_dir, stored):
    for _ in range(2):
        replayed_df = raw_audit.replay_raw_layer(spark, tiny_tables.folder, lake_dir)
    assert (
        stored("replayed_records").count()
        == replayed_df.where("verdict = 'ok'").count()
        > 0
    )
    assert (
        stored("unreplayed_pages").count()
        == replayed_df.where("position = -1").count()
        > 0
    )


def test_backfill_recovers_from_interruption_without_duplicates(
    spark, input_dir, lake_dir, stored, stopped_while_writing
):
    write_tables(
        input_dir,
        feeds=[
            feed("business", history_start="2026-03-11"),
            feed("business", "misdated", history_start="11 March"),
        ],
        report_downloads=[
            make_download("business", "20260311.csv", b"first"),
            make_download("business", "20260311.csv", b"later copy", day=1),
            make_download("business", "20260312.csv", error_kind="not_found"),
        ],
    )
    with stopped_while_writing("checkpoints"):
        reports.report_file_backfill(spark, input_dir, lake_dir, now=NOW)

    for expected_outcomes in (["failed", "taken", "untried"], ["failed", "untried"]):
        result_df = reports.report_file_backfill(spark, input_dir, lake_dir, now=NOW)
        assert values(result_df, "outcome") == expected_outcomes
        assert values(stored("raw_files"), "raw_payload") == [b"first"]
        assert values(stored("checkpoints"), "page_offset", "records_count") == [
            (20260311, 0)
        ]
        assert values(stored("ingested_files"), "source_key") == ["20260311.csv"]
    assert values(stored("invalid_calendars"), "vendor") == ["misdated"]


def test_malformed_report_records_are_quarantined_verbatim(
    spark, input_dir, lake_dir, stored
):
    report = make_download("v", "/a.csv", b'status,user_id\ndone,u1\n"a\nb",u2,extra\n')
    reports.parse_report_rows(
        spark, write_tables(input_dir, report_downloads=[report]), lake_dir
    )

    assert values(stored("report_rows"), "learner_id", "status") == [("u1", "done")]
    assert values(stored("malformed_report_records"), "record") == ['"a\nb",u2,extra']


def test_invalid_record_quarantines_entire_page(spark, input_dir, lake_dir, stored):
    valid_page = make_response(
        "lms", "course_catalog", 0, make_lms_page("courses", [course("a")])
    )
    courses = [course("b"), course("c", tagIds=["t", 7], dateAdded="soon")]
    invalid_page = make_response(
        "lms", "course_catalog", 2, make_lms_page("courses", courses)
    )
    write_tables(
        input_dir,
        feeds=[feed("lms")],
        responses=[valid_page, invalid_page, invalid_page],
    )
    validation.lms_page_quarantine(spark, input_dir, lake_dir)

    assert values(stored("accepted_pages"), "raw_payload") == [
        valid_page["raw_payload"]
    ]
    assert values(stored("quarantined_pages"), "raw_payload") == [
        invalid_page["raw_payload"]
    ]
    assert values(
        stored("checkpoints"), "status", "records_count", "error_message"
    ) == [
        (
            "terminal_failed",
            0,
            "courses.1.tagIds.1:string_type, courses.1.dateAdded:value_error",
        )
    ]


def test_repacked_event_pages_can_be_replayed(spark, tiny_tables, input_dir, lake_dir):
    repacked_df = activity.repack_event_pages(spark, tiny_tables.folder, lake_dir)
    files = Path(lake_dir).glob("event_pages/*/*.json")
    pages = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    responses = [
        make_response(p["vendor"], "learning_history", p["meta"]["page"], p)
        for p in pages
    ]
    write_tables(
        input_dir, feeds=list(map(vars, tiny_tables.feeds)), responses=responses
    )

    assert_same_rows(
        collect_rows(activity.repack_event_pages(spark, input_dir)),
        collect_rows(repacked_df),
    )


def test_manifest_repair_is_idempotent(spark, odd_tables, lake_dir):
    assert not raw_audit.repair_page_manifests(
        spark, odd_tables.folder, lake_dir
    ).isEmpty()
    assert raw_audit.repair_page_manifests(spark, odd_tables.folder, lake_dir).isEmpty()
