"""Test that jobs never write account secrets outside raw payloads. All secrets here are fake."""

import json
from pathlib import Path

import pytest

from tests.comparing import read_lake_contents, values
from tests.inputs import RUN_START, feed, make_response, write_tables
from tests.sample_jobs import JOBS


def test_audit_lists_exposed_rows_with_secrets_redacted(
    spark, input_dir, lake_dir, stored
):
    leak = make_response(
        "lms", "course_catalog", 0, b"\xff made-up-secret", response_id=7
    )
    exposed_object = dict(
        object_path="lms/made-up-secret", modified_at=RUN_START, raw_payload=b"up-sec"
    )
    write_tables(
        input_dir,
        feeds=[feed("lms", secrets=["made-up-secret", "up-sec", ""]), feed("mooc")],
        responses=[leak, leak, dict(leak, vendor="mooc", response_id=8)],
        stored_objects=[exposed_object],
    )

    counts_df = JOBS["secret_exposure_audit"](spark, input_dir, lake_dir).where(
        "rows_exposed > 0"
    )

    assert values(counts_df, "place", "rows_checked", "secrets_exposed") == [
        ("responses.raw_payload", 1, 2),
        ("stored_objects.raw_payload", 1, 1),
    ]
    assert list(map(json.loads, values(stored("exposed_rows"), "row_key"))) == [
        {"object_path": "lms/[REDACTED]"},
        {"response_id": 7},
    ]
    assert list(read_lake_contents(spark, lake_dir)) == ["exposed_rows"]
