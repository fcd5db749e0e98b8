"""Tests for jobs that write to the ledger, including interruptions and reruns."""

import random

import pyarrow.parquet as pq
import pytest

from coursekeep.plans import catalogs, ledger_merge, ledger_status, ledger_upkeep
from coursekeep.schemas import RUN_TABLES
from tests.comparing import (
    assert_same_rows,
    compute_expected_rows,
    read_lake_contents,
    collect_rows,
    values,
)
from tests.inputs import (
    arrow_table,
    checkpoint,
    feed,
    make_lock,
    make_response,
    run,
    write,
    write_tables,
)
from tests.sample_jobs import JOBS

purge = JOBS["ledger_retention_purge"]
sweep = JOBS["stale_lock_sweep"]


@pytest.fixture
def ledger_dir(input_dir):
    runs = [
        run("expired", days_ago=31),
        run("on the edge", days_ago=30),
        run("locked", "other", days_ago=99),
        run("abandoned", status="running", days_ago=99),
        run("alive", "third", status="running"),
    ]
    run_ids = [row["run_id"] for row in runs]
    return write_tables(
        input_dir,
        feeds=[feed("lms")],
        runs=runs,
        checkpoints=[checkpoint(run_id) for run_id in run_ids],
        run_courses=[
            dict(run_id=run_id, course_id="c", status="failed") for run_id in run_ids
        ],
        run_domains=[
            dict(run_id=run_id, data_domain="d", status="pending") for run_id in run_ids
        ],
        vendor_locks=[
            make_lock("lms", "abandoned", "2026-03-09T22:29:59Z"),
            make_lock("other", "locked", "unreadable"),
            make_lock("third", "alive", "2026-03-10T05:30:00+07:00"),
        ],
    )


def test_purge_is_atomic_across_run_tables(
    spark, ledger_dir, lake_dir, stored, stopped_while_writing
):
    with stopped_while_writing("run_domains"):
        purge(spark, ledger_dir, lake_dir)
    assert read_lake_contents(spark, lake_dir) == {}

    purged_df = purge(spark, ledger_dir, lake_dir)
    assert values(purged_df, "run_id") == ["expired"]
    assert set(read_lake_contents(spark, lake_dir)) == set(RUN_TABLES)
    for name in RUN_TABLES:
        assert values(stored(name), "run_id") == [
            "abandoned",
            "alive",
            "locked",
            "on the edge",
        ]
    assert purge(spark, ledger_dir, lake_dir).isEmpty()


def test_sweep_marks_abandoned_runs_failed_and_is_idempotent(
    spark, ledger_dir, lake_dir, stored
):
    sweep(spark, ledger_dir, lake_dir)
    assert values(stored("vendor_locks"), "run_id") == ["alive"]
    assert values(stored("runs").where("status = 'failed'"), "run_id") == ["abandoned"]

    snapshot = read_lake_contents(spark, lake_dir)
    sweep(spark, ledger_dir, lake_dir)
    assert read_lake_contents(spark, lake_dir) == snapshot


def test_status_views_reflect_previous_commits(spark, ledger_dir, lake_dir):
    sweep(spark, ledger_dir, lake_dir)
    summary_df = ledger_status.run_summaries(
        spark, ledger_dir, lake_dir, run_id="abandoned"
    )
    assert values(summary_df, "status", "catalog_records", "courses_failed") == [
        ("failed", 2, 1)
    ]


@pytest.mark.parametrize(
    ("close", "table", "still_open"),
    [
        (ledger_upkeep.close_detail_domains, "run_domains", "pending"),
        (JOBS["close_interrupted_runs"], "runs", "running"),
    ],
)
def test_applying_status_updates_leaves_only_open_work(
    spark, odd_tables, lake_dir, stored, close, table, still_open
):
    new_statuses = values(
        close(spark, odd_tables.folder, lake_dir, apply=True), "new_status"
    )
    remaining_statuses = values(close(spark, odd_tables.folder, lake_dir), "new_status")
    input_df = spark.read.parquet(f"{odd_tables.folder}/{table}.parquet")

    assert (
        remaining_statuses
        == [still_open] * new_statuses.count(still_open)
        != new_statuses
    )
    assert stored(table).exceptAll(input_df).count() == len(new_statuses) - len(
        remaining_statuses
    )


def test_lock_heartbeat_migration_is_idempotent(spark, tmp_path, lake_dir, stored):
    old_table = arrow_table("vendor_locks", [make_lock("lms", "r", None)]).drop_columns(
        "heartbeat_at"
    )
    pq.write_table(old_table, tmp_path / "vendor_locks.parquet")

    for backfilled in (True, False):
        migrated_df = ledger_upkeep.lock_heartbeat_migration(
            spark, str(tmp_path), lake_dir
        )
        assert values(migrated_df, "backfilled") == [backfilled]
        assert values(stored("vendor_locks"), "heartbeat_at = acquired_at") == [True]


def test_merge_ledger_matches_per_table_merges(
    spark, odd_tables, lake_dir, stored, stopped_while_writing
):
    with stopped_while_writing("checkpoints"):
        ledger_merge.merge_ledger(spark, odd_tables.folder, lake_dir)
    counts_df = ledger_merge.merge_ledger(spark, odd_tables.folder, lake_dir)

    assert sum(values(counts_df, "writes")) == len(
        {row.write_id for row in odd_tables.ledger_writes}
    )
    for name in RUN_TABLES:
        assert_same_rows(
            collect_rows(stored(name)),
            compute_expected_rows(f"merge_{name}", odd_tables),
        )

    snapshot = read_lake_contents(spark, lake_dir)
    assert ledger_merge.merge_ledger(spark, odd_tables.folder, lake_dir).isEmpty()
    assert read_lake_contents(spark, lake_dir) == snapshot


def test_merge_is_independent_of_order_and_batching(
    spark, odd_tables, input_dir, lake_dir, stored
):
    write_tables(
        input_dir, **{key: [*map(vars, getattr(odd_tables, key))] for key in RUN_TABLES}
    )
    writes = list(map(vars, odd_tables.ledger_writes))
    random.Random(4).shuffle(writes)

    for batch in (writes[0::3], writes[1::3], writes):
        ledger_merge.merge_ledger(
            spark, write_tables(input_dir, ledger_writes=batch), lake_dir
        )

    for name in RUN_TABLES:
        assert_same_rows(
            collect_rows(stored(name)),
            compute_expected_rows(f"merge_{name}", odd_tables),
        )
    processed_df = stored("settled_writes")
    assert (
        processed_df.count()
        == processed_df.select("table_name", "write_id").distinct().count()
    )


def test_late_start_run_applies_later_pages_even_if_runs_merge_first(
    spark, input_dir, lake_dir
):
    before_start = write(
        "page_completed", "r", data_domain="d", page_offset=0, records_count=1
    )
    start = write("start_run", "r", vendor="lms")
    after_start = write(
        "page_completed", "r", data_domain="d", page_offset=2, records_count=7
    )

    for batch in ([before_start, after_start], [start]):
        ledger_merge.merge_runs(
            spark, write_tables(input_dir, ledger_writes=batch), lake_dir
        )
        checkpoints_df = ledger_merge.merge_checkpoints(spark, input_dir, lake_dir)
    assert values(checkpoints_df, "vendor", "records_count") == [("lms", 7)]


def test_merge_skips_invalid_and_rejected_writes(spark, input_dir, lake_dir):
    page = dict(data_domain="d", page_offset=0, records_count=5)
    writes = [
        write("page_completed", "new", **page),
        write("start_run", "new", vendor="lms"),
        write("start_run", "new", vendor="latecomer"),
        write("page_completed", "new", **page),
        write("finish_run", "new"),
        write("dance", "new"),
    ]
    write_tables(input_dir, ledger_writes=writes * 2)

    counts_df = ledger_merge.merge_ledger(spark, input_dir, lake_dir)
    assert values(counts_df, "op", "outcome", "writes") == [
        ("dance", "void", 1),
        ("finish_run", "void", 1),
        ("page_completed", "applied", 1),
        ("page_completed", "unknown_run", 1),
        ("start_run", "applied", 1),
        ("start_run", "run_exists", 1),
    ]


def test_course_selection_inserts_new_courses_and_preserves_existing_status(
    spark, input_dir, lake_dir, stored
):
    catalog_page = {
        "elements": [{"contentId": "done"}, {"contentId": 7}, {"contentId": " "}]
    }
    write_tables(
        input_dir,
        feeds=[feed("mooc")],
        responses=[make_response("mooc", "course_catalog", 0, catalog_page)],
        run_courses=[dict(run_id="mooc-0", course_id="done", status="completed")],
    )
    for _ in range(2):
        catalogs.select_catalog_courses(spark, input_dir, lake_dir)
        course_statuses = values(stored("run_courses"), "course_id", "status")
        assert course_statuses == [("7", "pending"), ("done", "completed")]
