"""Tests for lake commits and the checkpoint directory that holds intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from coursekeep.session import (
    SHUFFLE_CLEANUP,
    materialize,
    run_concurrently,
    get_checkpoint_dir,
    short_lived_shuffles,
    short_lived_steps,
)
from coursekeep.sources.lake import ConcurrentModificationError, Lake, Table
from coursekeep.sources.workspace import Workspace
from tests.comparing import left_alone, values
from tests.inputs import write, write_tables

LEFT, RIGHT = Table("left"), Table("right")


def make_id_df(spark, *ids):
    return spark.range(100, numPartitions=1).where(f"id IN {(*ids, -1)}")


def test_multi_table_commit_is_atomic(spark, lake_dir, stored, stopped_while_writing):
    Lake(spark, lake_dir).commit(
        LEFT.append(make_id_df(spark, 1)), RIGHT.append(make_id_df(spark, 1))
    )
    with stopped_while_writing("right"):
        changes = LEFT.replace(make_id_df(spark, 2)), RIGHT.replace(
            make_id_df(spark, 2)
        )
        Lake(spark, lake_dir).commit(*changes)

    assert values(stored("left"), "id") == values(stored("right"), "id") == [1]
    assert len(Lake(spark, lake_dir).unused_folders()) == 1


def test_concurrent_commits_conflict_only_on_same_table(spark, lake_dir, stored):
    first, second, third = (Lake(spark, lake_dir) for _ in range(3))
    first.commit(LEFT.append(make_id_df(spark, 1)))
    second.commit(RIGHT.append(make_id_df(spark, 2)))
    with pytest.raises(ConcurrentModificationError):
        third.commit(LEFT.append(make_id_df(spark, 3)))

    assert (values(stored("left"), "id"), values(stored("right"), "id")) == ([1], [2])


def test_changes_are_recomputed_after_commit_conflict(
    spark, input_dir, lake_dir, stored
):
    workspace = Workspace(spark, input_dir, lake_dir)
    concurrent_writers = [Lake(spark, lake_dir)]

    def build_changes():
        if concurrent_writers:
            concurrent_writers.pop().commit(LEFT.append(make_id_df(spark, 1)))
        return [LEFT.append(make_id_df(spark, 2))]

    workspace.commit_on_newest(build_changes)
    assert values(stored("left"), "id") == [1, 2]


def test_upsert_reads_only_affected_partitions(spark, lake_dir, stored):
    table = Table("parts", ("part", "id DIV 20 AS score"))
    lake = Lake(spark, lake_dir)
    df = spark.range(40, numPartitions=4).selectExpr(
        "nullif(id, 0) AS id",
        "if(id % 2 = 0, '007', 'a/b %') AS part",
        "'old' AS state",
    )
    lake.commit(table.append(df))
    updates_df = df.where("id IS NULL OR id = 3").replace("old", "new")
    with left_alone(spark, lake_dir, "score=1"):
        lake.commit(
            table.upsert(
                updates_df, df.where("id IS NULL OR id IN (3, 4)").drop("state")
            )
        )

    result_df = stored("parts")
    assert values(result_df.where("state = 'new'"), "id", "part") == [
        (3, "a/b %"),
        (None, "007"),
    ]
    assert set(values(result_df.where("state = 'old'"), "id")) == set(range(40)) - {
        0,
        3,
        4,
    }
    assert result_df.columns == df.columns and result_df.count() == 39
    assert sum(pq.read_table(folder).num_rows for folder in lake.folders("parts")) == 39
    assert len(lake.unused_folders()) == 3


def test_log_combines_input_and_appended_rows(spark, input_dir, lake_dir):
    source_dir = write_tables(
        input_dir, ledger_writes=[write("start_run", "given", write_id=5)]
    )
    workspace = Workspace(spark, source_dir, lake_dir)
    for write_id in (6, 7):
        new_writes_df = workspace.read_input("ledger_writes").replace(5, write_id)
        workspace.append_to_log("ledger_writes", new_writes_df)
    assert values(workspace.read("ledger_writes"), "write_id") == [5, 6, 7]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(make_id_df(spark, 1)).inputFiles()
    assert urlsplit(file).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_short_lived_steps_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(make_id_df(spark, 1))
    with short_lived_steps(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: materialize(make_id_df(spark, 2))]
        )
        (file,) = scoped_df.inputFiles()

    assert not Path(urlsplit(file).path).parent.exists()
    assert values(outer_df, "id") == [1]


@pytest.mark.parametrize("chosen", [None, "true", "false"])
def test_short_lived_shuffles_restores_session_config(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(SHUFFLE_CLEANUP, chosen)
    with pytest.raises(InterruptedError), short_lived_shuffles(session):
        assert session.conf.get(SHUFFLE_CLEANUP) == (chosen or "true")
        raise InterruptedError

    assert session.conf.get(SHUFFLE_CLEANUP, None) == chosen


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
