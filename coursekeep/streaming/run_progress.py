"""Track the live progress of each run from the stream of ledger writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.common import sum_if
from coursekeep.operators.ledger_writes import (
    OPERATIONS_BY_TABLE,
    is_op,
    is_write,
    sequenced_write,
)
from coursekeep.operators.run_dates import RunDateIndex
from coursekeep.schemas import WRITE_ORDER
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace
from coursekeep.streaming.runner import Rollup, run_stream

# A run's partition date is fixed by the first writes the stream receives for that run.
RUN_PROGRESS = Table("run_progress", ("ingestion_date",))
RUN_PROGRESS_DATES = RunDateIndex("run_progress_dates", ["run_id"])


def stream_run_progress(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each run's vendor, status, and page and record counts, handling out-of-order writes.

    Within a run, page writes are deduplicated by page and other writes by operation, keeping the
    latest write for each key.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    is_page = is_op(*OPERATIONS_BY_TABLE["checkpoints"])
    dedup_key = {
        "topic": F.when(is_page, "page").otherwise(F.col("op")),
        "data_domain": F.when(is_page, F.col("data_domain")),
        "course_id": F.when(is_page, F.coalesce("course_id", F.lit(""))),
        "page_offset": F.when(is_page, F.col("page_offset")),
    }
    writes = (
        tables.read_stream("ledger_writes", files_per_batch)
        .where(is_write())
        .select(
            "run_id",
            *(column.alias(name) for name, column in dedup_key.items()),
            F.struct(*WRITE_ORDER, "op", "status", "records_count").alias("last"),
            sequenced_write("start_run", "vendor").alias("start"),
        )
    )
    dedup_aggs = [F.max("last").alias("last"), F.min("start").alias("start")]
    rollup = Rollup(
        RUN_PROGRESS,
        ["run_id", "ingestion_date"],
        list(dedup_key),
        dedup_aggs,
        _progress_aggregates(),
    )

    def process_batch(tables: Workspace, batch: DataFrame, _batch_id: int) -> None:
        dated_writes = RUN_PROGRESS_DATES.dated(tables, batch, "last.written_at")
        tables.commit(
            *rollup.changes(tables, dated_writes),
            RUN_PROGRESS_DATES.note(tables, dated_writes),
        )

    return run_stream(tables, writes, process_batch, RUN_PROGRESS, interval).drop(
        "ingestion_date"
    )


def _progress_aggregates() -> list[Column]:
    operation = F.col("last.op")
    last_status = F.max(F.when(operation == "finish_run", F.col("last.status")))
    return [
        F.min("start")["vendor"].alias("vendor"),
        F.coalesce(last_status, F.lit("running")).alias("status"),
        F.count_if(operation == "page_completed").alias("pages_completed"),
        F.count_if(operation == "page_failed").alias("pages_failed"),
        sum_if(operation == "page_completed", "last.records_count").alias(
            "records_count"
        ),
        F.max("last.written_at").alias("last_written_at"),
    ]
