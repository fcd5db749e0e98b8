"""Merge a write log into the ledger tables, as if applying it sequentially in write order.

Writes are never replayed one by one. The result depends only on each key's first and last write
per operation. These aggregates are combined map-side and are unaffected by duplicates.

Writes may be reapplied together with older, late-arriving ones. A stored row flagged ``from_log``
was itself created by a write, so it is treated as absent until the first write that inserts it.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursekeep.functions.common import is_true
from coursekeep.operators.joins import lookup
from coursekeep.operators.sizes import with_size_stats
from coursekeep.schemas import CHECKPOINT_KEY, INGESTED_FILE_KEY, WRITE_ORDER

# Required columns per operation. Rows missing one, or with an unknown operation, are void.
REQUIRED_COLUMNS = {
    "start_run": ("vendor",),
    "finish_run": ("status",),
    "catalog_done": (),
    "page_completed": ("data_domain", "page_offset", "records_count"),
    "page_failed": ("data_domain", "page_offset", "status"),
    "add_domain": ("data_domain",),
    "mark_domain": ("data_domain", "status"),
    "add_course": ("course_id",),
    "mark_course": ("course_id", "status"),
    "file_done": ("vendor", "data_domain", "source_key"),
}
# The operations that change each table.
OPERATIONS_BY_TABLE = {
    "runs": ("start_run", "finish_run", "catalog_done"),
    "checkpoints": ("page_completed", "page_failed"),
    "run_courses": ("add_course", "mark_course"),
    "run_domains": ("add_domain", "mark_domain"),
    "ingested_files": ("file_done",),
}
# Keys of the tables where a write's effect depends on whether the target row already exists.
INSERT_KEYS = {
    "runs": ["run_id"],
    "checkpoints": CHECKPOINT_KEY,
    "run_courses": ["run_id", "course_id"],
}


def is_op(*operations: str) -> Column:
    return F.col("op").isin(*operations)


@cache
def is_write(*operations: str) -> Column:
    """Check whether a row is a valid write for one of ``operations`` (default: any operation)."""
    is_valid = F.lit(False)
    for operation in operations or REQUIRED_COLUMNS:
        is_valid_for_op = is_op(operation)
        for column in REQUIRED_COLUMNS[operation]:
            is_valid_for_op &= F.isnotnull(column)
        is_valid |= is_valid_for_op
    return is_valid


def sequenced_write(operation: str, *columns: str) -> Column:
    """Wrap an ``operation`` write in a struct that sorts in write order by its ``place`` field."""
    return F.when(
        is_op(operation), F.struct(F.struct(*WRITE_ORDER).alias("place"), *columns)
    )


def validate_writes(runs: DataFrame, writes: DataFrame) -> DataFrame:
    """Add ``run_vendor`` and a ``refusal`` reason: void, unknown_run, run_exists or null."""
    first_starts = (
        writes.where(is_write("start_run"))
        .groupBy("run_id")
        .agg(F.min(sequenced_write("start_run", "vendor")).alias("start"))
    )
    known_runs = runs.join(first_starts, "run_id", "full").select(
        "run_id",
        _insert_only_value("vendor", "start.vendor").alias("run_vendor"),
        F.when(F.isnull("vendor") | F.col("from_log"), F.col("start.place")).alias(
            "opened"
        ),
    )
    write_position = F.struct(*WRITE_ORDER)
    start_position = F.col("opened")
    is_unknown_run = F.isnull("run_vendor") | (start_position > write_position)
    rejection_reason = (
        F.when(~is_write(), "void")
        .when(
            is_op("start_run") & ~start_position.eqNullSafe(write_position),
            "run_exists",
        )
        .when(
            is_op(*OPERATIONS_BY_TABLE["checkpoints"]) & is_unknown_run, "unknown_run"
        )
    )
    writes_with_runs = lookup(
        writes,
        with_size_stats(known_runs),
        ["run_id"],
        salt_by=["write_id"],
        how="left",
    )
    return writes_with_runs.withColumn("refusal", rejection_reason).drop("opened")


def merge_runs(runs: DataFrame, writes: DataFrame) -> DataFrame:
    """Insert started runs if absent, and apply finishes and catalog flags to existing runs."""
    changes = (
        _filter_writes_for_table("runs", writes)
        .groupBy("run_id")
        .agg(
            F.min(sequenced_write("start_run", "vendor")).alias("start"),
            F.max(sequenced_write("finish_run", "status", "error_message")).alias(
                "finish"
            ),
            F.max(sequenced_write("catalog_done")).alias("flag"),
        )
    )
    is_stored = F.isnotnull("started_at")
    is_preexisting = is_stored & ~(F.col("from_log") & F.isnotnull("start"))

    def takes_effect(write_column: str) -> Column:
        return F.isnotnull(write_column) & (
            is_preexisting | (F.col(write_column)["place"] > F.col("start.place"))
        )

    finish_write = F.when(takes_effect("finish"), F.col("finish"))
    return (
        runs.join(changes, "run_id", "full")
        .where(is_stored | F.isnotnull("start"))
        .select(
            "run_id",
            _insert_only_value("vendor", "start.vendor").alias("vendor"),
            F.coalesce(finish_write["status"], "status", F.lit("running")).alias(
                "status"
            ),
            _insert_only_value("started_at", "start.place.written_at").alias(
                "started_at"
            ),
            F.coalesce(finish_write["place"]["written_at"], "finished_at").alias(
                "finished_at"
            ),
            _error_message_after(finish_write),
            is_true(F.col("catalog_completed") | takes_effect("flag")).alias(
                "catalog_completed"
            ),
        )
    )


def merge_checkpoints(checkpoints: DataFrame, judged_writes: DataFrame) -> DataFrame:
    """Upsert each page's latest accepted write, preserving its original start time and vendor."""
    is_completed = is_op("page_completed")
    outcome = F.struct(
        *WRITE_ORDER,
        "run_vendor",
        F.when(is_completed, "completed").otherwise(F.col("status")).alias("status"),
        F.when(is_completed, F.col("records_count"))
        .otherwise(0)
        .alias("records_count"),
        F.when(~is_completed, F.col("error_message")).alias("error_message"),
    )
    changes = (
        _filter_writes_for_table("checkpoints", judged_writes)
        .where("refusal IS NULL")
        .fillna({"course_id": ""})
        .groupBy(CHECKPOINT_KEY)
        .agg(
            F.min("written_at").alias("first_written_at"), F.max(outcome).alias("last")
        )
    )
    return checkpoints.join(changes, CHECKPOINT_KEY, "full").select(
        *CHECKPOINT_KEY,
        _insert_only_value("vendor", "last.run_vendor").alias("vendor"),
        F.coalesce("last.status", "status").alias("status"),
        _insert_only_value("started_at", "first_written_at").alias("started_at"),
        F.coalesce("last.written_at", "finished_at").alias("finished_at"),
        F.coalesce("last.records_count", "records_count").alias("records_count"),
        _error_message_after(F.col("last")),
    )


def merge_run_courses(run_courses: DataFrame, writes: DataFrame) -> DataFrame:
    """Insert new courses as pending. Status updates apply only if the course already exists."""
    is_preexisting = F.isnotnull("status") & ~(F.col("from_log") & F.isnotnull("added"))
    exists_before_update = is_preexisting | (F.col("added.place") < F.col("mark.place"))
    return _merge_work_list(
        "run_courses", run_courses, writes, "course_id", exists_before_update
    )


def merge_run_domains(run_domains: DataFrame, writes: DataFrame) -> DataFrame:
    """Insert new domains as pending and apply status updates as upserts."""
    return _merge_work_list(
        "run_domains", run_domains, writes, "data_domain", F.lit(True)
    )


def merge_ingested_files(ingested_files: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert each file's latest run ID and write time. ``change`` is inserted, updated or kept."""
    changes = (
        _filter_writes_for_table("ingested_files", writes)
        .groupBy(INGESTED_FILE_KEY)
        .agg(F.max(F.struct(*WRITE_ORDER, "run_id")).alias("done"))
    )
    change_type = F.when(F.isnull("done"), "kept").when(F.isnull("run_id"), "inserted")
    return ingested_files.join(changes, INGESTED_FILE_KEY, "full").select(
        *INGESTED_FILE_KEY,
        F.coalesce("done.run_id", "run_id").alias("run_id"),
        F.coalesce("done.written_at", "completed_at").alias("completed_at"),
        change_type.otherwise("updated").alias("change"),
    )


def _filter_writes_for_table(table_name: str, writes: DataFrame) -> DataFrame:
    return writes.where(is_write(*OPERATIONS_BY_TABLE[table_name]))


def _insert_only_value(stored_column: str, write_column: str) -> Column:
    """Resolve an insert-only column, preferring the stored value unless the row is ``from_log``."""
    return F.coalesce(
        F.when(~F.col("from_log"), F.col(stored_column)), write_column, stored_column
    )


def _error_message_after(write: Column) -> Column:
    """Return the write's error message, even if null, or the stored one if there is no write."""
    stored_message = F.when(write.isNull(), F.col("error_message"))
    return stored_message.otherwise(write["error_message"]).alias("error_message")


def _merge_work_list(
    table_name: str,
    target: DataFrame,
    writes: DataFrame,
    item_column: str,
    update_condition: Column,
) -> DataFrame:
    insert_op, update_op = OPERATIONS_BY_TABLE[table_name]
    merge_key = ["run_id", item_column]
    changes = (
        _filter_writes_for_table(table_name, writes)
        .groupBy(merge_key)
        .agg(
            F.min(sequenced_write(insert_op)).alias("added"),
            F.max(sequenced_write(update_op, "status", "error_message")).alias("mark"),
        )
    )
    status_update = F.when(update_condition, F.col("mark"))
    status = F.coalesce(
        status_update["status"], "status", F.when(F.isnotnull("added"), "pending")
    )
    return (
        target.join(changes, merge_key, "full")
        .select(*merge_key, status.alias("status"), _error_message_after(status_update))
        .where("status IS NOT NULL")
    )
