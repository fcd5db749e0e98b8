"""Merge the ledger write log into the ledger tables.

A merge commits the merged tables together with the writes it processed. Processed writes are
re-evaluated only when their run receives new writes. Merges are therefore idempotent, and the
resulting tables don't depend on the arrival order or batching of the writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.common import first_match
from coursekeep.operators import ledger_writes
from coursekeep.operators.joins import lookup, hint_sort_merge, union_all
from coursekeep.operators.ledger_writes import (
    INSERT_KEYS,
    OPERATIONS_BY_TABLE,
    is_op,
    is_write,
)
from coursekeep.operators.sizes import with_size_stats
from coursekeep.schemas import WRITE_ORDER
from coursekeep.session import materialize
from coursekeep.sources.lake import Change, Table
from coursekeep.sources.workspace import Workspace

# Processed writes, stored in full once per affected table_name, with their outcome: applied, void,
# unknown_run (page writes) or run_exists (run starts).
SETTLED_WRITES = Table("settled_writes", ("table_name", "to_date(written_at) AS day"))
# Placeholder table_name for writes with an unknown operation, which any merge processes.
NO_TABLE = "none"

_MERGE_FUNCTIONS = {
    "runs": ledger_writes.merge_runs,
    "checkpoints": ledger_writes.merge_checkpoints,
    "run_courses": ledger_writes.merge_run_courses,
    "run_domains": ledger_writes.merge_run_domains,
    "ingested_files": ledger_writes.merge_ingested_files,
}


def merge_ledger(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge all five tables in one commit; return write counts by table, operation and outcome."""
    _, processed_writes = _merge(
        Workspace(spark, input_dir, lake_dir), list(_MERGE_FUNCTIONS)
    )
    return (
        processed_writes.where(
            F.col("table_name") == F.coalesce(_target_table_name(), F.lit(NO_TABLE))
        )
        .groupBy(_target_table_name().alias("table_name"), "op", "outcome")
        .agg(F.count("*").alias("writes"))
    )


def merge_runs(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply start, finish and catalog flag writes to ``runs``, and return the merged table."""
    return _merge_and_read_table(Workspace(spark, input_dir, lake_dir), "runs")


def merge_checkpoints(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the completed and failed pages of known runs, and return the merged table."""
    return _merge_and_read_table(Workspace(spark, input_dir, lake_dir), "checkpoints")


def merge_run_courses(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Insert new run courses, update the status of existing ones, and return the merged table."""
    return _merge_and_read_table(Workspace(spark, input_dir, lake_dir), "run_courses")


def merge_run_domains(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Insert new run domains, upsert domain statuses, and return the merged table."""
    return _merge_and_read_table(Workspace(spark, input_dir, lake_dir), "run_domains")


def merge_ingested_files(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert ingested files, and return the merged table with each row's ``change``."""
    merged_tables, _ = _merge(Workspace(spark, input_dir, lake_dir), ["ingested_files"])
    return merged_tables["ingested_files"]


def _merge_and_read_table(tables: Workspace, table_name: str) -> DataFrame:
    _merge(tables, [table_name])
    return tables.read(table_name)


def _merge(
    tables: Workspace, table_names: Sequence[str]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Merge tables; return their lazy DataFrames and the writes with a new or changed outcome."""
    writes = _get_writes_to_merge(tables, table_names)
    if "runs" in table_names or "checkpoints" in table_names:
        validated = ledger_writes.validate_writes(
            _read_merge_target(tables, "runs"), writes
        )
    else:
        validated = writes.withColumn("refusal", F.when(~is_write(), "void"))
    validated = with_size_stats(
        validated.withColumn("outcome", F.coalesce("refusal", F.lit("applied")))
    )

    writes_by_table = {
        name: validated.where(F.col("table_name") == name) for name in table_names
    }
    merged_tables = {
        name: _MERGE_FUNCTIONS[name](
            _read_merge_target(tables, name), writes_by_table[name]
        )
        for name in table_names
    }
    outcome_changed = ~F.equal_null("outcome", "settled_as")
    processed_writes = (
        validated.where(outcome_changed).select(*writes.columns, "outcome").distinct()
    )
    superseded_keys = processed_writes.where("settled_as IS NOT NULL").select(
        "table_name", *WRITE_ORDER
    )
    tables.commit(
        *(Table(name).replace(df.drop("change")) for name, df in merged_tables.items()),
        *(
            _record_inserted_keys(tables, name, writes_by_table[name])
            for name in table_names
            if name in INSERT_KEYS
        ),
        SETTLED_WRITES.upsert(processed_writes.drop("settled_as"), superseded_keys),
    )
    return merged_tables, processed_writes


def _target_table_name() -> Column:
    return first_match(
        (is_op(*operations), name) for name, operations in OPERATIONS_BY_TABLE.items()
    )


def _get_writes_to_merge(tables: Workspace, table_names: Sequence[str]) -> DataFrame:
    """Return new writes for the given tables, plus already processed writes for the same runs.

    ``settled_as`` holds a write's previous outcome, and is null for new writes.
    """
    # A run start also affects checkpoints, because it determines which of the run's pages apply.
    affected_tables = F.when(
        is_op("start_run"), F.lit(["runs", "checkpoints"])
    ).otherwise(F.array(F.coalesce(_target_table_name(), F.lit(NO_TABLE))))
    writes = tables.read("ledger_writes").withColumn(
        "table_name", F.explode(affected_tables)
    )
    writes = writes.where(F.col("table_name").isin(*table_names, NO_TABLE))
    if (processed_writes := tables.stored(SETTLED_WRITES.name)) is None:
        return writes.withColumn("settled_as", F.lit(None).cast("string"))

    new_writes = materialize(
        writes.join(
            hint_sort_merge(processed_writes), ["table_name", "write_id"], "left_anti"
        )
    )
    # A new file write overwrites the stored row regardless of timestamp, so earlier file writes
    # need no reprocessing.
    affected_runs = (
        new_writes.where("table_name <> 'ingested_files'")
        .select("table_name", "run_id")
        .distinct()
    )
    previous_writes = lookup(
        processed_writes,
        with_size_stats(affected_runs),
        affected_runs.columns,
        salt_by=["write_id"],
    )
    return union_all(
        new_writes.select(writes.columns),
        previous_writes.withColumnRenamed("outcome", "settled_as"),
    )


def _read_merge_target(tables: Workspace, table_name: str) -> DataFrame:
    """Read a target table, flagging the rows inserted by earlier merges as ``from_log``."""
    target = tables.read_or_empty(table_name)
    inserted_keys = tables.stored(f"{table_name}_from_log")
    if inserted_keys is None:
        return target.withColumn("from_log", F.lit(False))
    flagged_keys = inserted_keys.distinct().withColumn("from_log", F.lit(True))
    return target.join(
        hint_sort_merge(flagged_keys), inserted_keys.columns, "left"
    ).fillna({"from_log": False})


def _record_inserted_keys(
    tables: Workspace, table_name: str, writes: DataFrame
) -> Change:
    table_writes = writes.where(is_write(*OPERATIONS_BY_TABLE[table_name])).fillna(
        {"course_id": ""}
    )
    keys = table_writes.select(INSERT_KEYS[table_name]).distinct()
    new_keys = keys.join(
        hint_sort_merge(tables.read_or_empty(table_name)), keys.columns, "left_anti"
    )
    return Table(f"{table_name}_from_log").append(new_keys)
