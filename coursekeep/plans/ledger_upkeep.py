"""Ledger maintenance: stale lock cleanup, retention, migration and finalizing interrupted runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions import outcomes
from coursekeep.functions.common import sum_if
from coursekeep.functions.outcomes import has_status, is_completed, is_failure
from coursekeep.functions.times import timestamp_literal
from coursekeep.operators import ledger
from coursekeep.operators.joins import lookup, union_all
from coursekeep.operators.sizes import with_size_stats
from coursekeep.schemas import RUN_TABLES
from coursekeep.session import materialize
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace


def stale_lock_sweep(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Remove locks whose heartbeat has expired and mark their still-running runs as failed.

    Returns every lock checked, with the status of its run after the sweep.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    locks = tables.read("vendor_locks")
    flagged_locks = ledger.flag_stale_locks(locks, tables.read("feeds"), now)
    runs = ledger.fail_abandoned_runs(
        tables.read("runs"), flagged_locks.where("stale"), now
    )
    outcome_cols = ("status", "finished_at", "error_message")
    tables.commit(
        Table("runs").replace(runs),
        Table("vendor_locks").replace(
            flagged_locks.where("NOT stale").select(locks.columns)
        ),
    )
    return (
        flagged_locks.join(
            tables.read("runs").select("run_id", *outcome_cols), "run_id", "left"
        )
        .select("vendor", "run_id", "last_seen_at", "stale", *outcome_cols)
        .withColumnRenamed("status", "run_status")
    )


def ledger_retention_purge(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Delete finished runs past their vendor's retention period, along with their child rows.

    Running and locked runs are retained, as are ingested files so that old reports are not
    re-ingested. Returns the purged runs with counts of deleted checkpoints, courses and domains.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    original_tables = {name: tables.read(name) for name in RUN_TABLES}
    retention = with_size_stats(tables.read("feeds").select("vendor", "retention_days"))
    runs = lookup(
        original_tables["runs"], retention, ["vendor"], salt_by=["run_id"], how="left"
    )
    expired_runs = ledger.find_expired_runs(
        runs, tables.read("vendor_locks"), timestamp_literal(now)
    )
    purged_runs = materialize(expired_runs.select("run_id", "vendor", "finished_at"))
    updated_tables = {
        name: df.join(purged_runs, "run_id", "left_anti")
        for name, df in original_tables.items()
    }
    tables.commit(*(Table(name).replace(df) for name, df in updated_tables.items()))

    def count_rows_by_run(table: str, output_col: str) -> DataFrame:
        return (
            original_tables[table].groupBy("run_id").agg(F.count("*").alias(output_col))
        )

    return (
        purged_runs.join(
            count_rows_by_run("checkpoints", "checkpoints_deleted"), "run_id", "left"
        )
        .join(count_rows_by_run("run_courses", "courses_deleted"), "run_id", "left")
        .join(count_rows_by_run("run_domains", "domains_deleted"), "run_id", "left")
        .fillna(0)
    )


def lock_heartbeat_migration(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill missing lock heartbeats from ``acquired_at``.

    Tables that predate the ``heartbeat_at`` column are read with nulls in it.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    migrated_locks = (
        tables.read("vendor_locks")
        .withColumn("backfilled", F.isnull("heartbeat_at"))
        .withColumn("heartbeat_at", F.coalesce("heartbeat_at", "acquired_at"))
    )
    tables.commit(Table("vendor_locks").replace(migrated_locks.drop("backfilled")))
    return migrated_locks


def close_detail_domains(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    apply: bool = False,
) -> DataFrame:
    """Derive the status of each pending course_detail domain from its catalog and courses.

    If ``apply`` is set, the new statuses are also written to the ledger.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    derived_statuses = _derive_detail_statuses(tables)
    if apply:
        updates = derived_statuses.selectExpr(
            "run_id", "'course_detail' AS data_domain", "new_status"
        )
        domains = tables.read("run_domains").join(
            updates, ["run_id", "data_domain"], "left"
        )
        updated_domains = domains.withColumn(
            "status", F.coalesce("new_status", "status")
        )
        tables.commit(Table("run_domains").replace(updated_domains.drop("new_status")))
    return derived_statuses


def _derive_detail_statuses(tables: Workspace) -> DataFrame:
    is_catalog = F.col("data_domain") == "course_catalog"
    pending_details = (
        tables.read("run_domains")
        .where(
            is_catalog
            | ((F.col("data_domain") == "course_detail") & has_status("pending"))
        )
        .groupBy("run_id")
        .agg(
            F.bool_or(~is_catalog).alias("is_open"),
            F.bool_or(is_catalog & is_failure()).alias("catalog_failed"),
            F.bool_or(is_catalog & is_completed()).alias("catalog_completed"),
        )
        .where("is_open")
    )
    course_counts = (
        tables.read("run_courses")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("courses"),
            F.count_if(has_status("pending")).alias("courses_pending"),
            F.count_if(is_failure()).alias("courses_failed"),
            F.count_if(has_status("terminal_failed")).alias("courses_terminal"),
        )
    )
    new_status = (
        F.when(F.col("catalog_failed"), "terminal_failed")
        .when(~F.col("catalog_completed") | (F.col("courses_pending") > 0), "pending")
        .otherwise(
            outcomes.course_rollup(F.col("courses_failed"), F.col("courses_terminal"))
        )
    )
    return (
        pending_details.join(course_counts, "run_id", "left")
        .withColumn("new_status", new_status)
        .select("run_id", "courses", "courses_pending", "courses_failed", "new_status")
        .fillna(0)
    )


def close_interrupted_runs(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    now: datetime,
    apply: bool = False,
) -> DataFrame:
    """Derive each running run's status from its work units; pending units keep it running.

    Work units are courses for LMS runs, where the catalog is checked first, and domains otherwise.
    If ``apply`` is set, finished runs are updated in the ledger with ``now`` as their finish time.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    derived_statuses = _derive_run_statuses(tables)
    if apply:
        finished_runs = derived_statuses.where("new_status <> 'running'").select(
            "run_id", "new_status"
        )
        assignments = {
            "status": F.col("new_status"),
            "finished_at": timestamp_literal(now),
        }
        runs = tables.read("runs").join(finished_runs, "run_id", "left")
        updated_runs = ledger.update_where(runs, F.isnotnull("new_status"), assignments)
        tables.commit(Table("runs").replace(updated_runs.drop("new_status")))
    return derived_statuses


def _derive_run_statuses(tables: Workspace) -> DataFrame:
    active_runs = tables.read("runs").where(has_status("running")).drop("status")
    vendor_kinds = tables.read("feeds").select(
        "vendor", "kind", (F.col("kind") == "lms").alias("is_lms")
    )
    failed_catalogs = (
        tables.read("checkpoints")
        .where((F.col("data_domain") == "course_catalog") & ~is_completed())
        .select("run_id", F.lit(True).alias("catalog_broke"))
        .distinct()
    )
    work_units = union_all(
        tables.read("run_courses").withColumn("is_lms", F.lit(True)),
        tables.read("run_domains").withColumn("is_lms", F.lit(False)),
    )
    unit_counts = work_units.groupBy(
        "run_id", "is_lms", "data_domain", "status"
    ).count()

    is_lms = F.col("is_lms")
    pending_count = sum_if(has_status("pending"), "count")
    catalog_incomplete = is_lms & ~F.col("catalog_completed")
    new_status = (
        F.when(catalog_incomplete & F.col("catalog_broke"), "failed")
        .when(
            catalog_incomplete
            | (pending_count > 0)
            | (~is_lms & (F.count("status") == 0)),
            "running",
        )
        .otherwise(outcomes.run_rollup(failed=is_failure()))
    )
    return (
        lookup(
            active_runs, with_size_stats(vendor_kinds), ["vendor"], salt_by=["run_id"]
        )
        .join(failed_catalogs, "run_id", "left")
        .join(unit_counts, ["run_id", "is_lms"], "left")
        .groupBy("run_id", "kind", "is_lms", "catalog_completed", "catalog_broke")
        .agg(
            pending_count.alias("units_pending"),
            sum_if(is_failure(), "count").alias("units_failed"),
            new_status.alias("new_status"),
        )
        .drop("is_lms", "catalog_completed", "catalog_broke")
    )
