"""Audit captured data and run logs for plaintext occurrences of each account's own secrets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.redaction import json_without_secrets
from coursekeep.operators.joins import lookup, union_all
from coursekeep.operators.sizes import with_size_stats
from coursekeep.schemas import CHECKPOINT_KEY, LOG_ID_COLUMNS
from coursekeep.session import materialize
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace

# The vendor, location and key of each exposed row. The key is JSON with secrets redacted.
EXPOSED_ROWS = Table("exposed_rows")

# Maps each audited table to its key columns and the columns that may contain a secret.
AUDITED_TABLES = {
    "responses": (["response_id"], ["request_parameters", "error_text", "raw_payload"]),
    "report_downloads": (["download_id"], ["raw_payload"]),
    "stored_objects": (["object_path"], ["raw_payload"]),
    "runs": (["run_id"], ["error_message"]),
    "checkpoints": (CHECKPOINT_KEY, ["error_message"]),
    "run_courses": (["run_id", "course_id"], ["error_message"]),
    "run_domains": (["run_id", "data_domain"], ["error_message"]),
}


def secret_exposure_audit(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count rows checked, rows exposed and distinct secrets exposed per vendor and audited column.

    Values are searched for the exact bytes of each secret. Exposed rows are listed in
    ``exposed_rows``. No secret or scanned value is written or returned.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    scan_results = materialize(
        union_all(
            *(_scan_for_secrets(tables, table_name) for table_name in AUDITED_TABLES)
        )
    )
    is_exposed = F.size("found") > 0
    exposed_rows = scan_results.where(is_exposed).select("vendor", "place", "row_key")
    tables.commit(EXPOSED_ROWS.replace(exposed_rows))
    # Each account has few secrets, which bounds the size of the collect_set result.
    distinct_secret_count = F.size(F.array_distinct(F.flatten(F.collect_set("found"))))
    return scan_results.groupBy("vendor", "place").agg(
        F.count("*").alias("rows_checked"),
        F.count_if(is_exposed).alias("rows_exposed"),
        distinct_secret_count.cast("bigint").alias("secrets_exposed"),
    )


def _scan_for_secrets(tables: Workspace, table_name: str) -> DataFrame:
    """Return one row per non-null audited value, with the indices of the secrets ``found`` in it."""
    key, audited_columns = AUDITED_TABLES[table_name]
    df = tables.read_or_empty(table_name).dropna(how="all", subset=audited_columns)
    if table_name == "stored_objects":
        df = df.withColumn("vendor", F.substring_index("object_path", "/", 1))
    elif "vendor" not in df.columns:
        runs = with_size_stats(tables.read_or_empty("runs").select("run_id", "vendor"))
        df = lookup(df, runs, ["run_id"], salt_by=key)
    feeds = tables.read("feeds").select(
        "vendor", F.array_distinct("secrets").alias("secrets")
    )

    def scan_column(column: str) -> Column:
        def index_if_found(secret: Column, index: Column) -> Column:
            contains_secret = F.contains(
                F.col(column).cast("binary"), secret.cast("binary")
            )
            return F.when((secret != "") & contains_secret, index)

        secret_indices = F.array_compact(F.transform("secrets", index_if_found)).alias(
            "found"
        )
        location = F.lit(f"{table_name}.{column}").alias("place")
        return F.when(F.isnotnull(column), F.struct(location, secret_indices))

    row_key = json_without_secrets(F.to_json(F.struct(*key)), F.col("secrets"))
    column_results = F.inline(
        F.array_compact(F.array(*map(scan_column, audited_columns)))
    )
    scan_results = (
        lookup(df, feeds, ["vendor"], salt_by=key)
        .select("vendor", "secrets", *key, column_results)
        .withColumn("row_key", F.when(F.size("found") > 0, row_key))
        .drop("secrets")
    )
    return (
        scan_results.distinct() if table_name in LOG_ID_COLUMNS else scan_results
    ).drop(*key)
