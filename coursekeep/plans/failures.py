"""Classify fetch failures by cause and retryability, and report retry metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions import outcomes
from coursekeep.functions.times import seconds_between
from coursekeep.operators.downloads import validate_downloads
from coursekeep.operators.joins import lookup
from coursekeep.operators.ordering import keep_last
from coursekeep.operators.pages import inspect
from coursekeep.operators.sizes import with_size_stats, repartition_for_parsing
from coursekeep.schemas import (
    ATTEMPT_ORDER,
    DOWNLOAD_ORDER,
    REQUEST_KEY,
    RUN_KEY,
    RUN_REPORT_KEY,
)
from coursekeep.sources.workspace import Workspace


def fetch_failure_classes(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each request whose latest attempt did not return JSON, with the failure cause.

    ``retried_in_place`` indicates whether the client retries such a request immediately, and
    ``retryable`` whether a later run may succeed.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    failures = with_size_stats(
        keep_last(
            inspect(repartition_for_parsing(tables.read("responses")), ()),
            REQUEST_KEY,
            ATTEMPT_ORDER,
        )
        .where("NOT is_json")
        .select("response_id", "vendor", "http_status", "error_kind", "over_limit")
    )
    vendor_kinds = with_size_stats(tables.read("feeds").select("vendor", "kind"))
    return lookup(
        failures, vendor_kinds, ["vendor"], salt_by=["response_id"], how="left"
    ).select(
        "response_id",
        "vendor",
        "http_status",
        outcomes.failure_cause().alias("cause"),
        outcomes.is_retried_immediately().alias("retried_in_place"),
        outcomes.is_retryable().alias("retryable"),
    )


def download_failure_rollup(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count valid files, failed files and reconnects per run, and derive its history status."""
    downloads = Workspace(spark, input_dir, lake_dir).read("report_downloads")
    attempt_columns = [*DOWNLOAD_ORDER, "sound", "retryable"]
    is_connection_error = F.col("error_kind").isin("timeout", "connection_lost")
    is_valid = F.col("final.sound")
    is_retryable = F.col("final.retryable")
    status = outcomes.file_rollup(
        F.col("retryable_failures"), F.col("terminal_failures")
    )
    return (
        validate_downloads(downloads)
        .select(*RUN_REPORT_KEY, *attempt_columns, "error_kind")
        .distinct()
        .groupBy(RUN_REPORT_KEY)
        .agg(
            F.max(F.struct(*attempt_columns)).alias("final"),
            F.count_if(is_connection_error).alias("reconnects"),
        )
        .groupBy(RUN_KEY)
        .agg(
            F.count_if(is_valid).alias("files_sound"),
            F.count_if(is_retryable).alias("retryable_failures"),
            F.count_if(~is_valid & ~is_retryable).alias("terminal_failures"),
            F.sum("reconnects").alias("reconnects"),
        )
        .withColumn("history_status", status)
    )


def retry_recovery(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Summarize retries, recovered requests and time spent retrying per vendor and domain."""
    responses = Workspace(spark, input_dir, lake_dir).read("responses")
    elapsed_micros = (
        seconds_between(F.min("fetched_at"), F.max("fetched_at")) * 1_000_000
    )
    request_stats = (
        responses.select(
            *REQUEST_KEY,
            *ATTEMPT_ORDER,
            outcomes.is_successful_response().alias("good"),
        )
        .distinct()
        .groupBy(REQUEST_KEY)
        .agg(
            F.count("*").alias("tries"),
            F.max_by("good", F.struct(*ATTEMPT_ORDER)).alias("ended_well"),
            F.bool_and("good").alias("never_failed"),
            elapsed_micros.cast("bigint").alias("micros"),
        )
    )
    return request_stats.groupBy("vendor", "data_domain").agg(
        F.count("*").alias("requests"),
        F.sum("tries").alias("attempts"),
        F.count_if(F.col("tries") > 1).alias("retried"),
        F.count_if(F.col("ended_well") & ~F.col("never_failed")).alias("recovered"),
        F.count_if(~F.col("ended_well")).alias("unrecovered"),
        F.max("tries").alias("max_attempts"),
        F.sum("micros").alias("retry_micros"),
    )
