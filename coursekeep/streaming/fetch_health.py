"""Streaming attempt, error and throttling metrics per vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.common import is_true
from coursekeep.functions.outcomes import is_successful_response, size_bytes
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace
from coursekeep.streaming.runner import Rollup, run_stream

FETCH_HEALTH = Table(
    "fetch_health", ("to_date(window_start) AS day", "hour(window_start) AS hour")
)
WINDOW_KEY = ["vendor", "window_start"]


def stream_fetch_health(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count each vendor's distinct attempts, errors and bytes in five-minute windows."""
    tables = Workspace(spark, input_dir, lake_dir)
    metrics = {
        "attempts": F.lit(1),
        "errors": ~is_successful_response(),
        "throttled": is_true(F.col("http_status") == 429),
        "no_reply": F.isnull("http_status"),
        "payload_bytes": size_bytes(),
    }
    metric_columns = (
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    )
    window_start = F.window("fetched_at", "5 minutes")["start"].alias("window_start")
    responses = tables.read_stream("responses", files_per_batch)
    attempts = responses.select("vendor", window_start, "response_id", *metric_columns)
    dedup_aggs, sum_aggs = (
        [agg_fn(name).alias(name) for name in metrics] for agg_fn in (F.max, F.sum)
    )
    rollup = Rollup(FETCH_HEALTH, WINDOW_KEY, ["response_id"], dedup_aggs, sum_aggs)

    def process_batch(tables: Workspace, batch: DataFrame, _batch_id: int) -> None:
        tables.commit(*rollup.changes(tables, batch))

    return run_stream(tables, attempts, process_batch, FETCH_HEALTH, interval)
