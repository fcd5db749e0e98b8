"""Streaming ingestion of pages from the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.operators import raw_layer
from coursekeep.operators.joins import null_safe_join, lookup, union_all
from coursekeep.operators.ordering import keep_last
from coursekeep.operators.pages import Attempts
from coursekeep.operators.raw_layer import BY_DATE
from coursekeep.operators.run_dates import RunDateIndex
from coursekeep.schemas import ATTEMPT_ORDER, REQUEST_KEY, RUN_KEY, RUN_DOMAIN_KEY
from coursekeep.session import materialize
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace
from coursekeep.streaming.runner import run_stream
from coursekeep.vendors import ENVELOPES

# A late attempt can change a run's ingestion date, so this table is separate from `raw_pages`.
# It is partitioned by arrival batch ID; a partition is rewritten only when a page is replaced.
LIVE_PAGES = Table("live_pages", ("arrival",), sort_by=tuple(REQUEST_KEY))
# The latest attempt per request, without its payload. Late attempts are compared against these.
LIVE_ANSWERS = Table("live_answers", BY_DATE)
LIVE_PAGE_TOTALS = Table("live_page_totals", BY_DATE)
REJECTED_ATTEMPTS = Table("rejected_attempts", BY_DATE)
LIVE_RUN_DATES = RunDateIndex("live_runs", RUN_KEY)


def stream_page_landing(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each request's page from its latest attempt and return totals per run and domain.

    The page is deleted if the latest attempt is not storable, and is unaffected by older attempts
    that arrive late. Rejected attempts are quarantined with a reason.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    responses = tables.read_stream("responses", files_per_batch)
    return run_stream(tables, responses, _land_batch, LIVE_PAGE_TOTALS, interval).drop(
        *BY_DATE
    )


def _land_batch(tables: Workspace, responses: DataFrame, number: int) -> None:
    inspected = materialize(_inspect_responses(responses, tables.read("feeds")))
    incoming = LIVE_RUN_DATES.dated(tables, inspected, "fetched_at").withColumn(
        "arrival", F.lit(number)
    )
    domain_key = [*RUN_DOMAIN_KEY, *BY_DATE]
    affected_domains = materialize(incoming.select(domain_key).distinct())
    candidates = incoming.withColumn("is_stored", F.lit(False))
    stored = tables.stored_partitions(
        LIVE_ANSWERS.name, affected_domains.select(*BY_DATE)
    )
    if stored is not None:
        existing_attempts = lookup(
            stored, affected_domains, domain_key, salt_by=["response_id"]
        )
        candidates = union_all(
            candidates, existing_attempts.withColumn("is_stored", F.lit(True))
        )
    latest_attempts = materialize(
        keep_last(candidates, REQUEST_KEY, [*ATTEMPT_ORDER, "is_stored"])
    )

    updates = latest_attempts.where("NOT is_stored").drop("is_stored", "unread_payload")
    page_metadata = updates.where("storable").select(
        *REQUEST_KEY, *ATTEMPT_ORDER, "arrival", "records_count", "sha256"
    )
    pages = raw_layer.with_payloads(page_metadata, responses, raw_layer.ATTEMPT_KEY)
    replaced = null_safe_join(
        candidates.where("is_stored AND storable"), updates, REQUEST_KEY, "left_semi"
    )
    accepted = latest_attempts.where("storable")
    totals = accepted.groupBy(domain_key).agg(
        F.count("*").alias("pages"),
        F.sum("records_count").alias("records_count"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("fetched_at").alias("updated_at"),
    )
    discarded = candidates.where("storable OR NOT is_stored").join(
        accepted, "response_id", "left_anti"
    )
    rejected = raw_layer.get_rejected_attempts(discarded).distinct()
    tables.commit(
        LIVE_PAGES.upsert(pages, replaced.select(*REQUEST_KEY, "arrival")),
        LIVE_ANSWERS.upsert(updates, updates.select(*REQUEST_KEY, *BY_DATE)),
        LIVE_PAGE_TOTALS.upsert(totals, affected_domains),
        REJECTED_ATTEMPTS.upsert(rejected, rejected.select("response_id", *BY_DATE)),
        LIVE_RUN_DATES.note(tables, affected_domains),
    )


def _inspect_responses(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    metadata_columns = raw_layer.payload_metadata_columns()
    return (
        Attempts(responses, feeds.select("vendor", "kind"), ["vendor"], how="left")
        .inspect(ENVELOPES, **metadata_columns)
        .withColumn("reason", raw_layer.rejection_reason())
        .select(
            *REQUEST_KEY,
            *ATTEMPT_ORDER,
            "storable",
            "reason",
            "records_count",
            *metadata_columns,
        )
        .distinct()
    )
