"""Validation jobs for payloads, pages and account settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.outcomes import is_successful_response, size_bytes
from coursekeep.functions.redaction import MAX_MESSAGE_LENGTH
from coursekeep.operators.joins import hinted
from coursekeep.operators.ledger import build_page_checkpoints
from coursekeep.operators.ordering import keep_last
from coursekeep.operators.pages import read_latest_attempts, read_pages, with_runs
from coursekeep.operators.raw_layer import (
    ATTEMPT_KEY,
    BY_DATE,
    LANDED_RUN_DATES,
    with_payloads,
)
from coursekeep.operators.sizes import with_size_stats, repartition_for_parsing
from coursekeep.schemas import ATTEMPT_ORDER, CHECKPOINT_KEY, REQUEST_KEY
from coursekeep.session import materialize
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import classroom, envelopes_of, lms, lms_schema
from coursekeep.vendors.envelope import (
    Envelope,
    dispatch_by_envelope,
    in_envelope_domains,
)

ACCEPTED_PAGES = Table(
    "accepted_pages", (*BY_DATE, "data_domain"), sort_by=("vendor", "run_id")
)
QUARANTINED_PAGES = Table("quarantined_pages", BY_DATE)


def payload_parse_check(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count successful responses by shape: empty, not_utf8, not_json, object, array or scalar.

    JSON that exceeds the parser's size or depth limit is classified by its first non-whitespace
    character.
    """
    responses = Workspace(spark, input_dir, lake_dir).read("responses")
    successful_responses = repartition_for_parsing(
        responses.where(is_successful_response())
    )
    payload = F.col("raw_payload")
    document = F.col("document")
    first_char = F.regexp_extract(payload.cast("string"), r"\S", 0)
    inferred_shape = (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("scalar")
    )
    shape = (
        F.when(js.is_object(document), "object")
        .when(js.is_list(document), "array")
        .when(document.isNotNull(), "scalar")
        .when(F.col("size_bytes") == 0, "empty")
        .when(js.exceeds_parser_limits(payload), inferred_shape)
        .when(F.is_valid_utf8(payload.cast("string")), "not_json")
        .otherwise("not_utf8")
    )
    return (
        successful_responses.withColumns(
            {"document": js.parse(payload), "size_bytes": size_bytes()}
        )
        .select(
            "response_id", "vendor", "data_domain", "size_bytes", shape.alias("shape")
        )
        .distinct()
        .groupBy("vendor", "data_domain", "shape")
        .agg(
            F.count("*").alias("attempts"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("response_id").alias("first_response_id"),
        )
    )


def page_verdicts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each page's record count and whether it is well-formed and storable."""
    tables = Workspace(spark, input_dir, lake_dir)
    return read_pages(tables.read("responses"), tables.read("feeds")).select(
        "response_id", "kind", "data_domain", "well_formed", "storable", "records_count"
    )


def course_contract_errors(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return all strict schema violations on LMS catalog pages."""
    return _explode_violations(Workspace(spark, input_dir, lake_dir), lms.CATALOG).drop(
        "course_id"
    )


def enrollment_contract_errors(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return all strict schema violations on enrollment pages, with the requested course ID."""
    return _explode_violations(Workspace(spark, input_dir, lake_dir), lms.HISTORY)


def _violations() -> Column:
    return F.split("flaw", lms_schema.SEPARATOR)


def _explode_violations(tables: Workspace, envelope: Envelope) -> DataFrame:
    return (
        read_pages(tables.read("responses"), tables.read("feeds"), [envelope])
        .withColumn("violation", F.explode(_violations()))
        .select(
            "response_id",
            "course_id",
            F.substring_index("violation", ":", 1).alias("location"),
            F.substring_index("violation", ":", -1).alias("error_type"),
        )
    )


def lms_page_quarantine(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write LMS pages to the accepted or quarantine table, preserving their raw payloads.

    A single invalid record quarantines the whole page, which is recorded in the ledger as a
    terminal failure with no records. Returns the quarantined pages with their violations.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    envelopes = envelopes_of("lms")
    responses = tables.read("responses")
    pages = materialize(
        read_latest_attempts(with_runs(responses, tables.read("feeds")), envelopes)
        .where("is_json")
        .select(*REQUEST_KEY, *ATTEMPT_ORDER, *BY_DATE, "records_count", "flaw")
    )
    successful_responses = responses.where(
        in_envelope_domains(envelopes) & is_successful_response()
    )
    accepted = pages.where("flaw IS NULL")
    quarantined = pages.where("flaw IS NOT NULL")
    quarantined_ids = with_size_stats(quarantined.select("response_id"))
    quarantined_responses = successful_responses.join(
        hinted(quarantined_ids), "response_id", "left_semi"
    )
    failure_columns = {
        "status": F.lit("terminal_failed"),
        "error_message": F.col("flaw").substr(1, MAX_MESSAGE_LENGTH),
    }
    checkpoints = build_page_checkpoints(quarantined.withColumns(failure_columns))
    failures = keep_last(checkpoints, CHECKPOINT_KEY, ["finished_at", "vendor"])
    upsert_keys = LANDED_RUN_DATES.under_every_date(tables, pages, REQUEST_KEY)
    tables.commit(
        ACCEPTED_PAGES.upsert(
            with_payloads(accepted.drop("flaw"), successful_responses, ATTEMPT_KEY),
            upsert_keys,
        ),
        QUARANTINED_PAGES.upsert(
            with_payloads(quarantined, quarantined_responses, ATTEMPT_KEY), upsert_keys
        ),
        LANDED_RUN_DATES.note(tables, pages),
        tables.upsert_ledger("checkpoints", failures, failures.select(CHECKPOINT_KEY)),
    )
    return quarantined.select(
        "response_id",
        F.size(_violations()).cast("bigint").alias("violations"),
        F.col("flaw").alias("details"),
    )


def schema_drift_paths(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the paths of keys not defined in the schema, for each valid LMS page that has any."""
    tables = Workspace(spark, input_dir, lake_dir)
    envelopes = envelopes_of("lms")
    paths = dispatch_by_envelope(envelopes, lambda envelope: envelope.extra_key_paths)
    return (
        read_pages(
            tables.read("responses"), tables.read("feeds"), envelopes, paths=paths
        )
        .where("size(paths) > 0")
        .select("response_id", "vendor", "data_domain", "paths")
    )


def class_filter_validation(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate each classroom account's filters and list the parameters a load would send."""
    feeds = (
        Workspace(spark, input_dir, lake_dir).read("feeds").where("kind = 'classroom'")
    )
    sent_parameters = (
        F.when((F.col("verdict") == "ok") & value.isNotNull(), name)
        for name, value in classroom.TRAINING_DATA.request_parameters().items()
    )
    return feeds.withColumn(
        "verdict", F.coalesce(classroom.filter_validation_error(), F.lit("ok"))
    ).select(
        "vendor",
        "verdict",
        F.array_compact(F.array(*sent_parameters)).alias("filters_sent"),
    )
