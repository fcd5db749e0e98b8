"""Parse and deduplicate HTTP attempts into pages and typed records.

A *page* is a request's latest attempt, provided it has a 2xx status and a JSON payload. Each
payload is parsed once and projected to the columns a job needs before deduplication and before
any join with a table too large to broadcast, so neither step shuffles payloads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions.common import first_match, is_true
from coursekeep.functions.outcomes import is_successful_response
from coursekeep.functions.text import not_blank
from coursekeep.functions.times import local_date
from coursekeep.operators.joins import lookup
from coursekeep.operators.ordering import keep_last
from coursekeep.operators.sizes import (
    is_small,
    with_size_stats,
    repartition_for_parsing,
)
from coursekeep.schemas import ATTEMPT_ORDER, RECORD_ORDER, REQUEST_KEY, RUN_KEY
from coursekeep.settings import RESOLD_PROVIDER, TIME_ZONE
from coursekeep.vendors import ENVELOPES, FOLLOWED_CATALOGS, lms
from coursekeep.vendors.envelope import (
    Envelope,
    matches_any_envelope,
    dispatch_by_envelope,
    in_envelope_domains,
)


def list_runs(responses: DataFrame) -> DataFrame:
    """Return each run's first and last fetch times, ingestion date and response ID range."""
    started_at = F.min("fetched_at")
    return responses.groupBy(RUN_KEY).agg(
        started_at.alias("started_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        local_date(started_at, TIME_ZONE.get(responses.sparkSession)).alias(
            "ingestion_date"
        ),
        F.min("response_id").alias("least_id"),
        F.max("response_id").alias("greatest_id"),
    )


def in_run_id_range(runs: DataFrame) -> Column:
    """Build a filter covering the runs' response ID range, so scans can skip other days' data."""
    min_id, max_id = runs.agg(F.min("least_id"), F.max("greatest_id")).first()
    return F.col("response_id").between(min_id, max_id)


@dataclass(frozen=True)
class Attempts:
    """Responses and the ``accounts`` that supply their ``kind`` and settings, joined on ``keys``.

    ``how`` is the join type, which determines whether responses without an account are kept.
    """

    responses: DataFrame
    accounts: DataFrame
    keys: list[str]
    how: str = "inner"

    def where(self, condition: Column | str) -> Attempts:
        return replace(self, responses=self.responses.where(condition))

    def inspect(
        self, envelopes: Sequence[Envelope], /, **computed: Column
    ) -> DataFrame:
        """Join the responses to their accounts and ``inspect`` them.

        ``kind`` is the only account column that ``computed`` may reference.

        Accounts too large to broadcast are joined last. Each domain has few candidate kinds, so
        each payload is inspected once per candidate and the join keeps the matching narrow row.
        """
        accounts = with_size_stats(self.accounts)
        responses = repartition_for_parsing(self.responses)
        if is_small(accounts):
            joined = responses.join(F.broadcast(accounts), self.keys, self.how)
            return inspect(joined, envelopes, **computed)

        candidates = _parse_attempts(responses).withColumn(
            "kind", F.explode(_possible_kinds(envelopes))
        )
        inspected = _inspect_attempts(
            candidates, envelopes, computed
        ).withColumnRenamed("kind", "supposed_kind")
        kind_matches = F.equal_null(
            "supposed_kind", F.when(matches_any_envelope(envelopes), F.col("kind"))
        )
        joined = lookup(
            inspected, accounts, self.keys, salt_by=["response_id"], how=self.how
        )
        return joined.where(kind_matches).drop("supposed_kind")


def with_runs(responses: DataFrame, feeds: DataFrame) -> Attempts:
    """Return all attempts with started_at, ingestion_date and any feed's kind and page_size."""
    accounts = with_size_stats(feeds.select("vendor", "kind", "page_size"))
    run_summaries = with_size_stats(list_runs(responses))
    runs = lookup(run_summaries, accounts, ["vendor"], salt_by=["run_id"], how="left")
    return Attempts(responses, runs, RUN_KEY)


def with_feeds(
    responses: DataFrame,
    feeds: DataFrame,
    envelopes: Sequence[Envelope] = ENVELOPES,
    settings: Sequence[str] = (),
) -> Attempts:
    """Return attempts for the envelopes' vendor kinds, with kind, page_size and ``settings``."""
    accounts = feeds.where(
        F.col("kind").isin(sorted({envelope.kind for envelope in envelopes}))
    )
    accounts = accounts.select("vendor", "kind", "page_size", *settings)
    return Attempts(responses, accounts, ["vendor"])


def with_secrets(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add the feed's ``secrets`` to each attempt. Callers must drop them before persisting."""
    secrets = feeds.select("vendor", "secrets")
    return lookup(df, secrets, ["vendor"], salt_by=["response_id"], how="left")


def inspect(
    attempts: DataFrame, envelopes: Sequence[Envelope], /, **computed: Column
) -> DataFrame:
    """Parse and validate each payload against its envelope, replacing it with derived columns.

    Adds ``is_json``, ``over_limit``, ``is_object``, ``has_list``, ``records_count``, the envelopes'
    findings, ``flaw``, ``well_formed`` and ``storable``. The ``computed`` columns may use these,
    ``raw_payload``, ``document`` and ``parameters``. Catalyst prunes any unused columns.
    """
    return _inspect_attempts(_parse_attempts(attempts), envelopes, computed)


def _parse_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.withColumns(_parsing_step())


def _inspect_attempts(
    parsed: DataFrame, envelopes: Sequence[Envelope], computed: dict[str, Column]
) -> DataFrame:
    for columns in (*_inspection_steps(tuple(envelopes)), computed):
        parsed = parsed.withColumns(columns)
    return parsed.drop("raw_payload", "document", "parameters", "list_size")


def _possible_kinds(envelopes: Sequence[Envelope]) -> Column:
    """Return the kinds with an envelope for a row's domain, plus a null for all other kinds."""
    domains = sorted({envelope.data_domain for envelope in envelopes})
    kinds = first_match(
        (
            F.col("data_domain") == domain,
            F.lit([e.kind for e in envelopes if e.data_domain == domain]),
        )
        for domain in domains
    )
    return F.array_append(F.coalesce(kinds, F.array()), F.lit(None).cast("string"))


@cache
def _parsing_step() -> dict[str, Column]:
    return {
        "document": F.when(is_successful_response(), js.parse(F.col("raw_payload"))),
        "parameters": js.parse(F.col("request_parameters")),
    }


@cache
def _payload_exceeds_parser_limits() -> Column:
    return js.exceeds_parser_limits(F.col("raw_payload"))


@cache
def _inspection_steps(envelopes: tuple[Envelope, ...]) -> list[dict[str, Column]]:
    """Return column groups in dependency order. Cached because the expressions are large."""
    document = F.col("document")
    is_json = F.col("document").isNotNull()
    findings = {envelope: envelope.findings() for envelope in envelopes}
    finding_names = sorted({name for columns in findings.values() for name in columns})

    def build_finding_column(name: str) -> Column:
        return F.when(
            is_json,
            dispatch_by_envelope(
                envelopes, lambda envelope: findings[envelope].get(name)
            ),
        )

    well_formed = (
        is_json & F.col("flaw").isNull() & is_true(matches_any_envelope(envelopes))
    )
    keep_malformed = is_true(
        is_json
        & dispatch_by_envelope(envelopes, lambda envelope: envelope.keeps_ill_formed())
    )
    list_size = dispatch_by_envelope(
        envelopes,
        lambda envelope: F.array_size(envelope.record_list(js.SKIP_PARSE_TYPE)),
    )
    return [
        {
            "is_json": is_json,
            "over_limit": ~is_json
            & is_successful_response()
            & _payload_exceeds_parser_limits(),
            "is_object": js.is_object(document),
            "list_size": list_size.cast("bigint"),
            **{name: build_finding_column(name) for name in finding_names},
        },
        {
            "has_list": F.isnotnull("list_size"),
            "records_count": F.coalesce("list_size", F.lit(0)),
        },
        {
            "flaw": F.when(
                is_json,
                dispatch_by_envelope(envelopes, lambda envelope: envelope.flaw()),
            )
        },
        {"well_formed": well_formed, "storable": well_formed | keep_malformed},
    ]


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return the latest attempt for each request."""
    return keep_last(attempts, REQUEST_KEY, ATTEMPT_ORDER)


def read_attempts(
    attempts: Attempts, envelopes: Sequence[Envelope], /, **computed: Column
) -> DataFrame:
    """Return one inspected row per attempt matching ``envelopes``."""
    inspected = attempts.where(in_envelope_domains(envelopes)).inspect(
        envelopes, **computed
    )
    return inspected.where(matches_any_envelope(envelopes))


def read_latest_attempts(
    attempts: Attempts, envelopes: Sequence[Envelope], /, **computed: Column
) -> DataFrame:
    """Return the latest inspected attempt for each request matching ``envelopes``."""
    return get_latest_attempts(read_attempts(attempts, envelopes, **computed))


def read_pages(
    responses: DataFrame,
    feeds: DataFrame,
    envelopes: Sequence[Envelope] = ENVELOPES,
    settings: Sequence[str] = (),
    /,
    **computed: Column,
) -> DataFrame:
    """Return one inspected row per page matching ``envelopes``, including malformed pages."""
    attempts = with_feeds(responses, feeds, envelopes, settings)
    return read_latest_attempts(attempts, envelopes, **computed).where("is_json")


def parse_records(envelopes: Sequence[Envelope], fields: Sequence[str]) -> Column:
    """Parse a well-formed page's records into an array of structs. Other pages yield null."""
    return F.when(
        F.col("well_formed"),
        dispatch_by_envelope(envelopes, lambda envelope: envelope.records(fields)),
    )


def read_records(
    responses: DataFrame,
    feeds: DataFrame,
    envelopes: Sequence[Envelope],
    fields: Sequence[str],
    settings: Sequence[str] = (),
    /,
    **computed: Column,
) -> DataFrame:
    """Return one row per record in the well-formed pages; see ``explode_records``."""
    records = parse_records(envelopes, fields)
    pages = read_pages(
        responses, feeds, envelopes, settings, records=records, **computed
    )
    return explode_records(pages)


def explode_records(pages: DataFrame) -> DataFrame:
    """Explode ``records`` into rows with the record's fields, ``position`` and the page's columns.

    The page's ``course_id`` is renamed ``requested_course_id`` to avoid clashing with the record's.
    """
    return (
        pages.withColumnRenamed("course_id", "requested_course_id")
        .select("*", F.posexplode("records").alias("position", "record"))
        .select("*", "record.*")
        .drop("records", "record")
    )


def get_latest_records(
    records: DataFrame, id_column: str, *version_columns: str
) -> DataFrame:
    """Return the highest-version record per vendor and non-blank ID, breaking ties by recency."""
    records_with_id = records.where(not_blank(id_column))
    return keep_last(
        records_with_id, ["vendor", id_column], [*version_columns, *RECORD_ORDER]
    )


def course_ids_to_fetch(spark: SparkSession, envelopes: Sequence[Envelope]) -> Column:
    """Return the course IDs on a storable catalog page that need per-course requests."""

    def extract_course_ids(catalog: Envelope) -> Column:
        if catalog is lms.CATALOG:
            courses = F.filter(
                catalog.records(["course_id", "provider"]),
                lambda course: ~lms.is_resold(
                    course["provider"], RESOLD_PROVIDER.get(spark)
                ),
            )
        else:
            courses = catalog.records(["course_id"])
        return F.filter(courses["course_id"], not_blank)

    course_ids = dispatch_by_envelope(
        (envelope for envelope in envelopes if envelope in FOLLOWED_CATALOGS),
        extract_course_ids,
    )
    return F.when(F.col("storable"), course_ids).cast("array<string>")
