"""Compute the result of a load: the pages and files each run ingests, and its final status.

All vendor kinds and runs are processed together in the same steps:

1. validate each account's settings, and skip any domain that depends on invalid ones,
2. follow each domain's pagination chain and, if the catalog is complete, each listed course's,
3. ingest the report files due for each business run,
4. roll chains and files up into domains, and domains into runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursekeep.functions import outcomes
from coursekeep.functions.common import first_match, is_true, sum_if
from coursekeep.functions.redaction import MAX_MESSAGE_LENGTH, redacted_text
from coursekeep.operators import calendars, ledger, raw_layer
from coursekeep.operators.downloads import validate_downloads, get_latest_downloads
from coursekeep.operators.joins import lookup, union_all
from coursekeep.operators.ordering import OrderedGroups
from coursekeep.operators.pages import Attempts, course_ids_to_fetch, with_secrets
from coursekeep.operators.walk import LinkedResponses, first_offset
from coursekeep.schemas import (
    REPORT_KEY,
    REQUEST_KEY,
    RUN_KEY,
    RUN_DOMAIN_KEY,
    RUN_ORDER,
    RUN_REPORT_KEY,
)
from coursekeep.session import materialize
from coursekeep.vendors import classroom, lms, video
from coursekeep.vendors.business import REPORT_DOMAIN
from coursekeep.vendors.envelope import (
    Envelope,
    matches_any_envelope,
    dispatch_by_envelope,
)

DOMAIN_COUNT_COLUMNS = [
    "pages_landed",
    "records_count",
    "class_count",
    "units_completed",
    "units_failed",
]
_INITIAL_REQUEST_COLUMNS = [*REQUEST_KEY, "kind", "started_at"]


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load at request, report and run level."""

    # Every request in the pagination chains, with its status and error_message.
    requests: DataFrame
    # Every report due for a run, with its latest download; None if there are no business accounts.
    reports: DataFrame | None
    # One row per run with its run_status, and its domains as a map from name to outcome.
    runs: DataFrame

    def ledger_rows(self) -> dict[str, DataFrame]:
        """Return this load's rows for the runs, checkpoints, run_courses and run_domains tables."""
        checkpoints = ledger.build_page_checkpoints(self.requests)
        if self.reports is not None:
            checkpoints = checkpoints.unionByName(
                ledger.build_report_checkpoints(self.reports)
            )
        catalog_completed = (F.col("kind") == "lms") & F.col("has_catalog")
        return {
            "runs": self.runs.withColumns(
                {"status": F.col("run_status"), "catalog_completed": catalog_completed}
            ),
            "checkpoints": checkpoints,
            "run_courses": self.requests.where(
                "course_id IS NOT NULL AND ending IS NOT NULL"
            ),
            "run_domains": self.domains(),
        }

    def domains(self) -> DataFrame:
        """Return each run's domains, except for LMS runs, which use a catalog flag and courses."""
        run_columns = [*RUN_KEY, "started_at", "finished_at"]
        return (
            self.runs.where("kind <> 'lms'")
            .select(*run_columns, F.explode("domains").alias("data_domain", "outcome"))
            .select(*run_columns, "data_domain", "outcome.*")
        )


def validate_settings(runs: DataFrame) -> DataFrame:
    """Add the report calendar and any ``settings_problem`` to runs joined with feed settings."""
    kind = F.col("kind")
    started_at = F.col("started_at")
    video_error = video.validate_history_start(video.history_start(), started_at)
    settings_error = (
        F.when(
            kind == "classroom",
            F.concat(F.lit("class filters: "), classroom.filter_validation_error()),
        )
        .when(kind == "video", F.concat(F.lit("history start: "), video_error))
        .when(
            kind == "business", F.concat(F.lit("history start: "), "calendar_problem")
        )
    )
    return calendars.with_report_calendar(runs, started_at).withColumn(
        "settings_problem", settings_error
    )


def is_blocked_by_settings() -> Column:
    """Check whether invalid settings block the domain: classroom data or learning history."""
    depends_on_settings = F.col("data_domain").isin("training_data", "learning_history")
    return F.isnotnull("settings_problem") & depends_on_settings


def _domains_of_kind(kind_domain_pairs: Iterable[tuple[str, str]]) -> Column:
    """Return the array of domains for a row's vendor kind, given (kind, domain) pairs."""
    domains_by_kind: dict[str, list[str]] = {}
    for kind, data_domain in kind_domain_pairs:
        domains_by_kind.setdefault(kind, []).append(data_domain)
    return first_match(
        (F.col("kind") == kind, F.lit(domains))
        for kind, domains in domains_by_kind.items()
    )


def build_initial_domain_requests(
    runs: DataFrame, envelopes: Sequence[Envelope]
) -> DataFrame:
    """Build the first request for each run and domain, excluding per-course domains."""
    kind_domain_pairs = (
        (envelope.kind, envelope.data_domain)
        for envelope in envelopes
        if not envelope.per_course
    )
    return (
        runs.withColumn("data_domain", F.explode(_domains_of_kind(kind_domain_pairs)))
        .withColumn("course_id", F.lit(None).cast("string"))
        .withColumn("page_offset", first_offset(envelopes))
    )


def build_initial_course_requests(
    requests: DataFrame, envelopes: Sequence[Envelope]
) -> DataFrame:
    """Build the first per-course request for each course listed in a fully paginated catalog."""
    course_envelopes = [envelope for envelope in envelopes if envelope.per_course]
    data_domain = first_match(
        (F.col("kind") == envelope.kind, envelope.data_domain)
        for envelope in course_envelopes
    )
    catalog_pages = requests.where("data_domain = 'course_catalog'")
    completed_catalogs = catalog_pages.where("ending = 'complete'").select(RUN_KEY)
    return (
        lookup(catalog_pages, completed_catalogs, RUN_KEY, salt_by=["page_offset"])
        .withColumns({"data_domain": data_domain, "course_id": F.explode("course_ids")})
        .withColumn("page_offset", first_offset(course_envelopes))
        .select(_INITIAL_REQUEST_COLUMNS)
    )


def paginate_runs(
    runs: DataFrame,
    envelopes: Sequence[Envelope],
    responses: DataFrame,
    feeds: DataFrame,
) -> DataFrame:
    """Return the paginated requests of validated runs. Missing responses are retryable failures."""

    def redact(attempts: DataFrame) -> DataFrame:
        redacted_columns = {
            "error_message": redacted_text(
                F.col("error_message"), F.col("secrets"), strict=True
            ),
            "request_parameters": raw_layer.safe_parameters(),
        }
        return with_secrets(attempts, feeds).withColumns(redacted_columns)

    # Classroom accounts have only one domain, so invalid settings exclude all their responses.
    eligible_runs = runs.where("kind <> 'classroom' OR settings_problem IS NULL")
    accounts = eligible_runs.select(
        *RUN_KEY, "kind", "page_size", "started_at", "ingestion_date"
    )
    linked_responses = LinkedResponses.read(
        Attempts(responses, accounts, RUN_KEY),
        envelopes,
        redact,
        course_ids=course_ids_to_fetch(runs.sparkSession, envelopes),
        **_page_metadata_columns(envelopes),
    )
    initial_requests = (
        build_initial_domain_requests(runs, envelopes)
        .where(~is_blocked_by_settings())
        .select(_INITIAL_REQUEST_COLUMNS)
    )
    requests = materialize(
        linked_responses.where("course_id IS NULL").walk(initial_requests)
    )
    if any(envelope.per_course for envelope in envelopes):
        course_requests = linked_responses.where("course_id IS NOT NULL").walk(
            build_initial_course_requests(requests, envelopes)
        )
        requests = requests.unionByName(materialize(course_requests))
    no_response_error = F.when(F.isnull("response_id"), "no response was recorded")
    return requests.withColumns(
        {
            "status": F.coalesce("status", F.lit("retryable_failed")),
            "error_message": F.coalesce("error_message", no_response_error),
            "fetched_at": F.coalesce("fetched_at", "started_at"),
        }
    )


def _page_metadata_columns(envelopes: Sequence[Envelope]) -> dict[str, Column]:
    """Return the response metadata columns a load needs in addition to the raw payload."""
    well_formed = F.col("well_formed")
    error_message = F.coalesce(
        F.concat(F.lit("ill-formed page: "), "flaw"),
        "error_text",
        F.concat_ws(" ", outcomes.failure_cause(), "http_status"),
    )
    strict_envelopes = (
        envelope for envelope in envelopes if isinstance(envelope, lms.StrictEnvelope)
    )
    return {
        "status": outcomes.unit_status(well_formed, outcomes.is_retryable()),
        "error_message": F.when(~well_formed, error_message),
        "extra_keys": dispatch_by_envelope(
            strict_envelopes, lambda envelope: envelope.extra_key_paths
        ).cast("array<string>"),
        "lacks_list": well_formed & ~F.col("has_list"),
        "class_count": classroom.TRAINING_DATA.class_count(),
        "sha256": outcomes.checksum(),
        "request_parameters": F.col("request_parameters"),
    }


def find_pending_reports(
    runs: DataFrame, downloads: DataFrame, ingested_files: DataFrame
) -> DataFrame:
    """Return one row per business run and pending report.

    Reports already recorded in the ledger or ingested by an earlier run are excluded.
    """
    due_reports = calendars.find_outstanding_reports(
        runs.where("kind = 'business'"), ingested_files, *RUN_ORDER, "ingestion_date"
    )
    report_downloads = due_reports.join(
        get_latest_downloads(validate_downloads(downloads)), RUN_REPORT_KEY, "left"
    )
    is_ingested = is_true(F.col("sound"))
    reports_with_counts = (
        OrderedGroups.of(report_downloads, REPORT_KEY, RUN_ORDER)
        .running_sum("times_taken", is_ingested)
        .rows
    )
    failure_reason = F.coalesce("error_kind", "verdict", F.lit("not_downloaded"))
    return reports_with_counts.where(
        F.col("times_taken") == is_ingested.cast("int")
    ).withColumns(
        {
            "data_domain": F.lit(REPORT_DOMAIN),
            "status": outcomes.unit_status(is_ingested, F.col("retryable")),
            "error_message": F.when(~is_ingested, failure_reason),
            "downloaded_at": F.coalesce("downloaded_at", "started_at"),
        }
    )


def roll_up(
    runs: DataFrame,
    envelopes: Sequence[Envelope],
    requests: DataFrame,
    reports: DataFrame | None,
) -> LoadResult:
    """Aggregate the units of work (pagination chains and reports) by domain, then by run."""
    kind_domain_pairs = [
        *((envelope.kind, envelope.data_domain) for envelope in envelopes),
        ("business", REPORT_DOMAIN),
    ]
    is_complete_catalog = (F.col("data_domain") == "course_catalog") & (
        F.col("units_completed") > 0
    )
    domains = (
        runs.withColumn("data_domain", F.explode(_domains_of_kind(kind_domain_pairs)))
        .join(_aggregate_domain_totals(requests, reports), RUN_DOMAIN_KEY, "left")
        .fillna(0, DOMAIN_COUNT_COLUMNS)
        .withColumn(
            "has_catalog",
            F.bool_or(is_complete_catalog).over(Window.partitionBy(RUN_KEY)),
        )
        .withColumns(_domain_outcome(envelopes))
    )
    outcome = F.struct("status", "error_message", *DOMAIN_COUNT_COLUMNS)
    errors = F.sort_array(
        F.collect_list(F.concat("data_domain", F.lit(": "), "error_message"))
    )
    error_message = F.when(
        F.size(errors) > 0, F.array_join(errors, "; ").substr(1, MAX_MESSAGE_LENGTH)
    )
    run_outcomes = domains.groupBy(
        *RUN_KEY, "kind", "started_at", "ingestion_date", "has_catalog"
    ).agg(
        outcomes.run_rollup(failed=~outcomes.is_completed()).alias("run_status"),
        F.max(F.greatest("last_fetched_at", "last_tried_at")).alias("finished_at"),
        error_message.alias("error_message"),
        F.map_from_entries(F.collect_list(F.struct("data_domain", outcome))).alias(
            "domains"
        ),
    )
    return LoadResult(requests, reports, materialize(run_outcomes))


def _aggregate_domain_totals(
    requests: DataFrame, reports: DataFrame | None
) -> DataFrame:
    # A pagination chain takes the status of its last request.
    work_items = requests.withColumn(
        "status", F.when(F.isnotnull("ending"), F.col("status"))
    )
    if reports is not None:
        work_items = union_all(
            work_items, reports.withColumnRenamed("downloaded_at", "fetched_at")
        )
    return work_items.groupBy(RUN_DOMAIN_KEY).agg(
        F.count_if("storable").alias("pages_landed"),
        sum_if(F.col("well_formed"), "records_count").alias("records_count"),
        F.sum("class_count").alias("class_count"),
        F.count_if(outcomes.is_completed()).alias("units_completed"),
        F.count_if(outcomes.is_failure()).alias("units_failed"),
        F.count_if(outcomes.has_status("terminal_failed")).alias("units_terminal"),
        F.min("error_message").alias("first_error"),
        F.max("fetched_at").alias("last_tried_at"),
    )


def _domain_outcome(envelopes: Sequence[Envelope]) -> dict[str, Column]:
    failed_count = F.col("units_failed")
    terminal_count = F.col("units_terminal")
    is_blocked = is_blocked_by_settings()
    is_per_course = matches_any_envelope(
        envelope for envelope in envelopes if envelope.per_course
    )
    is_missing_catalog = is_per_course & ~F.col("has_catalog")
    is_report_domain = (F.col("kind") == "business") & (
        F.col("data_domain") == REPORT_DOMAIN
    )
    return {
        "status": F.when(is_blocked & ~is_report_domain, "pending")
        .when(is_blocked | is_missing_catalog, "terminal_failed")
        .when(
            is_report_domain,
            outcomes.file_rollup(failed_count - terminal_count, terminal_count),
        )
        .otherwise(outcomes.course_rollup(failed_count, terminal_count)),
        "error_message": F.when(is_blocked, F.col("settings_problem"))
        .when(is_missing_catalog, "the catalog is incomplete")
        .when(failed_count > 1, F.concat(failed_count, F.lit(" failures")))
        .otherwise(F.col("first_error")),
    }
