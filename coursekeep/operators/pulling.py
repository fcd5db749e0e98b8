"""Fetch paginated vendor data in batches of requests.

Each batch (``wave``) assigns every unfinished pagination chain to one task as a range of predicted
offsets. The task sends the requests sequentially and stops at the first response that fails or does
not indicate a next page. The response envelopes then give each chain's actual next offset, where
the next batch resumes; n evenly spaced pages take log n batches. A range is only over-fetched when
a page looks valid but fails envelope validation, and those extra attempts are recorded too.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.common import is_true, integer_divide
from coursekeep.operators import calendars
from coursekeep.operators.joins import lookup, union_all
from coursekeep.operators.loading import (
    build_initial_course_requests,
    is_blocked_by_settings,
    build_initial_domain_requests,
)
from coursekeep.operators.ordering import OrderedGroups
from coursekeep.operators.pages import course_ids_to_fetch, inspect
from coursekeep.operators.walk import next_offset
from coursekeep.schemas import CHAIN_KEY, RUN_KEY
from coursekeep.session import materialize, run_concurrently
from coursekeep.settings import RESOLD_PROVIDER
from coursekeep.vendors import ENVELOPES, FOLLOWED_CATALOGS, video
from coursekeep.vendors.envelope import (
    Envelope,
    matches_any_envelope,
    dispatch_by_envelope,
)

# The next page range is this multiple of the pages the chain fetched in the previous batch.
PREFETCH_GROWTH_FACTOR = 4
# Cap on requests per chain in one batch, since a batch is only recorded once it finishes.
MAX_PREFETCH_PAGES = 1024

# Sends requests and returns their attempts, e.g. ``web.send_requests``.
RequestSender = Callable[[DataFrame], DataFrame]
# Maps (vendor kind, data domain) to its request filters by name, for domains that have any.
Filters = Mapping[tuple[str, str], Mapping[str, str]]

_FETCH_ENVELOPES = tuple(
    video.ACTIVITY_WINDOW if envelope is video.HISTORY else envelope
    for envelope in ENVELOPES
)
_PAGE_RANGE_KEY = ["wave", "pull"]
_MAX_OFFSET = 2**63 - 1
_ALWAYS, _NEVER = "", "(?!)"


def parse_filters(filter_specs: Sequence[str]) -> Filters:
    """Filters from texts of the form KIND.DOMAIN.NAME=VALUE, if their domains take them."""
    envelopes = {
        (envelope.kind, envelope.data_domain): envelope for envelope in ENVELOPES
    }
    filters: dict[tuple[str, str], dict[str, str]] = {}
    for spec in filter_specs:
        path, separator, value = spec.partition("=")
        *envelope_key, name = path.split(".", 2)
        envelope = envelopes.get(tuple(envelope_key))
        if not (separator and envelope and envelope.takes_filter(name)):
            raise ValueError(
                f"Not KIND.DOMAIN.NAME=VALUE with a filter of that domain: {path}"
            )
        filters.setdefault((envelope.kind, envelope.data_domain), {})[name] = value
    return filters


def build_initial_requests(runs: DataFrame, filters: Filters) -> DataFrame:
    """Build the first request for each validated run and top-level domain.

    Each row has either ``parameters`` or a ``problem``. A video history that starts at the current
    time has nothing to request and is omitted.
    """

    def format_parameters(envelope: Envelope) -> Column:
        query = _build_query_parameters(envelope, filters).items()
        pairs = (
            F.concat(F.lit(f"{name}="), value.cast("string")) for name, value in query
        )
        return F.sort_array(F.array_compact(F.array(*pairs))).cast("array<string>")

    problem = (
        F.when(~F.col("configured"), "not_configured")
        .when(
            is_blocked_by_settings() & (F.col("kind") == "classroom"), "invalid_filters"
        )
        .when(is_blocked_by_settings(), "bad_history_start")
    )
    days = F.least("span_days", F.lit(video.WINDOW_DAYS)).alias("duration_days")
    has_no_history = F.isnull("span_problem") & (F.col("span_days") == 0)
    spans = calendars.with_activity_span(_with_provider(runs), F.col("started_at"))
    return (
        build_initial_domain_requests(spans, _FETCH_ENVELOPES)
        .where(~(video.ACTIVITY_WINDOW.applies & has_no_history))
        .withColumn("window", F.struct(F.col("span_start").alias("window_start"), days))
        .select(
            *CHAIN_KEY,
            "kind",
            "page_offset",
            problem.alias("problem"),
            F.when(
                problem.isNull(),
                dispatch_by_envelope(_FETCH_ENVELOPES, format_parameters),
            ).alias("parameters"),
        )
    )


@dataclass(frozen=True)
class _PaginationRules:
    """Column expressions to paginate, build queries and parse responses for a set of envelopes."""

    envelopes: Sequence[Envelope]
    paging: dict[str, Column]
    query: Column
    findings: dict[str, Column]

    @classmethod
    def of(
        cls, spark: SparkSession, filters: Filters, envelopes: Sequence[Envelope]
    ) -> _PaginationRules:
        def serialize_parameters(envelope: Envelope) -> Column:
            fields = (
                value.alias(name)
                for name, value in _build_query_parameters(envelope, filters).items()
            )
            return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})

        position = F.col("place")
        length = F.col("length")
        step = F.col("step")
        offset = F.col("first_offset") + (position - 1) * step
        has_more_pattern = dispatch_by_envelope(
            envelopes,
            lambda envelope: envelope.sign_of_more(offset, F.col("is_declared")),
        )
        paging_columns = {
            "page_offset": offset,
            "only_after": F.when(position == 1, _ALWAYS).otherwise(
                F.coalesce(has_more_pattern, F.lit(_NEVER))
            ),
            "guessed_next": F.when(position < length, offset + step),
        }
        last_offset = dispatch_by_envelope(
            envelopes, lambda envelope: envelope.declared_last_offset()
        )
        response_columns = {
            "next_offset": next_offset(envelopes),
            "last_offset": last_offset.cast("bigint"),
            "ends_at_total": matches_any_envelope(
                envelope for envelope in envelopes if envelope.ends_at_total
            ),
            "course_ids": course_ids_to_fetch(spark, envelopes),
        }
        return cls(
            envelopes,
            paging_columns,
            dispatch_by_envelope(envelopes, serialize_parameters),
            response_columns,
        )


@dataclass(frozen=True)
class _PaginationResult:
    """The attempts from all batches, and where each page range ended in each batch."""

    attempts: DataFrame
    ends: DataFrame

    def walked(self) -> DataFrame:
        """Return attempts up to each range end, without payloads; set ``ending`` on completion."""
        range_ends = self.ends.selectExpr(
            *_PAGE_RANGE_KEY, "page_offset AS end_offset", "is_complete"
        )
        completes_chain = F.expr(
            "is_complete AND is_answer AND page_offset = end_offset"
        )
        return (
            lookup(
                self.attempts.drop("raw_payload"),
                range_ends,
                _PAGE_RANGE_KEY,
                salt_by=["page_offset"],
            )
            .where("page_offset <= end_offset")
            .withColumn("ending", F.when(completes_chain, "complete"))
        )


@dataclass(frozen=True)
class PageFetcher:
    """Fetches pages for validated runs. ``record`` gets each attempt from ``send`` exactly once."""

    runs: DataFrame
    filters: Filters
    send: RequestSender
    record: Callable[[DataFrame], None]

    def attempts(self, initial_requests: DataFrame) -> DataFrame:
        """Paginate from the initial requests, then fetch per-course data for complete catalogs.

        Domains without follow-up requests run in separate batches so they don't block the rest.
        Activity pages are numbered across windows, so they are recorded only after all are fetched.
        """
        course_envelopes = [
            envelope for envelope in _FETCH_ENVELOPES if envelope.per_course
        ]
        domain_envelopes = [
            envelope
            for envelope in ENVELOPES
            if envelope in _FETCH_ENVELOPES and not envelope.per_course
        ]

        def fetch_catalogs_and_courses() -> DataFrame:
            catalogs = self._follow(initial_requests, FOLLOWED_CATALOGS, self.record)
            course_requests = materialize(
                build_initial_course_requests(
                    catalogs.walked(), course_envelopes
                ).distinct()
            )
            courses = self._follow(course_requests, course_envelopes, self.record)
            return union_all(catalogs.attempts, courses.attempts)

        def fetch_standalone_domains() -> DataFrame:
            envelopes = [
                envelope
                for envelope in domain_envelopes
                if envelope not in FOLLOWED_CATALOGS
            ]
            return self._follow(initial_requests, envelopes, self.record).attempts

        def fetch_activity_windows() -> DataFrame:
            window_requests = initial_requests.join(
                _activity_windows(self.runs), "vendor"
            )
            pages = self._follow(
                window_requests, [video.ACTIVITY_WINDOW], lambda _batch: None
            ).attempts
            self.record(numbered := materialize(_renumber_activity_pages(pages)))
            return numbered

        branches = [
            fetch_catalogs_and_courses,
            fetch_standalone_domains,
            fetch_activity_windows,
        ]
        return union_all(*run_concurrently(self.runs.sparkSession, branches))

    def _follow(
        self,
        initial_requests: DataFrame,
        envelopes: Sequence[Envelope],
        record: Callable[[DataFrame], None],
    ) -> _PaginationResult:
        """Paginate each ``pull`` (a chain, or one time window of it) from its initial request."""
        window_columns = ["window"] if "window" in initial_requests.columns else []
        page_ranges = initial_requests.where(matches_any_envelope(envelopes)).select(
            F.struct(*CHAIN_KEY, "kind", *window_columns).alias("pull"),
            F.col("page_offset").alias("first_offset"),
            F.lit(1).alias("step"),
            F.lit(1).alias("length"),
            F.lit(False).alias("is_declared"),
            F.lit(0).cast("bigint").alias("received"),
        )
        # Cache the rules across batches: building them takes longer than sending a small batch.
        get_rules = cache(
            partial(_PaginationRules.of, self.runs.sparkSession, self.filters)
        )
        batches, range_ends = [], []
        while envelopes:
            rules = get_rules(tuple(envelopes))
            attempts = _inspect_attempts(
                self.send(self._requests(page_ranges, rules)), rules
            )
            # Use a string literal: a numeric one is inlined by codegen, recompiling every batch.
            batches.append(
                materialize(attempts.withColumn("wave", F.lit(str(len(batches)))))
            )
            steps = [
                lambda: materialize(_find_page_range_ends(batches[-1])),
                lambda: record(batches[-1]),
            ]
            range_ends.append(run_concurrently(self.runs.sparkSession, steps)[0])
            page_ranges = _plan_next_page_ranges(range_ends[-1])
            envelopes = _get_active_envelopes(page_ranges, envelopes)
        return _PaginationResult(union_all(*batches), union_all(*range_ends))

    def _requests(self, page_ranges: DataFrame, rules: _PaginationRules) -> DataFrame:
        """Explode page ranges into one request per page, with its envelope's query parameters."""
        positions = page_ranges.selectExpr(
            "*", "pull.*", "explode(sequence(1, length)) AS place"
        )
        runs = _with_provider(self.runs)
        requests = lookup(
            positions, runs, [*RUN_KEY, "kind"], salt_by=["course_id", "place"]
        )
        return requests.withColumns(rules.paging).select(
            *("pull", *CHAIN_KEY, "kind", "page_size", "started_at", "received"),
            *("place", "page_offset", "guessed_next", "only_after"),
            rules.query.alias("request_parameters"),
        )


def _build_query_parameters(envelope: Envelope, filters: Filters) -> dict[str, Column]:
    domain_filters = filters.get((envelope.kind, envelope.data_domain), {})
    return envelope.request_parameters() | {
        name: F.lit(value) for name, value in domain_filters.items()
    }


def _with_provider(runs: DataFrame) -> DataFrame:
    return runs.withColumn(
        "resold_provider", F.lit(RESOLD_PROVIDER.get(runs.sparkSession))
    )


def _activity_windows(runs: DataFrame) -> DataFrame:
    """Return the windows up to now, plus one day if they might end before the first response."""
    spans = calendars.with_activity_span(
        runs.where("kind = 'video'"), F.col("started_at")
    )
    span_end = F.timestamp_add("DAY", F.col("span_days"), "span_start")
    extra_windows = spans.where(
        span_end < F.timestamp_add("HOUR", F.lit(1), "started_at")
    ).select("vendor", span_end.alias("window_start"), F.lit(1).alias("duration_days"))
    return union_all(
        calendars.split_into_activity_windows(spans), extra_windows
    ).select("vendor", F.struct("window_start", "duration_days").alias("window"))


def _renumber_activity_pages(activity: DataFrame) -> DataFrame:
    """Number each run's activity pages sequentially so offsets don't collide across windows."""
    ordered_groups = OrderedGroups.of(
        activity, RUN_KEY, ["pull", "page_offset", "attempt"]
    )
    numbered = ordered_groups.running_sum("number", F.col("attempt") == 1).rows
    return numbered.withColumn("page_offset", F.col("number")).drop("number")


def _get_active_envelopes(
    page_ranges: DataFrame, envelopes: Sequence[Envelope]
) -> list[Envelope]:
    active_flags = page_ranges.select("pull.*").agg(
        *(F.bool_or(envelope.applies) for envelope in envelopes)
    )
    return list(compress(envelopes, active_flags.first()))


def _inspect_attempts(attempts: DataFrame, rules: _PaginationRules) -> DataFrame:
    return (
        inspect(
            attempts, rules.envelopes, payload=F.col("raw_payload"), **rules.findings
        )
        .withColumnRenamed("payload", "raw_payload")
        .select(*attempts.columns, "well_formed", "records_count", *rules.findings)
    )


def _find_page_range_ends(attempts: DataFrame) -> DataFrame:
    """Return each range's first response not leading to the predicted offset, else its last."""
    is_range_end = ~is_true(F.col("next_offset") == F.col("guessed_next"))
    response = F.struct(
        "page_offset", "place", "well_formed", "next_offset", "last_offset"
    )
    has_all_records = is_true(
        F.col("ends_at_total") & (F.col("received") > F.col("last_offset"))
    )
    return (
        attempts.where("is_answer")
        .groupBy(*_PAGE_RANGE_KEY, "page_size", "ends_at_total")
        .agg(
            F.coalesce(F.min(F.when(is_range_end, response)), F.max(response)).alias(
                "answer"
            ),
            (F.max("received") + F.sum("records_count")).alias("received"),
        )
        .select(*_PAGE_RANGE_KEY, "page_size", "ends_at_total", "received", "answer.*")
        .withColumn("next_offset", F.when(~has_all_records, F.col("next_offset")))
        .withColumn("is_complete", F.col("well_formed") & F.isnull("next_offset"))
    )


def _plan_next_page_ranges(range_ends: DataFrame) -> DataFrame:
    """Plan the next range of each unfinished ``pull``, assuming the latest offset step holds."""
    first_offset = F.col("next_offset")
    last_offset = F.col("last_offset")
    step = first_offset - F.col("page_offset")
    remaining = (
        F.greatest(F.coalesce(last_offset, F.lit(_MAX_OFFSET)), first_offset)
        - first_offset
    )
    length = F.least(
        F.col("place") * PREFETCH_GROWTH_FACTOR,
        integer_divide(remaining, step) + 1,
        F.lit(MAX_PREFETCH_PAGES),
    )
    return range_ends.where(first_offset.isNotNull()).select(
        "pull",
        first_offset.alias("first_offset"),
        step.alias("step"),
        length.alias("length"),
        last_offset.isNotNull().alias("is_declared"),
        "received",
    )
