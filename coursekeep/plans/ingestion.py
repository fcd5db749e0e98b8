"""Daily ingestion of logged responses and downloads into the raw layer and the ledger.

A load first locks its vendors in ``vendor_locks``, skipping any locked by another load. It then
writes the unmodified pages and report files, their manifests, warnings and the ledger tables in a
single commit, which also releases the locks and fails if any lock was lost. The commit overwrites
existing data for the same runs, so a load can safely be rerun after an interruption or to pick up
late-arriving responses. ``now`` determines which locks are stale and which runs have expired.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions.times import timestamp_literal
from coursekeep.operators import ledger, load_steps, loading, raw_layer
from coursekeep.operators.joins import (
    hinted,
    null_safe_join,
    lookup,
    hint_sort_merge,
    union_all,
)
from coursekeep.operators.loading import LoadResult
from coursekeep.operators.ordering import with_global_row_number
from coursekeep.operators.pages import list_runs, in_run_id_range
from coursekeep.operators.raw_layer import BY_DATE, LANDED_RUN_DATES
from coursekeep.operators.vendor_locks import LockHolder, raise_if_locked
from coursekeep.schemas import REQUEST_KEY, RUN_KEY, RUN_ORDER, RUN_TABLES
from coursekeep.session import materialize, run_concurrently
from coursekeep.sources.lake import Change, Table
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import KINDS, envelopes_of
from coursekeep.vendors.envelope import in_envelope_domains

# Pages that landed despite a missing record list or keys that are not in their schema.
PAGE_WARNINGS = Table("page_warnings", BY_DATE)
# Stale locks reclaimed by loads, each with its ``reclaimed_at`` timestamp.
RECLAIMED_LOCKS = Table("reclaimed_locks")

_STEP_KEY = [*RUN_KEY, "op", "data_domain", "course_id", "page_offset", "source_key"]


def daily_ingestion(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    now: datetime,
    vendors: Sequence[str] | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Load every configured vendor, and return one row per vendor and ingestion date.

    ``run_status`` is the status of the day's latest run, or not_run. Vendors with incomplete
    credentials are excluded, and those locked by another load are reported as locked. Expired runs
    of all selected vendors are purged from the ledger before loading.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    feeds = _filter_by_values(
        tables.read("feeds").where("configured"), "vendor", vendors
    )
    responses = tables.read("responses")
    runs = _get_validated_runs(responses, feeds, dates)
    if dates is not None:
        responses = responses.where(in_run_id_range(runs))
    loaded_runs, _ = _load(tables, responses, runs, KINDS, now, purged_feeds=feeds)

    vendor_date_key = ["vendor", "ingestion_date"]
    latest_runs = runs.groupBy(vendor_date_key).agg(
        F.count("*").alias("runs_found"),
        F.max_by("run_id", F.struct(*RUN_ORDER)).alias("run_id"),
    )
    # The array holds one element per day of input, so it stays small.
    all_dates = runs.agg(F.collect_set("ingestion_date")).scalar()
    fallback_status = F.when(F.isnull("run_id"), "not_run").otherwise("locked")
    return (
        feeds.select("vendor", F.explode(all_dates).alias("ingestion_date"), "kind")
        .join(
            latest_runs.join(
                loaded_runs.select(*RUN_KEY, "run_status"), RUN_KEY, "left"
            ),
            vendor_date_key,
            "left",
        )
        .fillna({"runs_found": 0})
        .withColumn("run_status", F.coalesce("run_status", fallback_status))
        .select(*vendor_date_key, "kind", "runs_found", "run_id", "run_status")
    )


def emit_ledger_writes(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load all runs step by step, appending each step to the ``ledger_writes`` log.

    The merge jobs update the ledger tables separately. Run starts are logged first, pages and files
    once they are stored, and run finishes last. An interrupted load therefore keeps its progress
    and leaves its runs in the running state, and a rerun appends only the missing writes. Returns
    all writes for these runs.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    responses = tables.read("responses")
    runs = _get_validated_runs(responses, tables.read("feeds")).where(
        "kind IS NOT NULL"
    )
    load = _compute_load(tables, responses, runs, KINDS)
    scope = materialize(LANDED_RUN_DATES.under_every_date(tables, runs, RUN_KEY))
    logged_writes = _get_logged_writes(tables, runs)

    step_writes = [
        _append_ledger_writes(
            tables, load_steps.build_run_start_writes(load), logged_writes
        )
    ]
    tables.commit_on_newest(lambda: _build_page_changes(tables, load, responses, scope))
    step_writes.append(
        _append_ledger_writes(tables, load_steps.build_page_writes(load), logged_writes)
    )
    tables.commit_on_newest(lambda: _build_file_changes(tables, load, scope))
    final_writes = union_all(
        load_steps.build_file_writes(load, runs),
        load_steps.build_run_finish_writes(load),
    )
    return union_all(
        *step_writes, _append_ledger_writes(tables, final_writes, logged_writes)
    ).select(*_STEP_KEY, "status", "records_count")


def lms_ingestion(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Load learning-management accounts: the catalog, then the enrollments of each course.

    Only pages that pass strict schema validation are landed. A catalog failure fails the run;
    course failures cause only a partial failure, even if every course fails. Resold courses are
    landed, but their enrollments are skipped.
    """
    catalog = F.col("domains.course_catalog")
    history = F.col("domains.learning_history")
    return _load_kind(spark, input_dir, lake_dir, "lms", now).select(
        *RUN_KEY,
        "ingestion_date",
        "run_status",
        (catalog["pages_landed"] + history["pages_landed"]).alias("pages_landed"),
        catalog["records_count"].alias("catalog_records"),
        history["records_count"].alias("enrollment_records"),
        history["units_completed"].alias("courses_succeeded"),
        history["units_failed"].alias("courses_failed"),
    )


def skills_ingestion(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Load skills accounts: taxonomy, employee profiles and assessments, each independently."""
    return _explode_domains(_load_kind(spark, input_dir, lake_dir, "skills", now))


def codelab_ingestion(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Load coding-course accounts: the live and archived catalogs and the learning events."""
    return _explode_domains(_load_kind(spark, input_dir, lake_dir, "codelab", now))


def mooc_ingestion(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Load online-course accounts: the catalog, a detail page per course, and the enrollments."""
    return _explode_domains(_load_kind(spark, input_dir, lake_dir, "mooc", now))


def video_ingestion(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Load video-course accounts: the catalog, a detail page per course, and windowed activity.

    Activity is skipped and stays pending if the account's history start is unparseable or in the
    future.
    """
    return _explode_domains(_load_kind(spark, input_dir, lake_dir, "video", now))


def business_ingestion(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Load business-course accounts: the catalog, and every dated report not yet ingested.

    A report that fails to ingest remains outstanding for the next run. The catalog and report
    branches each keep their output if the other fails.
    """
    catalog = F.col("domains.course_catalog")
    history = F.col("domains.learning_history")
    return _load_kind(spark, input_dir, lake_dir, "business", now).select(
        *RUN_KEY,
        "ingestion_date",
        catalog["status"].alias("catalog_status"),
        catalog["records_count"].alias("catalog_records"),
        history["status"].alias("history_status"),
        history["units_completed"].alias("files_taken"),
        history["units_failed"].alias("files_failed"),
        "run_status",
    )


def classroom_ingestion(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Load classroom accounts: one response of classes and students, landed even if malformed.

    Accounts with invalid filters are skipped to prevent an unintended full load.
    """
    training = F.col("domains.training_data")
    return _load_kind(spark, input_dir, lake_dir, "classroom", now).select(
        *RUN_KEY,
        "ingestion_date",
        training["status"].alias("domain_status"),
        (training["pages_landed"] > 0).alias("landed"),
        training["class_count"].alias("class_count"),
        (training["records_count"] - training["class_count"]).alias("student_count"),
        training["records_count"].alias("records_count"),
        "run_status",
    )


def _explode_domains(runs: DataFrame) -> DataFrame:
    return runs.select(
        "*", F.explode("domains").alias("data_domain", "outcome")
    ).select(
        *RUN_KEY,
        "data_domain",
        "ingestion_date",
        F.col("outcome.status").alias("domain_status"),
        "outcome.pages_landed",
        "outcome.records_count",
        "run_status",
    )


def _load_kind(
    spark: SparkSession, input_dir: str, lake_dir: str | None, kind: str, now: datetime
) -> DataFrame:
    """Load all unlocked vendors of a kind, then raise if any were locked by another load."""
    tables = Workspace(spark, input_dir, lake_dir)
    responses = tables.read("responses")
    runs = _get_validated_runs(
        responses, _filter_by_values(tables.read("feeds"), "kind", [kind])
    )
    responses = responses.where(in_envelope_domains(envelopes_of(kind)))
    loaded_runs, blocked_runs = _load(tables, responses, runs, [kind], now)
    if blocked_runs is not None:
        raise_if_locked(blocked_runs, "All others are loaded, but another load holds")
    return loaded_runs


def _get_validated_runs(
    responses: DataFrame, feeds: DataFrame, dates: Sequence[date] | None = None
) -> DataFrame:
    """Return all runs for ``dates``, left-joined to their feed's kind and validated settings."""
    selected_runs = _filter_by_values(list_runs(responses), "ingestion_date", dates)
    runs = lookup(
        selected_runs, feeds.drop("secrets"), ["vendor"], salt_by=["run_id"], how="left"
    )
    return materialize(loading.validate_settings(runs))


def _load(
    tables: Workspace,
    responses: DataFrame,
    runs: DataFrame,
    kinds: Sequence[str],
    now: datetime,
    *,
    purged_feeds: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Acquire the vendor locks, load the runs and commit the results.

    Returns the loaded runs with ``run_status`` and ``domains``, and the runs blocked by another
    load's locks (None if there are none).
    """
    runs, lock_holder = runs.where("kind IS NOT NULL"), LockHolder.of(tables.spark, now)
    tables.commit_on_newest(
        lambda: _build_setup_changes(tables, lock_holder, runs, purged_feeds)
    )
    acquired_locks = lock_holder.own(tables)

    def build_final_changes(load: LoadResult) -> list[Change]:
        lock_holder.confirm(tables, acquired_locks)
        scope = LANDED_RUN_DATES.under_every_date(tables, load.runs, RUN_KEY)
        return [
            *_build_page_changes(tables, load, responses, scope),
            *_build_file_changes(tables, load, scope),
            *_build_ledger_changes(tables, load, scope),
            lock_holder.release(tables),
        ]

    try:
        blocked_runs = runs.join(acquired_locks, "vendor", "left_anti")
        if blocked_runs.isEmpty():
            blocked_runs = None
        else:
            runs = materialize(runs.join(acquired_locks, "vendor", "left_semi"))
        load = _compute_load(tables, responses, runs, kinds)
        lock_holder.renew_if_due(tables, acquired_locks)
        tables.commit_on_newest(lambda: build_final_changes(load))
    except BaseException:
        tables.commit_on_newest(lambda: [lock_holder.release(tables)])
        raise
    return load.runs, blocked_runs


def _compute_load(
    tables: Workspace, responses: DataFrame, runs: DataFrame, kinds: Sequence[str]
) -> LoadResult:
    envelopes = envelopes_of(*kinds)
    branches = [
        lambda: loading.paginate_runs(runs, envelopes, responses, tables.read("feeds")),
        lambda: _get_outstanding_reports(tables, runs) if "business" in kinds else None,
    ]
    return loading.roll_up(runs, envelopes, *run_concurrently(tables.spark, branches))


def _build_setup_changes(
    tables: Workspace,
    lock_holder: LockHolder,
    runs: DataFrame,
    purged_feeds: DataFrame | None,
) -> list[Change]:
    """Build changes that purge expired runs, reclaim stale vendor locks and acquire free ones."""
    stale_locks, updated_tables = lock_holder.reclaimable(tables, runs), {}
    changes = [lock_holder.claim(tables, runs, stale_locks)]
    if purged_feeds is not None:
        expired_runs = _find_expired_runs(tables, purged_feeds, lock_holder.now)
        updated_tables = {
            name: tables.read_or_empty(name).join(expired_runs, "run_id", "left_anti")
            for name in RUN_TABLES
        }
    if updated_tables or not stale_locks.isEmpty():
        ledger_runs = updated_tables.get("runs", tables.read_or_empty("runs"))
        updated_tables["runs"] = ledger.fail_abandoned_runs(
            ledger_runs, stale_locks, lock_holder.now
        )
        reclaimed_locks = stale_locks.where(F.col("run_id") != lock_holder.name)
        changes.append(
            RECLAIMED_LOCKS.append(
                reclaimed_locks.withColumn(
                    "reclaimed_at", timestamp_literal(lock_holder.now)
                )
            )
        )
    return changes + [Table(name).replace(df) for name, df in updated_tables.items()]


def _find_expired_runs(tables: Workspace, feeds: DataFrame, now: datetime) -> DataFrame:
    """Return the IDs of the given feeds' expired runs.

    A lock reclaimed by an earlier attempt of this load still protects its run from expiry.
    """
    locks = tables.read_or_empty("vendor_locks")
    if (reclaimed_locks := tables.stored(RECLAIMED_LOCKS.name)) is not None:
        locks = union_all(
            locks,
            reclaimed_locks.where(F.col("reclaimed_at") >= timestamp_literal(now)),
        )
    retention = feeds.select("vendor", "retention_days")
    runs = lookup(
        tables.read_or_empty("runs"), retention, ["vendor"], salt_by=["run_id"]
    )
    return materialize(
        ledger.find_expired_runs(runs, locks, timestamp_literal(now)).select("run_id")
    )


def _filter_by_values(
    df: DataFrame, column: str, values: Sequence[str | date] | None
) -> DataFrame:
    return df if values is None else df.where(F.col(column).isin(list(values)))


def _get_outstanding_reports(tables: Workspace, runs: DataFrame) -> DataFrame:
    downloads = tables.read_or_empty("report_downloads")
    ingested_files = tables.read_or_empty("ingested_files")
    if (
        files_to_reload := _get_previously_ingested_files(
            tables, LANDED_RUN_DATES.under_every_date(tables, runs, RUN_KEY)
        )
    ) is not None:
        ingested_files = ingested_files.join(
            files_to_reload, files_to_reload.columns, "left_anti"
        )
    return materialize(loading.find_pending_reports(runs, downloads, ingested_files))


def _get_previously_ingested_files(
    tables: Workspace, scope: DataFrame
) -> DataFrame | None:
    """Return the ``ingested_files`` rows written by an earlier load of the same runs."""
    raw_files = tables.stored_partitions(
        raw_layer.RAW_FILES.name, scope.select(*BY_DATE)
    )
    if raw_files is None:
        return None
    return ledger.build_ingested_file_rows(
        raw_files.join(scope, RUN_KEY, "left_semi")
    ).drop("completed_at")


def _build_page_changes(
    tables: Workspace, load: LoadResult, responses: DataFrame, scope: DataFrame
) -> list[Change]:
    pages = load.requests.where("storable")
    warning = F.when(F.col("lacks_list"), "no_record_list").otherwise("extra_keys")
    warnings = pages.where("lacks_list OR size(extra_keys) > 0").select(
        *REQUEST_KEY, *BY_DATE, warning.alias("warning"), "extra_keys"
    )
    return [
        raw_layer.land_pages(tables, pages, responses, scope),
        raw_layer.PAGE_MANIFESTS.upsert(raw_layer.build_page_manifests(pages), scope),
        PAGE_WARNINGS.upsert(warnings, scope),
        LANDED_RUN_DATES.note(tables, load.runs),
    ]


def _build_file_changes(
    tables: Workspace, load: LoadResult, scope: DataFrame
) -> list[Change]:
    if load.reports is None:
        return []
    valid_files = load.reports.where("sound")
    manifests = raw_layer.build_file_manifests(
        raw_layer.collect_files_per_run(valid_files)
    )
    return [
        raw_layer.land_files(
            tables, valid_files, tables.read_or_empty("report_downloads"), scope
        ),
        raw_layer.FILE_MANIFESTS.upsert(manifests, scope),
    ]


def _build_ledger_changes(
    tables: Workspace, load: LoadResult, scope: DataFrame
) -> list[Change]:
    run_ids = load.runs.select("run_id")
    changes = [
        tables.upsert_ledger(*table, run_ids) for table in load.ledger_rows().items()
    ]
    if load.reports is not None:
        ingested_files = ledger.build_ingested_file_rows(load.reports.where("sound"))
        changes.append(
            tables.upsert_ledger(
                "ingested_files",
                ingested_files,
                _get_previously_ingested_files(tables, scope),
            )
        )
    return changes


def _get_logged_writes(tables: Workspace, runs: DataFrame) -> DataFrame | None:
    """Return the writes logged by earlier loads of the same runs, or None if there are none."""
    log = tables.read_or_empty("ledger_writes")
    logged_writes = materialize(
        log.join(hinted(runs.select("run_id")), "run_id", "left_semi")
    )
    return None if logged_writes.isEmpty() else logged_writes


def _append_ledger_writes(
    tables: Workspace, writes: DataFrame, logged_writes: DataFrame | None
) -> DataFrame:
    """Append the writes not yet logged, assigning IDs in step order; return all input writes."""
    new_writes = writes = materialize(
        union_all(tables.empty("ledger_writes"), writes).drop("write_id")
    )
    if logged_writes is not None:
        new_writes = materialize(
            null_safe_join(
                writes, hint_sort_merge(logged_writes), writes.columns, "left_anti"
            )
        )
    step_index = F.array_position(F.lit(list(load_steps.STEP_ORDER)), F.col("op"))
    numbered_writes = with_global_row_number(
        new_writes.withColumn("step", step_index), "number", ["step", *_STEP_KEY]
    )
    write_id = F.col("number") + tables.last_log_id("ledger_writes")
    tables.append_to_log(
        "ledger_writes", numbered_writes.withColumn("write_id", write_id)
    )
    return writes
