"""The raw layer of the lake: unmodified pages and report files, and their manifests.

Pages and files are stored as Parquet rows to avoid many small files. The tables are partitioned by
ingestion date and domain, and each data file holds a contiguous range sorted by vendor, run, course
and offset. ``object_path`` is a row's path in the equivalent file-per-object layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursekeep.functions import layout
from coursekeep.functions.common import bind_once
from coursekeep.functions.outcomes import (
    checksum,
    failure_cause,
    is_successful_response,
    size_bytes,
)
from coursekeep.functions.redaction import json_without_secrets, redacted_parameters
from coursekeep.operators.joins import null_safe_join, union_all
from coursekeep.operators.run_dates import RunDateIndex
from coursekeep.schemas import (
    ATTEMPT_ORDER,
    CHAIN_KEY,
    DOWNLOAD_ORDER,
    REQUEST_KEY,
    RUN_KEY,
    RUN_REPORT_KEY,
)
from coursekeep.session import materialize, run_concurrently
from coursekeep.sources.lake import JSON_OPTIONS, Change, Table
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import ENVELOPES
from coursekeep.vendors.business import REPORT_DOMAIN
from coursekeep.vendors.envelope import matches_any_envelope

BY_DATE = ("ingestion_date",)
RAW_PAGES = Table(
    "raw_pages",
    (*BY_DATE, "data_domain"),
    sort_by=(*RUN_KEY, "course_id", "page_offset"),
)
RAW_FILES = Table("raw_files", BY_DATE, sort_by=(*RUN_KEY, "remote_path"))
# Alias the partition column so that ingestion_date is also kept inside the JSON documents.
PAGE_MANIFESTS = Table("page_manifests", ("ingestion_date AS day",), file_format="json")
FILE_MANIFESTS = Table("file_manifests", ("ingestion_date AS day",), file_format="json")
REJECTED_ANSWERS = Table("rejected_answers", BY_DATE)
REJECTED_DOWNLOADS = Table("rejected_downloads", BY_DATE)
LANDED_RUN_DATES = RunDateIndex("landed_runs", RUN_KEY)

ATTEMPT_KEY = ("data_domain", *RUN_KEY, "course_id", "page_offset", "response_id")
DOWNLOAD_KEY = (*RUN_REPORT_KEY, "download_id")
FILE_COLUMNS = (
    "remote_path",
    "file_name",
    "file_size",
    "modified_at",
    "downloaded_at",
    "sha256",
)


@cache
def safe_parameters() -> Column:
    """Return an attempt's request parameters with sensitive values and its ``secrets`` redacted."""
    return bind_once(
        redacted_parameters(F.col("request_parameters")),
        lambda parameters: json_without_secrets(parameters, F.col("secrets")),
    )


def rejection_reason() -> Column:
    """Return why an inspected attempt is rejected, or null if storable. Requires ``size_bytes``."""
    return (
        F.when(F.col("storable"), None)
        .when(F.isnull("kind"), "unknown_vendor")
        .when(~matches_any_envelope(ENVELOPES), "unknown_domain")
        .when(F.col("is_json"), "ill_formed")
        .when(is_successful_response() & (F.col("size_bytes") == 0), "empty_payload")
        .otherwise(failure_cause())
    )


def with_payloads(
    df: DataFrame, payloads: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add ``raw_payload`` from ``payloads``, in which rows sharing a key must be duplicates.

    Rows and payloads are range-partitioned together, so a single shuffle of the payloads joins
    them, deduplicates them, and gives each task a contiguous key range to write.
    """
    value_columns = [column for column in df.columns if column not in join_keys]
    packed_rows = df.select(*join_keys, F.struct(*value_columns).alias("row"))
    combined = union_all(
        packed_rows, payloads.select(*join_keys, "raw_payload")
    ).repartitionByRange(*join_keys)
    row_first_window = Window.partitionBy(*join_keys).orderBy(F.isnull("row"))
    return (
        combined.withColumn("raw_payload", F.lead("raw_payload").over(row_first_window))
        .where("row IS NOT NULL")
        .select(*join_keys, "row.*", "raw_payload")
    )


def raw_pages(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Build ``RAW_PAGES`` rows by joining pages that have a sha256 back to their payloads."""
    pages = pages.select(
        *REQUEST_KEY, *BY_DATE, *ATTEMPT_ORDER, "records_count", "sha256"
    )
    return with_payloads(
        pages, responses.where(is_successful_response()), ATTEMPT_KEY
    ).select(
        *REQUEST_KEY,
        "ingestion_date",
        *ATTEMPT_ORDER,
        "records_count",
        layout.object_path(layout.page_file_name(F.col("page_offset"))).alias(
            "object_path"
        ),
        size_bytes().alias("size_bytes"),
        "sha256",
        "raw_payload",
    )


def land_pages(
    tables: Workspace, pages: DataFrame, responses: DataFrame, scope: DataFrame
) -> Change:
    """Build the change replacing all pages for the dated runs or requests in ``scope``."""
    new_pages, outdated_keys = _diff_against_table(
        tables, RAW_PAGES, [*REQUEST_KEY, *ATTEMPT_ORDER], pages, scope
    )
    if outdated_keys is not None:
        responses = responses.where(_in_id_range(new_pages, "response_id"))
    return Change(
        RAW_PAGES, raw_pages(new_pages, responses), outdated_keys=outdated_keys
    )


def land_files(
    tables: Workspace, files: DataFrame, downloads: DataFrame, scope: DataFrame
) -> Change:
    """Build the change replacing all report files for the dated runs or paths in ``scope``."""
    new_files, outdated_keys = _diff_against_table(
        tables, RAW_FILES, [*RUN_REPORT_KEY, *DOWNLOAD_ORDER], files, scope
    )
    if outdated_keys is not None:
        downloads = downloads.where(_in_id_range(new_files, "download_id"))
    return Change(
        RAW_FILES, raw_files(new_files, downloads), outdated_keys=outdated_keys
    )


def _diff_against_table(
    tables: Workspace,
    table: Table,
    attempt_key: list[str],
    incoming: DataFrame,
    scope: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows to insert and the keys to delete within ``scope`` (None for a new table).

    Only the scope's date partitions are read. New rows are appended, and a partition is rewritten
    only if it has a row to delete, so landing the same rows again does not rewrite their payloads.
    """
    stored = tables.stored_partitions(table.name, scope.select(*BY_DATE))
    if stored is None:
        return incoming, None
    join_keys = [*attempt_key, *BY_DATE]
    existing = null_safe_join(
        stored.select(join_keys), scope, scope.columns, "left_semi"
    )
    join_pairs = (incoming, existing), (existing, incoming)
    steps = (
        partial(materialize, null_safe_join(*pair, join_keys, "left_anti"))
        for pair in join_pairs
    )
    return tuple(run_concurrently(tables.spark, steps))


def _in_id_range(df: DataFrame, id_column: str) -> Column:
    return F.col(id_column).between(*df.agg(F.min(id_column), F.max(id_column)).first())


def raw_files(files: DataFrame, downloads: DataFrame) -> DataFrame:
    """Build ``RAW_FILES`` rows by joining validated downloads back to their payloads."""
    files_with_payloads = with_payloads(
        files, downloads.where("error_kind IS NULL"), DOWNLOAD_KEY
    )
    return _with_report_domain(files_with_payloads).select(
        *RUN_KEY,
        "ingestion_date",
        "download_id",
        "requested_path",
        *FILE_COLUMNS,
        layout.object_path(F.col("file_name")).alias("object_path"),
        "raw_payload",
    )


def _with_report_domain(df: DataFrame) -> DataFrame:
    null_course_id = F.lit(None).cast("string")
    return df.withColumns(
        {"data_domain": F.lit(REPORT_DOMAIN), "course_id": null_course_id}
    )


def build_page_manifests(pages: DataFrame) -> DataFrame:
    """Build a ``PAGE_MANIFESTS`` row per chain from pages with sha256 and ``safe_parameters``."""

    def build_entry(page: Column) -> Column:
        return F.struct(
            page["page_offset"].alias("offset"),
            layout.page_file_name(page["page_offset"]).alias("file"),
            page["records_count"].alias("records_count"),
            F.try_parse_json(page["request_parameters"]).alias("request_parameters"),
            page["fetched_at"].alias("fetched_at"),
            page["sha256"].alias("sha256"),
        )

    page_metadata = F.struct(
        "page_offset", "records_count", "request_parameters", "fetched_at", "sha256"
    )
    return pages.groupBy(*CHAIN_KEY, "ingestion_date").agg(
        F.transform(F.sort_array(F.collect_list(page_metadata)), build_entry).alias(
            "pages"
        ),
        F.sum("records_count").alias("records_count"),
        F.max("fetched_at").alias("updated_at"),
    )


def collect_files_per_run(files: DataFrame) -> DataFrame:
    """Collect each run's ``files`` (sorted by path, one per report date) and ``last`` written."""
    entry = F.struct(*FILE_COLUMNS)
    return files.groupBy(*RUN_KEY, "ingestion_date").agg(
        F.sort_array(F.collect_list(entry)).alias("files"),
        F.max_by(entry, F.struct(*DOWNLOAD_ORDER)).alias("last"),
    )


def build_file_manifests(files_per_run: DataFrame) -> DataFrame:
    """Build ``FILE_MANIFESTS`` rows. The last file written is repeated at the top level."""

    def build_entry(file: Column) -> Column:
        return F.struct(
            file["file_name"].alias("file"),
            file["file_name"].alias("remote_filename"),
            file["remote_path"].alias("remote_path"),
            file["file_size"].alias("file_size"),
            file["modified_at"].alias("remote_modified_time"),
            file["downloaded_at"].alias("downloaded_at"),
            file["sha256"].alias("sha256"),
        )

    return (
        _with_report_domain(files_per_run)
        .withColumns(
            {
                "files": F.transform("files", build_entry),
                "last": build_entry(F.col("last")),
            }
        )
        .select(*RUN_KEY, "data_domain", "ingestion_date", "files", "last.*")
    )


def manifest_objects(documents: DataFrame) -> DataFrame:
    """Serialize manifests as stored objects with an ``object_path`` and a JSON payload."""
    manifest_json = F.to_json(
        F.struct(*documents.columns), {**JSON_OPTIONS, "pretty": "true"}
    )
    with_path_columns = (
        documents
        if "course_id" in documents.columns
        else _with_report_domain(documents)
    )
    return with_path_columns.select(
        layout.object_path(F.lit(layout.MANIFEST_NAME)).alias("object_path"),
        manifest_json.cast("binary").alias("raw_payload"),
    )


def read_as_objects(tables: Workspace) -> tuple[DataFrame, DataFrame]:
    """Read the raw layer as stored objects, returning (pages and report files, manifests)."""

    def read_existing(*candidates: Table) -> list[DataFrame]:
        return [
            tables.read(table.name)
            for table in candidates
            if tables.lake.has(table.name)
        ]

    empty_df = tables.empty("stored_objects")
    manifests = union_all(
        empty_df, *map(manifest_objects, read_existing(PAGE_MANIFESTS, FILE_MANIFESTS))
    )
    return union_all(empty_df, *read_existing(RAW_PAGES, RAW_FILES)), materialize(
        manifests
    )


def get_rejected_attempts(attempts: DataFrame) -> DataFrame:
    """Return rejected attempts with their ``reason``; storable ones are marked as superseded.

    Valid JSON that exceeds the parser's limits is preserved in ``unread_payload``.
    """
    rejected = attempts.select(
        *REQUEST_KEY, *ATTEMPT_ORDER, *BY_DATE, "reason", "unread_payload"
    )
    return rejected.fillna({"reason": "superseded"})


def payload_metadata_columns() -> dict[str, Column]:
    """Return the payload columns needed to land or reject a page, for ``pages.inspect``."""
    unread_payload = F.when(F.col("over_limit"), F.col("raw_payload"))
    return {
        "sha256": checksum(),
        "size_bytes": size_bytes(),
        "unread_payload": unread_payload,
    }


def rejected_downloads(checked_downloads: DataFrame) -> DataFrame:
    """Build ``REJECTED_DOWNLOADS`` rows from dated downloads that failed validation."""
    rejected = checked_downloads.where("NOT sound")
    return rejected.select(
        *RUN_REPORT_KEY, *DOWNLOAD_ORDER, *BY_DATE, "error_kind", "verdict"
    )
