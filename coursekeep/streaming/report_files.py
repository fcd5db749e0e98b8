"""Streaming ingestion of report files from the download log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursekeep.operators import ledger, raw_layer
from coursekeep.operators.calendars import get_ingested_paths
from coursekeep.operators.downloads import validate_downloads
from coursekeep.operators.ordering import keep_first
from coursekeep.operators.raw_layer import LANDED_RUN_DATES
from coursekeep.operators.sizes import with_size_stats
from coursekeep.schemas import DOWNLOAD_ORDER, REPORT_KEY, RUN_KEY, RUN_REPORT_KEY
from coursekeep.session import materialize
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace
from coursekeep.streaming.runner import run_stream

# Files ingested by this stream, tracked separately because other jobs also write to ``raw_files``.
STREAMED_FILES = Table("streamed_files")


def stream_report_files(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the first valid download of each new path and return the files this stream ingested.

    The stream shares ``ingested_files`` with batch loads as its deduplication state, so no path is
    ingested twice. Invalid downloads are quarantined and do not block later ones.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    downloads = tables.read_stream("report_downloads", files_per_batch)
    return run_stream(tables, downloads, _ingest_batch, STREAMED_FILES, interval)


def _ingest_batch(tables: Workspace, downloads: DataFrame, _number: int) -> None:
    validated = LANDED_RUN_DATES.dated(
        tables, with_size_stats(validate_downloads(downloads)), "downloaded_at"
    )
    ingested_paths = get_ingested_paths(tables.read_or_empty("ingested_files"))
    first_valid = keep_first(validated.where("sound"), REPORT_KEY, DOWNLOAD_ORDER)
    new_files = materialize(first_valid.join(ingested_paths, REPORT_KEY, "left_anti"))
    file_keys = LANDED_RUN_DATES.under_every_date(tables, new_files, RUN_REPORT_KEY)
    rejected = raw_layer.rejected_downloads(validated).distinct()
    rejected_keys = LANDED_RUN_DATES.under_every_date(
        tables, rejected, [*RUN_KEY, "download_id"]
    )
    file_metadata = new_files.select(
        *REPORT_KEY, "file_name", "download_id", "file_size", "sha256"
    )
    tables.commit(
        raw_layer.land_files(tables, new_files, downloads, file_keys),
        STREAMED_FILES.append(file_metadata),
        tables.upsert_ledger(
            "ingested_files", ledger.build_ingested_file_rows(new_files)
        ),
        raw_layer.REJECTED_DOWNLOADS.upsert(rejected, rejected_keys),
        LANDED_RUN_DATES.note(tables, validated),
    )
