"""Validation of downloaded report files.

The latest download of a path in a run supersedes earlier ones. A download is valid (``sound``) if
it completed without an error, has the requested name, and matches the size reported by the server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursekeep.functions.common import is_true
from coursekeep.functions.outcomes import checksum, size_bytes
from coursekeep.functions.times import local_date
from coursekeep.operators.joins import lookup
from coursekeep.operators.ordering import keep_last
from coursekeep.operators.sizes import with_size_stats
from coursekeep.schemas import DOWNLOAD_ORDER, RUN_KEY, RUN_REPORT_KEY
from coursekeep.settings import TIME_ZONE


def verdict() -> Column:
    """Return "landed" for a valid download, or the name of the first failed check."""
    requested_name = F.substring_index("requested_path", "/", -1)
    matches_request = F.equal_null("remote_path", "requested_path") & F.equal_null(
        "file_name", requested_name
    )
    size = size_bytes()
    return (
        F.when(F.isnotnull("error_kind"), "not_downloaded")
        .when(F.isnull("file_size") | F.isnull("modified_at"), "incomplete_metadata")
        .when(F.col("file_name").contains("/"), "path_in_name")
        .when(~matches_request, "unexpected_file")
        .when(size == 0, "empty_payload")
        .when(size != F.col("file_size"), "size_mismatch")
        .otherwise("landed")
    )


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Add ``verdict``, ``sound``, ``retryable`` and ``sha256``, and drop the raw payload."""
    validation_cols = {
        "sound": F.col("verdict") == "landed",
        # A missing or wrong file is a permanent failure; any other error may be transient.
        "retryable": is_true(F.col("error_kind") != "not_found"),
        "sha256": checksum(),
    }
    return (
        downloads.withColumn("verdict", verdict())
        .withColumns(validation_cols)
        .drop("raw_payload")
    )


def get_latest_downloads(validated_downloads: DataFrame) -> DataFrame:
    """Return the latest download for each run and path."""
    return keep_last(validated_downloads, RUN_REPORT_KEY, DOWNLOAD_ORDER)


def with_download_date(downloads: DataFrame) -> DataFrame:
    """Validate downloads and add ``ingestion_date``, the local date of the run's first download."""
    ingestion_date = local_date(
        F.min("downloaded_at"), TIME_ZONE.get(downloads.sparkSession)
    )
    run_dates = downloads.groupBy(RUN_KEY).agg(ingestion_date.alias("ingestion_date"))
    return lookup(
        validate_downloads(downloads),
        with_size_stats(run_dates),
        RUN_KEY,
        salt_by=["download_id"],
    )
