"""Paths in the raw layer: ``VENDOR/DOMAIN/ingestion_date=DATE/run_id=RUN[/course_id=COURSE]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursekeep.functions.text import matches, percent_decode, percent_encode
from coursekeep.functions.times import VALID_DATE

MANIFEST_NAME = "manifest.json"

_FOLDER_PATTERN = (
    f"[^/]+/[^/]+/ingestion_date={VALID_DATE}/run_id=[^/]*(?:/course_id=[^/]*)?"
)
_PAGE_NAME_PATTERN = "offset=([0-9]+)[.]json"


def object_path(file_name: Column) -> Column:
    """Build a file path from a row's vendor, data_domain, ingestion_date, run_id and course_id."""
    return F.concat_ws(
        "/",
        "vendor",
        "data_domain",
        F.concat(F.lit("ingestion_date="), "ingestion_date"),
        F.concat(F.lit("run_id="), percent_encode(F.col("run_id"))),
        F.concat(F.lit("course_id="), percent_encode(F.col("course_id"))),
        file_name,
    )


def page_file_name(page_offset: Column) -> Column:
    """Build a page's file name. The offset is zero-padded but never truncated."""
    return F.format_string("offset=%06d.json", page_offset)


def page_offset(file_name: Column) -> Column:
    """Extract the offset from a page's file name, returning null for other names."""
    return F.regexp_extract(file_name, rf"\A{_PAGE_NAME_PATTERN}\z", 1).try_cast(
        "bigint"
    )


def object_type(path: Column) -> Column:
    """Classify a path as ``page``, ``manifest`` or ``report``, or as ``litter`` if unrecognized."""
    file_name = F.substring_index(path, "/", -1)
    return (
        F.when(~matches(path, f"{_FOLDER_PATTERN}/[^/]*"), "litter")
        .when(matches(file_name, _PAGE_NAME_PATTERN), "page")
        .when(file_name == MANIFEST_NAME, "manifest")
        .when(file_name.endswith(".csv"), "report")
        .otherwise("litter")
    )


def parse_partition_columns(folder: Column) -> dict[str, Column]:
    """Parse the partition columns from a raw layer folder path."""
    segments = F.split(folder, "/")

    def get_partition_value(index: int, prefix: str) -> Column:
        return F.substr(F.get(segments, index), F.lit(len(prefix) + 1))

    return {
        "vendor": F.get(segments, 0),
        "data_domain": F.get(segments, 1),
        "ingestion_date": get_partition_value(2, "ingestion_date=").try_cast("date"),
        "run_id": percent_decode(get_partition_value(3, "run_id=")),
        "course_id": percent_decode(get_partition_value(4, "course_id=")),
    }
