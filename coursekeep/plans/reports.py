"""Jobs for business accounts' daily CSV reports: gap detection, lateness, backfill and parsing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursekeep.functions import csv_text
from coursekeep.functions.times import (
    parse_iso_date,
    timestamp_at_local_hour,
    seconds_between,
)
from coursekeep.operators import calendars, ledger, raw_layer
from coursekeep.operators.downloads import with_download_date, verdict
from coursekeep.operators.ordering import keep_first, keep_last
from coursekeep.operators.sizes import repartition_for_parsing
from coursekeep.schemas import (
    CHECKPOINT_KEY,
    DOWNLOAD_ORDER,
    REPORT_KEY,
    RUN_REPORT_KEY,
)
from coursekeep.session import materialize
from coursekeep.settings import TIME_ZONE
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import business

INVALID_CALENDARS = Table("invalid_calendars")
# Partition by month, using the date at the end of the report path.
_BY_MONTH = ("regexp_extract(requested_path, '([0-9]{6})[0-9]{2}[.]csv$') AS month",)
REPORT_ROWS = Table("report_rows", _BY_MONTH)
MALFORMED_REPORT_RECORDS = Table("malformed_report_records", _BY_MONTH)

# Accepted header names for each column, in order of preference.
HEADER_ALIASES = {
    "learner_id": ("employee_id", "user_id"),
    "course_id": ("course_id",),
    "status": ("status",),
    "report_date": ("report_date",),
}


def missing_report_ranges(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Return the ranges of consecutive report dates not yet ingested for each account."""
    # Gaps and islands: date minus row number is constant per range. The calendar bounds the window.
    row_number = F.row_number().over(
        Window.partitionBy("vendor").orderBy("report_date")
    )
    return (
        _get_outstanding_reports(Workspace(spark, input_dir, lake_dir), now)
        .withColumn("stretch", F.unix_date("report_date") - row_number)
        .groupBy("vendor", "stretch")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.min_by("requested_path", "report_date").alias("first_path"),
        )
        .drop("stretch")
    )


def report_delivery_lateness(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Classify outstanding reports as on_time, late or missing against the next-morning cutoff."""
    tables = Workspace(spark, input_dir, lake_dir)
    deliveries = (
        tables.read("report_downloads")
        .where("error_kind IS NULL")
        .groupBy(REPORT_KEY)
        .agg(F.min("modified_at").alias("delivered_at"))
    )
    cutoff = timestamp_at_local_hour(
        F.date_add("report_date", 1), business.CUTOFF_HOUR, TIME_ZONE.get(spark)
    )
    delay = seconds_between(cutoff, F.col("delivered_at"))
    lateness = (
        F.when(delay <= 0, "on_time").when(delay > 0, "late").otherwise("missing")
    )
    return (
        _get_outstanding_reports(tables, now)
        .join(deliveries, REPORT_KEY, "left")
        .select(
            "vendor",
            "report_date",
            cutoff.alias("cutoff_at"),
            "delivered_at",
            lateness.alias("verdict"),
            F.when(delay <= 0, 0).otherwise(delay.cast("bigint")).alias("seconds_late"),
        )
    )


def report_file_backfill(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, *, now: datetime
) -> DataFrame:
    """Ingest the first valid download of each outstanding report.

    Reports without a valid download remain outstanding for the next run. Files, checkpoints and
    ``ingested_files`` entries are committed atomically, so an interrupted job neither loses nor
    duplicates a file. Each report's ``outcome`` is ``taken``, ``failed`` or ``untried``.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    downloads = tables.read("report_downloads")
    is_valid = F.col("sound")
    best_downloads = keep_first(
        with_download_date(downloads), REPORT_KEY, [is_valid.desc(), *DOWNLOAD_ORDER]
    )
    reports = materialize(
        _get_outstanding_reports(tables, now).join(best_downloads, REPORT_KEY, "left")
    )

    ingested = reports.where(is_valid)
    completed_columns = {
        "status": F.lit("completed"),
        "error_message": F.lit(None).cast("string"),
    }
    checkpoints = ledger.build_report_checkpoints(
        ingested.withColumns(completed_columns)
    )
    invalid_calendars = (
        calendars.build_business_calendars(tables.read("feeds"), now)
        .where("calendar_problem IS NOT NULL")
        .select("vendor", "history_start", "calendar_problem")
    )
    upsert_keys = raw_layer.LANDED_RUN_DATES.under_every_date(
        tables, ingested, RUN_REPORT_KEY
    )
    tables.commit(
        INVALID_CALENDARS.replace(invalid_calendars),
        raw_layer.land_files(tables, ingested, downloads, upsert_keys),
        raw_layer.LANDED_RUN_DATES.note(tables, ingested),
        tables.upsert_ledger(
            "checkpoints", checkpoints, checkpoints.select(CHECKPOINT_KEY)
        ),
        tables.upsert_ledger(
            "ingested_files", ledger.build_ingested_file_rows(ingested)
        ),
    )
    return reports.select(
        "vendor",
        "report_date",
        F.col("requested_path").alias("source_key"),
        business.report_offset(F.col("report_date")).alias("page_offset"),
        F.when(is_valid, "taken")
        .when(~is_valid, "failed")
        .otherwise("untried")
        .alias("outcome"),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("run_id", "file_size", "sha256")
        ),
    )


def parse_report_rows(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse each report's latest valid download into typed rows, matching columns by header name.

    Valid rows are upserted into ``report_rows``. Records whose field count differs from the
    header's are stored verbatim in ``malformed_report_records``. Returns valid and malformed rows.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    valid_downloads = tables.read("report_downloads").where(verdict() == "landed")
    rows = materialize(
        _parse_report_records(
            repartition_for_parsing(
                keep_last(valid_downloads, REPORT_KEY, DOWNLOAD_ORDER)
            )
        )
    )
    report_keys = valid_downloads.select(REPORT_KEY)
    malformed = rows.where("malformed").select(*REPORT_KEY, "record_number", "record")
    tables.commit(
        REPORT_ROWS.upsert(
            rows.where("NOT malformed").drop("malformed", "record"), report_keys
        ),
        MALFORMED_REPORT_RECORDS.upsert(malformed, report_keys),
    )
    return rows.drop("record")


def _parse_report_records(files: DataFrame) -> DataFrame:
    header = F.transform(csv_text.fields(F.get("records", 0)), csv_text.field_value)
    is_malformed = F.size("fields") != F.size("header")

    def get_field(aliases: tuple[str, ...]) -> Column:
        positions = (
            F.nullif(F.array_position("header", alias), F.lit(0)) for alias in aliases
        )
        field = F.try_element_at("fields", F.coalesce(*positions).cast("int"))
        return F.when(~is_malformed, field)

    return (
        files.select(
            *REPORT_KEY, csv_text.records(F.col("raw_payload")).alias("records")
        )
        .withColumn("header", header)
        .select(
            *REPORT_KEY, "header", F.posexplode("records").alias("position", "record")
        )
        .where("position > 0")
        .withColumn("fields", csv_text.fields(F.col("record")))
        .select(
            *REPORT_KEY,
            F.col("position").cast("bigint").alias("record_number"),
            is_malformed.alias("malformed"),
            *(
                get_field(aliases).alias(column)
                for column, aliases in HEADER_ALIASES.items()
            ),
            F.when(is_malformed, F.col("record")).alias("record"),
        )
        .withColumns(
            {column: csv_text.field_value(F.col(column)) for column in HEADER_ALIASES}
        )
        .withColumn("report_date", parse_iso_date(F.col("report_date")))
    )


def _get_outstanding_reports(tables: Workspace, now: datetime) -> DataFrame:
    feeds = calendars.build_business_calendars(tables.read("feeds"), now)
    return calendars.find_outstanding_reports(
        feeds, tables.read_or_empty("ingested_files")
    )
