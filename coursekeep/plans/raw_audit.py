"""Audit, repair and replay a raw layer that stores one file per page, report and manifest.

Each job reads the ``stored_objects`` table, or the files under ``raw_dir`` if it is given.
Repaired manifests in the lake take precedence over the originals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.functions import layout
from coursekeep.functions.outcomes import is_completed
from coursekeep.functions.text import not_blank
from coursekeep.operators import raw_layer, stored_objects
from coursekeep.operators.joins import hinted, union_all
from coursekeep.operators.pages import Attempts
from coursekeep.schemas import CHECKPOINT_KEY, RUN_KEY
from coursekeep.session import materialize
from coursekeep.sources.folders import read_objects
from coursekeep.sources.lake import Table
from coursekeep.sources.workspace import Workspace
from coursekeep.vendors import ENVELOPES
from coursekeep.vendors.envelope import (
    Envelope,
    matches_any_envelope,
    dispatch_by_envelope,
)

SCANNED_OBJECTS = Table(
    "scanned_objects", partition_by=("ingestion_date",), sort_by=("object_path",)
)
# Same schema as stored_objects; each payload is a JSON manifest.
REPAIRED_MANIFESTS = Table("repaired_manifests")
REPLAYED_RECORDS = Table("replayed_records", raw_layer.BY_DATE)
UNREPLAYED_PAGES = Table("unreplayed_pages", raw_layer.BY_DATE)

_DATA_FILE_FILTER = "object_type IN ('page', 'report')"


def scan_raw_layer(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    raw_dir: str | None = None,
) -> DataFrame:
    """List all files with their path metadata; upsert pages and reports to ``scanned_objects``."""
    tables = Workspace(spark, input_dir, lake_dir)
    matches_layout = F.col("object_type") != "litter"
    path_cols = {
        **layout.parse_partition_columns(F.col("folder")),
        "page_offset": layout.page_offset(F.col("file_name")),
    }
    objects = _read_objects(tables, raw_dir).select(
        "object_path",
        "object_type",
        *(
            F.when(matches_layout, value).alias(name)
            for name, value in path_cols.items()
        ),
        "size_bytes",
        "modified_at",
        "raw_payload",
    )
    data_files = objects.where(_DATA_FILE_FILTER)
    upsert_keys = data_files.select("object_path", "ingestion_date")
    tables.commit(SCANNED_OBJECTS.upsert(data_files, upsert_keys))
    return objects.drop("raw_payload")


def read_stored_manifests(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    raw_dir: str | None = None,
) -> DataFrame:
    """Return one row per valid entry; a corrupt or empty manifest yields a row of type none."""
    return stored_objects.explode_manifest_entries(
        _read_objects(Workspace(spark, input_dir, lake_dir), raw_dir)
    )


def verify_raw_layer(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    raw_dir: str | None = None,
) -> DataFrame:
    """Verify the integrity of each file that is in storage or listed in a manifest.

    The verdict is ok, missing_file, unlisted, no_checksum or checksum_mismatch.
    """
    objects = stored_objects.compute_checksums(
        _read_objects(Workspace(spark, input_dir, lake_dir), raw_dir)
    )
    return _verify_files(
        objects.where(_DATA_FILE_FILTER),
        stored_objects.explode_manifest_entries(objects),
    )


def verify_lake(spark: SparkSession, input_dir: str, lake_dir: str) -> DataFrame:
    """Run the ``verify_raw_layer`` checks on pages, files and manifests loaded into the lake."""
    tables = Workspace(spark, input_dir, lake_dir)
    data_files, manifests = map(
        stored_objects.classify, raw_layer.read_as_objects(tables)
    )
    return _verify_files(
        stored_objects.compute_checksums(data_files),
        stored_objects.explode_manifest_entries(manifests),
    )


def _verify_files(data_files: DataFrame, manifest_entries: DataFrame) -> DataFrame:
    file_key = ["folder", "file_name"]
    stored_files = data_files.select(
        *file_key, "size_bytes", F.col("sha256").alias("actual")
    )
    listed_files = manifest_entries.where("file_name IS NOT NULL")
    # All entries for a file come from one manifest, which bounds the size of collect_set.
    verdict = (
        F.when(F.count("size_bytes") == 0, "missing_file")
        .when(F.count("entry_type") == 0, "unlisted")
        .when(F.count("sha256") == 0, "no_checksum")
        .when(F.array_contains(F.collect_set("sha256"), F.max("actual")), "ok")
        .otherwise("checksum_mismatch")
    )
    return (
        union_all(stored_files, listed_files)
        .groupBy(file_key)
        .agg(verdict.alias("verdict"), F.max("size_bytes").alias("size_bytes"))
    )


def repair_page_manifests(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    raw_dir: str | None = None,
) -> DataFrame:
    """Write a new manifest for each folder whose manifest does not match its page files.

    Entries with a matching checksum are kept; stored files are never modified. Returns the
    repaired folders with their entry counts and page offsets.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    objects = stored_objects.compute_checksums(
        _read_objects(tables, raw_dir), count_records=True
    )
    folder_repairs = materialize(
        stored_objects.aggregate_folder_repairs(
            stored_objects.plan_page_repairs(objects)
        )
    )
    repaired_manifests = stored_objects.repaired_manifests(folder_repairs, objects)
    tables.commit(
        REPAIRED_MANIFESTS.upsert(
            repaired_manifests, repaired_manifests.select("object_path")
        )
    )
    count_cols = (f"entries_{action}" for action in stored_objects.REPAIR_ACTIONS)
    return folder_repairs.select(
        "folder", *count_cols, F.col("entries.page_offset").alias("offsets")
    )


def reconcile_ledger_with_raw_layer(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    raw_dir: str | None = None,
) -> DataFrame:
    """Reconcile completed checkpoints with page files for each run and domain in the raw layer.

    ``count_differs`` counts matched pages whose manifest and checkpoint record counts differ.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    objects = _read_objects(tables, raw_dir)
    page_files = (
        stored_objects.get_page_files(objects)
        .join(
            stored_objects.get_page_entries(objects), ["folder", "page_offset"], "left"
        )
        .withColumns(layout.parse_partition_columns(F.col("folder")))
        .select(*CHECKPOINT_KEY, "listed_count", F.lit(True).alias("is_file"))
        .fillna({"course_id": ""})
    )
    checkpoints = tables.read("checkpoints").where(is_completed())
    ledger_count = F.min("records_count")
    count_differs = (F.min("listed_count") != ledger_count) | (
        F.max("listed_count") != ledger_count
    )
    in_storage = F.col("stored")
    in_ledger = F.col("completed")
    return (
        union_all(page_files, checkpoints)
        .groupBy(CHECKPOINT_KEY)
        .agg(
            (F.count("is_file") > 0).alias("stored"),
            ledger_count.isNotNull().alias("completed"),
            count_differs.alias("differs"),
        )
        .groupBy("run_id", "data_domain")
        .agg(
            F.count_if(in_storage & in_ledger).alias("matched"),
            F.count_if(~in_storage).alias("ledger_only"),
            F.count_if(~in_ledger).alias("stored_only"),
            F.count_if("differs").alias("count_differs"),
        )
        .where("matched + stored_only > 0")
    )


def replay_raw_layer(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    *,
    raw_dir: str | None = None,
) -> DataFrame:
    """Explode stored pages into one row per record, with its full JSON and lineage columns.

    Records are upserted into ``replayed_records``, replacing existing rows for the same runs. A
    rejected page (unknown_source, altered, over_limit, not_json, ill_formed or no_records) yields
    one row at position -1 with that verdict and is written to ``unreplayed_pages``. Returns both.
    """
    tables = Workspace(spark, input_dir, lake_dir)
    objects = _read_objects(tables, raw_dir)
    path_cols = {
        **layout.parse_partition_columns(F.col("folder")),
        "page_offset": layout.page_offset(F.col("file_name")),
    }
    responses = objects.where("object_type = 'page'").withColumns(
        {
            **path_cols,
            "response_id": F.col("object_path"),
            "http_status": F.lit(200),
            "request_parameters": F.lit("{}"),
        }
    )
    vendor_kinds = tables.read("feeds").select("vendor", "kind")
    pages = Attempts(responses, vendor_kinds, ["vendor"], how="left").inspect(
        ENVELOPES,
        content_flaw=dispatch_by_envelope(
            ENVELOPES, lambda envelope: envelope.content_flaw()
        ),
        records=dispatch_by_envelope(ENVELOPES, _raw_records),
    )
    verdict = (
        F.when(
            ~F.coalesce(matches_any_envelope(ENVELOPES), F.lit(False)), "unknown_source"
        )
        .when(F.col("is_altered"), "altered")
        .when(F.col("over_limit"), "over_limit")
        .when(~F.col("is_json"), "not_json")
        .when(F.isnotnull("content_flaw"), "ill_formed")
        .when(F.col("records_count") == 0, "no_records")
        .otherwise("ok")
    )
    exploded_records = F.posexplode_outer(
        F.when(F.col("verdict") == "ok", F.col("records"))
    )
    results = materialize(
        pages.join(
            hinted(_find_modified_files(objects)), ["folder", "file_name"], "left"
        )
        .select("object_path", *path_cols, verdict.alias("verdict"), "records")
        .select("*", exploded_records.alias("position", "record"))
        .select(
            "object_path",
            F.coalesce("position", F.lit(-1)).cast("bigint").alias("position"),
            *path_cols,
            "verdict",
            F.when(not_blank("record.id"), F.col("record.id")).alias("record_id"),
            F.col("record.json").alias("record_json"),
        )
    )
    upsert_keys = results.select(*RUN_KEY, "ingestion_date").distinct()
    is_replayed = F.col("verdict") == "ok"
    rejected_pages = results.where(~is_replayed).select(
        "object_path", *path_cols, "verdict"
    )
    tables.commit(
        REPLAYED_RECORDS.upsert(
            results.where(is_replayed).drop("verdict"), upsert_keys
        ),
        UNREPLAYED_PAGES.upsert(rejected_pages, upsert_keys),
    )
    return results


def _raw_records(envelope: Envelope) -> Column:
    def serialize_record(record: Column, position: Column) -> Column:
        record_json = F.coalesce(F.to_json(record), F.lit("null"))
        return F.struct(
            envelope.record_id(record, position).alias("id"), record_json.alias("json")
        )

    return F.transform(envelope.record_list("VARIANT"), serialize_record)


def _find_modified_files(objects: DataFrame) -> DataFrame:
    with_checksums = stored_objects.compute_checksums(objects)
    verdicts = _verify_files(
        with_checksums.where(_DATA_FILE_FILTER),
        stored_objects.explode_manifest_entries(with_checksums),
    )
    modified_files = verdicts.where("verdict = 'checksum_mismatch'")
    return materialize(
        modified_files.select("folder", "file_name", F.lit(True).alias("is_altered"))
    )


def _read_objects(tables: Workspace, raw_dir: str | None) -> DataFrame:
    if raw_dir:
        # Small files are slow to open, so materialize them to avoid repeated reads.
        objects = materialize(read_objects(tables.spark, raw_dir))
    else:
        objects = tables.read("stored_objects")
    if (repaired_manifests := tables.stored(REPAIRED_MANIFESTS.name)) is not None:
        is_manifest = F.col("object_path").endswith(layout.MANIFEST_NAME)
        unchanged_manifests = objects.where(is_manifest).join(
            repaired_manifests, "object_path", "left_anti"
        )
        objects = union_all(
            objects.where(~is_manifest), unchanged_manifests, repaired_manifests
        )
    return stored_objects.classify(objects)
