"""Read a raw layer stored as one file per page, report and manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursekeep.functions import json_values as js
from coursekeep.functions import layout
from coursekeep.functions.common import bind_once
from coursekeep.functions.outcomes import checksum, size_bytes
from coursekeep.functions.times import format_iso_timestamp
from coursekeep.operators.joins import lookup
from coursekeep.operators.ordering import keep_last
from coursekeep.operators.sizes import with_size_stats
from coursekeep.vendors import ENVELOPES

REPAIR_ACTIONS = ("kept", "added", "replaced", "dropped")
_ENTRY_KEYS = ("offset", "remote_path", "file", "records_count", "file_size", "sha256")


def classify(objects: DataFrame) -> DataFrame:
    """Add each object's ``object_type``, ``folder``, ``file_name`` and ``size_bytes``."""
    path = F.col("object_path")
    file_name = F.substring_index(path, "/", -1)
    return objects.withColumns(
        {
            "object_type": layout.object_type(path),
            "folder": F.left(path, F.length(path) - F.length(file_name) - 1),
            "file_name": file_name,
            "size_bytes": size_bytes(),
        }
    )


def compute_checksums(
    classified_objects: DataFrame, *, count_records: bool = False
) -> DataFrame:
    """Add ``sha256`` and optionally ``records_count`` in one pass; keep only manifest payloads."""
    objects = classified_objects.withColumn("sha256", checksum())
    if count_records:
        objects = (
            objects.withColumn("document", js.parse(F.col("raw_payload")))
            .withColumn(
                "data_domain",
                layout.parse_partition_columns(F.col("folder"))["data_domain"],
            )
            .withColumn("records_count", _stored_records_count())
            .drop("document", "data_domain")
        )
    manifest_payload = F.when(F.col("object_type") == "manifest", F.col("raw_payload"))
    return with_size_stats(objects.withColumn("raw_payload", manifest_payload))


def get_page_files(classified_objects: DataFrame) -> DataFrame:
    """Return the page files with their ``page_offset``."""
    return (
        classified_objects.where("object_type = 'page'")
        .withColumn("page_offset", layout.page_offset(F.col("file_name")))
        .where("page_offset IS NOT NULL")
    )


def parse_manifests(classified_objects: DataFrame) -> DataFrame:
    """Return each manifest's ``folder`` and parsed ``document`` (null for invalid JSON)."""
    candidates = classified_objects.where(
        F.col("object_path").endswith(layout.MANIFEST_NAME)
    )
    document = js.parse(F.col("raw_payload")).alias("document")
    return candidates.where("object_type = 'manifest'").select("folder", document)


def explode_manifest_entries(
    classified_objects: DataFrame, *, with_json: bool = False
) -> DataFrame:
    """Return one row per valid manifest entry, or one of type ``none`` if a manifest has none.

    Page entries require an integer offset and file entries a string remote_path. Entries are
    deduplicated by key, keeping the last. ``with_json`` adds the full entry as ``entry_json``.
    """

    def get_valid_entries(
        list_key: str, entry_type: str, key: str, key_type: str
    ) -> Column:
        items = js.get_field(F.col("document"), list_key, as_type="ARRAY<VARIANT>")
        valid_items = F.filter(
            items, lambda item: js.has_type(js.get_field(item, key), key_type)
        )
        typed_entries = F.transform(
            valid_items,
            lambda item: F.struct(F.lit(entry_type).alias("type"), item.alias("item")),
        )
        return F.coalesce(typed_entries, F.array())

    valid_entries = F.concat(
        get_valid_entries("pages", "page", "offset", "integer"),
        get_valid_entries("files", "file", "remote_path", "string"),
    )
    entry_type = F.col("entry.type")
    item = F.col("entry.item")
    fields = F.col("picked")
    key = F.when(entry_type == "page", fields["offset"]).otherwise(
        fields["remote_path"]
    )
    entries = (
        parse_manifests(classified_objects)
        .select("folder", F.posexplode_outer(valid_entries).alias("position", "entry"))
        .withColumn("picked", js.get_field(item, as_type=js.shape(_ENTRY_KEYS)))
        .select(
            "folder",
            "position",
            F.coalesce(entry_type, F.lit("none")).alias("entry_type"),
            F.coalesce(key.try_cast("string"), F.lit("")).alias("entry_key"),
            js.text(fields["file"]).alias("file_name"),
            js.integer(fields["records_count"]).alias("records_count"),
            js.integer(fields["file_size"]).alias("file_size"),
            js.text(fields["sha256"]).alias("sha256"),
            *([F.to_json(item).alias("entry_json")] if with_json else []),
        )
    )
    return keep_last(entries, ["folder", "entry_type", "entry_key"], ["position"]).drop(
        "position"
    )


def get_page_entries(classified_objects: DataFrame) -> DataFrame:
    """Return manifest page entries with ``listed_count``, ``listed_sha256`` and ``entry_json``."""
    return (
        explode_manifest_entries(classified_objects, with_json=True)
        .where("entry_type = 'page'")
        .select(
            "folder",
            F.col("entry_key").try_cast("bigint").alias("page_offset"),
            F.col("records_count").alias("listed_count"),
            F.col("sha256").alias("listed_sha256"),
            "entry_json",
        )
    )


def plan_page_repairs(objects_with_counts: DataFrame) -> DataFrame:
    """Return the expected manifest entry for each folder and offset with a page file or entry.

    Expects the output of ``compute_checksums`` with record counts. ``repair`` is one of
    ``REPAIR_ACTIONS``. A rebuilt entry uses the file's modification time as its fetch time and has
    empty request parameters, since those were only stored in the original entry.
    """
    page_key = ["folder", "page_offset"]
    files = get_page_files(objects_with_counts).select(
        *page_key, "file_name", "modified_at", "sha256", "records_count"
    )
    checksum_matches = F.col("listed_sha256") == F.col("sha256")
    repair = (
        F.when(F.isnull("file_name"), "dropped")
        .when(F.isnull("entry_json"), "added")
        .when(checksum_matches, "kept")
        .otherwise("replaced")
    )
    new_entry = F.struct(
        F.col("page_offset").alias("offset"),
        F.col("file_name").alias("file"),
        "records_count",
        F.parse_json(F.lit("{}")).alias("request_parameters"),
        format_iso_timestamp(F.col("modified_at")).alias("fetched_at"),
        "sha256",
    )
    return (
        keep_last(files, page_key, ["file_name"])
        .join(get_page_entries(objects_with_counts), page_key, "full")
        .select(
            *page_key,
            "modified_at",
            repair.alias("repair"),
            F.coalesce(
                F.when(checksum_matches, F.col("listed_count")), "records_count"
            ).alias("count"),
            F.when(checksum_matches, F.col("entry_json"))
            .otherwise(F.to_json(new_entry))
            .alias("entry_json"),
        )
    )


def _stored_records_count() -> Column:
    """Count records using any envelope for the domain, since paths omit the vendor kind."""
    domain = F.col("data_domain")
    sizes = (
        F.when(
            domain == envelope.data_domain,
            F.array_size(envelope.record_list(js.SKIP_PARSE_TYPE)),
        )
        for envelope in ENVELOPES
    )
    return F.coalesce(*sizes, F.lit(0)).cast("bigint")


def aggregate_folder_repairs(repairs: DataFrame) -> DataFrame:
    """Return one row per folder that needs repair, with its counts and repaired entries."""
    repair = F.col("repair")
    repairs = with_size_stats(repairs)
    folders_to_repair = with_size_stats(
        repairs.where(repair != "kept").select("folder").distinct()
    )
    entry = F.when(repair != "dropped", F.struct("page_offset", "entry_json"))
    return (
        lookup(repairs, folders_to_repair, ["folder"], salt_by=["page_offset"])
        .groupBy("folder")
        .agg(
            *(
                F.count_if(repair == action).alias(f"entries_{action}")
                for action in REPAIR_ACTIONS
            ),
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.coalesce(F.try_sum("count"), F.lit(0)).alias("records_count"),
            F.max("modified_at").alias("updated_at"),
        )
    )


def repaired_manifests(folders: DataFrame, classified_objects: DataFrame) -> DataFrame:
    """Build the repaired manifests as stored objects, preserving unknown top-level keys."""
    updated_fields = {
        **layout.parse_partition_columns(F.col("folder")),
        "records_count": F.col("records_count"),
        "updated_at": format_iso_timestamp(F.col("updated_at")),
        "pages": F.transform("entries.entry_json", F.parse_json),
    }
    updated_map = F.map_from_arrays(
        F.lit(list(updated_fields)),
        F.array(*(value.cast("variant") for value in updated_fields.values())),
    )

    def merge_extra_fields(existing_map: Column) -> Column:
        extra_fields = F.map_filter(
            existing_map, lambda key, _: ~key.isin(*updated_fields)
        )
        return F.when(existing_map.isNull(), updated_map).otherwise(
            F.map_concat(updated_map, extra_fields)
        )

    document = bind_once(js.as_map(F.col("document")), merge_extra_fields)
    return folders.join(parse_manifests(classified_objects), "folder", "left").select(
        F.concat_ws("/", "folder", F.lit(layout.MANIFEST_NAME)).alias("object_path"),
        F.col("updated_at").alias("modified_at"),
        F.to_json(document).cast("binary").alias("raw_payload"),
    )
