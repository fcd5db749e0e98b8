"""Storage for all job output: partitioned Spark tables tracked by a versioned manifest.

::

    LAKE/<table>/batch=<id>/<partition>/...    immutable data files written by Spark
    LAKE/_current/00000007.json                manifest listing each table's directories

A job writes new directories and then publishes the next manifest, so its table changes are atomic
and readers never see partial output from an interrupted job. Any engine can read a table from its
``Lake.folders``. Nothing is ever deleted; ``Lake.unused_folders`` lists candidates for cleanup.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursekeep.operators.joins import null_safe_join
from coursekeep.session import NO_SUCCESS_MARKER, run_concurrently
from coursekeep.sources.file_system import FileSystem

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'",
}
# zstd halves the size of raw pages compared with the default codec.
WRITE_OPTIONS = {"json": JSON_OPTIONS, "parquet": {"compression": "zstd"}}
# The partition value Spark writes for nulls and empty strings.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentModificationError(RuntimeError):
    """Another job modified a table after this job read it. The job is safe to retry."""


@dataclass(frozen=True)
class Table:
    """A table layout: partitioned by ``partition_by`` and sorted within files by ``sort_by``.

    Each partition level is a column name, or "EXPRESSION AS name" for a derived value that only
    appears in partition paths.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def append(self, rows: DataFrame) -> Change:
        """Return a change that appends ``rows`` to the table."""
        return Change(self, rows)

    def replace(self, rows: DataFrame) -> Change:
        """Return a change that overwrites the whole table with ``rows``."""
        return Change(self, rows, whole_table=True)

    def upsert(self, rows: DataFrame, keys: DataFrame) -> Change:
        """Return a change that deletes existing rows matching ``keys`` and inserts ``rows``.

        Rows are matched on all columns of ``keys``, which must include those needed to derive the
        partition values. Only the affected partitions are read and rewritten.
        """
        return Change(self, rows, outdated_keys=keys)


@dataclass(frozen=True)
class Change:
    """A pending write to one table; see the methods of ``Table``."""

    table: Table
    rows: DataFrame
    whole_table: bool = False
    outdated_keys: DataFrame | None = None


class Lake:
    """A snapshot of the tables in an output directory, as of the latest manifest when opened."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._number, self._tables = self._newest_pointer()

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories. Every file in them belongs to the table."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._tables[name]["folders"]
        ]

    def read(self, name: str) -> DataFrame:
        return self._scan(name, self._tables[name]["folders"])

    def read_partitions(self, name: str, partitions: DataFrame) -> DataFrame:
        """Read partitions matching the given leading partition values, without listing others."""
        return self._scan(name, self._folders_under(name, partitions))

    def commit(self, *changes: Change) -> None:
        """Commit changes atomically. Each change must target a different table."""
        staged = run_concurrently(
            self.spark, [partial(self._stage, change) for change in changes]
        )
        self._publish(
            {change.table.name: entry for change, entry in zip(changes, staged)}
        )

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories, including those staged by running jobs."""
        return [
            f"{self.root}/{name}/{folder}"
            for name, entry in self._tables.items()
            for folder in sorted(
                {*self._list(name, "*", entry["levels"])} - {*entry["folders"]}
            )
        ]

    def _stage(self, change: Change) -> dict:
        """Write a change's data files and return the table's new manifest entry."""
        table = change.table
        rows = change.rows
        retained_folders = []
        if self.has(table.name) and not change.whole_table:
            retained_folders = self._tables[table.name]["folders"]
            keys = change.outdated_keys
            if keys is not None:
                affected_folders = self._folders_under(
                    table.name, keys.selectExpr(*table.partition_by)
                )
                retained_folders = {*retained_folders} - {*affected_folders}
                unmatched_rows = null_safe_join(
                    self._scan(table.name, affected_folders),
                    keys,
                    keys.columns,
                    "left_anti",
                )
                rows = rows.unionByName(unmatched_rows) if affected_folders else rows
        return {
            "format": table.file_format,
            "schema": change.rows.schema.jsonValue(),
            "levels": len(table.partition_by),
            "folders": sorted([*retained_folders, *self._write_batch(table, rows)]),
        }

    def _write_batch(self, table: Table, rows: DataFrame) -> list[str]:
        """Write rows as a new batch and return the directories created."""
        partition_columns = {
            level.split(" AS ")[-1]: F.expr(level) for level in table.partition_by
        }
        batch_id = uuid.uuid4().hex
        rows = rows.withColumns(partition_columns)
        if table.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *table.sort_by)
        options = {**WRITE_OPTIONS[table.file_format], **NO_SUCCESS_MARKER}
        writer = rows.write.format(table.file_format).options(**options)
        writer.partitionBy(*partition_columns).save(
            f"{self.root}/{table.name}/batch={batch_id}"
        )
        return self._list(table.name, batch_id, len(partition_columns))

    def _list(self, name: str, batch_id: str, num_levels: int) -> list[str]:
        matches = self._files.glob(
            f"{self.root}/{name}/batch={batch_id}" + "/*=*" * num_levels
        )
        return ["/".join(folder.split("/")[-1 - num_levels :]) for folder in matches]

    def _folders_under(self, name: str, partitions: DataFrame) -> list[str]:
        """Return the directories whose leading partition values match a row of ``partitions``."""

        def parse_partition_values(folder: str) -> tuple[str, ...]:
            levels = folder.split("/")[1 : 1 + len(partitions.columns)]
            return tuple(unquote(level.partition("=")[2]) for level in levels)

        target_partitions = {
            tuple(
                _NULL_PARTITION_VALUE if value in (None, "") else str(value)
                for value in partition
            )
            for partition in partitions.distinct().collect()
        }
        return [
            folder
            for folder in self._tables[name]["folders"]
            if parse_partition_values(folder) in target_partitions
        ]

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        entry = self._tables[name]
        base_path = f"{self.root}/{name}"
        schema = StructType.fromJson(entry["schema"])
        return self.spark.read.load(
            [f"{base_path}/{folder}" for folder in folders],
            format=entry["format"],
            schema=StructType([*schema]).add("batch", "string"),
            basePath=base_path,
            **JSON_OPTIONS,
        ).select(schema.names)

    def _newest_pointer(self) -> tuple[int, dict]:
        path = self._files.last(f"{self.root}/_current/*.json")
        manifest = (
            json.loads(self._files.read(path)) if path else {"number": 0, "tables": {}}
        )
        return manifest["number"], manifest["tables"]

    def _publish(self, updates: dict[str, dict]) -> None:
        """Write the next manifest, retrying if concurrent commits only changed other tables."""
        while True:
            version = self._number + 1
            manifest_json = json.dumps(
                {"number": version, "tables": {**self._tables, **updates}}
            )
            if self._files.create(
                f"{self.root}/_current/{version:08d}.json", manifest_json
            ):
                self._number, self._tables = (
                    version,
                    json.loads(manifest_json)["tables"],
                )
                return
            version, tables = self._newest_pointer()
            if conflicts := [
                name for name in updates if tables.get(name) != self._tables.get(name)
            ]:
                raise ConcurrentModificationError(
                    f"Changed by another job: {', '.join(conflicts)}"
                )
            self._number, self._tables = version, tables
