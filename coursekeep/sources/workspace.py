"""Access to a job's input tables and the lake it writes to."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.schemas import LOG_ID_COLUMNS, SCHEMAS
from coursekeep.session import new_scratch_path
from coursekeep.sources.file_system import FileSystem
from coursekeep.sources.lake import (
    WRITE_OPTIONS,
    Change,
    ConcurrentModificationError,
    Lake,
    Table,
)

COMMIT_ATTEMPTS = 5
# Cap the micro-batch size so that a restart loses little work when processing a backlog.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


class Workspace:
    """An input directory containing ``<table>.parquet`` for each table, paired with a lake.

    Tables are read from the lake if they exist there, and from the input directory otherwise. An
    existing ledger therefore seeds the lake on first use, and each job sees earlier jobs' commits.
    Logs are append-only and are read as the union of the input rows and ``LAKE/<log>.parquet``.
    If ``lake_dir`` is omitted, the job writes to a new lake in the session's shared directory.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, lake_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.input_dir = str(input_dir).rstrip("/")
        self._lake_dir = lake_dir and str(lake_dir)

    @cached_property
    def lake(self) -> Lake:
        self._lake_dir = self._lake_dir or new_scratch_path(self.spark, "lake")
        return Lake(self.spark, self._lake_dir)

    def refresh(self) -> None:
        """Load the latest snapshot of the lake."""
        self.lake = Lake(self.spark, self.lake.root)

    def read(self, name: str) -> DataFrame:
        """Read the current state of a table or log."""
        current = self._current(name)
        return self.read_input(name) if current is None else current

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table or log, returning an empty DataFrame if it does not exist yet."""
        current = self._current(name)
        return self.read_input_or_empty(name) if current is None else current

    def _current(self, name: str) -> DataFrame | None:
        if name not in LOG_ID_COLUMNS or not self._lake_dir:
            return self.stored(name)
        log_dir = self.log_folder(name)
        if not FileSystem(self.spark, log_dir).glob(log_dir):
            return None
        appended = self.spark.read.schema(SCHEMAS[name]).parquet(
            log_dir, recursiveFileLookup=True
        )
        return self.read_input_or_empty(name).unionByName(appended)

    def stored(self, name: str) -> DataFrame | None:
        """Read a lake table, or return None if it does not exist."""
        return self.lake.read(name) if self._lake_dir and self.lake.has(name) else None

    def stored_partitions(self, name: str, partitions: DataFrame) -> DataFrame | None:
        """Read partitions with ``Lake.read_partitions``, or return None if the table is missing."""
        return (
            self.lake.read_partitions(name, partitions) if self.lake.has(name) else None
        )

    def read_input(self, name: str) -> DataFrame:
        """Read a table from the input directory using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.input_dir}/{name}.parquet"
        )

    def read_input_or_empty(self, name: str) -> DataFrame:
        try:
            return self.read_input(name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.empty(name)

    def empty(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet()

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a log as a file stream over both the input directory and the lake."""
        # By default Spark would ignore a file that arrives with a timestamp over a week old.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
        # Use a glob so that the path can be a single file, a directory, or not exist yet.
        input_stream = reader.parquet(f"{self.input_dir}/{{{name}.parquet}}")
        return input_stream.unionByName(reader.parquet(f"{self.log_folder(name)}/*"))

    def log_folder(self, name: str) -> str:
        return f"{self.lake.root}/{name}.parquet"

    def last_log_id(self, name: str) -> int:
        """Return the maximum ID in a log, or 0 if the log is empty."""
        return self.read_or_empty(name).agg(F.max(LOG_ID_COLUMNS[name])).first()[0] or 0

    def append_to_log(self, name: str, df: DataFrame) -> None:
        """Append rows to a log, using a unique subdirectory to avoid concurrent write conflicts."""
        writer = df.to(self.empty(name).schema).write.options(
            **WRITE_OPTIONS["parquet"]
        )
        writer.parquet(f"{self.log_folder(name)}/{uuid.uuid4().hex}")

    def upsert_ledger(
        self, name: str, df: DataFrame, keys: DataFrame | None = None
    ) -> Change:
        """Build a change that adds rows to a ledger, replacing those matching ``keys`` if given."""
        current = self.read_or_empty(name)
        df = df.selectExpr(*current.columns)
        if not self.lake.has(name):
            unchanged = (
                current
                if keys is None
                else current.join(keys, keys.columns, "left_anti")
            )
            return Table(name).replace(df.unionByName(unchanged))
        if keys is None:
            return Table(name).append(df)
        # Pass only existing keys, so that the upsert becomes a plain append when none match.
        existing_keys = (
            current.join(keys, keys.columns, "left_semi")
            .select(keys.columns)
            .distinct()
        )
        return Table(name).upsert(df, existing_keys)

    def commit(self, *changes: Change) -> None:
        """Apply changes to the lake in a single commit."""
        self.lake.commit(*changes)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the committed table."""
        self.commit(table.replace(df))
        return self.lake.read(table.name)

    def commit_on_newest(self, build_changes: Callable[[], Sequence[Change]]) -> None:
        """Build changes from the latest snapshot and commit them, retrying on write conflicts."""
        for attempts_left in reversed(range(COMMIT_ATTEMPTS)):
            self.refresh()
            try:
                self.commit(*build_changes())
                return
            except ConcurrentModificationError:
                if not attempts_left:
                    raise
