"""Incremental logging of fetch attempts to the lake."""

from __future__ import annotations

import threading
import time
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursekeep.functions.times import timestamp_literal, seconds_between
from coursekeep.operators.joins import lookup
from coursekeep.schemas import LOG_ID_COLUMNS, RUN_KEY
from coursekeep.sources.file_system import FileSystem
from coursekeep.sources.workspace import Workspace

IDS_PER_FETCH = 2**40
# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


class AttemptLog:
    """Logs fetch attempts for the given runs, assigning IDs and timestamps relative to ``now``.

    If the runs already have logged attempts, timestamps are offset so that new attempts sort last.
    """

    def __init__(
        self,
        tables: Workspace,
        name: str,
        time_column: str,
        runs: DataFrame,
        now: datetime,
    ) -> None:
        self._tables = tables
        self._name = name
        self._time_column = time_column
        self._next_id = self._reserve_ids()
        self._numbering = threading.Lock()

        recent_attempts = tables.read_or_empty(name).where(
            F.col(time_column) >= timestamp_literal(now)
        )
        run_attempts = lookup(
            recent_attempts.select(*RUN_KEY, time_column),
            runs.select(RUN_KEY),
            RUN_KEY,
            salt_by=[time_column],
        )
        (offset_seconds,) = run_attempts.agg(
            seconds_between(timestamp_literal(now), F.max(time_column))
        ).first()
        # Adding the attempt number prevents ties within a request, even if an executor clock lags.
        elapsed = F.greatest(F.col("tried_at") - time.time_ns() // 1000, F.lit(0))
        micros = elapsed + F.col("attempt") + int((offset_seconds or 0) * 1_000_000)
        self._clock = F.timestamp_add("MICROSECOND", micros, timestamp_literal(now))

    def record(self, attempts: DataFrame) -> None:
        """Append materialized attempts from ``remote.execute_requests`` to the log."""
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        partition_id = F.spark_partition_id()
        indexed = attempts.withColumns({"row": row_index, "part": partition_id})
        max_rows, num_partitions = indexed.agg(
            F.max("row") + 1, F.max("part") + 1
        ).first()
        if not max_rows:
            return
        with self._numbering:
            first_id, self._next_id = (
                self._next_id,
                self._next_id + max_rows * num_partitions,
            )
        log_columns = {
            LOG_ID_COLUMNS[self._name]: F.col("row") * num_partitions
            + F.col("part")
            + first_id,
            self._time_column: self._clock,
        }
        self._tables.append_to_log(self._name, indexed.withColumns(log_columns))

    def _reserve_ids(self) -> int:
        """Reserve a block of IDs above all existing ones and return its first ID.

        A marker file claims the block, which prevents ID collisions between fetches.
        """
        marker_dir = f"{self._tables.lake.root}/_ids/{self._name}"
        file_system = FileSystem(self._tables.spark, marker_dir)
        last_id = self._tables.last_log_id(self._name)
        blocks = count(max(last_id, 0) // IDS_PER_FETCH + 1)
        return IDS_PER_FETCH * next(
            n for n in blocks if file_system.create(f"{marker_dir}/{n}", "")
        )
