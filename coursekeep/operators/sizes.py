"""Size checks that decide between a plain plan and one that splits hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursekeep.functions.outcomes import size_bytes
from coursekeep.session import materialize
from coursekeep.settings import HOT_KEY_ROWS, SMALL_INPUT_BYTES


def estimate_input_bytes(rows: DataFrame) -> int:
    """The size of all the files that a plan reads; sources of unknown size count as huge."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(rows: DataFrame, tasks: int = 1) -> bool:
    """Whether a plan reads so little that some tasks could hold all of it. Runs no job."""
    return estimate_input_bytes(rows) <= tasks * SMALL_INPUT_BYTES.get(
        rows.sparkSession
    )


def repartition_for_parsing(rows: DataFrame) -> DataFrame:
    """Deal rows that are costly to parse out evenly, if their files are too few for all cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if is_small(rows, cores) else rows


def with_size_stats(rows: DataFrame) -> DataFrame:
    """The same rows, stored if need be so that ``is_small`` sees their size, not their input's."""
    return rows if is_small(rows) else materialize(rows)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys with too much for one task, each with the number of ``shares`` that it needs.

    A row counts once, and once more for each kibibyte of any ``raw_payload``.
    """
    limit = HOT_KEY_ROWS.get(rows.sparkSession)
    weight = 1 + size_bytes() / 1024 if "raw_payload" in rows.columns else F.lit(1)
    needs = rows.groupBy(*keys).agg(F.ceil(F.sum(weight) / limit).alias("shares"))
    return materialize(needs.where("shares > 1"))
