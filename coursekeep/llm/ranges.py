"""Range partitioning for globally ordered operations, so no single task processes all rows."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursekeep.functions.common import bind_once
from coursekeep.operators.joins import null_safe_join
from coursekeep.session import materialize

SAMPLES_PER_RANGE = 200
MAX_SAMPLES = 1_000_000


def complex_literal(value: object, data_type: str) -> Column:
    """Build an array or struct as a single literal; ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, by binary search."""

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            acc
        )

    highest_bit = F.ceil(F.log2(F.size(sorted_array) + 1)).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)


@dataclass(frozen=True)
class RangeBoundaries:
    """Sorted boundary keys sampled from the data. Keys in range n exceed exactly n boundaries."""

    keys: list
    key_type: str

    @classmethod
    def sample(cls, df: DataFrame, key: Column) -> RangeBoundaries:
        """Estimate boundaries from sampled keys, targeting one range per shuffle partition."""
        num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fraction = min(
            1.0, min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES) / max(df.count(), 1)
        )
        sampled = df.sample(fraction=fraction, seed=0).select(key)
        keys = sorted(key for (key,) in sampled.collect() if key is not None)
        boundaries = {
            keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys
        }
        return cls(sorted(boundaries), sampled.dtypes[0][1])

    @property
    def array(self) -> Column:
        return complex_literal(self.keys, f"ARRAY<{self.key_type}>")

    def range_of(self, key: Column) -> Column:
        """Return the range index of a key. Null keys map to range 0."""
        return bind_once(key, lambda bound_key: count_below(self.array, bound_key))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per ``range``, so windows over it need no extra shuffle."""
        return df.repartitionById(len(self.keys) + 1, "range")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    Rows are range-partitioned, so a skewed group is spread across many tasks. At most one group
    continues into each range, so the carry-over table has at most one row per shuffle partition.
    """
    partitioned = df.repartitionByRange(*within, *order_by)
    with_range_ids = materialize(
        partitioned.withColumn("range", F.spark_partition_id())
    )
    keys = [*within, "range"]
    start = Window.unboundedPreceding
    preceding_window = (
        Window.partitionBy(*within).orderBy("range").rowsBetween(start, -1)
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(start, Window.currentRow)
    )

    offset_cols = {name: f"{name}_carried" for name in totals}
    range_offsets = (
        with_range_ids.groupBy(*keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *keys,
            *(
                F.sum(name).over(preceding_window).alias(offset_cols[name])
                for name in totals
            ),
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    running_totals = {
        name: F.sum(value).over(running_window) + F.zeroifnull(offset_cols[name])
        for name, value in totals.items()
    }
    joined = null_safe_join(with_range_ids, F.broadcast(range_offsets), keys, "left")
    return joined.withColumns(running_totals).drop("range", *offset_cols.values())
