"""Skew-tolerant deduplication, row numbering and window operations over ordered groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coursekeep.operators.joins import null_safe_join
from coursekeep.operators.sizes import find_hot_keys, is_small, with_size_stats
from coursekeep.session import materialize
from coursekeep.settings import HOT_KEY_ROWS

MAX_CHUNKS = 50_000


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Each task shuffles only its first row for a hot key."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("row_rank", rank).where("row_rank = 1").drop("row_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row of each group."""
    return keep_first(df, keys, [F.desc(column) for column in order_by])


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one arbitrary row per ID. This is cheaper than ``dropDuplicates`` for wide rows."""
    return keep_first(df, [id_column], [id_column])


def with_global_row_number(
    df: DataFrame, output_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number across the whole DataFrame.

    Each range partition is sorted and numbered, then offset by the row count of earlier partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_columns = {
        "chunk": F.spark_partition_id(),
        output_column: F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(index_columns))
    chunk_stats = indexed_df.groupBy("chunk").agg(
        F.count("*").alias("size"), F.max(output_column).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("chunk")) - F.col("last")
    with_offsets = indexed_df.join(
        F.broadcast(chunk_stats.select("chunk", offset.alias("shift"))), "chunk"
    )
    return with_offsets.withColumn(
        output_column, F.col(output_column) + F.col("shift")
    ).drop("chunk", "shift")


@dataclass(frozen=True)
class OrderedGroups:
    """Running sums and lag/lead within groups. ``order`` must have no ties within a group.

    A plain window processes a whole group in one task, so if any key is hot, all rows are
    range-partitioned into chunks. Windows then run within each chunk, and the values carried
    across chunk boundaries are computed from one summary row per chunk.
    """

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    chunked: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        df = with_size_stats(df)
        if is_small(df) or find_hot_keys(df, keys).isEmpty():
            return cls(df, keys, order_by)
        num_chunks = min(
            df.count() // HOT_KEY_ROWS.get(df.sparkSession) + 1, MAX_CHUNKS
        )
        partitioned_df = df.repartitionByRange(num_chunks, *keys, *order_by)
        chunked_df = materialize(
            partitioned_df.withColumn("chunk", F.spark_partition_id())
        )
        return cls(chunked_df, keys, order_by, chunked=True)

    @property
    def rows(self) -> DataFrame:
        return self.table.drop("chunk")

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, table=self.table.where(condition))

    def numbered(self, output_column: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.running_sum(output_column, F.lit(1))

    def running_sum(self, output_column: str, value: Column) -> OrderedGroups:
        """Add the running sum of a non-null numeric or boolean value, including the current row."""
        total = F.sum(value.cast("bigint"))
        df = self.table.withColumn(
            output_column, total.over(self._window.orderBy(*self.order))
        )
        if self.chunked:
            chunk_totals = self.table.groupBy(*self._window_keys).agg(
                total.alias("total")
            )
            preceding_total = F.sum("total").over(self._group.orderBy("chunk")) - F.col(
                "total"
            )
            df = self._with_carry(
                df,
                chunk_totals,
                preceding_total,
                {output_column: F.col("carry") + F.col(output_column)},
            )
        return replace(self, table=df)

    def size(self, output_column: str) -> OrderedGroups:
        """Add the number of rows in each row's group."""
        if not self.chunked:
            return replace(
                self,
                table=self.table.withColumn(
                    output_column, F.count("*").over(self._group)
                ),
            )
        chunk_counts = self.table.groupBy(*self._window_keys).count()
        group_size = F.sum("count").over(self._group)
        df = self._with_carry(
            self.table, chunk_counts, group_size, {output_column: F.col("carry")}
        )
        return replace(self, table=df)

    def preceding(
        self, output_column: str, column: str, num_rows: int
    ) -> OrderedGroups:
        """Add an array of a non-null column from up to ``num_rows`` earlier rows, nearest first."""
        return self._neighbours(output_column, column, num_rows, F.asc, F.max_by)

    def lag(self, output_column: str, column: str) -> OrderedGroups:
        """Add the previous row's value of a non-null column, or null for a group's first row."""
        return self.preceding(output_column, column, 1)._nearest(output_column)

    def lead(self, output_column: str, column: str) -> OrderedGroups:
        """Add the next row's value of a non-null column, or null for a group's last row."""
        return self._neighbours(output_column, column, 1, F.desc, F.min_by)._nearest(
            output_column
        )

    @property
    def _window_keys(self) -> list[str]:
        return [*self.keys, "chunk"] if self.chunked else list(self.keys)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._window_keys)

    @property
    def _group(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    def _nearest(self, column: str) -> OrderedGroups:
        return replace(self, table=self.table.withColumn(column, F.get(column, 0)))

    def _neighbours(
        self,
        output_column: str,
        column: str,
        num_rows: int,
        direction: Callable,
        last_row_agg: Callable,
    ) -> OrderedGroups:
        row_window = self._window.orderBy(*map(direction, self.order)).rowsBetween(
            -num_rows, -1
        )
        df = self.table.withColumn(
            output_column, F.reverse(F.collect_list(column).over(row_window))
        )
        if self.chunked:
            boundary_values = last_row_agg(
                F.concat(F.array(column), output_column), F.struct(*self.order)
            )
            chunk_boundaries = df.groupBy(*self._window_keys).agg(
                boundary_values.alias("edge")
            )
            chunk_window = self._group.orderBy(direction("chunk")).rowsBetween(
                -num_rows, -1
            )
            carry_values = F.flatten(
                F.reverse(F.collect_list("edge").over(chunk_window))
            )
            merged_values = F.slice(F.concat(output_column, "carry"), 1, num_rows)
            df = self._with_carry(
                df, chunk_boundaries, carry_values, {output_column: merged_values}
            )
        return replace(self, table=df)

    def _with_carry(
        self,
        df: DataFrame,
        chunk_summaries: DataFrame,
        carry: Column,
        updates: dict[str, Column],
    ) -> DataFrame:
        carry_df = chunk_summaries.select(*self._window_keys, carry.alias("carry"))
        return (
            null_safe_join(df, carry_df, self._window_keys)
            .withColumns(updates)
            .drop("carry")
        )
