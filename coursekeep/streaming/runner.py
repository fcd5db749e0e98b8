"""Run streaming queries that write to the lake."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from coursekeep.operators.joins import lookup
from coursekeep.session import materialize, short_lived_steps
from coursekeep.sources.lake import Change, Table
from coursekeep.sources.workspace import Workspace


def run_stream(
    tables: Workspace,
    stream: DataFrame,
    process_batch: Callable[[Workspace, DataFrame, int], None],
    target_table: Table,
    interval: str | None,
) -> DataFrame:
    """Run ``process_batch`` on each micro-batch and return the target table.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped. Otherwise it
    processes the available data and exits. The next call resumes from a checkpoint in the lake.
    """

    def refresh_and_process(batch: DataFrame, batch_id: int) -> None:
        tables.refresh()
        with short_lived_steps(tables.spark):
            process_batch(tables, batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.trigger(**trigger).foreachBatch(refresh_and_process)
    query = writer.start(
        checkpointLocation=f"{tables.lake.root}/_streams/{target_table.name}"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not tables.lake.has(target_table.name):
        process_batch(
            tables, tables.spark.createDataFrame([], stream.schema).limit(0), 0
        )
    return tables.lake.read(target_table.name)


@dataclass(frozen=True)
class Rollup:
    """An incremental two-stage aggregation that tolerates duplicate and out-of-order rows.

    ``merges`` reduce a group's rows with the same ``part_key``, such as a page's writes, to one
    partial aggregate with the same columns. This spreads a skewed group across all tasks. Partial
    aggregates are stored with the same partitioning as the totals.
    """

    totals: Table
    group_key: list[str]
    part_key: list[str]
    merges: list[Column]
    aggregates: list[Column]

    def changes(self, tables: Workspace, batch: DataFrame) -> list[Change]:
        """Build upserts that merge a batch into the partial aggregates and update affected totals."""
        partials_table = Table(f"{self.totals.name}_parts", self.totals.partition_by)
        partials = self._merged(batch)
        affected_groups = partials.select(self.group_key).distinct()
        partitions = affected_groups.selectExpr(*partials_table.partition_by)
        if (
            stored := tables.stored_partitions(partials_table.name, partitions)
        ) is not None:
            existing_partials = lookup(
                stored, affected_groups, self.group_key, salt_by=self.part_key
            )
            partials = self._merged(partials.unionByName(existing_partials))
        totals = partials.groupBy(self.group_key).agg(*self.aggregates)
        return [
            partials_table.upsert(partials, affected_groups),
            self.totals.upsert(totals, affected_groups),
        ]

    def _merged(self, df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy(*self.group_key, *self.part_key).agg(*self.merges)
        )
