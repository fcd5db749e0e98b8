"""Index of the date partitions that contain each run's rows.

A late-arriving response can change a run's start time, and therefore its partition date. A narrow
table with one row per run and date lets jobs find a run's partitions without a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursekeep.functions.times import local_date
from coursekeep.operators.joins import hinted, lookup
from coursekeep.operators.sizes import with_size_stats
from coursekeep.settings import TIME_ZONE
from coursekeep.sources.lake import Change, Table
from coursekeep.sources.workspace import Workspace


@dataclass(frozen=True)
class RunDateIndex:
    """An index table of every ``ingestion_date`` that each ``key`` has been stored under."""

    name: str
    key: list[str]

    def note(self, tables: Workspace, df: DataFrame) -> Change:
        """Build the index upsert to commit together with the rows in ``df``."""
        dates = df.select(*self.key, "ingestion_date").distinct()
        return Table(self.name, ("unix_date(ingestion_date) AS epoch_day",)).upsert(
            dates, dates
        )

    def under_every_date(
        self, tables: Workspace, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Pair each row's key with its ingestion date and every other date indexed for its run."""
        keys = df.select(*key_columns, "ingestion_date")
        if (index_df := tables.stored(self.name)) is None:
            return keys
        current_dates = with_size_stats(keys.select(index_df.columns).distinct())
        previous_dates = index_df.join(
            hinted(current_dates), self.key, "left_semi"
        ).subtract(current_dates)
        previous_keys = lookup(
            keys.drop("ingestion_date"),
            with_size_stats(previous_dates),
            self.key,
            salt_by=key_columns,
        )
        return keys.unionByName(previous_keys)

    def dated(
        self, tables: Workspace, df: DataFrame, timestamp_column: str
    ) -> DataFrame:
        """Add ``ingestion_date``: the run's earliest indexed date, else its earliest row's date."""
        first_date = local_date(F.min(timestamp_column), TIME_ZONE.get(tables.spark))
        runs = with_size_stats(
            df.groupBy(self.key).agg(first_date.alias("ingestion_date"))
        )
        if (index_df := tables.stored(self.name)) is not None:
            index_df = index_df.join(hinted(runs), self.key, "left_semi")
            indexed_dates = index_df.groupBy(self.key).agg(
                F.min("ingestion_date").alias("known")
            )
            ingestion_date = F.coalesce("known", "ingestion_date").alias(
                "ingestion_date"
            )
            runs = with_size_stats(
                runs.join(indexed_dates, self.key, "left").select(
                    *self.key, ingestion_date
                )
            )
        return lookup(df, runs, self.key, salt_by=[timestamp_column])
