"""Null-safe and skew-aware joins, and unions of DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursekeep.operators.sizes import find_hot_keys, is_small


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys."""
    key_aliases = {key: f"other_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    *,
    salt_by: Sequence[str],
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Join rows to a dimension table with one row per key, such as feeds or runs.

    Dimensions grow with the number of accounts, so they are broadcast only when small enough.
    Otherwise each hot key is salted by a hash of ``salt_by`` into as many buckets as it needs, and
    only the hot keys' dimension rows are replicated. Detecting hot keys requires an extra scan of
    the join keys in ``rows``.
    """
    apply_hint = hinted if may_broadcast else _hint_shuffle_hash_if_small
    if (may_broadcast and is_small(dimension)) or (
        hot_keys := find_hot_keys(rows, keys)
    ).isEmpty():
        return rows.join(apply_hint(dimension), keys, how)

    hot_keys = hinted(hot_keys)
    num_buckets = F.coalesce("shares", F.lit(1))
    salted_rows = rows.join(hot_keys, keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*salt_by), num_buckets)
    )
    salted_dimension = dimension.join(hot_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.join(apply_hint(salted_dimension), [*keys, "salt"], how).drop(
        "salt", "shares"
    )


def hint_sort_merge(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a table that grows with each load.

    Spark broadcasts tables whose files are small. However, repeated keys, such as those in a
    ledger, take many times their on-disk size in memory, and a broadcast collects them all on the
    driver.
    """
    return table.hint("merge")


def hinted(table: DataFrame) -> DataFrame:
    """Hint the cheapest join strategy for the table's size; hash joins avoid sorting payloads."""
    return F.broadcast(table) if is_small(table) else _hint_shuffle_hash_if_small(table)


def _hint_shuffle_hash_if_small(table: DataFrame) -> DataFrame:
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.hint("shuffle_hash") if is_small(table, num_partitions) else table
