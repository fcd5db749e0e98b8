"""Jaccard similarity and exact similarity joins on sets of hashes, without Python UDFs."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursekeep.functions.common import bind_once
from coursekeep.operators.joins import lookup
from coursekeep.session import materialize

# Posting lists with more entries than this are split across multiple tasks.
ENTRIES_PER_BLOCK = 1024

# Set and item tables are ten times larger in memory than on disk, too large to broadcast.
_shuffled_lookup = partial(lookup, may_broadcast=False)


def validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError("A similarity threshold must be above 0 and at most 1")


def length_partition(size: Column, threshold: float) -> Column:
    """Map a set size to a partition so similar sets fall in the same or adjacent partitions."""
    validate_threshold(threshold)
    # The epsilon stops rounding errors from separating sizes whose ratio equals the threshold.
    return F.floor(
        F.log(F.greatest(size, F.lit(1))) / (1e-6 - math.log(threshold))
    ).cast("int")


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their size ratio is below ``threshold``.

    The intersection is not computed for pruned pairs. Two empty sets have similarity 1.
    """
    sizes = F.size(left), F.size(right)
    partitions = [length_partition(size, threshold) for size in sizes]
    overlap = F.size(F.array_intersect(left, right))
    return (
        F.when(F.greatest(*sizes) == 0, 1.0)
        .when(F.abs(partitions[0] - partitions[1]) > 1, 0.0)
        .when(F.least(*sizes) / F.greatest(*sizes) < threshold, 0.0)
        .otherwise(
            bind_once(overlap, lambda count: count / (sizes[0] + sizes[1] - count))
        )
    )


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the (left_id, right_id) pairs whose Jaccard similarity meets ``threshold``.

    The score is computed on the full sets (doc_id, items) and added as a ``similarity`` column.
    """
    for side, other_side in (("left", "right"), ("right", "left")):
        side_sets = sets.select(
            F.col("doc_id").alias(f"{side}_id"), F.col("items").alias(side)
        )
        pairs = _shuffled_lookup(
            pairs, side_sets, [f"{side}_id"], salt_by=[f"{other_side}_id"]
        )
    similarity = pruned_jaccard(F.col("left"), F.col("right"), threshold)
    scored_pairs = materialize(
        pairs.withColumn("similarity", similarity).drop("left", "right")
    )
    return scored_pairs.where(F.col("similarity") >= threshold)


def find_cross_group_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Find cross-group candidate pairs among sets (doc_id, group, items), with no false negatives.

    Returns left_id, right_id, left_group and right_group. Two sets are paired only if they share
    one of their rarest items (prefix filter), are in the same or adjacent length partitions (length
    filter) and have enough items remaining (positional filter). The largest group in a posting list
    is excluded from the probe side, so its members are never joined with each other.
    """
    entries = _build_prefix_index(sets, threshold)
    posting_stats = (
        entries.groupBy("item", "group")
        .count()
        .groupBy("item")
        .agg(
            F.max_by("group", F.struct("count", "group")).alias("main_group"),
            F.count("*").alias("groups"),
            F.ceil(F.sum("count") / ENTRIES_PER_BLOCK).alias("blocks"),
        )
    )
    postings = lookup(
        entries,
        materialize(posting_stats.where("groups > 1")),
        ["item"],
        salt_by=["doc_id"],
    )
    partition = length_partition(F.col("size"), threshold)
    is_main = (F.col("group") == F.col("main_group")).alias("is_main")
    entry = F.struct("doc_id", "group", "size", "remaining", is_main)

    indexed = postings.select(
        "item",
        partition.alias("partition"),
        F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"),
        entry.alias("right"),
    )
    probes = (
        postings.where("group != main_group")
        .withColumn("partition", F.explode(F.sequence(partition - 1, partition + 1)))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("item", "partition", "block", entry.alias("left"))
    )
    max_overlap = F.least("left.remaining", "right.remaining")
    min_union_size = F.col("left.size") + F.col("right.size") - max_overlap
    return (
        probes.join(indexed, ["item", "partition", "block"])
        .where(F.col("right.is_main") | (F.col("left.group") < F.col("right.group")))
        .where(max_overlap / min_union_size >= threshold)
        .select("left.doc_id", "right.doc_id", "left.group", "right.group")
        .toDF("left_id", "right_id", "left_group", "right_group")
        .distinct()
    )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index the items that could be a set's rarest match with a similar set in another group.

    ``remaining`` counts the set's items from this one onward, ordered rarest first. Items that
    occur in only one group can't match across groups, so a set with many of them has no entries.
    """
    items = sets.select(
        "doc_id",
        "group",
        F.size("items").alias("size"),
        F.explode("items").alias("item"),
    )
    item_stats = items.groupBy("item").agg(
        F.count("*").alias("holders"),
        (F.min("group") < F.max("group")).alias("crosses"),
    )
    cross_group_counts = materialize(item_stats.where("crosses").drop("crosses"))
    shared_items = _shuffled_lookup(
        items, cross_group_counts, ["item"], salt_by=["doc_id"]
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "item")
    return materialize(
        shared_items.withColumn(
            "remaining", F.least(F.dense_rank().over(frequency_window), "size")
        )
        .where(F.col("remaining") / F.col("size") >= threshold)
        .select("item", "doc_id", "group", "size", "remaining")
    )
