"""Sort-based exact deduplication using only DataFrame functions.

Texts are range-partitioned by their normalised bytes using sampled boundaries. Each range is
sorted, spilling to disk if needed, and each row is compared in full with the previous one, so
equality never depends on a hash.

A range boundary consists of a text prefix, a hash of the full text and a hash of the id. This keeps
boundaries short, avoids skew from common prefixes and spreads large duplicate groups across ranges.
The first rows of runs split by a boundary are sorted and compared again in a second pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursekeep.functions.common import bind_once
from coursekeep.functions.text import or_empty
from coursekeep.llm.ranges import RangeBoundaries
from coursekeep.session import materialize

WHITE_SPACE = " \n\t\v\f\r"
RANGE_BOUNDARY_BYTES = 24


def find_exact_duplicates(
    docs: DataFrame, *, prefer_longest: bool = False
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the normalised text's text_sha256 for each row.

    Texts are duplicates if they match after removing ASCII whitespace. The smallest doc_id is kept.
    With ``prefer_longest``, the text with the most code points is kept and doc_id breaks ties.

    Null text is treated as empty, and all empty texts form one group. Texts are never truncated.
    Null doc_ids sort last. Duplicate rows are all returned and counted, and at most one is kept.
    Other columns are ignored, and empty input produces empty output.
    """
    grouped = _group_duplicates(
        docs.select("doc_id", "text"), F.sha2("content", 256), prefer_longest
    )
    return grouped.withColumnRenamed("carried", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, *, prefer_longest: bool = False
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    return (
        _group_duplicates(docs, F.col("row"), prefer_longest)
        .where("kept")
        .select("carried.*")
    )


def normalised_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes with ASCII whitespace removed."""
    whitespace_chars = map(F.lit, WHITE_SPACE)
    return reduce(F.replace, whitespace_chars, or_empty(text)).cast("binary")


def _group_duplicates(
    docs: DataFrame, carried: Column, prefer_longest: bool
) -> DataFrame:
    """Flag duplicates and pass through ``carried``, an expression on ``row`` or ``content``."""
    content_key = bind_once(normalised_bytes("text"), _place)
    boundaries = RangeBoundaries.sample(docs, _sort_key(content_key, "doc_id"))
    rows = docs.select(F.struct("*").alias("row"), content_key.alias("place"))
    sort_key = _sort_key(F.col("place"), "row.doc_id")
    partitioned = boundaries.deal(
        rows.withColumn("range", boundaries.range_of(sort_key))
    )

    lower, upper = (
        F.get(boundaries.array, F.col("range") + offset) for offset in (-1, 0)
    )
    is_split = F.startswith(lower, "place") | F.startswith(upper, "place")
    split_run_head = F.when(
        F.col("kept") & is_split, F.struct("place", "doc_id", "row.text")
    )
    runs = materialize(
        _sort_into_runs(partitioned, "range", prefer_longest)
        .withColumns({"cut_leader": split_run_head, "carried": carried})
        .select("range", "run", "doc_id", "kept", "cut_leader", "carried")
        .withColumns(_run_totals("range", F.lit(1)))
    )

    # Safe to broadcast: each boundary splits one group, so there are about two rows per range.
    merged_runs = F.broadcast(materialize(_merge_split_runs(runs, prefer_longest)))
    return runs.join(merged_runs, ["range", "run"], "left").select(
        "doc_id",
        F.nvl2("whole", "whole.keep_id", "keep_id").alias("keep_id"),
        F.coalesce("whole.group_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("whole.kept", F.lit(True))).alias("kept"),
        "carried",
    )


def _place(content: Column) -> Column:
    """Build a short key that is identical for equal content and sorts by the content's prefix."""
    prefix = F.hex(F.substring(content, 1, RANGE_BOUNDARY_BYTES))
    return F.concat(prefix, F.lit(" "), F.hex(F.xxhash64(content)), F.lit(" "))


def _sort_key(place: Column, doc_id: str) -> Column:
    return F.concat(place, F.hex(F.xxhash64(doc_id)))


def _sort_into_runs(
    rows: DataFrame, partition_col: str, prefer_longest: bool
) -> DataFrame:
    """Sort each partition, number each ``run`` of equal content and mark its first row ``kept``."""
    sort_keys = {
        "content": normalised_bytes("row.text"),
        "merit": F.length(or_empty("row.text")) if prefer_longest else F.lit(0),
        "doc_id": F.col("row.doc_id"),
    }
    order = ["content", F.desc("merit"), F.asc_nulls_last("doc_id")]
    window = Window.partitionBy(partition_col).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumns(sort_keys)
        .withColumn("kept", ~F.equal_null("content", F.lag("content").over(window)))
        .withColumn("run", F.count_if("kept").over(cumulative_window))
    )


def _run_totals(partition_col: str, size: Column) -> dict[str, Column]:
    run_window = Window.partitionBy(partition_col, "run")
    return {
        "keep_id": F.max(F.when(F.col("kept"), F.col("doc_id"))).over(run_window),
        "group_size": F.sum(size).over(run_window),
    }


def _merge_split_runs(runs: DataFrame, prefer_longest: bool) -> DataFrame:
    """Merge runs split by a range boundary and return their group-level results in ``whole``."""
    run_heads = runs.where("cut_leader IS NOT NULL").select(
        "range",
        F.col("run").alias("cut_run"),
        F.col("group_size").alias("run_size"),
        "doc_id",
        "cut_leader.place",
        F.col("cut_leader").alias("row"),
    )
    groups = _sort_into_runs(run_heads, "place", prefer_longest)
    return groups.withColumns(_run_totals("place", F.col("run_size"))).select(
        "range",
        F.col("cut_run").alias("run"),
        F.struct("keep_id", "group_size", "kept").alias("whole"),
    )
