"""Size-limited sampling of labelled rows for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursekeep.operators.joins import lookup
from coursekeep.session import materialize


def balanced_sample(
    labels: DataFrame, class_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Return a roughly class-balanced sample of up to ``max_rows``, keeping rare classes in full.

    Sampling is hash-based, so the result doesn't depend on row order or partitioning.
    """
    rows = labels.select(
        F.struct("*").alias("row"), F.struct(*class_cols).alias("class")
    )
    with_counts = lookup(
        rows, materialize(rows.groupBy("class").count()), ["class"], salt_by=["row"]
    )
    # Estimate each row's rank in a random permutation of its class.
    rank = F.pmod(F.xxhash64("row"), F.lit(2**52)) / 2**52 * F.col("count")
    sampled = with_counts.select("row", rank.alias("place")).where(
        F.col("place") < max_rows
    )
    return materialize(sampled.orderBy("place", "row").limit(max_rows).select("row.*"))
