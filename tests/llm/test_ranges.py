"""Test range boundaries, running totals and sampling against sequential reference results."""

import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from coursekeep.llm.ranges import RangeBoundaries, with_running_totals
from coursekeep.llm.sampling import balanced_sample
from tests.comparing import values


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8])
def test_range_lookup_matches_binary_search(spark, count):
    boundaries = RangeBoundaries([3 * i for i in range(count)], "BIGINT")
    ranges_df = spark.range(-2, 25).select(
        "id", boundaries.range_of(F.col("id")).alias("range")
    )
    assert dict(ranges_df.collect()) == {
        n: bisect_left(boundaries.keys, n) for n in range(-2, 25)
    }


def test_running_totals_carry_across_partitions_of_hot_key(many_tasks):
    rng = random.Random(1)
    sizes = {"hot": 400, None: 60, "single": 1}
    groups = {
        key: [rng.randrange(9) for _ in range(size)] for key, size in sizes.items()
    }
    rows = [
        (key, index, n)
        for key, numbers in groups.items()
        for index, n in enumerate(numbers)
    ]
    input_df = many_tasks.createDataFrame(
        rng.sample(rows, len(rows)), "key STRING, at INT, n INT"
    )

    result_df = with_running_totals(
        input_df, ["at"], {"total": F.col("n")}, within=["key"]
    )

    expected = [
        (key, *step) for key in groups for step in enumerate(accumulate(groups[key]))
    ]
    assert values(result_df, "key", "at", "total") == sorted(expected, key=repr)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    labels_df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 20 THEN 'rare' WHEN id < 4000 THEN 'common' END AS kind"
    )
    sample = values(balanced_sample(labels_df, ["kind"], 400), "id", "kind")

    counts = Counter(kind for _, kind in sample)
    assert counts.total() == 400 and counts["rare"] == 20
    assert abs(counts["common"] - counts[None]) < 80
    assert (
        values(balanced_sample(labels_df.repartition(3), ["kind"], 400), "id", "kind")
        == sample
    )
