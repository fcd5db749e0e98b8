"""Compare skew-handling operators with sequential implementations on skewed random data."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from coursekeep.operators.closure import shortest_distances
from coursekeep.operators.joins import lookup
from coursekeep.operators.ordering import OrderedGroups, with_global_row_number
from coursekeep.operators.walk import find_reachable_requests
from coursekeep.session import materialize
from tests.comparing import values


def table(session, rows, schema):
    return materialize(session.createDataFrame(rows, schema))


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_ordered_groups_chunks_skewed_group_with_exact_results(as_if_huge):
    rng = random.Random(1)
    sizes = {"hot": 500, None: 90, "pair": 2, "single": 1}
    groups = {
        key: [rng.randrange(9) for _ in range(size)] for key, size in sizes.items()
    }
    rows = [
        (key, index, n)
        for key, numbers in groups.items()
        for index, n in enumerate(numbers)
    ]
    unordered_df = table(
        as_if_huge, rng.sample(rows, len(rows)), "key STRING, place INT, n INT"
    )

    ordered = OrderedGroups.of(unordered_df, ["key"], ["place"])
    result = ordered.running_sum("total", F.col("n")).preceding("earlier", "n", 60)
    result = result.lead("after", "n").size("size")

    assert ordered.table.groupBy("chunk").count().agg(F.max("count")).first()[0] < 100
    expected = [
        (
            key,
            index,
            total,
            numbers[:index][::-1][:60],
            [*numbers, None][index + 1],
            len(numbers),
        )
        for key, numbers in groups.items()
        for index, total in enumerate(accumulate(numbers))
    ]
    actual = values(result.rows, "key", "place", "total", "earlier", "after", "size")
    assert actual == sorted(expected, key=repr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_salts_hot_key_and_matches_plain_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.coursekeep.smallInputBytes", "0")
    session.conf.set("spark.coursekeep.hotKeyRows", "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    keys = ["hot"] * 900 + ["cold", "unknown", None] * 10
    fact_df = table(session, list(enumerate(keys)), "id INT, key STRING")
    dim_df = table(
        session, [("hot", "H"), ("cold", "C"), ("idle", "I")], "key STRING, name STRING"
    )

    joined_df = lookup(fact_df, dim_df, ["key"], salt_by=["id"], how=how)

    assert values(joined_df, "id", "name") == values(
        fact_df.join(dim_df, "key", how), "id", "name"
    )
    assert get_max_partition_size(joined_df) < 450


@pytest.mark.parametrize("block_size", [4, 64, 4096])
def test_reachable_requests_match_sequential_traversal(spark, block_size):
    rng = random.Random(block_size)
    chains = {
        "long": {offset: offset + 1 for offset in range(700)},
        "braided": {offset: offset + rng.randint(1, 9) for offset in range(400)},
        "broken": {offset: offset + 5 for offset in range(0, 400, 5) if offset != 200},
        "leaping": {0: 10**15, 10**15: 10**15 + 1, 7: 8},
        None: {0: 70},
        "empty": {},
    }
    rows = [(name, *link) for name, links in chains.items() for link in links.items()]
    links_df = table(
        spark, rows, "chain STRING, page_offset BIGINT, next_offset BIGINT"
    )
    starts_df = table(
        spark, [(name, 0) for name in chains], "chain STRING, page_offset BIGINT"
    )

    def traverse_chain(name, offset=0):
        while offset is not None:
            yield name, offset
            offset = chains[name].get(offset)

    reachable_df = find_reachable_requests(links_df, starts_df, 10**15, block_size)
    expected = [request for name in chains for request in traverse_chain(name)]
    assert values(reachable_df, "chain", "page_offset") == sorted(expected, key=repr)


@pytest.mark.parametrize("shape", ["chain", "ring", "bushy"])
def test_shortest_distances_match_breadth_first_search(spark, shape):
    rng = random.Random(2)
    edges = {
        "chain": [(node, node + 1) for node in range(70)],
        "ring": [(node, (node + 1) % 11) for node in range(11)] + [(3, 3), (3, 3)],
        "bushy": [(rng.randrange(80), rng.randrange(80)) for _ in range(300)],
    }[shape]

    def bfs(source):
        distances, frontier = {}, {source}
        for distance in range(1, len(edges) + 1):
            frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
            distances |= dict.fromkeys(frontier, distance)
        return [
            ("a", source, target, distance) for target, distance in distances.items()
        ]

    rows = [("a", *edge) for edge in edges] + [("b", 1, 0)]
    result_df = shortest_distances(
        table(spark, rows, "graph STRING, source INT, target INT"), ["graph"]
    )
    expected = [row for source in range(80) for row in bfs(source)] + [("b", 1, 0, 1)]
    assert values(result_df, "graph", "source", "target", "distance") == sorted(
        expected, key=repr
    )


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = random.Random(1).sample(range(10_000), 500)
    df = table(session, [(key,) for key in [*keys, None]], "key INT")

    numbered_df = with_global_row_number(df, "number", ["key"])
    assert sorted(values(numbered_df, "number", "key")) == list(
        enumerate([None, *sorted(keys)], 1)
    )
    assert with_global_row_number(df.where("key < 0"), "number", ["key"]).isEmpty()
