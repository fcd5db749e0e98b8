"""Transitive closure with shortest-path distances for multiple directed graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursekeep.operators.joins import lookup, union_all
from coursekeep.session import materialize

# Each iteration uses the largest stride that builds at most about this many paths per known pair.
PATHS_PER_PAIR = 8


def shortest_distances(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every reachable ``target``.

    ``graph_keys`` are the columns that identify a graph. Any shortest path longer than the current
    depth passes through a node at exactly that depth, so only those frontier pairs are extended.
    With low fan-out they are extended by all known pairs, which doubles the depth, so a chain of n
    edges takes log n iterations. With high fan-out that would produce many duplicate pairs, so the
    stride shrinks, down to a single edge. Each iteration materializes only its new pairs.
    """
    pair_keys = [*graph_keys, "source", "target"]
    distance = F.col("distance")
    direct_pairs = (
        edges.select(pair_keys)
        .distinct()
        .withColumn("distance", F.lit(1).cast("bigint"))
    )
    steps, depth = [materialize(direct_pairs)], 1
    while fan_out := _max_frontier_size(
        frontier := steps[-1].where(distance == depth), graph_keys
    ):
        known_pairs = union_all(*steps)
        stride = max(min(depth, depth * PATHS_PER_PAIR // fan_out), 1)
        prefixes = frontier.select(*graph_keys, "source", F.col("target").alias("via"))
        suffixes = known_pairs.where(distance <= stride).select(
            *graph_keys,
            F.col("source").alias("via"),
            "target",
            (distance + depth).alias("distance"),
        )
        paths = lookup(prefixes, suffixes, [*graph_keys, "via"], salt_by=["source"])
        shortest_paths = paths.groupBy(pair_keys).agg(F.min(distance).alias("distance"))
        steps.append(
            materialize(shortest_paths.join(known_pairs, pair_keys, "left_anti"))
        )
        depth += stride
    return union_all(*steps)


def _max_frontier_size(frontier: DataFrame, graph_keys: Sequence[str]) -> int:
    """Return the maximum number of frontier targets per source, which bounds duplicate pairs."""
    (max_size,) = (
        frontier.groupBy(*graph_keys, "source").count().agg(F.max("count")).first()
    )
    return max_size or 0
