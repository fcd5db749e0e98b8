"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursekeep.llm.batches import Batches, map_batches
from coursekeep.operators.joins import lookup
from coursekeep.session import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest id in its ``component``.

    Each task contracts its edges into star graphs. A node that appears in several stars connects
    their centres, and those edges form the next, smaller graph. Edges are partitioned by one
    endpoint, chosen by a new hash on each iteration, so even a long path shrinks by a constant
    factor per level. The edges of a high-degree node are spread across many tasks.
    """
    edges = edges.toDF("one", "other")
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        endpoint_hashes = [
            F.xxhash64(F.lit(len(levels)), endpoint) for endpoint in edges.columns
        ]
        partitioned = edges.repartitionByRange(
            F.least(*endpoint_hashes), F.greatest(*endpoint_hashes)
        )
        stars = map_batches(
            partitioned, _merge_into_stars, "node BIGINT, centre BIGINT"
        )
        nodes = materialize(
            stars.groupBy("node").agg(
                F.min("centre").alias("component"),
                F.collect_set("centre").alias("centres"),
            )
        )
        levels.append(nodes.select("node", "component"))
        edges = nodes.select("component", F.explode("centres")).toDF("one", "other")
        edges = edges.where("one != other")

    labels = levels.pop()
    while levels:
        labels = materialize(relabel_components(levels.pop(), labels))
    return labels


def relabel_components(df: DataFrame, merged_labels: DataFrame) -> DataFrame:
    """Replace each ``component`` that is a ``node`` in ``merged_labels`` with that node's label."""
    mapping = merged_labels.selectExpr("node AS component", "component AS renamed")
    joined = lookup(df, mapping, ["component"], salt_by=["node"], how="left")
    return joined.withColumn("component", F.coalesce("renamed", "component")).select(
        df.columns
    )


def _merge_into_stars(batches: Batches) -> Batches:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(
            np.stack([col.to_numpy() for col in batch.columns]).astype(np.int64)
        )
        if sum(chunk.shape[1] for chunk in edge_buffer) >= MAX_EDGES_IN_MEMORY:
            yield _union_find(np.hstack(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _union_find(np.hstack(edge_buffer))


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Run vectorised union-find: link each root to its smallest neighbour, then compress paths."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    return pa.record_batch({"node": nodes, "centre": nodes[parents]})
