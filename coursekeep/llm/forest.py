"""A random forest trained with MLlib and evaluated as a column expression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursekeep.functions.common import bind_once
from coursekeep.llm.ranges import complex_literal

_NODES_SCHEMA = (
    "ARRAY<STRUCT<feature: INT, threshold: DOUBLE, low: INT, high: INT, share: DOUBLE>>"
)
# Matches split and leaf lines in MLlib's debug string, which lists nodes in depth-first order.
_SPLIT_OR_LEAF = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """Trees as a flat node list. Leaves point to themselves; ``share`` is their positive rate."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(cls, examples: DataFrame, *, trees: int, depth: int) -> Forest:
        """Fit on rows with an array of ``features`` and a boolean ``label``.

        Regression on 0/1 labels splits like Gini impurity and stores positive rates in the leaves.
        """
        train_df = examples.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("label").cast("double"),
        )
        model = RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=0).fit(
            train_df
        )
        nodes: list[dict] = []
        lines = iter(_SPLIT_OR_LEAF.findall(model.toDebugString))
        return cls(nodes, [_parse_tree(lines, nodes) for _ in range(trees)], depth)

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over all trees."""
        nodes = complex_literal(self.nodes, _NODES_SCHEMA)

        def average_predictions(values: Column) -> Column:
            def descend(node_index: Column, _: Column) -> Column:
                goes_left = (
                    values[nodes[node_index]["feature"]]
                    <= nodes[node_index]["threshold"]
                )
                return F.when(goes_left, nodes[node_index]["low"]).otherwise(
                    nodes[node_index]["high"]
                )

            def add_tree_prediction(acc: Column, root: Column) -> Column:
                leaf = F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
                return acc + nodes[leaf]["share"]

            roots = complex_literal(self.roots, "ARRAY<INT>")
            return F.aggregate(roots, F.lit(0.0), add_tree_prediction) / len(self.roots)

        return bind_once(features, average_predictions)


def _parse_tree(lines: Iterator[tuple[str, str, str]], nodes: list[dict]) -> int:
    """Parse the next tree, append it to ``nodes`` and return the index of its root."""
    (feature, threshold, prediction), index = next(lines), len(nodes)
    nodes.append({"feature": 0, "threshold": 0.0, "low": index, "high": index})
    if prediction:
        nodes[index]["share"] = float(prediction)
    else:
        left = _parse_tree(lines, nodes)
        right = _parse_tree(lines, nodes)
        nodes[index].update(
            feature=int(feature), threshold=float(threshold), low=left, high=right
        )
    return index
