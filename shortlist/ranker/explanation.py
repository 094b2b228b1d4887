"""Feature attribution based on each offer's decision paths through the trees.

A split node's value is the mean leaf value of the background offers that reach it. The change in
value from parent to child is attributed to the parent's split feature, so the contributions and
the root values sum to the score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shortlist.ranker.model import RankerModel
from shortlist.ranker.scoring import Tree, as_lists


class Explainer:
    """Explains a model's scores relative to prepared background offers, which are read once."""

    def __init__(
        self, model: RankerModel, background_df: DataFrame, features: Sequence[str]
    ) -> None:
        self._scorer = model.scorer
        trees = [
            sorted(tree, key=lambda node: node.node_no) for tree in model.trees.values()
        ]
        visits = self._visits(background_df, [len(tree) for tree in trees])
        values_by_tree = [*map(_compute_node_values, trees, visits)]
        self.base_score = sum(node_values[1] for node_values in values_by_tree)
        self._credits = [
            _compute_path_contributions(*pair, list(features))
            for pair in zip(trees, values_by_tree)
        ]

    def contributions(self, offers_df: DataFrame) -> Column:
        """Return an array of feature contributions per prepared offer, relative to ``base_score``."""

        @arrow_udf("array<double>")
        def explain(*columns: pa.Array) -> pa.Array:
            contribs_and_leaves = zip(self._credits, self._scorer.leaves(columns))
            return as_lists(
                sum(
                    contribs.take(leaf_indices, axis=0)
                    for contribs, leaf_indices in contribs_and_leaves
                ).T
            )

        return explain(*self._scorer.inputs(offers_df))

    def _visits(self, offers_df: DataFrame, tree_sizes: list[int]) -> list[np.ndarray]:
        """Count the offers ending at each node, per tree. Model size bounds the collected data."""
        scorer = self._scorer
        offsets = np.cumsum([0, *tree_sizes])

        def count_leaf_visits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(offsets[-1], np.int64)
            for batch in batches:
                for offset, leaf_indices in zip(offsets, scorer.leaves(batch.columns)):
                    np.add.at(counts, offset + leaf_indices, 1)
            yield pa.record_batch(
                {"node": np.flatnonzero(counts), "offers": counts[counts > 0]}
            )

        input_cols = [
            column.alias(f"input_{n}")
            for n, column in enumerate(scorer.inputs(offers_df))
        ]
        partition_counts_df = offers_df.select(*input_cols).mapInArrow(
            count_leaf_visits, "node long, offers long"
        )
        totals = (
            partition_counts_df.groupBy("node")
            .agg(F.sum("offers").alias("offers"))
            .toArrow()
        )
        visits = np.zeros(offsets[-1])
        visits[totals["node"].to_numpy()] = totals["offers"].to_numpy()
        return np.split(visits, offsets[1:-1])


def _compute_node_values(tree: Tree, visits: np.ndarray) -> dict[int, float]:
    """Compute each node's value. Unvisited splits inherit their parent's value (0 for the root)."""
    sums = {node.node_no: np.zeros(2) for node in tree} | {0: np.zeros(2)}
    for node, offer_count in zip(reversed(tree), reversed(visits)):
        sums[node.node_no] += offer_count * (node.leaf_value or 0.0), offer_count
        sums[node.node_no // 2] += sums[node.node_no]
    node_values = {0: 0.0}
    for node in tree:
        total, offer_count = sums[node.node_no].tolist()
        mean = total / offer_count if offer_count else node_values[node.node_no // 2]
        node_values[node.node_no] = node.leaf_value if node.feature is None else mean
    return node_values


def _compute_path_contributions(
    tree: Tree, node_values: dict[int, float], features: list[str]
) -> np.ndarray:
    """Return a node-by-feature matrix of contributions summed along the path from the root."""
    row_by_node = {node.node_no: row for row, node in enumerate(tree)}
    contributions = np.zeros((len(tree), len(features)))
    for row, node in enumerate(tree[1:], 1):
        parent = tree[row_by_node[node.node_no // 2]]
        contributions[row] = contributions[row_by_node[parent.node_no]]
        delta = node_values[node.node_no] - node_values[parent.node_no]
        contributions[row, features.index(parent.feature)] += delta
    return contributions
