"""Offer scoring with a tree ensemble.

A thousand trees written as ``CASE`` expressions exceed Spark's codegen limits, so the trees are
traversed in an Arrow UDF, one batch of offers at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator, Sequence
from itertools import starmap, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from shortlist.functions.numeric import column_named
from shortlist.operators.features import get_model_feature_names
from shortlist.ranker.inputs import finite_values, text_codes, text_input
from shortlist.session import ship_package

# In the top levels, evaluating every split for all offers is cheaper than a per-offer node lookup.
_TOP_LEVELS = 4


class ModelError(ValueError):
    """Raised when a model is missing, corrupt, or incompatible with the offers being scored."""


class Node(NamedTuple):
    """A tree node. Node ``n`` has children ``2n`` and ``2n + 1``; a leaf has only ``leaf_value``.

    A numeric value goes left if it is at most ``threshold``, a categorical value if it is in
    ``categories``, and a missing value if ``missing_left`` is true.
    """

    node_no: int
    feature: str | None = None
    threshold: float | None = None
    categories: list[str] | None = None
    missing_left: bool | None = None
    leaf_value: float | None = None

    @property
    def splits_a_number(self) -> bool:
        """Whether this is a numeric split rather than a categorical one."""
        return self.threshold is not None and not self.categories


Tree = list[Node]


class _FlatTree(NamedTuple):
    """A tree as arrays. Node ``i`` routes to ``left[i] + (inputs[row[i]] > threshold[i])``."""

    depth: int
    left: np.ndarray
    row: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    text_splits: list[tuple[int, np.ndarray]]

    def below_top(
        self, inputs: np.ndarray, node: int = 0, levels: int = _TOP_LEVELS
    ) -> np.ndarray:
        """Return each offer's node index ``levels`` below ``node`` (a scalar if it is a leaf)."""
        left = int(self.left[node])
        if not levels or left == node:
            return np.uint8(node)
        left_idx, right_idx = (
            self.below_top(inputs, left + side, levels - 1) for side in (0, 1)
        )
        goes_right = (inputs[self.row[node]] > self.threshold[node]).view(np.uint8)
        return left_idx ^ (goes_right * (left_idx ^ right_idx))


class Scorer:
    """Vectorized scorer that evaluates each split as one comparison on an input matrix row.

    The matrix has two rows per numeric feature, with missing values filled as +inf and -inf,
    followed by a 0/1 row for each categorical split of the current tree.
    """

    def __init__(self, trees: Sequence[Tree]) -> None:
        self._numbers: dict[str, int] = {}
        self._texts: dict[str, dict[str, int]] = {}
        for node in (
            node for tree in trees for node in tree if node.feature is not None
        ):
            if node.splits_a_number:
                self._numbers.setdefault(node.feature, len(self._numbers))
            else:
                codes = self._texts.setdefault(node.feature, {})
                for category in node.categories:
                    codes.setdefault(category, len(codes) + 1)
        self._trees = [self._flatten(tree) for tree in trees]

    def score(self, offers_df: DataFrame) -> Column:
        """Return a score column that sums each offer's leaf values across all trees."""

        @arrow_udf("double")
        def score_offers(*columns: pa.Array) -> pa.Array:
            return pa.array(sum(self._leaf_values(columns)))

        return score_offers(*self.inputs(offers_df))

    def score_by_round(self, offers_df: DataFrame) -> Column:
        """Return an array column with each offer's cumulative score after each tree."""

        @arrow_udf("array<double>")
        def score_offers_by_round(*columns: pa.Array) -> pa.Array:
            return as_lists(np.cumsum(list(self._leaf_values(columns)), axis=0))

        return score_offers_by_round(*self.inputs(offers_df))

    def score_without(
        self, offers_df: DataFrame, ablations: Sequence[Collection[str]]
    ) -> Column:
        """Return an array column with one score per ablation (a set of features to null out)."""
        names = [*self._numbers, *self._texts]

        @arrow_udf("array<double>")
        def score_ablated_offers(*columns: pa.Array) -> pa.Array:
            nulls = pa.nulls(len(columns[0]), pa.int64())
            masked_inputs = (
                [
                    nulls if name in masked_features else c
                    for c, name in zip_longest(columns, names)
                ]
                for masked_features in ablations
            )
            return as_lists(
                np.array([sum(self._leaf_values(inputs)) for inputs in masked_inputs])
            )

        return score_ablated_offers(*self.inputs(offers_df))

    def inputs(self, offers_df: DataFrame) -> list[Column]:
        """Validate the schema against the model's features and return the UDF input columns."""
        dtypes = dict(offers_df.dtypes)
        available_features = get_model_feature_names(offers_df)
        for name in [*self._numbers, *self._texts]:
            if name not in available_features:
                raise ModelError(f"The model splits on the unknown feature {name}")
            if name in (self._numbers if dtypes[name] == "string" else self._texts):
                raise ModelError(
                    f"The model's splits on {name} do not suit a {dtypes[name]} column"
                )
        ship_package(offers_df.sparkSession)

        inputs = [
            *map(column_named, self._numbers),
            *starmap(text_input, self._texts.items()),
        ]
        # Single-leaf trees use no features, but a UDF needs at least one input.
        return inputs or [lit(0)]

    def leaves(self, columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Yield each tree's leaf indices (into its sorted nodes) for a batch of :meth:`inputs`."""
        offer_idx = np.arange(len(columns[0]))
        offset = 2 * len(self._numbers)
        inputs = np.zeros(
            (offset + max(len(t.text_splits) for t in self._trees), len(offer_idx))
        )
        for position, values in enumerate(
            map(finite_values, columns[: len(self._numbers)])
        ):
            inputs[2 * position] = np.fmin(values, np.inf)
            inputs[2 * position + 1] = np.fmax(values, -np.inf)
        codes = [*map(text_codes, columns[len(self._numbers) :], self._texts.values())]

        for tree in self._trees:
            for row, (feature_idx, goes_right_by_code) in enumerate(
                tree.text_splits, offset
            ):
                inputs[row] = goes_right_by_code.take(codes[feature_idx])
            starts = tree.row * len(offer_idx)
            node = np.full(len(offer_idx), tree.below_top(inputs), np.intp)
            for _ in range(tree.depth - _TOP_LEVELS):
                goes_right = inputs.take(
                    starts.take(node) + offer_idx
                ) > tree.threshold.take(node)
                node = tree.left.take(node) + goes_right
            yield node

    def _flatten(self, tree: Tree) -> _FlatTree:
        nodes = sorted(tree, key=lambda node: node.node_no)
        node_positions = {node.node_no: position for position, node in enumerate(nodes)}
        children = {
            2 * n.node_no + side
            for n in nodes
            if n.feature is not None
            for side in (0, 1)
        }
        if missing_nodes := ({1} | children) - node_positions.keys():
            raise ModelError(f"A tree of the model lacks node {min(missing_nodes)}")

        flat_nodes, categorical_splits = [], []
        for position, node in enumerate(nodes):
            if node.feature is None:
                flat_nodes.append((position, 0, np.inf, node.leaf_value))
                continue
            if node.splits_a_number:
                row = 2 * self._numbers[node.feature] + bool(node.missing_left)
                threshold = min(node.threshold, sys.float_info.max)
            else:
                # Code 0 is reserved for unknown categories and the last code for missing values.
                codes = self._texts[node.feature]
                goes_right = np.ones(len(codes) + 2)
                goes_right[[codes[category] for category in node.categories]] = 0
                goes_right[-1] = not node.missing_left
                row = 2 * len(self._numbers) + len(categorical_splits)
                threshold = 0.5
                categorical_splits.append(
                    (list(self._texts).index(node.feature), goes_right)
                )
            flat_nodes.append((node_positions[2 * node.node_no], row, threshold, 0.0))
        depth = nodes[-1].node_no.bit_length() - 1
        return _FlatTree(depth, *map(np.array, zip(*flat_nodes)), categorical_splits)

    def _leaf_values(self, columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        return (
            tree.value.take(node)
            for tree, node in zip(self._trees, self.leaves(columns))
        )


def as_lists(scores: np.ndarray) -> pa.Array:
    """Convert a ``(num_scores, num_offers)`` matrix to an Arrow array with one list per offer."""
    offsets = np.arange(0, scores.size + 1, len(scores), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, scores.T.ravel())
