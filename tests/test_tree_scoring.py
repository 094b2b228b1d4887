"""Tests for tree traversal when scoring a batch of offers."""

import numpy as np
import pyarrow as pa
import pytest

from shortlist.ranker.scoring import Node, Scorer


@pytest.mark.parametrize("depth", [1, 4, 5, 9])
def test_per_row_node_lookups_occur_only_beyond_depth_four(depth):
    # Each split routes one value to its left leaf, and higher or null values to the right.
    splits = [
        Node(2 ** (level + 1) - 1, "a", level, None, False) for level in range(depth)
    ]
    leaf_ids = [*(2 * split.node_no for split in splits), 2 * splits[-1].node_no + 1]
    scorer = Scorer(
        [
            [
                *splits,
                *(
                    Node(leaf_id, leaf_value=1.0 * n)
                    for n, leaf_id in enumerate(leaf_ids)
                ),
            ]
        ]
    )
    lookups = []

    class ArraySpy(np.ndarray):
        def take(self, indices):
            lookups.append(indices)
            return np.asarray(self).take(indices)

    scorer._trees = [
        tree._replace(left=tree.left.view(ArraySpy)) for tree in scorer._trees
    ]
    (scores,) = scorer._leaf_values([pa.array([*range(12), None], pa.float64())])

    assert scores.tolist() == [min(value, depth) for value in range(13)]
    assert len(lookups) == max(0, depth - 4)
