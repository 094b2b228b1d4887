"""Hyperparameters for the boosted ranker, and the presets that jobs select by name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Histogram memory doubles with each tree level; this caps it at a few hundred megabytes.
MAX_TREE_DEPTH = 12


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for tree growth and early stopping.

    Attributes:
        rounds: The maximum number of boosting rounds, with one tree per round.
        learning_rate: The shrinkage factor applied to each tree's Newton step.
        max_depth: The maximum number of splits from root to leaf.
        max_leaves: If set, trees grow leaf-wise, highest gain first, up to this many leaves.
            Otherwise they grow depth-wise as far as the other limits allow.
        min_leaf_rows, min_leaf_hessian: The minimum count and Hessian sum of a leaf's sampled rows.
        row_share, feature_share: The fractions of offers and features subsampled for each tree.
        l1, l2: Regularization penalties on the leaf values.
        patience: If set, training stops after this many rounds without a better holdout NDCG,
            and the best round is kept. Otherwise holdout labels have no effect on the model.
        k: The cutoff of the tracked NDCG@k metric.
    """

    rounds: int
    learning_rate: float
    max_depth: int
    max_leaves: int | None = None
    min_leaf_rows: int = 0
    min_leaf_hessian: float = 1e-3
    row_share: float = 1.0
    feature_share: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    patience: int | None = None
    k: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        range_checks = {
            "rounds": self.rounds >= 1,
            "learning_rate": self.learning_rate > 0,
            "max_depth": 1 <= self.max_depth <= MAX_TREE_DEPTH,
            "max_leaves": self.max_leaves is None or self.max_leaves >= 2,
            "min_leaf_rows": self.min_leaf_rows >= 0,
            "min_leaf_hessian": self.min_leaf_hessian > 0,
            "row_share": 0 < self.row_share <= 1,
            "feature_share": 0 < self.feature_share <= 1,
            "l1": self.l1 >= 0,
            "l2": self.l2 >= 0,
            "patience": self.patience is None or self.patience >= 1,
            "k": self.k >= 1,
            "seed": self.seed >= 0,
        }
        for name, is_valid in range_checks.items():
            if not is_valid:
                raise ValueError(f"{name} cannot be {getattr(self, name)}")


# The tuned hyperparameters of the two production rankers.
LEAFWISE = BoostingSettings(
    rounds=2000,
    learning_rate=0.02817537887612086,
    max_depth=7,
    max_leaves=115,
    min_leaf_rows=17,
    row_share=0.6839805922098774,
    feature_share=0.6969647403892848,
    l1=7.060337372337844e-08,
    l2=0.0014650835886297878,
    patience=50,
)
DEPTHWISE = BoostingSettings(
    rounds=1000,
    learning_rate=0.05,
    max_depth=6,
    min_leaf_hessian=10.0,
    row_share=0.8,
    feature_share=0.8,
    l2=1.0,
)

# A few shallow trees with a high learning rate, for experiments that compare many training runs.
COMPACT = BoostingSettings(
    rounds=60,
    learning_rate=0.15,
    max_depth=4,
    min_leaf_hessian=5.0,
    row_share=0.8,
    feature_share=0.8,
    l2=1.0,
)

PRESETS = {"leafwise": LEAFWISE, "depthwise": DEPTHWISE, "compact": COMPACT}


def preset(
    name: str, presets: Mapping[str, BoostingSettings] = PRESETS
) -> BoostingSettings:
    """Return the named preset, or raise a ``ValueError`` listing the available presets."""
    if name not in presets:
        raise ValueError(f"Unknown model {name!r}; choose from {sorted(presets)}")
    return presets[name]
