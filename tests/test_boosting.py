"""Tests for distributed training against a brute-force reference implementation of LambdaMART."""

import math
from collections import defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from shortlist.ranker.settings import BoostingSettings
from shortlist.sources.literals import create_local_dataframe
from tests.support import mean_ndcg

OFFERS_SCHEMA = "request_id bigint, variant_no int, is_deal int, part int, a double, b int, kind string"
BASE_SETTINGS = BoostingSettings(rounds=4, learning_rate=0.3, max_depth=3, l2=1.0)
SUBSAMPLED_SETTINGS = replace(
    BASE_SETTINGS, rounds=12, row_share=0.7, feature_share=0.7, min_leaf_rows=9
)
STUMP_SETTINGS = replace(BASE_SETTINGS, rounds=1, max_depth=1)


def make_synthetic_offers():
    """Generate offers where high ``a``, low ``b`` and two ``kind`` values make a deal likelier.

    Two requests have far more offers than the rest.
    """
    rng, rows = np.random.default_rng(0), []
    for request_id in range(200):
        for variant_no in range(260 if request_id < 2 else rng.integers(1, 9)):
            a, b, kind = (
                float(rng.integers(20)),
                int(rng.integers(8)),
                "pqrst"[rng.integers(5)],
            )
            utility = a / 5 - b / 3 + 2 * (kind in "qt") + rng.normal()
            a, kind = (None if rng.random() < 0.1 else value for value in (a, kind))
            rows.append(
                (
                    request_id,
                    variant_no,
                    int(utility > 3.3),
                    int(request_id % 4 == 1),
                    a,
                    b,
                    kind,
                )
            )
    return rows


@pytest.fixture(scope="module")
def offers(spark):
    return create_local_dataframe(spark, make_synthetic_offers(), OFFERS_SCHEMA)


def reference_gradients(rows, scores):
    indices_by_request = defaultdict(list)
    grad_hess = np.zeros((len(rows), 2))
    for index in sorted(
        range(len(rows)), key=lambda i: (-scores[i], rows[i].variant_no)
    ):
        indices_by_request[rows[index].request_id].append(index)
    for ranked_indices in indices_by_request.values():
        discounts = [1 / math.log2(rank + 2) for rank in range(len(ranked_indices))]
        ideal_dcg = sum(
            discounts[: sum(rows[index].is_deal for index in ranked_indices)]
        )
        for (i, discount_i), (j, discount_j) in product(
            zip(ranked_indices, discounts), repeat=2
        ):
            if rows[i].is_deal > rows[j].is_deal:
                p = 1 / (1 + math.exp(scores[i] - scores[j]))
                delta_ndcg = abs(discount_i - discount_j) / ideal_dcg
                grad_hess[i] += -p * delta_ndcg, p * (1 - p) * delta_ndcg
                grad_hess[j] += p * delta_ndcg, p * (1 - p) * delta_ndcg
    return grad_hess


@pytest.mark.parametrize(
    "change", [{"rounds": 0}, {"row_share": 1.1}, {"max_depth": 40}]
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(BASE_SETTINGS, **change)
