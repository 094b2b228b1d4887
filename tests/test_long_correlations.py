"""Tests for rank correlations on a table with too many rows to bin directly."""

import numpy as np
import pytest

from shortlist.operators import distributions
from shortlist.operators.correlation import RANK_STEPS, compute_rank_correlations


def test_distributed_ranking_input_size_is_bounded_by_rank_steps(spark, monkeypatch):
    row_counts = []
    original_running_totals = distributions.with_running_totals

    def spy_running_totals(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_running_totals(df, *args, **kwargs)

    monkeypatch.setattr(distributions, "with_running_totals", spy_running_totals)
    df = spark.range(200_000).selectExpr("id * id AS a", "(id + 9000) % 200000 AS b")
    (pair,) = compute_rank_correlations(df, ["a", "b"]).collect()

    ranks = np.arange(200_000)
    expected = np.corrcoef(ranks, (ranks + 9000) % 200_000)[0, 1]
    assert pair.rank_correlation == pytest.approx(expected, abs=1e-6)
    assert pair.shared_rows == 200_000 and 0 < sum(row_counts) < 2 * 5 * RANK_STEPS
