"""Pairwise rank correlations of numeric columns, computed without shuffling the input rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from shortlist.functions.numeric import column_named
from shortlist.operators.column_bins import column_bins
from shortlist.session import ship_package

RANK_STEPS = 8192

_SUMS = ["rows", "a", "b", "aa", "bb", "ab"]
_EXTREMES = ["top_a", "top_b", "top_minus_a", "top_minus_b"]


def compute_rank_correlations(
    df: DataFrame, columns: Sequence[str], steps: int = RANK_STEPS
) -> DataFrame:
    """Return ``shared_rows`` and ``rank_correlation`` for each pair of columns.

    Each column is ranked over the whole table, with ties averaged. The result is the Pearson
    correlation of those ranks over rows where both values are present, or null if either column
    is constant in those rows. ``df`` is scanned more than once.

    Ranks are exact for columns with at most ``steps`` distinct values. Otherwise they are
    interpolated within ``steps`` equal-frequency bins, which preserves order and ties.
    """
    names = sorted(columns)
    ship_package(df.sparkSession)
    bins = column_bins(df, names, steps).toArrow()
    rank_mappings = [
        _build_rank_mapping(bins.filter(pc.field("name_cols") == name))
        for name in names
    ]

    schema = ", ".join(
        ["i long", "j long", *(f"{name} double" for name in _SUMS + _EXTREMES)]
    )
    sums_df = (
        df.select(*[column_named(name).cast("double") for name in names])
        .mapInArrow(partial(_compute_pairwise_sums, rank_mappings), schema)
        .groupBy("i", "j")
        .agg(
            *[F.sum(n).alias(n) for n in _SUMS], *[F.max(n).alias(n) for n in _EXTREMES]
        )
    )
    both_vary = expr("top_a > -top_minus_a AND top_b > -top_minus_b")
    pearson = expr(
        "try_divide(rows*ab - a*b, sqrt(abs((rows*aa - a*a) * (rows*bb - b*b))))"
    )
    return sums_df.select(
        lit(names)[col("i")].alias("feature_a"),
        lit(names)[col("j")].alias("feature_b"),
        col("rows").cast("long").alias("shared_rows"),
        when(both_vary, pearson / greatest(F.abs(pearson), lit(1))).alias(
            "rank_correlation"
        ),
    )


def _build_rank_mapping(bins: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted bin boundaries and their ranks, scaled to [-0.5, 0.5]."""
    if not len(bins):
        return np.zeros(1), np.zeros(1)
    bins = bins.sort_by("bin_no")
    low, high, counts = (
        bins[n].to_numpy() for n in ("min_value", "max_value", "row_count")
    )
    mid_rank = np.cumsum(counts) - counts / 2
    half_width = (low < high) * (counts - 1) / 2
    values, first_indices = np.unique(np.column_stack([low, high]), return_index=True)
    ranks = np.column_stack([mid_rank - half_width, mid_rank + half_width]).ravel()[
        first_indices
    ]
    return values, ranks / counts.sum() - 0.5


def _compute_pairwise_sums(
    scales: list[tuple[np.ndarray, np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate one partition's rank sums and extrema for each pair of columns.

    Entry ``i, j`` of each matrix aggregates column ``i`` over rows where column ``j`` is present.
    """
    counts, sums, sum_squares, sum_products = np.zeros((4, len(scales), len(scales)))
    max_ranks, max_negated_ranks = np.full((2, len(scales), len(scales)), -np.inf)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        ranks = np.where(
            is_finite,
            [np.interp(x, *scale) for x, scale in zip(values, scales)],
            np.nan,
        )
        filled_ranks = np.nan_to_num(ranks)
        weights = is_finite.T.astype(float)
        counts += weights.T @ weights
        sums += filled_ranks @ weights
        sum_squares += filled_ranks**2 @ weights
        sum_products += filled_ranks @ filled_ranks.T
        for column_index, row_mask in enumerate(is_finite):
            shared_ranks = ranks.compress(row_mask, axis=1)
            for running_max, signed_ranks in (
                (max_ranks, shared_ranks),
                (max_negated_ranks, -shared_ranks),
            ):
                batch_max = np.fmax.reduce(signed_ranks, axis=1, initial=-np.inf)
                running_max[:, column_index] = np.maximum(
                    running_max[:, column_index], batch_max
                )

    i, j = np.triu_indices(len(scales), 1)
    matrices = [counts, sums, sums.T, sum_squares, sum_squares.T, sum_products]
    matrices += [max_ranks, max_ranks.T, max_negated_ranks, max_negated_ranks.T]
    stats = {name: matrix[i, j] for name, matrix in zip(_SUMS + _EXTREMES, matrices)}
    yield pa.record_batch({"i": i, "j": j, **stats})
