"""Tests for order statistics, histograms, quantile bins and sketches against NumPy."""

import json
import math
from collections import Counter
from dataclasses import astuple

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shortlist.operators.distributions import (
    Summary,
    unpivot_columns,
    bin_index,
    box_statistics,
    exact_summaries,
    compute_histograms,
    quantile_bins,
)
from shortlist.operators.profiling import profile_columns
from shortlist.plans import exploration
from shortlist.schema import NUMERIC_MEASURES
from shortlist.sources.literals import create_local_dataframe
from tests.support import read_rows, get_sample_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_sample_dir("sf0.01")


def make_series(spark, values):
    return unpivot_columns(
        create_local_dataframe(spark, [(value,) for value in values], "x double"), ["x"]
    )


def read_offer_column(data_dir, column_name):
    column = pq.read_table(f"{data_dir}/train_offers.parquet")[column_name].to_pylist()
    return np.array([math.nan if value is None else float(value) for value in column])


def filter_finite(values):
    return values[np.isfinite(values)]


@given(
    st.lists(
        st.floats(-1e300, 1e300) | st.integers(0, 3).map(float),
        min_size=1,
        max_size=200,
    )
)
def test_exact_quartiles_match_numpy(spark, values):
    expected = (len(values), *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))
    assert astuple(exact_summaries(make_series(spark, values))["x"]) == pytest.approx(
        expected
    )


def test_exact_quartiles_distinguish_adjacent_doubles(spark):
    values = [1e9 + step * math.ulp(1e9) for step in range(1001)]
    assert exact_summaries(make_series(spark, values))["x"] == Summary(
        1001, *values[::250]
    )


def test_box_statistics(spark):
    series_df = make_series(
        spark, [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None, math.nan, math.inf]
    )
    stats = box_statistics(series_df, ["x"], exact_summaries(series_df)).first()
    assert (stats.q1, stats.q2, stats.q3) == (2.25, 3.5, 4.75)
    assert (stats.n_values, stats.low_whisker, stats.high_whisker, stats.outliers) == (
        6,
        1,
        5,
        1,
    )


@pytest.mark.parametrize("values", [[], [None, math.nan]])
def test_empty_or_all_missing_series_has_null_box_statistics_and_no_bins(spark, values):
    series_df = make_series(spark, values)
    summaries = exact_summaries(series_df)
    stats = box_statistics(series_df, ["x"], summaries).first()
    assert (stats.n_values, stats.outliers, stats.q2, stats.low_whisker) == (
        0,
        0,
        None,
        None,
    )
    assert compute_histograms(series_df, summaries).isEmpty()


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        (np.random.default_rng(0).lognormal(size=3000), None),
        (np.arange(101) / 10, 100),
        (np.array([2.0, 2.0]), None),
    ],
    ids=["automatic", "values on the edges", "constant"],
)
def test_histograms_match_numpy(spark, values, bins):
    series_df = make_series(spark, values.tolist())
    actual = (
        compute_histograms(series_df, exact_summaries(series_df), bins)
        .orderBy("bin_no")
        .collect()
    )
    counts, edges = np.histogram(values, bins or "auto")
    assert [row.row_count for row in actual] == counts.tolist()
    assert [actual[0].bin_low] + [row.bin_high for row in actual] == pytest.approx(
        edges
    )


def test_high_frequency_value_gets_its_own_bin(spark):
    values = [float(n) for n in range(100)] + [50.0] * 100
    bins = quantile_bins(make_series(spark, values), 8).collect()
    assert (50, 50, 101) in [
        (row.min_value, row.max_value, row.row_count) for row in bins
    ]


def test_measure_bins_are_exact_balanced_and_reusable(spark, data_dir, tmp_path):
    bins = exploration.measure_quantile_bins(spark, data_dir, str(tmp_path)).collect()
    is_deal = read_offer_column(data_dir, "is_deal") == 1
    for name in NUMERIC_MEASURES:
        values = read_offer_column(data_dir, name)
        finite_values = filter_finite(values)
        missing_bin, *value_bins = sorted(row for row in bins if row.name_cols == name)

        assert missing_bin[1:5] == (0, None, None, len(values) - len(finite_values))
        assert [row.bin_no for row in value_bins] == list(range(1, len(value_bins) + 1))
        assert all(
            low.max_value < high.min_value
            for low, high in zip(value_bins, value_bins[1:])
        )
        assert sum(row.row_count for row in value_bins) == len(finite_values)
        assert len(value_bins) <= 255 and (
            len(set(finite_values)) > 255 or len(value_bins) == len(set(finite_values))
        )
        for row in value_bins:
            in_bin = (values >= row.min_value) & (values <= row.max_value)
            assert (row.row_count, row.deals) == (in_bin.sum(), is_deal[in_bin].sum())
            assert (
                row.row_count - max(Counter(values[in_bin]).values())
                <= len(finite_values) / 100
            )

    cuts = json.loads((tmp_path / "cuts.json").read_text())["eva"]
    offers_df = spark.read.parquet(f"{data_dir}/train_offers.parquet")
    rebinned = offers_df.groupBy(bin_index(col("eva"), cuts)).count().collect()
    assert dict(rebinned) == {
        row.bin_no: row.row_count for row in bins if row.name_cols == "eva"
    }


def test_approx_box_stats_have_close_quartiles_and_exact_whiskers_and_counts(
    spark, data_dir
):
    box_stats = exploration.approx_amount_box_stats(spark, data_dir).collect()
    assert len(box_stats) == 3
    for stats in box_stats:
        values = filter_finite(read_offer_column(data_dir, stats.name_cols))
        for probability, quartile in zip(
            (0.25, 0.5, 0.75), (stats.q1, stats.q2, stats.q3)
        ):
            assert (values < quartile).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * len(values) - 1
        iqr_margin = 1.5 * (stats.q3 - stats.q1)
        inliers = values[
            (values >= stats.q1 - iqr_margin) & (values <= stats.q3 + iqr_margin)
        ]
        assert (stats.low_whisker, stats.high_whisker) == (inliers.min(), inliers.max())
        assert (stats.n_values, stats.outliers) == (
            len(values),
            len(values) - len(inliers),
        )


def test_approx_histograms_have_exact_bin_counts(spark, data_dir):
    histograms = exploration.approx_amount_histograms(spark, data_dir).collect()
    assert len(histograms) == 2
    for row in histograms:
        amounts = filter_finite(read_offer_column(data_dir, row.name_cols))
        values = np.log(1 + amounts[amounts > -1e6] / 1e6)
        assert row[1:4] == pytest.approx((len(values), values.min(), values.max()))
        assert len(row.bin_counts) == pytest.approx(
            len(np.histogram(values, "auto")[0]), rel=0.03
        )
        assert row.bin_counts == np.histogram(values, len(row.bin_counts))[0].tolist()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    profile = exploration.approx_column_profile(spark, data_dir).collect()
    tables = {
        name: read_rows(f"{data_dir}/{name}.parquet")
        for name in {r[0] for r in profile}
    }
    assert len(profile) == 22 + 21 + 32
    for row in profile:
        values = [record[row.name_cols] for record in tables[row.table_name]]
        non_missing = [
            value for value in values if value is not None and value == value
        ]
        assert (row.row_count, row.isna) == (
            len(values),
            len(values) - len(non_missing),
        )
        assert row.approx_unique == pytest.approx(len(set(non_missing)), rel=0.05)


def test_profile_columns_handles_empty_dataframe(spark):
    empty_df = create_local_dataframe(spark, [], "`a.b` int, text string")
    profile_df = profile_columns(empty_df).select(
        "name_cols", "isna", "n_unique", "top_share"
    )
    assert sorted(profile_df.collect()) == [("a.b", 0, 0, None), ("text", 0, 0, None)]
