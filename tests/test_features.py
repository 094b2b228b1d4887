"""Tests for offer features against hand-computed values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, lit, when

from shortlist.functions.numeric import finite
from shortlist.operators import comparison
from shortlist.operators.features import EVA, get_model_feature_names, prepare_offers
from shortlist.plans.features import prepared_offers
from shortlist.plans.features_sql import PREPARED_OFFERS
from tests.builders import offer, make_offers_df
from tests.support import assert_same_rows, override_hot_key_threshold, run_sql

PARAMETRIZE_HOT_KEY_THRESHOLD = pytest.mark.parametrize(
    "limit", [1000, 1], ids=["in windows", "as hot groups"]
)


def collect_prepared_features(spark, rows, *columns):
    prepared_df = prepare_offers(make_offers_df(spark, rows)).orderBy(
        "request_id", "variant_no"
    )
    return [tuple(row) for row in prepared_df.select(*columns).collect()]


@PARAMETRIZE_HOT_KEY_THRESHOLD
def test_comparisons_handle_ties_nulls_single_row_groups_and_null_app_ids(spark, limit):
    cases = [
        (1, 10, (5, 1, 0, 0.999990, -2, -0.707082, 0.375)),
        (1, 10, (5, 1, 0, 0.999990, -2, -0.707082, 0.375)),
        (1, 12, (5, 2, 2, 1.199988, 0, 0, 0.75)),
        (1, 16, (5, 3, 6, 1.599984, 4, 1.414164, 1)),
        (1, None, (5, None, None, None, None, None, None)),
        (2, 9, (1, 1, 0, 0.999989, 0, None, 1)),
        (3, 7, (2, 1, 0, 0.999986, 0, 0, 0.75)),
        (3, 7, (2, 1, 0, 0.999986, 0, 0, 0.75)),
        (None, 5, (None,) * 7),
        (None, 6, (None,) * 7),
    ]
    rows = [
        offer(n, 1, app_id=app_id, rate=rate)
        for n, (app_id, rate, _) in enumerate(cases)
    ]
    with override_hot_key_threshold(spark, limit):
        actual = collect_prepared_features(
            spark,
            rows,
            "offers_cnt_per_app",
            "rate_rank_in_app",
            "rate_diff_from_best",
            "rate_ratio_to_min",
            "delta_rate_vs_app_mean",
            "rate_zscore_in_app",
            "rate_pct_in_app",
        )
    assert actual == [pytest.approx(expected, abs=1e-6) for _, _, expected in cases]


@PARAMETRIZE_HOT_KEY_THRESHOLD
def test_equal_large_values_are_centred_to_exactly_zero(spark, limit):
    rows = [offer(1, variant_no, eva=16588552.81) for variant_no in range(1, 200)]
    with override_hot_key_threshold(spark, limit):
        actual = collect_prepared_features(
            spark, rows, "delta_eva_vs_app_mean", "eva_zscore_in_app"
        )
    assert set(actual) == {(0.0, 0.0)}


def test_group_mean_is_numerically_stable_over_a_million_rows(spark):
    eva = when(col("id") == 0, 0.0).otherwise(16588552.81)
    df = spark.range(10**6, numPartitions=2).select(
        lit(1).alias("app_id"), eva.alias("eva")
    )
    stats_df = comparison.with_group_statistics(df, "app_id", [EVA], ranked=False)
    assert stats_df.agg(F.max(EVA.centred)).first()[0] == pytest.approx(
        16.58855281, abs=1e-8
    )


def test_ranks_over_broadcast_limit_use_salted_join(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(comparison, "MAX_BROADCAST_BYTES", 0)
    with override_hot_key_threshold(spark, 10):
        assert_same_rows(
            prepared_offers(spark, odd_dir), run_sql(PREPARED_OFFERS, odd_dir)
        )


def test_is_first_variant_flags_all_rows_tied_for_lowest_variant(spark):
    rows = [offer(1, 2), offer(1, 5), offer(2, 2), offer(3, 1, app_id=None)]
    assert collect_prepared_features(spark, rows, "is_first_variant") == [
        (1,),
        (0,),
        (1,),
        (0,),
    ]


def test_request_fit_features_use_log_amounts_and_are_null_when_undefined(spark):
    rows = [
        offer(1, 1, offer_limit=1e6, req_loan_amount=3e6, eva=2, ncl=0),
        offer(1, 2, offer_limit=-1e6, eva=2, ncl=-0.0001, req_term=-1),
    ]
    columns = ["offer_limit", "limit_to_req", "limit_diff", "eva_to_ncl", "term_to_req"]
    assert collect_prepared_features(spark, rows, *columns) == [
        pytest.approx((0.693147, 0.290470, -0.693147, 20000, 36 / 37), abs=1e-6),
        (None,) * 5,
    ]


def test_calendar_features_on_boundary_dates(spark):
    expected = {
        date(2021, 1, 3): (3, 6, 53, 0, 0),
        date(2024, 2, 28): (28, 2, 9, 0, 0),
        date(2024, 2, 29): (29, 3, 9, 0, 1),
        date(2024, 12, 30): (30, 0, 1, 0, 0),
        date(2025, 6, 1): (1, 6, 22, 1, 0),
        None: (None,) * 5,
    }
    rows = [offer(n, 1, date_part=day) for n, day in enumerate(expected)]
    columns = ["day", "weekday", "week", "is_month_start", "is_month_end"]
    assert collect_prepared_features(spark, rows, *columns) == list(expected.values())


def test_model_features_include_sixty_defaults_and_extra_numeric_columns(spark):
    offers_df = make_offers_df(spark, [offer(1, 1)])
    default_features = get_model_feature_names(prepare_offers(offers_df))
    extended_df = offers_df.withColumns(
        {"bureau.score": lit(1.5), "seen": current_date()}
    )

    assert len(default_features) == 60
    assert "variant_no" in default_features and "is_deal" not in default_features
    assert set(get_model_feature_names(prepare_offers(extended_df))) == {
        *default_features,
        "bureau.score",
    }


def test_finite_keeps_every_finite_double(spark):
    values = [0.0, 5e-324, -1.7e308, 1.5, math.inf, -math.inf, math.nan, None]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    assert [x for (x,) in df.select(finite("x")).collect()] == [
        *values[:4],
        *[None] * 4,
    ]
