"""Tests that hot keys are detected and spread across partitions without changing results."""

from collections import Counter
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shortlist.operators import skew
from shortlist.operators.features import prepare_offers
from shortlist.operators.ordering import with_row_number, with_running_totals
from shortlist.operators.skew import HotKeys, skew_join
from shortlist.sources.literals import create_local_dataframe
from tests.builders import offer, make_offers_df
from tests.support import assert_same_rows, override_hot_key_threshold, session_setting


@pytest.fixture(scope="module", autouse=True)
def like_a_large_table(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    with (
        session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


def get_max_partition_size(df):
    return max(df.rdd.glom().map(len).collect())


@given(
    st.dictionaries(
        st.tuples(st.sampled_from([None, 1, 1, 1, 2]), st.integers(-500, 500)),
        st.integers(0, 9),
        max_size=80,
    )
)
def test_running_totals_across_partitions(spark, weights):
    df = create_local_dataframe(
        spark,
        [(*key, w) for key, w in weights.items()],
        "team int, x int, weight bigint",
    )
    expected = {}
    for _, keys in groupby(
        sorted(weights, key=lambda k: (k[0] or 0, k[1])), lambda k: k[0]
    ):
        keys = list(keys)
        running_totals = list(accumulate(weights[key] for key in keys))
        expected |= {
            key: (total, running_totals[-1]) for key, total in zip(keys, running_totals)
        }

    actual = with_running_totals(df, ["team"], ["x"], so_far=col("weight")).collect()
    assert {(r.team, r.x): (r.so_far, r.so_far_total) for r in actual} == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    keys = [1] * 40 + [None] * 20 + [2] * 15 + [3, 4]
    df = create_local_dataframe(spark, enumerate(keys), "request_id int, key int")
    lookup_df = create_local_dataframe(
        spark, zip([1, 1, 3, None], "abcd"), "key int, tag string"
    )
    with override_hot_key_threshold(spark, 5):
        assert_same_rows(
            skew_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
        )


def test_salting_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=40).select(
        (col("id") < 0).cast("int").alias("key")
    )
    lookup_df = create_local_dataframe(spark, [(0, "a")], "key int, tag string")
    with override_hot_key_threshold(spark, 100):
        joined_df = skew_join(duplicates_df, lookup_df, ["key"])
    assert joined_df.count() == 8000
    assert get_max_partition_size(joined_df) < 3000


def test_hot_application_is_split_across_partitions(spark):
    rows = [offer(n, 1, app_id=0 if n % 2 else n, eva=n) for n in range(4000)]
    with override_hot_key_threshold(spark, 100):
        assert (
            get_max_partition_size(
                prepare_offers(make_offers_df(spark, rows).repartition(8))
            )
            < 500
        )


def test_hot_keys_over_broadcast_limit_are_still_split(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 2)
    pairs = [(team, x) for team in range(5) for x in range(10 + team)]
    df = create_local_dataframe(spark, pairs, "team int, x int")
    with override_hot_key_threshold(spark, 10):
        hot_keys = HotKeys.find(df, "team")

    assert Counter(row.team for row in hot_keys.only(df).collect()) == {
        1: 11,
        2: 12,
        3: 13,
        4: 14,
    }
    assert {row.team for row in hot_keys.without(df).collect()} == {0}
    assert (hot_keys.listed.count(), hot_keys.further.count()) == (2, 2)
    numbered_rows = with_row_number(df, ["team"], ["x"], hot_keys).collect()
    assert sorted((row.team, row.place - 1) for row in numbered_rows) == pairs
    assert all(row.place == row.x + 1 for row in numbered_rows)


def test_features_are_unchanged_when_hot_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    offers_df = make_offers_df(
        spark, [offer(n, 1, app_id=n % 4 or None, eva=n % 7) for n in range(40)]
    )
    expected = prepare_offers(offers_df).toArrow()
    with override_hot_key_threshold(spark, 5):
        assert_same_rows(prepare_offers(offers_df), expected)


@pytest.mark.parametrize("hot_keys", [[1], [None], [None, 1]])
def test_hot_and_non_hot_filters_are_complementary(spark, hot_keys):
    df = create_local_dataframe(spark, zip([*hot_keys * 5, None, 1, 2]), "key int")
    detected_keys = HotKeys.find(df, "key", limit=3)
    assert {row.key for row in detected_keys.only(df).collect()} == set(hot_keys)
    assert {row.key for row in detected_keys.without(df).collect()} == {
        None,
        1,
        2,
    } - set(hot_keys)
