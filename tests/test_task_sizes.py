"""Tests that task count scales with input size while rows per task stay bounded."""

from itertools import groupby

import pytest
from pyspark.sql.functions import count_if, spark_partition_id

from shortlist.operators import comparison, evaluation, features, ordering, skew
from shortlist.operators.comparison import Measure, with_group_statistics
from shortlist.operators.evaluation import hot_requests
from shortlist.operators.incremental import FeatureTable
from shortlist.operators.splits import cluster_by_request
from shortlist.plans import saved_models
from tests.builders import offer, make_offers_df
from tests.support import override_hot_key_threshold, session_setting

RATE = Measure("rate", "rate", lowest_is_best=True)


@pytest.fixture
def small_sorts(spark, monkeypatch):
    """Configure a single shuffle partition and a target of 100 rows per sort task."""
    monkeypatch.setattr(skew, "ROWS_PER_SORT", 100)
    with session_setting(spark, "spark.sql.shuffle.partitions", 1):
        yield


@pytest.fixture
def measuring_tasks(small_sorts, monkeypatch):
    """Record the number of tasks used to sort requests in each NDCG evaluation."""
    task_counts = []
    original_measure = evaluation._measure_whole_requests

    def measure_spy(*args):
        sums_df = original_measure(*args)
        task_counts.append(sums_df.rdd.getNumPartitions())
        return sums_df

    monkeypatch.setattr(evaluation, "_measure_whole_requests", measure_spy)
    return task_counts


def get_max_task_size(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def make_offers_with_duplicates(spark, num_duplicates):
    """Build 400 requests with four offers each, plus duplicates of the first offer."""
    ids_df = spark.range(-num_duplicates, 1600).selectExpr("greatest(id, 0) AS id")
    return ids_df.selectExpr("id DIV 4 AS request_id", "int(id % 4) AS variant_no")


def rank_hot_application(spark):
    df = spark.range(1600, numPartitions=1).selectExpr("7 AS app_id", "id AS rate")
    with override_hot_key_threshold(spark, 50):
        stats_df = with_group_statistics(df, "app_id", [RATE])
    ranked_df = stats_df.select("rate", RATE.dense_rank)
    assert sorted(ranked_df.collect()) == [(rate, rate + 1) for rate in range(1600)]
    return ranked_df


def test_sort_task_size_is_independent_of_shuffle_partitions(spark):
    df = spark.range(1_000_000).selectExpr("id DIV 10 AS app_id", "id % 5 AS rate")
    rate = Measure("rate", "rate", lowest_is_best=True)
    with session_setting(spark, "spark.sql.shuffle.partitions", 2):
        stats_df = with_group_statistics(df, "app_id", [rate])
        tasks = (
            stats_df.select(spark_partition_id().alias("task"), "rate", rate.dense_rank)
            .groupBy("task")
            .agg(count_if(rate.dense_rank == rate.value + 1).alias("ranked"))
            .collect()
        )
    assert sum(task.ranked for task in tasks) == 1_000_000
    assert max(task.ranked for task in tasks) < 220_000


def test_hot_application_values_are_ranked_in_small_tasks(
    spark, small_sorts, monkeypatch
):
    task_sizes = []
    original_checkpointed = ordering.checkpointed

    def checkpoint_spy(df):
        task_sizes.append(get_max_task_size(df))
        return original_checkpointed(df)

    monkeypatch.setattr(ordering, "checkpointed", checkpoint_spy)
    rank_hot_application(spark)
    assert max(task_sizes) < 200


def test_ranks_over_broadcast_limit_are_joined_in_small_tasks(
    spark, small_sorts, monkeypatch
):
    monkeypatch.setattr(comparison, "MAX_BROADCAST_BYTES", 0)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert get_max_task_size(rank_hot_application(spark)) < 200


@pytest.mark.parametrize("copies", [3, 500], ids=["ordinary", "with a hot request"])
def test_wide_offers_are_deduplicated_in_small_tasks(spark, small_sorts, copies):
    offers_df = make_offers_with_duplicates(spark, copies)
    with override_hot_key_threshold(spark, 50):
        deduplicated_df = ordering.deduplicate_wide_offers(
            offers_df, hot_requests(offers_df)
        )
    assert sorted(deduplicated_df.collect()) == [divmod(i, 4) for i in range(1600)]
    assert get_max_task_size(deduplicated_df) < 200


@pytest.mark.parametrize("copies", [3, 60], ids=["ordinary", "with a hot request"])
def test_offers_are_clustered_by_request_in_small_tasks(spark, small_sorts, copies):
    offers_df = make_offers_with_duplicates(spark, copies)
    with override_hot_key_threshold(spark, 50):
        clustered_df = cluster_by_request(offers_df, hot_requests(offers_df))
    runs = [
        (key, len(list(run)))
        for key, run in groupby(r.request_id for r in clustered_df.collect())
    ]
    assert sorted(runs) == [
        (0, 4 + copies),
        *((request_id, 4) for request_id in range(1, 400)),
    ]
    assert get_max_task_size(clustered_df) < 200


def test_hot_application_fitting_one_file_is_split_into_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(comparison, "ROWS_PER_TASK", 100)
    assert get_max_task_size(rank_hot_application(spark)) < 200


def test_feature_reliance_is_computed_in_multiple_tasks(
    spark, odd_dir, measuring_tasks
):
    saved_models.saved_model_feature_reliance(spark, odd_dir)
    assert min(measuring_tasks) > 2


def test_stopping_curve_is_computed_in_multiple_tasks(spark, odd_dir, measuring_tasks):
    saved_models.saved_model_stopping_curve(spark, odd_dir)
    assert min(measuring_tasks) > 2


def test_ensemble_ndcg_is_computed_in_multiple_tasks(spark, odd_dir, measuring_tasks):
    saved_models.saved_ensemble_ndcg(spark, odd_dir)
    assert min(measuring_tasks) > 2


def test_merge_excludes_row_level_features_from_sort(spark, tmp_path, monkeypatch):
    sorted_columns = set()
    original_with_group_statistics = features.with_group_statistics

    def group_statistics_spy(df, *args, **kwargs):
        sorted_columns.update(df.columns)
        return original_with_group_statistics(df, *args, **kwargs)

    monkeypatch.setattr(features, "with_group_statistics", group_statistics_spy)
    table = FeatureTable(spark, str(tmp_path / "features"))
    for request_id in (1, 2):
        offers_df = make_offers_df(spark, [offer(request_id, 1)])
        table.merge(f"request-{request_id}", offers_df)
    assert sorted_columns == {*offers_df.columns, "delivered_in"}
