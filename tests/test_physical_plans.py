"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import array, col

from shortlist.functions.ranking import best_first
from shortlist.operators.evaluation import hot_requests, ndcg_sums
from shortlist.operators.features import prepare_offers
from shortlist.operators.ordering import top_k_per_group
from shortlist.operators.skew import HotKeys
from shortlist.plans import applicants, categories, evaluation, exploration, features
from shortlist.ranker.model import RankerModel
from shortlist.schema import HOLDOUT_SCORES, TRAIN_OFFERS
from shortlist.sources.tables import read_table
from tests.support import override_hot_key_threshold, get_physical_plan


def count(node_name, physical_plan):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", physical_plan, re.MULTILINE))


def test_prepared_offers_uses_one_shuffle_and_six_sorts(spark, odd_dir):
    plan = get_physical_plan(features.prepared_offers(spark, odd_dir))
    assert (count("Scan", plan), count("Exchange", plan), count("Sort", plan)) == (
        1,
        1,
        6,
    )


@pytest.mark.parametrize(
    "plan",
    [features.offer_request_fit, features.calendar_features, categories.ordinal_codes],
)
def test_row_level_features_do_not_shuffle(spark, odd_dir, plan):
    assert count("Exchange", get_physical_plan(plan(spark, odd_dir))) == 0


@pytest.mark.parametrize(
    "plan",
    [
        features.prepared_offers,
        evaluation.mean_ndcg_by_model,
        evaluation.compare_models,
        exploration.amount_histograms,
        applicants.enrichment_coverage,
    ],
)
def test_hot_key_handling_avoids_python_udfs_and_cross_joins(spark, odd_dir, plan):
    with override_hot_key_threshold(spark, 20):
        physical_plan = get_physical_plan(plan(spark, odd_dir))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", physical_plan)


def test_metrics_prune_offer_columns_to_key_and_label(spark, odd_dir):
    plan = get_physical_plan(evaluation.ndcg_per_request(spark, odd_dir))
    assert "struct<request_id:bigint,variant_no:int,is_deal:int>" in plan
    assert "offer_limit" not in plan


def test_upsell_flag_filter_is_pushed_down(spark, odd_dir):
    plan = get_physical_plan(applicants.upsell_flagged_applicants(spark, odd_dir))
    assert "PushedFilters: [IsNotNull(profuct_upsell_flag)]" in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, odd_dir):
    scores_df = read_table(spark, odd_dir, HOLDOUT_SCORES)
    plan = get_physical_plan(
        top_k_per_group(scores_df, ["request_id"], best_first(), 5)
    )
    assert "row_number(), 5, Partial" in plan


def test_hot_key_filter_is_pushed_down(spark, odd_dir):
    offers_df = read_table(spark, odd_dir, TRAIN_OFFERS)
    plan = get_physical_plan(
        HotKeys.find(offers_df, "app_id", limit=100).only(offers_df)
    )
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(app_id", plan)


@pytest.mark.parametrize("limit", [1000, 100], ids=["ordinary", "with a hot request"])
def test_score_arrays_are_computed_after_shuffle(spark, odd_dir, limit):
    offers_df = prepare_offers(read_table(spark, odd_dir, TRAIN_OFFERS))
    model = RankerModel.load(spark, f"{odd_dir}/ranker_trees.parquet", "leafwise")
    blended_scores = array(*[col("rate") * weight + col("eva") for weight in range(11)])
    with override_hot_key_threshold(spark, limit):
        hot_keys = hot_requests(offers_df)
    for scores in (model.scorer.score_by_round(offers_df), blended_scores):
        plan = get_physical_plan(ndcg_sums(offers_df, scores, hot_keys))
        shuffle_inputs = re.findall(r"^\(\d+\) Exchange\n(Input.*)", plan, re.MULTILINE)
        assert shuffle_inputs and not any(
            re.search("scores|pythonUDF", line) for line in shuffle_inputs
        )
