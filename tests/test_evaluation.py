"""Tests for NDCG, confidence intervals and blending against hand-computed and reference values."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from shortlist.operators.evaluation import (
    ScoringResult,
    hot_requests,
    ndcg_by_scoring,
    rank_offers_by_model,
    request_metrics,
)
from shortlist.operators.scores import resolve_blend_weights, blend_scores
from shortlist.plans import evaluation
from shortlist.schema import HOLDOUT_SCORES
from shortlist.sources.literals import create_local_dataframe
from tests.builders import make_df, make_edge_case_offers, offer, make_offers_df, score
from tests.support import (
    override_hot_key_threshold,
    mean_ndcg,
    get_sample_dir,
    session_setting,
)

SCORED_SCHEMA = "request_id bigint, variant_no int, is_deal int, scores array<double>"


@pytest.mark.parametrize("limit", [1000, 1], ids=["ordinary", "hot"])
def test_ndcg_matches_known_values(spark, limit):
    ndcg_by_labels = {
        "1": 1,
        "01": 0.630930,
        "00001": 0.386853,
        "000001": 0,
        "000": None,
        "101": 0.919721,
        "100001": 0.613147,
    }
    rows = [
        (r, v, int(label))
        for r, labels in enumerate(ndcg_by_labels)
        for v, label in enumerate(labels)
    ]
    offers_df = make_offers_df(
        spark, [offer(r, 9 - v, is_deal=label) for r, v, label in rows]
    )
    scores_df = make_df(
        spark, HOLDOUT_SCORES, [score("m", r, 9 - v, -v) for r, v, _ in rows]
    )
    with override_hot_key_threshold(spark, limit):
        actual = (
            request_metrics(rank_offers_by_model(offers_df, scores_df))
            .orderBy("request_id")
            .collect()
        )

    assert [row.ndcg for row in actual] == pytest.approx(
        list(ndcg_by_labels.values()), abs=1e-6
    )
    assert [row.first_deal_place for row in actual] == [1, 2, 5, 6, None, 1, 1]


def test_ties_are_broken_by_lowest_variant_regardless_of_label(spark):
    offers_df = make_offers_df(
        spark, [offer(1, v, is_deal=int(v == 2)) for v in range(50, 0, -1)]
    )
    scores_df = make_df(
        spark, HOLDOUT_SCORES, [score("m", 1, v, 0.5) for v in range(1, 51)]
    )
    assert (
        request_metrics(rank_offers_by_model(offers_df, scores_df))
        .first()
        .first_deal_place
        == 2
    )


@pytest.mark.parametrize(("limit", "k"), [(1000, 5), (1000, 1), (8, 10)])
def test_ndcg_by_scoring_matches_reference_when_requests_span_batches(spark, limit, k):
    def make_scores(row):
        rng = random.Random(row["request_id"] * 1000 + row["variant_no"])
        return [rng.random(), rng.choice([None, -0.0, 0.0, 1.0]), None]

    rows = make_edge_case_offers(7)
    records = [
        (r["request_id"], r["variant_no"], r["is_deal"], make_scores(r)) for r in rows
    ]
    scored_df = create_local_dataframe(spark, records, SCORED_SCHEMA)
    with (
        override_hot_key_threshold(spark, limit),
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7),
    ):
        results = ndcg_by_scoring(
            scored_df, scored_df.scores, 3, hot_requests(scored_df), k
        )

    expected = [
        mean_ndcg(rows, lambda row, i=i: make_scores(row)[i], k) for i in range(3)
    ]
    assert [result.mean_ndcg for result in results] == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.parametrize("records", [[], [(1, 1, 0, [1.0, 2.0])]])
def test_mean_ndcg_is_none_without_deals(spark, records):
    scored_df = create_local_dataframe(spark, records, SCORED_SCHEMA)
    results = ndcg_by_scoring(scored_df, scored_df.scores, 2, hot_requests(scored_df))
    assert results == [ScoringResult(0, None, None)] * 2


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(spark):
    data_dir = get_sample_dir("sf0.01")
    ndcgs_by_model = defaultdict(list)
    for row in evaluation.ndcg_per_request(spark, data_dir).dropna().collect():
        ndcgs_by_model[row.model_name].append(row.ndcg)
    intervals = sorted(evaluation.ndcg_bootstrap_interval(spark, data_dir).collect())

    assert [row.model_name for row in intervals] == sorted(ndcgs_by_model)
    for row in intervals:
        ndcgs = ndcgs_by_model[row.model_name]
        mean = statistics.fmean(ndcgs)
        std_error = statistics.stdev(ndcgs) / math.sqrt(len(ndcgs))
        assert (row.requests, row.mean_ndcg) == pytest.approx(
            (len(ndcgs), mean), abs=1e-12
        )
        normal_interval = (mean - 1.96 * std_error, mean + 1.96 * std_error)
        assert (row.ndcg_low, row.ndcg_high) == pytest.approx(
            normal_interval, abs=0.6 * std_error
        )
    with session_setting(spark, "spark.sql.shuffle.partitions", 3):
        assert (
            sorted(evaluation.ndcg_bootstrap_interval(spark, data_dir).collect())
            == intervals
        )


def test_last_blend_weight_is_inferred_when_omitted(spark):
    weights = resolve_blend_weights(["a", "b", "c"], [0.5, 0.3])
    scores = {"a": lit(2.0), "b": lit(-1.0), "c": lit(4.0)}

    assert weights == {"a": 0.5, "b": 0.3, "c": 0.2}
    assert resolve_blend_weights(["a", "b"], None) == {"a": 0.5, "b": 0.5}
    assert spark.range(1).select(blend_scores(scores, weights)).first()[
        0
    ] == pytest.approx(1.5)


@pytest.mark.parametrize(
    ("models", "weights"),
    [("abc", [1]), ("a", [0.5, 0.5]), ("aa", None), ("", None), ("ab", [math.nan])],
)
def test_rejects_invalid_blend_weights(models, weights):
    with pytest.raises(ValueError):
        resolve_blend_weights(list(models), weights)
