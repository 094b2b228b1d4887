"""Tests for score explanations and rank correlations against reference implementations."""

from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from shortlist.operators.correlation import compute_rank_correlations
from shortlist.operators.features import get_model_feature_names, prepare_offers
from shortlist.plans.features import feature_correlations
from shortlist.plans.saved_models import explain_offer_scores
from shortlist.ranker.model import RankerModel
from shortlist.schema import TEST_OFFERS, TRAIN_OFFERS
from shortlist.sources.literals import create_local_dataframe
from shortlist.sources.tables import read_table
from tests.support import read_rows, get_sample_dir


def trace_decision_path(nodes, offer):
    path = [nodes[1]]
    while (node := path[-1]).feature is not None:
        value = offer[node.feature]
        if value is None:
            go_left = node.missing_left
        else:
            go_left = (
                value <= node.threshold
                if node.splits_a_number
                else value in node.categories
            )
        path.append(nodes[2 * node.node_no + (not go_left)])
    return path


def test_contributions_match_mean_leaf_value_changes_along_decision_path(
    spark, tmp_path
):
    data_dir = get_sample_dir("sf0.001")
    actual = explain_offer_scores(spark, data_dir, str(tmp_path)).collect()
    train_df, test_df = (
        prepare_offers(read_table(spark, data_dir, table))
        for table in (TRAIN_OFFERS, TEST_OFFERS)
    )
    feature_names = sorted(get_model_feature_names(test_df))
    background = train_df.toArrow().to_pylist()
    offers = {
        (row["request_id"], row["variant_no"]): row
        for row in test_df.toArrow().to_pylist()
    }

    base_value = 0.0
    contribs_by_offer = {key: dict.fromkeys(feature_names, 0.0) for key in offers}
    model = RankerModel.load(spark, f"{data_dir}/ranker_trees.parquet", "leafwise")
    for tree in model.trees.values():
        nodes, leaf_values_by_node = {node.node_no: node for node in tree}, defaultdict(
            list
        )
        for path in (trace_decision_path(nodes, row) for row in background):
            for node in path:
                leaf_values_by_node[node.node_no].append(path[-1].leaf_value)
        node_means = {
            node_no: fmean(values) for node_no, values in leaf_values_by_node.items()
        }
        base_value += node_means[1]
        for key, offer in offers.items():
            path = trace_decision_path(nodes, offer)
            parent_value = node_means[1]
            for parent, child in zip(path, path[1:]):
                child_value = (
                    node_means.get(child.node_no, parent_value)
                    if child.feature
                    else child.leaf_value
                )
                contribs_by_offer[key][parent.feature] += child_value - parent_value
                parent_value = child_value

    assert len(actual) == len(offers)
    for row in actual:
        contribs = contribs_by_offer[row.request_id, row.variant_no]
        positive_sum, negative_sum = (
            sum(clip(c, 0) for c in contribs.values()) for clip in (max, min)
        )
        best = max(contribs, key=contribs.get)
        worst = min(contribs, key=contribs.get)
        expected = (
            base_value + positive_sum + negative_sum,
            base_value,
            positive_sum,
            negative_sum,
            best,
            contribs[best],
            worst,
            contribs[worst],
        )
        assert row[2:] == pytest.approx(expected, abs=1e-9)
    for row in read_rows(tmp_path / "contributions"):
        contribs = contribs_by_offer[row["request_id"], row["variant_no"]]
        assert row["contributions"] == pytest.approx(contribs, abs=1e-9)


def assert_correlations(actual, pdf, tolerance):
    ranks = pdf.rank()
    corr_matrix = ranks.corr()
    shared_counts = ranks.notna().astype(int).T @ ranks.notna()
    assert len(actual) == len(pdf.columns) * (len(pdf.columns) - 1) // 2
    for a, b, row_count, correlation in actual:
        expected = (
            None
            if np.isnan(corr_matrix[a][b])
            else pytest.approx(corr_matrix[a][b], abs=tolerance)
        )
        assert (a < b, row_count, correlation) == (True, shared_counts[a][b], expected)


def test_feature_correlations_match_pandas_rank_correlations(spark, odd_dir):
    prepared_df = prepare_offers(read_table(spark, odd_dir, TRAIN_OFFERS))
    numeric_pdf = (
        prepared_df.select(*get_model_feature_names(prepared_df))
        .toPandas()
        .select_dtypes("number")
    )
    assert len(numeric_pdf.columns) == 54
    assert_correlations(
        feature_correlations(spark, odd_dir).collect(), numeric_pdf.round(6), 1e-9
    )


def test_interpolated_rank_correlations_are_within_tolerance(spark):
    df = spark.range(20_000).selectExpr("exp(id / 900) AS a", "sin(id) + id / 9e3 AS b")
    assert_correlations(
        compute_rank_correlations(df, "ab", steps=256).collect(), df.toPandas(), 1e-5
    )


def test_correlation_is_null_when_rank_is_constant_on_shared_rows(spark):
    df = create_local_dataframe(
        spark, [(1, 5, None), (1, 6, None), (2, None, None)], "a int, b int, c int"
    )
    expected = [("a", "b", 2, None), ("a", "c", 0, None), ("b", "c", 0, None)]
    assert sorted(compute_rank_correlations(df, "abc").collect()) == expected
