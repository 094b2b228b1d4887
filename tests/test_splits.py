"""Tests that splits keep each request together, have the expected sizes and depend only on keys."""

import json
import math
from collections import Counter
from itertools import chain, groupby

import pyarrow.parquet as pq
import pytest

from shortlist.operators.splits import exact_holdout, assign_fold, is_holdout
from shortlist.plans import splits
from shortlist.schema import HOLDOUT_SCORES, TRAIN_OFFERS
from tests.builders import offer, score, write_rows
from tests.support import (
    override_hot_key_threshold,
    read_rows,
    get_sample_dir,
    session_setting,
)


def requests(spark, count):
    return spark.range(count).toDF("request_id")


def collect_request_ids(df, condition):
    return {row.request_id for row in df.filter(condition).collect()}


def count_contiguous_request_runs(directory):
    """Count the contiguous runs of rows per request, reading the files in path order."""
    return Counter(
        request_id
        for request_id, _ in groupby(chain(*read_request_ids_by_file(directory)))
    )


def read_request_ids_by_file(directory):
    paths = sorted(directory.rglob("*.parquet"))
    return [pq.ParquetFile(path).read()["request_id"].to_pylist() for path in paths]


@pytest.mark.parametrize(
    ("count", "held_out"), [(0, 0), (1, 1), (6, 2), (35, 7), (300_001, 60_001)]
)
def test_exact_holdout_size_is_20_percent_rounded_up(spark, count, held_out):
    df = requests(spark, count)
    assert df.filter(exact_holdout(df)).count() == held_out


def test_exact_holdout_depends_only_on_seed_and_distinct_keys(spark):
    df = requests(spark, 500)
    reshuffled_df = df.union(df.limit(77)).repartition(3)
    holdout_ids = collect_request_ids(df, exact_holdout(df))

    assert (
        collect_request_ids(reshuffled_df, exact_holdout(reshuffled_df)) == holdout_ids
    )
    assert collect_request_ids(df, exact_holdout(df, seed=7)) != holdout_ids
    assert 30 < sum(request_id < 250 for request_id in holdout_ids) < 70


def test_holdout_assignment_is_stable_when_requests_are_added(spark):
    ids_before, ids_after = (
        collect_request_ids(requests(spark, n), is_holdout()) for n in (5000, 10_000)
    )
    assert ids_before == {request_id for request_id in ids_after if request_id < 5000}
    assert (len(ids_before), len(ids_after - ids_before)) == pytest.approx(
        (1000, 1000), abs=2 * math.sqrt(5000)
    )


def test_rejects_invalid_split_parameters():
    with pytest.raises(ValueError, match="share"):
        is_holdout(share=1)
    with pytest.raises(ValueError, match="two folds"):
        assign_fold(folds=1)


def test_stable_holdout_lists_every_request(spark):
    data_dir = get_sample_dir("sf0.01")
    result = splits.stable_request_holdout(spark, data_dir).collect()
    expected_sizes = Counter(
        row["request_id"] for row in read_rows(f"{data_dir}/train_offers.parquet")
    )
    holdout_fraction = sum(row.side == "holdout" for row in result) / len(result)

    assert {row.request_id: row.group_size for row in result} == expected_sizes
    assert holdout_fraction == pytest.approx(0.2, abs=2 / math.sqrt(len(result)))


def test_application_holdout_assigns_each_application_to_one_split(spark, odd_dir):
    result = splits.application_holdout(spark, odd_dir).collect()
    offers = read_rows(f"{odd_dir}/train_offers.parquet")
    assignments = {
        ((r.app_id, None if r.app_id else r.request_id), r.side) for r in result
    }

    for row in result:
        app_ids = [o["app_id"] for o in offers if o["request_id"] == row.request_id]
        assert (row.app_id, row.group_size) == (
            min(filter(None, app_ids), default=None),
            len(app_ids),
        )
    assert len(assignments) == len(dict(assignments))
    assert sum(side == "holdout" for _, side in assignments) == math.ceil(
        len(assignments) / 5
    )


def test_folds_are_balanced_and_written(spark, tmp_path):
    result = splits.request_folds(
        spark, get_sample_dir("sf0.01"), str(tmp_path)
    ).collect()
    written_counts = Counter(
        (o["request_id"], o["fold"]) for o in read_rows(tmp_path / "offers")
    )
    tolerance = 2 * math.sqrt(sum(row.group_size**2 for row in result))

    assert written_counts == {
        (row.request_id, row.fold): row.group_size for row in result
    }
    for fold in range(5):
        fold_size = sum(row.group_size for row in result if row.fold == fold)
        assert fold_size == pytest.approx(written_counts.total() / 5, abs=tolerance)


@pytest.mark.parametrize("limit", [1000, 100], ids=["ordinary", "with a hot request"])
def test_training_sets_preserve_all_rows_and_cluster_by_request(
    spark, odd_dir, tmp_path, limit
):
    with override_hot_key_threshold(spark, limit):
        result = splits.build_training_sets(spark, odd_dir, str(tmp_path)).collect()
    offers = read_rows(f"{odd_dir}/train_offers.parquet")
    deal_counts = Counter(o["request_id"] for o in offers if o["is_deal"] == 1)
    features = json.loads((tmp_path / "features.json").read_text())
    run_counts = count_contiguous_request_runs(tmp_path / "examples")

    assert {r.request_id: r.group_size for r in result} == Counter(
        o["request_id"] for o in offers
    )
    assert all(
        (row.deals, row.feature_count) == (deal_counts[row.request_id], 60)
        for row in result
    )
    assert Counter(row.side for row in result) == {"fit": 48, "holdout": 12}
    assert all(run_counts[row.request_id] == 1 for row in result)
    for side in ("fit", "holdout"):
        columns = pq.read_table(tmp_path / "examples" / f"side={side}").column_names
        assert columns == ["request_id", "is_deal", *features]


def test_held_out_offers_are_clustered_by_request(spark, odd_dir, tmp_path):
    splits.held_out_offers(spark, odd_dir, str(tmp_path))
    assert set(count_contiguous_request_runs(tmp_path / "offers").values()) == {1}


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (splits.build_training_sets, "examples"),
        (splits.held_out_offers, "offers"),
    ],
)
def test_hot_request_is_split_across_tasks_but_stays_contiguous(
    spark, tmp_path, plan, table
):
    offers = [
        offer(n, variant) for n in range(60) for variant in range(900 if n == 30 else 5)
    ]
    write_rows(tmp_path, HOLDOUT_SCORES, [score("m", n, 1, 0.0) for n in range(60)])
    with (
        override_hot_key_threshold(spark, 100),
        session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        plan(spark, write_rows(tmp_path, TRAIN_OFFERS, offers), str(tmp_path))

    assert count_contiguous_request_runs(tmp_path / table) == dict.fromkeys(
        range(60), 1
    )
    assert (
        max(
            request_ids.count(30)
            for request_ids in read_request_ids_by_file(tmp_path / table)
        )
        < 450
    )
