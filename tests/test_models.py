"""Tests for tree traversal and for saving and loading models."""

import math

import pytest

from shortlist.plans.saved_models import saved_model_stopping_curve
from shortlist.ranker import model as model_module
from shortlist.ranker.model import RankerModel
from shortlist.ranker.scoring import ModelError, Node
from shortlist.sources import files
from shortlist.sources.literals import create_local_dataframe


def make_stump(feature, threshold=None, categories=None, missing_left=False):
    """Build a single-split model whose left leaf scores -1 and right leaf scores 1."""
    root = Node(1, feature, threshold, categories, missing_left)
    leaves = [Node(2, leaf_value=-1.0), Node(3, leaf_value=1.0)]
    return RankerModel("m", {1: [root, *leaves]}, [feature])


def scores(spark, model, values, data_type):
    df = create_local_dataframe(
        spark, enumerate(values), f"position int, x {data_type}"
    )
    return [row.score for row in model.transform(df).orderBy("position").collect()]


@pytest.mark.parametrize(("missing_left", "missing"), [(True, -1), (False, 1)])
def test_splits_route_numeric_categorical_and_missing_values(
    spark, missing_left, missing
):
    numeric_stump = make_stump("x", threshold=2.0, missing_left=missing_left)
    categorical_stump = make_stump("x", categories=["", "a"], missing_left=missing_left)
    numbers = [2.0, math.nextafter(2, 3), None, math.nan, math.inf, -math.inf]

    assert scores(spark, numeric_stump, numbers, "double") == [-1, 1, *[missing] * 4]
    assert scores(spark, categorical_stump, ["a", "", "A", "a ", None], "string") == [
        -1,
        -1,
        1,
        1,
        missing,
    ]


def test_infinite_threshold_routes_missing_values_right(spark):
    assert scores(spark, make_stump("x", math.inf), [1e308, None], "double") == [-1, 1]


@pytest.mark.parametrize(
    ("kind", "values"), [("boolean", [False, True, None]), ("int", [0, 1, None])]
)
def test_booleans_and_integers_are_treated_as_numeric(spark, kind, values):
    assert scores(spark, make_stump("x", 0.5, missing_left=True), values, kind) == [
        -1,
        1,
        -1,
    ]


def test_scoring_handles_deep_tree(spark):
    nodes = [Node(2**30 - 1, leaf_value=99.0)]
    for depth in range(29):
        node_no = 2 ** (depth + 1) - 1
        nodes += [
            Node(node_no, "x", depth, None, False),
            Node(2 * node_no, leaf_value=float(depth)),
        ]
    assert scores(spark, RankerModel("m", {1: nodes}, ["x"]), [0, 17, 50], "int") == [
        0,
        17,
        99,
    ]


@pytest.mark.parametrize(
    ("model", "complaint"),
    [
        (make_stump("y", 1.0), "unknown feature y"),
        (make_stump("x", categories=["a"]), "do not suit"),
        (
            RankerModel("m", {1: make_stump("x", 1.0).trees[1][:2]}, ["x"]),
            "lacks node 3",
        ),
    ],
)
def test_scoring_rejects_incompatible_or_incomplete_model(spark, model, complaint):
    with pytest.raises(ModelError, match=complaint):
        scores(spark, model, [1.0], "double")


def test_multiple_models_round_trip_in_same_directory(spark, tmp_path):
    first = make_stump("x", categories=['a, "b"'])
    second = RankerModel("other", make_stump("x", 0.1 + 0.2).trees, ["x"])
    for model in (make_stump("replaced", 1.0), first, second):
        model.save(spark, str(tmp_path))
    for model in (first, second):
        assert RankerModel.load(spark, str(tmp_path), model.name) == model


@pytest.mark.parametrize(
    "stop", [OSError, KeyboardInterrupt], ids=["failure", "hard stop"]
)
def test_save_interrupted_between_renames_preserves_previous_model(
    spark, tmp_path, stop
):
    old_model = make_stump("x", 1.0)
    new_model = make_stump("x", 2.0)
    model_dir = str(tmp_path)
    original_rename = files._rename
    old_model.save(spark, model_dir)

    def fail_on_staging_rename(session, source, target):
        if target == f"{model_dir}/m" and "_staging" in source:
            raise stop
        original_rename(session, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(stop):
        patch.setattr(files, "_rename", fail_on_staging_rename)
        new_model.save(spark, model_dir)
    assert (tmp_path / "m").exists() == (stop is OSError)
    assert RankerModel.load(spark, model_dir, "m") == old_model

    new_model.save(spark, model_dir)
    assert RankerModel.load(spark, model_dir, "m") == new_model


def test_scoring_handles_high_cardinality_categorical_split(spark):
    model = make_stump("x", categories=[str(n) for n in range(500)], missing_left=True)
    assert scores(spark, model, ["0", "499", "500", None], "string") == [-1, -1, 1, -1]


def test_load_rejects_missing_and_oversized_models(
    spark, odd_dir, tmp_path, monkeypatch
):
    table_path = f"{odd_dir}/ranker_trees.parquet"
    for store_path in (table_path, str(tmp_path)):
        with pytest.raises(ModelError, match="'neural'"):
            RankerModel.load(spark, store_path, "neural")
    monkeypatch.setattr(model_module, "MAX_NODES", 10)
    with pytest.raises(ModelError, match="at most 10"):
        RankerModel.load(spark, table_path, "leafwise")


def test_save_rejects_parquet_table_path(spark, odd_dir):
    with pytest.raises(ModelError, match="saved to a folder"):
        make_stump("x", 1.0).save(spark, f"{odd_dir}/ranker_trees.parquet")


def test_stopping_curve_saves_model_truncated_to_best_round(spark, odd_dir, tmp_path):
    curve = saved_model_stopping_curve(
        spark, odd_dir, str(tmp_path), patience=5
    ).collect()
    (best_round,) = [row.tree_no for row in curve if row.is_best]
    full_model = RankerModel.load(spark, f"{odd_dir}/ranker_trees.parquet", "leafwise")
    truncated_model = RankerModel.load(spark, str(tmp_path / "models"), "leafwise")
    assert truncated_model.trees == {
        tree_no: tree
        for tree_no, tree in full_model.trees.items()
        if tree_no <= best_round
    }
