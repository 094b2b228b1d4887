"""Plans that use saved rankers for batch scoring and for evaluation on labelled offers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    col,
    greatest,
    least,
    lit,
    struct,
    transform,
)

from shortlist.operators.evaluation import NDCG_TOLERANCE, hot_requests, ndcg_by_scoring
from shortlist.operators.features import (
    RANKED_MEASURES,
    get_model_feature_names,
    prepare_offers,
)
from shortlist.operators.ordering import deduplicate_wide_offers
from shortlist.operators.scores import resolve_blend_weights, blend_scores
from shortlist.plans.ranking_job import RankingJob
from shortlist.plans.training import BOTH_RANKERS
from shortlist.ranker.explanation import Explainer
from shortlist.ranker.model import RankerModel
from shortlist.ranker.settings import LEAFWISE
from shortlist.ranker.stopping import early_stop
from shortlist.schema import LABEL, OFFER_KEY, RANKER_TREES, TEST_OFFERS, TRAIN_OFFERS
from shortlist.session import run_concurrently, new_output_dir
from shortlist.sources import files
from shortlist.sources.exports import ENSEMBLE
from shortlist.sources.literals import create_local_dataframe
from shortlist.sources.tables import Inputs, Source, read_table, write_table

# Contributions within this tolerance are treated as equal.
_TIE = 1e-9


def submit_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = "leafwise",
) -> DataFrame:
    """Score the test offers with one saved ranker and export the scores, without training."""
    return submit_from_saved_ensemble(spark, data_dir, out_dir, models=[model])


def submit_from_saved_ensemble(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: Sequence[str] = BOTH_RANKERS,
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Score the test offers with several saved rankers and export the blended scores."""
    job = RankingJob(
        Inputs.in_folder(data_dir),
        out_dir or new_output_dir(spark, "scoring"),
        models,
        weights,
        train=False,
        model_store=Source.in_folder(data_dir, RANKER_TREES).path,
    )
    return job.run(spark).test_scores


def saved_ensemble_ndcg(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = BOTH_RANKERS,
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Compute mean NDCG@5 for the saved rankers and their blend to check if blending helps."""
    weights_by_model = resolve_blend_weights(models, weights)
    prepared_df, hot_keys, *rankers = _load_offers_and_rankers(spark, data_dir, *models)
    scores = {ranker.name: ranker.scorer.score(prepared_df) for ranker in rankers}
    scores[ENSEMBLE] = blend_scores(scores, weights_by_model)
    scored_df = prepared_df.select(
        *OFFER_KEY, LABEL, array(*scores.values()).alias("scores")
    )
    results = ndcg_by_scoring(scored_df, col("scores"), len(scores), hot_keys)
    return create_local_dataframe(
        spark,
        [(name, *result) for name, result in zip(scores, results)],
        "model_name string, requests bigint, mean_ndcg double, top_hit_share double",
    )


def saved_model_feature_reliance(
    spark: SparkSession, data_dir: str, *, model: str = "leafwise"
) -> DataFrame:
    """Compute a saved ranker's drop in mean NDCG@5 when each measure's features are masked."""
    prepared_df, hot_keys, ranker = _load_offers_and_rankers(spark, data_dir, model)
    features = get_model_feature_names(prepared_df)
    features_by_family = {"none": []} | {
        measure.name: [name for name in features if measure.name in name]
        for measure in RANKED_MEASURES
    }
    scores = ranker.scorer.score_without(prepared_df, list(features_by_family.values()))
    scored_df = prepared_df.select(*OFFER_KEY, LABEL, scores.alias("scores"))
    results = ndcg_by_scoring(
        scored_df, col("scores"), len(features_by_family), hot_keys
    )
    mean_ndcgs = [result.mean_ndcg for result in results]
    return create_local_dataframe(
        spark,
        [
            (
                family,
                len(masked_features),
                mean,
                None if mean is None else mean_ndcgs[0] - mean,
            )
            for (family, masked_features), mean in zip(
                features_by_family.items(), mean_ndcgs
            )
        ],
        "family string, blanked int, mean_ndcg double, ndcg_loss double",
    )


def saved_model_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = "leafwise",
    patience: int = LEAFWISE.patience,
) -> DataFrame:
    """Evaluate a saved ranker per round and save it truncated to the best early-stopping round."""
    prepared_df, hot_keys, ranker = _load_offers_and_rankers(spark, data_dir, model)
    scores_by_round = ranker.scorer.score_by_round(prepared_df)
    curve = [
        r.mean_ndcg
        for r in ndcg_by_scoring(
            prepared_df, scores_by_round, len(ranker.trees), hot_keys
        )
    ]
    best_round, stop_round = early_stop(curve, patience, NDCG_TOLERANCE)
    model_store = files.join_path(
        out_dir or new_output_dir(spark, "stopping"), "models"
    )
    ranker.first_rounds(best_round).save(spark, model_store)
    return create_local_dataframe(
        spark,
        [
            (
                tree_no,
                ndcg,
                round_no == best_round,
                round_no == (stop_round or len(curve)),
            )
            for round_no, (tree_no, ndcg) in enumerate(zip(ranker.trees, curve), 1)
        ],
        "tree_no int, mean_ndcg double, is_best boolean, is_stop boolean",
    )


def explain_offer_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = "leafwise",
) -> DataFrame:
    """Compute feature contributions for each test offer and report the highest and lowest.

    The base score is the mean training offer score. Writes all ``contributions`` as a table.
    """
    train_df, test_df, trees_df = (
        read_table(spark, data_dir, spec)
        for spec in (TRAIN_OFFERS, TEST_OFFERS, RANKER_TREES)
    )
    prepare_tasks = [
        partial(prepare_offers, offers_df) for offers_df in (train_df, test_df)
    ]
    train_df, test_df, hot_keys, ranker = run_concurrently(
        spark,
        [
            *prepare_tasks,
            partial(hot_requests, test_df),
            partial(RankerModel.from_table, trees_df, model),
        ],
    )
    features = sorted(get_model_feature_names(test_df))
    explainer = Explainer(ranker, train_df, features)
    contribution_cols = [
        col("credits")[index].alias(name) for index, name in enumerate(features)
    ]
    contributions_df = write_table(
        deduplicate_wide_offers(test_df, hot_keys)
        .withColumn("credits", explainer.contributions(test_df))
        .select(*OFFER_KEY, struct(*contribution_cols).alias("contributions")),
        files.join_path(
            out_dir or new_output_dir(spark, "explanation"), "contributions"
        ),
    )

    def sum_contributions(clip: Callable[[Column, Column], Column]) -> Column:
        return aggregate("credits", lit(0.0), lambda acc, x: acc + clip(x, lit(0.0)))

    def find_contribution_index(target: Column) -> Column:
        is_close = transform("credits", lambda x: F.abs(x - target) <= _TIE)
        return array_position(is_close, True) - 1

    base_score = lit(explainer.base_score).cast("double")
    return (
        contributions_df.withColumn("credits", array("contributions.*"))
        .withColumns({"high": array_max("credits"), "low": array_min("credits")})
        .withColumns(
            {
                "best": find_contribution_index(col("high")),
                "worst": find_contribution_index(col("low")),
            }
        )
        .withColumns(
            {
                "raised_by": sum_contributions(greatest),
                "lowered_by": sum_contributions(least),
            }
        )
        .select(
            *OFFER_KEY,
            (base_score + col("raised_by") + col("lowered_by")).alias("score"),
            base_score.alias("base_score"),
            "raised_by",
            "lowered_by",
            lit(features)[col("best")].alias("best_feature"),
            col("high").alias("best_contribution"),
            lit(features)[col("worst")].alias("worst_feature"),
            col("low").alias("worst_contribution"),
        )
    )


def _load_offers_and_rankers(spark: SparkSession, data_dir: str, *models: str) -> list:
    """Return the prepared training offers, their hot request keys, and then each saved model."""
    offers_df, trees_df = (
        read_table(spark, data_dir, spec) for spec in (TRAIN_OFFERS, RANKER_TREES)
    )
    load_tasks = [partial(RankerModel.from_table, trees_df, name) for name in models]
    return run_concurrently(
        spark,
        [
            partial(prepare_offers, offers_df),
            partial(hot_requests, offers_df),
            *load_tasks,
        ],
    )
