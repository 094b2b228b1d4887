"""Plans that validate, export, blend and rank the stored test offer scores."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    isnotnull,
    isnull,
    lit,
    when,
)

from shortlist.functions.ranking import TOP_K, best_first
from shortlist.operators.evaluation import hot_requests
from shortlist.operators.ordering import top_k_per_group
from shortlist.operators.scores import (
    resolve_blend_weights,
    blend_scores,
    group_scores_by_offer,
    get_latest_scores,
    explode_models,
    get_model_names,
    with_latest_scores,
)
from shortlist.operators.skew import HotKeys
from shortlist.plans.evaluation import EARLIER_MODELS
from shortlist.schema import OFFER_KEY, SCORE_KEY, SUBMISSION_SCORES, TEST_OFFERS
from shortlist.session import checkpointed, new_output_dir
from shortlist.sources.exports import ENSEMBLE, export_each_model, export_scores
from shortlist.sources.tables import read_table, write_tables

log = logging.getLogger(__name__)


def export_submissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Export each model's latest score for every test offer row and return the written rows."""
    offers_df = read_table(spark, data_dir, TEST_OFFERS).select(*OFFER_KEY)
    scores_df = read_table(spark, data_dir, SUBMISSION_SCORES)
    model_names = get_model_names(scores_df)
    # Counting by request first is cheaper, and a hot offer key can only occur in a hot request.
    hot_offer_keys = HotKeys.find(hot_requests(offers_df).only(offers_df), *OFFER_KEY)
    scored_df = with_latest_scores(offers_df, scores_df, model_names, hot_offer_keys)
    out_dir = out_dir or new_output_dir(spark, "exports")
    return export_each_model(scored_df, out_dir, model_names, single_file=single_file)


def check_submission_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that each model has a valid score for every test offer and none for unknown offers.

    Failing offers are written to ``problems`` with the model name and reason.
    """
    scores_df = read_table(spark, data_dir, SUBMISSION_SCORES)
    offers_df = read_table(spark, data_dir, TEST_OFFERS).select(*OFFER_KEY).distinct()
    latest_scores_df = get_latest_scores(
        scores_df.groupBy(*SCORE_KEY, "exported_at", "score").count(),
        (count("*") > 1).alias("rescored"),
        F.sum(col("count") - 1).alias("repeats"),
    )
    joined_df = offers_df.withColumn("known", lit(True)).join(
        group_scores_by_offer(latest_scores_df), OFFER_KEY, "full"
    )
    coverage_status = (
        when(isnull("known"), "unknown_offers")
        .when(isnull("own"), "unscored")
        .when(isnull("own.score"), "unusable")
        .otherwise("scored")
    )
    coverage_df = (
        explode_models(checkpointed(joined_df), get_model_names(scores_df))
        .filter(isnotnull("known") | isnotnull("own"))
        .withColumn("reason", coverage_status)
    )
    reason = col("reason")
    write_tables(
        out_dir or new_output_dir(spark, "coverage"),
        problems=coverage_df.filter(reason != "scored").select(*SCORE_KEY, reason),
    )
    statuses = ("scored", "unusable", "unscored", "unknown_offers")
    return coverage_df.groupBy("model_name").agg(
        *[count_if(reason == status).alias(status) for status in statuses],
        count_if("own.rescored").alias("rescored"),
        F.sum("own.repeats").alias("repeated_rows"),
        every(reason == "scored").alias("is_complete"),
    )


def blend_submissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: Sequence[str] = EARLIER_MODELS,
    weights: Sequence[float] = (0.5, 0.3),
    strict: bool = False,
) -> DataFrame:
    """Export ``ensemble``, the weighted sum of the models' latest raw scores.

    If any model lacks a valid score for an offer, the offer gets a null score and is written to
    ``incomplete``. With ``strict``, such an offer fails the job before any scores are exported.
    """
    weights_by_model = resolve_blend_weights(models, weights)
    out_dir = out_dir or new_output_dir(spark, "blend")
    scores_df = read_table(spark, data_dir, SUBMISSION_SCORES)
    scores_by_model = {
        m: F.max(when(col("model_name") == m, col("score"))) for m in models
    }
    blended_df = checkpointed(
        get_latest_scores(scores_df.filter(col("model_name").isin(*models)))
        .groupBy(*OFFER_KEY)
        .agg(
            count("score").cast("int").alias("usable_models"),
            blend_scores(scores_by_model, weights_by_model).alias("score"),
        )
    )
    (incomplete_df,) = write_tables(
        out_dir, incomplete=blended_df.filter(col("usable_models") < len(models))
    )
    if incomplete_count := incomplete_df.count():
        message = f"{incomplete_count} offers lack a usable score; see 'incomplete' in {out_dir}"
        if strict:
            raise ValueError(message)
        log.warning(message)
    export_scores(blended_df, out_dir, ENSEMBLE)
    return blended_df


def top_offers_per_request(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = TOP_K
) -> DataFrame:
    """Write each model's top ``k`` offers per test request, with their terms, to ``top_offers``."""
    term_cols = ["offer_limit", "term", "rate"]
    offers_df = read_table(spark, data_dir, TEST_OFFERS).select(*OFFER_KEY, *term_cols)
    scores_df = read_table(spark, data_dir, SUBMISSION_SCORES)
    scored_df = with_latest_scores(
        offers_df.dropDuplicates(OFFER_KEY), scores_df, get_model_names(scores_df)
    )
    top_k_df = top_k_per_group(scored_df, ["model_name", "request_id"], best_first(), k)
    (written_df,) = write_tables(
        out_dir or new_output_dir(spark, "top-offers"),
        top_offers=top_k_df.select(
            "model_name", "request_id", "place", "variant_no", "score", *term_cols
        ),
    )
    return written_df
