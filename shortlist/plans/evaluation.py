"""Evaluate stored holdout scores and rule-based baselines with NDCG@5."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shortlist.functions.numeric import finite
from shortlist.functions.ranking import deal_flag, ndcg
from shortlist.operators.evaluation import (
    MODEL_REQUEST,
    NDCG_TOLERANCE,
    bootstrap_interval,
    hot_requests,
    mean_ndcg,
    ndcg_by_scoring,
    rank_offers_by_model,
    request_metrics,
)
from shortlist.operators.gradients import lambda_gradients
from shortlist.schema import HOLDOUT_SCORES, LABEL, OFFER_KEY, TRAIN_OFFERS
from shortlist.sources.literals import create_local_dataframe
from shortlist.sources.tables import read_table

CUTOFFS = (1, 3, 5, 10)
EARLIER_MODELS = ("prior_a", "prior_b", "prior_c")


def ndcg_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@5 per model and holdout request to identify poorly ranked requests."""
    return request_metrics(_rank_holdout_offers(spark, data_dir))


def mean_ndcg_by_model(
    spark: SparkSession, data_dir: str, *, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute mean NDCG per model and cutoff, skipping requests without a deal."""
    ndcg_at_k = array(
        *[struct(lit(k).alias("k"), ndcg(k).alias("ndcg")) for k in cutoffs]
    )
    request_count, avg_ndcg = mean_ndcg()
    return (
        _rank_holdout_offers(spark, data_dir)
        .groupBy(*MODEL_REQUEST)
        .agg(ndcg_at_k.alias("at_cutoffs"))
        .select("model_name", inline("at_cutoffs"))
        .groupBy("model_name", "k")
        .agg(
            request_count, count_if(isnull("ndcg")).alias("skipped_requests"), avg_ndcg
        )
    )


def ndcg_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean NDCG@5 per segment.

    Requests are segmented by size and by the channel and risk level of their first offer.
    """
    segment_cols = ["channel", "risk_level_map"]
    metrics = request_metrics(
        _rank_holdout_offers(spark, data_dir, carry=segment_cols),
        *[min_by(column, "variant_no").alias(column) for column in segment_cols],
    )
    n_offers = col("offers")
    size_bucket = (
        when(n_offers == 1, "1").when(n_offers <= 5, "2-5").when(n_offers <= 20, "6-20")
    )
    return (
        metrics.filter(isnotnull("ndcg"))
        .withColumn("size", size_bucket.otherwise("21+"))
        .unpivot(
            ["model_name", "ndcg"], [*segment_cols, "size"], "segment_kind", "segment"
        )
        .groupBy("model_name", "segment_kind", "segment")
        .agg(*mean_ndcg())
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins, ties and top-offer agreement for each model pair on requests both scored."""
    top_variant = min_by("variant_no", "place").alias("top")
    metrics = request_metrics(_rank_holdout_offers(spark, data_dir), top_variant)
    # collect_list is bounded: each request has one entry per model, regardless of data volume.
    results = sort_array(collect_list(struct("model_name", "ndcg", "top")))
    remaining_results = F.slice("results", col("position") + 2, size("results"))
    ndcg_diff = col("a.ndcg") - col("b.ndcg")
    return (
        metrics.filter(isnotnull("ndcg"))
        .groupBy("request_id")
        .agg(results.alias("results"))
        .select("results", posexplode("results").alias("position", "a"))
        .select("a", explode(remaining_results).alias("b"))
        .groupBy(
            col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
        )
        .agg(
            count("*").alias("requests"),
            count_if(ndcg_diff > NDCG_TOLERANCE).alias("a_wins"),
            count_if(ndcg_diff < -NDCG_TOLERANCE).alias("b_wins"),
            count_if(F.abs(ndcg_diff) <= NDCG_TOLERANCE).alias("draws"),
            count_if(col("a.top") == col("b.top")).alias("same_top"),
            avg(ndcg_diff).alias("mean_gain"),
        )
    )


def ndcg_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's mean NDCG@5.

    The interval helps distinguish real improvements from noise.
    """
    return bootstrap_interval(ndcg_per_request(spark, data_dir))


def rule_baseline_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate heuristics, such as lowest rate first, as baselines for a ranking model."""
    offers = read_table(spark, data_dir, TRAIN_OFFERS)
    rules = {
        "lowest_rate": -finite("rate"),
        "lowest_ncl": -finite("ncl"),
        "highest_limit": finite("offer_limit"),
        "highest_eva": finite("eva"),
        "closest_term": -F.abs(finite("term") - finite("req_term")),
        "as_shown": -finite("variant_no"),
    }
    results = ndcg_by_scoring(
        offers, array(*rules.values()), len(rules), hot_requests(offers)
    )
    return create_local_dataframe(
        spark,
        [(name, *result) for name, result in zip(rules, results)],
        "rule_name string, requests bigint, mean_ndcg double, top_hit_share double",
    )


def blend_weight_search(
    spark: SparkSession, data_dir: str, *, models: Sequence[str] = EARLIER_MODELS
) -> DataFrame:
    """Grid-search blend weights for three models by mean NDCG@5, in steps of 0.1.

    Missing or non-finite scores are treated as 0. Ties for the best blend are broken in favour
    of higher weights on the models listed first.
    """
    if len(models) != 3:
        raise ValueError(f"The search blends three models, not {len(models)}")
    offers = read_table(spark, data_dir, TRAIN_OFFERS)
    scores = read_table(spark, data_dir, HOLDOUT_SCORES)
    hot_keys = hot_requests(offers, scores)
    request_ids = scores.select("request_id").distinct()
    holdout_offers = hot_keys.join(
        offers.select(*OFFER_KEY, deal_flag()), request_ids, "left_semi"
    )
    model_scores = [
        zeroifnull(F.max(when(col("model_name") == model, finite("score")))).alias(
            alias
        )
        for model, alias in zip(models, "abc")
    ]
    scored_offers = (
        hot_keys.colocated(holdout_offers.unionByName(scores, allowMissingColumns=True))
        .groupBy(*OFFER_KEY)
        .agg(F.max(LABEL).alias(LABEL), *model_scores)
        .filter(isnotnull(LABEL))
    )

    grid = [(a, b, 10 - a - b) for a in range(11) for b in range(11 - a)]
    # Compare blended scores at nine decimal places so floating-point error does not break ties.
    blends = [
        f"rint(({a / 10}D * a + {b / 10}D * b + {c / 10}D * c) * 1e9)"
        for a, b, c in grid
    ]
    results = ndcg_by_scoring(
        scored_offers, array(*map(expr, blends)), len(grid), hot_keys
    )

    means = [result.mean_ndcg or 0.0 for result in results]
    best = max(
        weights
        for weights, mean in zip(grid, means)
        if mean >= max(means) - NDCG_TOLERANCE
    )
    return create_local_dataframe(
        spark,
        [
            (*weights, r.requests, r.mean_ndcg, weights == best)
            for weights, r in zip(grid, results)
        ],
        "tenths_a int, tenths_b int, tenths_c int, "
        "requests bigint, mean_ndcg double, is_best boolean",
    )


def ranking_gradients(
    spark: SparkSession, data_dir: str, *, model: str = EARLIER_MODELS[0]
) -> DataFrame:
    """Compute each offer's LambdaRank gradient and Hessian, treating missing model scores as 0."""
    offers = read_table(spark, data_dir, TRAIN_OFFERS)
    scores = read_table(spark, data_dir, HOLDOUT_SCORES).filter(
        col("model_name") == model
    )
    hot_keys = hot_requests(offers, scores)
    return lambda_gradients(
        rank_offers_by_model(offers, scores, unscored=0.0, hot=hot_keys), hot_keys
    )


def _rank_holdout_offers(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> DataFrame:
    offers = read_table(spark, data_dir, TRAIN_OFFERS)
    return rank_offers_by_model(
        offers, read_table(spark, data_dir, HOLDOUT_SCORES), carry
    )
