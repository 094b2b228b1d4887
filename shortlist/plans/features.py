"""Compute, profile and incrementally refresh features for the training offers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    rint,
    struct,
    zeroifnull,
)

from shortlist.functions.dates import calendar_parts
from shortlist.functions.numeric import column_named
from shortlist.functions.ranking import is_deal
from shortlist.operators import features
from shortlist.operators.comparison import Measure
from shortlist.operators.correlation import compute_rank_correlations
from shortlist.operators.distributions import describe_columns
from shortlist.operators.features import named
from shortlist.operators.incremental import FeatureTable, change_kind
from shortlist.schema import LABEL, OFFER_KEY, TRAIN_OFFERS
from shortlist.session import new_output_dir, stored
from shortlist.sources import files
from shortlist.sources.tables import read_table

LAST_OWN_BAND = 10


def prepared_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranker's input for each training offer: request ID, label and model features."""
    feature_df = features.prepare_offers(read_table(spark, data_dir, TRAIN_OFFERS))
    return feature_df.select(
        "request_id", LABEL, *features.get_model_feature_names(feature_df)
    )


def offer_request_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer's amount and term with the request and compute rate and loss ratios."""
    return _read_rescaled_offers(spark, data_dir).select(
        *OFFER_KEY,
        col("offer_limit").alias("log_limit"),
        col("req_loan_amount").alias("log_requested"),
        *named(features.request_fit_features()),
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar features from each offer's filing date."""
    offers = read_table(spark, data_dir, TRAIN_OFFERS)
    return offers.select(
        *OFFER_KEY, "date_part", *named(calendar_parts(col("date_part")))
    )


def application_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's dense rank within its application for six measures."""
    return _compute_application_features(
        spark, data_dir, features.RANKED_MEASURES, features.rank_features()
    )


def application_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's percentile rank within its application for rate, amount and ``eva``."""
    return _compute_application_features(
        spark, data_dir, features.MAIN_MEASURES, features.percentile_features()
    )


def application_gaps_to_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's gap to the best rate, amount, ``eva`` and ``ncl`` in its application."""
    return _compute_application_features(
        spark, data_dir, features.GAP_MEASURES, features.gap_features(), ranked=False
    )


def application_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-centre and standardise each offer's measures within its application."""
    zscore_features = features.spread_features()
    return _compute_application_features(
        spark, data_dir, features.CENTRED_MEASURES, zscore_features, ranked=False
    )


def prepared_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric model features to detect all-null, constant or extreme values."""
    feature_df = prepared_offers(spark, data_dir)
    dtypes = dict(feature_df.dtypes)
    numeric_cols = [
        name
        for name in features.get_model_feature_names(feature_df)
        if dtypes[name] != "string"
    ]
    return describe_columns(feature_df, numeric_cols).withColumnRenamed(
        "name_cols", "feature"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations of the numeric model features to detect redundancy.

    Values are rounded to six decimal places so floating-point error does not break ties.
    """
    feature_df = features.prepare_offers(read_table(spark, data_dir, TRAIN_OFFERS))
    dtypes = dict(feature_df.dtypes)
    numeric_cols = [
        name
        for name in features.get_model_feature_names(feature_df)
        if dtypes[name] != "string"
    ]
    rounded_cols = [
        (rint(column_named(c).cast("double") * 1e6) / 1e6).alias(c)
        for c in numeric_cols
    ]
    return compute_rank_correlations(
        stored(feature_df.select(*rounded_cols), "features"), numeric_cols
    )


def deal_rate_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deal rate by within-application rank for each measure.

    Ranks above 10 are grouped into band 11, and null ranks into band 0.
    """
    measures = features.RANKED_MEASURES
    offers_with_stats = features.with_application_statistics(
        _read_rescaled_offers(spark, data_dir), measures
    )
    rank_bands = [
        struct(
            lit(measure.column).alias("measure_name"),
            least(zeroifnull(measure.dense_rank), lit(LAST_OWN_BAND + 1))
            .cast("int")
            .alias("rank_band"),
        )
        for measure in measures
    ]
    return (
        offers_with_stats.select(LABEL, inline(array(*rank_bands)))
        .groupBy("measure_name", "rank_band")
        .agg(count("*").alias("offers"), count_if(is_deal()).alias("deals"))
        .withColumn("deal_rate", col("deals") / col("offers"))
    )


def refresh_application_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    new_from: str = "2025-01-01",
) -> DataFrame:
    """Build the feature table from offers filed before ``new_from``, then upsert newer offers.

    Only applications with new offers are recomputed. Returns the table's rate features and
    each row's change type.
    """
    offers = read_table(spark, data_dir, TRAIN_OFFERS)
    is_new = coalesce(col("date_part") >= date.fromisoformat(new_from), lit(False))
    path = files.join_path(out_dir or new_output_dir(spark, "refresh"), "features")

    table = FeatureTable(spark, path)
    table.merge(f"before-{new_from}", offers.filter(~is_new))
    table.merge(f"from-{new_from}", offers.filter(is_new))
    return table.read().select(
        *OFFER_KEY,
        "app_id",
        change_kind(f"from-{new_from}").alias("change_kind"),
        "offers_cnt_per_app",
        "rate_rank_in_app",
        "rate_diff_from_best",
        "delta_rate_vs_app_mean",
    )


def _read_rescaled_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rescale_inputs(read_table(spark, data_dir, TRAIN_OFFERS))


def _compute_application_features(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[Measure],
    wanted: dict[str, Column],
    ranked: bool = True,
) -> DataFrame:
    offers = _read_rescaled_offers(spark, data_dir)
    offers_with_stats = features.with_application_statistics(
        offers, measures, ranked=ranked
    )
    return offers_with_stats.select(*OFFER_KEY, "app_id", *named(wanted))
