"""Holdout and cross-validation splits of the training offers, grouped by request."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull, lit

from shortlist.functions.ranking import is_deal
from shortlist.operators.evaluation import hot_requests
from shortlist.operators.features import get_model_feature_names, prepare_offers
from shortlist.operators.splits import (
    exact_holdout,
    assign_fold,
    cluster_by_request,
    split_name,
    is_holdout,
)
from shortlist.schema import HOLDOUT_SCORES, LABEL, TRAIN_OFFERS
from shortlist.session import checkpointed, run_concurrently, new_output_dir
from shortlist.sources import files
from shortlist.sources.tables import Inputs, read_table, write_table


def build_training_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare the offers, hold out exactly 20% of the requests and write both splits.

    ``examples`` and ``group_sizes`` each have a ``side=fit`` and a ``side=holdout`` partition, and
    ``features.json`` lists the feature columns in order. Returns one row per written request.
    """
    out_dir = out_dir or new_output_dir(spark, "training-sets")
    offers_df = read_table(spark, data_dir, TRAIN_OFFERS)
    prepared_df, holdout_condition, hot_keys = run_concurrently(
        spark,
        [
            partial(step, offers_df)
            for step in (prepare_offers, exact_holdout, hot_requests)
        ],
    )
    split_df = prepared_df.select(
        "request_id",
        LABEL,
        *get_model_feature_names(prepared_df),
        split_name(holdout_condition).alias("side"),
    )
    examples_df = write_table(
        cluster_by_request(split_df, hot_keys, "side"),
        files.join_path(out_dir, "examples"),
        "side",
    )
    features = get_model_feature_names(examples_df.drop("side"))
    files.write_json(spark, files.join_path(out_dir, "features.json"), features)
    group_sizes_df = examples_df.groupBy("request_id", "side").agg(
        *_size_and_deal_aggregates()
    )
    return write_table(
        group_sizes_df, files.join_path(out_dir, "group_sizes"), "side"
    ).select(
        "request_id",
        "side",
        "group_size",
        "deals",
        lit(len(features)).alias("feature_count"),
    )


def request_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of offer rows per request in the training and test tables."""
    group_size_dfs = (
        df.groupBy("request_id").agg(lit(name).alias("dataset"), _group_size())
        for name, df in Inputs.in_folder(data_dir).load(spark).items()
    )
    # A table of n rows has at most sqrt(2n) distinct group sizes, so these windows stay small.
    dataset_window = Window.partitionBy("dataset")
    cumulative_requests = F.sum("requests").over(dataset_window.orderBy("group_size"))
    return (
        reduce(DataFrame.union, group_size_dfs)
        .groupBy("dataset", "group_size")
        .agg(count("*").alias("requests"))
        .withColumn(
            "share_up_to", cumulative_requests / F.sum("requests").over(dataset_window)
        )
    )


def stable_request_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of the requests, keeping assignments stable as new data arrives."""
    requests_df = (
        read_table(spark, data_dir, TRAIN_OFFERS)
        .groupBy("request_id")
        .agg(_group_size())
    )
    return requests_df.withColumn("side", split_name(is_holdout()))


def application_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the applications so that their shared features cannot leak across splits.

    A request with a null ``app_id`` is treated as its own group.
    """
    requests_df = checkpointed(
        read_table(spark, data_dir, TRAIN_OFFERS)
        .groupBy("request_id")
        .agg(F.min("app_id").alias("app_id"), _group_size())
    )
    group_key = [isnull("app_id"), coalesce("app_id", "request_id")]
    return requests_df.withColumn(
        "side", split_name(exact_holdout(requests_df, group_key))
    )


def request_folds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each request to one of five folds and write ``offers`` partitioned by fold."""
    offers_df = read_table(spark, data_dir, TRAIN_OFFERS)
    path = files.join_path(out_dir or new_output_dir(spark, "folds"), "offers")
    write_table(offers_df.withColumn("fold", assign_fold()), path, "fold")
    return (
        offers_df.groupBy("request_id")
        .agg(*_size_and_deal_aggregates())
        .withColumn("fold", assign_fold())
    )


def held_out_offers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all offers from the requests used to evaluate earlier models to ``offers``."""
    offers_df = read_table(spark, data_dir, TRAIN_OFFERS)
    holdout_ids_df = (
        read_table(spark, data_dir, HOLDOUT_SCORES).select("request_id").distinct()
    )
    hot_keys = hot_requests(offers_df)
    holdout_df = hot_keys.join(offers_df, holdout_ids_df, "left_semi").select(
        *offers_df.columns
    )
    path = files.join_path(out_dir or new_output_dir(spark, "holdout"), "offers")
    return write_table(cluster_by_request(holdout_df, hot_keys), path)


def _group_size() -> Column:
    return count("*").alias("group_size")


def _size_and_deal_aggregates() -> list[Column]:
    return [_group_size(), count_if(is_deal()).alias("deals")]
