"""Explore the offer tables: column profiles, category domains and amount distributions."""

from __future__ import annotations

from dataclasses import astuple
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shortlist.functions.numeric import MILLION, finite, log_millions
from shortlist.functions.ranking import is_deal
from shortlist.operators.distributions import (
    Summaries,
    approximate_summaries,
    unpivot_columns,
    get_bin_splits,
    box_statistics,
    exact_summaries,
    compute_histograms,
    outlier_side,
    quantile_bins,
)
from shortlist.operators.profiling import (
    approximate_profile,
    category_counts,
    profile_columns,
)
from shortlist.schema import (
    AMOUNTS,
    APPLICANT_FEATURES,
    CATEGORIES,
    LABEL,
    NUMERIC_MEASURES,
    OFFER_KEY,
    TEST_OFFERS,
    TRAIN_OFFERS,
)
from shortlist.session import checkpointed, run_concurrently, new_output_dir
from shortlist.sources import files
from shortlist.sources.literals import create_local_dataframe
from shortlist.sources.tables import Inputs, Source, read_table, write_tables

# Thresholds, in millions, above which an amount is implausible.
VERY_LARGE_MILLIONS = {"offer_limit": 100, "req_loan_amount": 200}

MAX_MEASURE_BINS = 255


def explore_offers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exploration report for the training offers and return their column profile."""
    source = Source.in_folder(data_dir, TRAIN_OFFERS)
    return write_offer_report(
        spark, source, out_dir or new_output_dir(spark, "offer-report")
    )


def write_offer_report(
    spark: SparkSession, source: Source, report_dir: str
) -> DataFrame:
    """Write the column profile, its string-column subset, category domains and amount histograms.

    The profile rows for the two amount columns also include box plot statistics, in millions.
    """
    offers = source.read(spark, TRAIN_OFFERS)
    column_stats, (raw_summaries, log_summaries) = run_concurrently(
        spark,
        [
            lambda: checkpointed(
                profile_columns(offers).drop("columns_of_type", "top_share")
            ),
            lambda: _summarize_raw_and_log_amounts(offers),
        ],
    )
    box_stats = _compute_amount_box_stats(offers, raw_summaries)
    profile = checkpointed(column_stats.join(broadcast(box_stats), "name_cols", "left"))
    write_tables(
        report_dir,
        profile=profile,
        text_columns=profile.filter(col("dtypes") == "string"),
        category_domains=category_counts(offers, CATEGORIES),
        amount_histograms=compute_histograms(
            unpivot_columns(offers, AMOUNTS, log_millions), log_summaries
        ),
    )
    return profile


def amount_histograms(
    spark: SparkSession, data_dir: str, *, bins: int | None = None
) -> DataFrame:
    """Compute histograms of log-scaled offered and requested amounts, auto-binned by default."""
    log_amounts = unpivot_columns(
        read_table(spark, data_dir, TRAIN_OFFERS), AMOUNTS, log_millions
    )
    return compute_histograms(log_amounts, exact_summaries(log_amounts), bins)


def amount_outlier_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers whose offered or requested amount falls outside the box plot whiskers."""
    amounts = unpivot_columns(
        read_table(spark, data_dir, TRAIN_OFFERS), AMOUNTS, keep=OFFER_KEY
    )
    return amounts.select(
        "name_cols",
        *OFFER_KEY,
        outlier_side(exact_summaries(amounts)).alias("side"),
        (col("value") / MILLION).alias("millions"),
        _is_very_large().alias("very_large"),
    ).filter(isnotnull("side"))


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each categorical value in the training and test offers."""
    datasets = Inputs.in_folder(data_dir).load(spark)
    train, test = (
        df.select(lit(name).alias("dataset"), *CATEGORIES)
        for name, df in datasets.items()
    )
    row_counts = [
        F.sum(when(col("dataset") == name, col("count")).otherwise(0)).alias(
            f"{name}_rows"
        )
        for name in datasets
    ]
    return (
        category_counts(train.union(test), CATEGORIES, by=["dataset"])
        .groupBy("name_cols", "category")
        .agg(*row_counts)
        .withColumn("is_unseen", isnotnull("category") & (col("train_rows") == 0))
    )


def compare_train_test_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min/max and exact quartiles of the numeric measures in both offer tables."""
    datasets = Inputs.in_folder(data_dir).load(spark)
    profile_jobs = [
        partial(_profile_measures, name, df) for name, df in datasets.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, profile_jobs))


def measure_quantile_bins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each numeric measure into roughly equal-frequency bins and count deals per bin.

    Writes the split points to ``cuts.json`` so ``distributions.bin_index`` can apply them to
    other offers.
    """
    measures = unpivot_columns(
        read_table(spark, data_dir, TRAIN_OFFERS), NUMERIC_MEASURES, keep=[LABEL]
    )
    bins = checkpointed(quantile_bins(measures, MAX_MEASURE_BINS, deals=is_deal()))
    splits_path = files.join_path(out_dir or new_output_dir(spark, "bins"), "cuts.json")
    files.write_json(spark, splits_path, get_bin_splits(bins))
    return bins


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three wide tables in one scan each, using approximate distinct counts."""
    profiles = (
        approximate_profile(read_table(spark, data_dir, spec)).select(
            lit(spec.name).alias("table_name"),
            "name_cols",
            "row_count",
            "isna",
            "approx_unique",
        )
        for spec in (TRAIN_OFFERS, TEST_OFFERS, APPLICANT_FEATURES)
    )
    return reduce(DataFrame.union, profiles)


def approx_amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the amounts and ``eva`` using approximate quartiles."""
    columns = [*AMOUNTS, "eva"]
    measures = unpivot_columns(read_table(spark, data_dir, TRAIN_OFFERS), columns)
    return box_statistics(measures, columns, approximate_summaries(measures)).select(
        "name_cols",
        "n_values",
        "q1",
        "q2",
        "q3",
        "low_whisker",
        "high_whisker",
        "outliers",
    )


def approx_amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact bin counts of log-scaled amounts, sizing bins from approximate quartiles."""
    log_amounts = unpivot_columns(
        read_table(spark, data_dir, TRAIN_OFFERS), AMOUNTS, log_millions
    )
    summaries = approximate_summaries(log_amounts)
    stats_by_column = {
        name: (s.count, s.minimum, s.maximum) for name, s in summaries.items()
    }
    summary_df = create_local_dataframe(
        spark,
        [(name, *stats_by_column.get(name, (0, None, None))) for name in AMOUNTS],
        "name_cols string, n_values bigint, min_value double, max_value double",
    )
    ordered_counts = sort_array(collect_list(struct("bin_no", "row_count")))[
        "row_count"
    ]
    counts = (
        compute_histograms(log_amounts, summaries)
        .groupBy("name_cols")
        .agg(ordered_counts.alias("bin_counts"))
    )
    return summary_df.join(broadcast(counts), "name_cols", "left").withColumn(
        "bin_counts", coalesce("bin_counts", array())
    )


def _summarize_raw_and_log_amounts(offers: DataFrame) -> tuple[Summaries, Summaries]:
    """Compute summary statistics for raw and log-scaled amounts in the same scans."""
    log_cols = {f"log_{name}": log_millions(name) for name in AMOUNTS}
    summaries = exact_summaries(
        unpivot_columns(offers.withColumns(log_cols), [*AMOUNTS, *log_cols])
    )
    return tuple(
        {
            amount: summaries[name]
            for amount, name in zip(AMOUNTS, names)
            if name in summaries
        }
        for names in (AMOUNTS, log_cols)
    )


def _compute_amount_box_stats(offers: DataFrame, summaries: Summaries) -> DataFrame:
    amounts = unpivot_columns(offers, AMOUNTS)
    box_stats = box_statistics(amounts, AMOUNTS, summaries, very_large=_is_very_large())
    stats_in_millions = [
        (col(name) / MILLION).alias(name)
        for name in ("q1", "q2", "q3", "low_whisker", "high_whisker")
    ]
    return box_stats.select("name_cols", "very_large", *stats_in_millions, "outliers")


def _is_very_large() -> Column:
    thresholds = create_map(
        *[lit(x) for pair in VERY_LARGE_MILLIONS.items() for x in pair]
    )
    return col("value") > thresholds[col("name_cols")] * MILLION


def _profile_measures(dataset: str, offers: DataFrame) -> DataFrame:
    measures = offers.select(*[finite(name).alias(name) for name in NUMERIC_MEASURES])
    summaries = exact_summaries(unpivot_columns(offers, NUMERIC_MEASURES))
    summary_df = create_local_dataframe(
        offers.sparkSession,
        [(name, *astuple(summary)) for name, summary in summaries.items()],
        "name_cols string, count bigint, min_value double, "
        "q1 double, q2 double, q3 double, max_value double",
    )
    return (
        profile_columns(measures)
        .join(broadcast(summary_df), "name_cols", "left")
        .select(
            lit(dataset).alias("dataset"),
            "name_cols",
            "isna",
            zeroifnull("count").alias("n_values"),
            "n_unique",
            *summary_df.columns[2:],
        )
    )
