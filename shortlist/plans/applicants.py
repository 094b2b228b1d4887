"""Profile applicant snapshots, drop uninformative columns and join the snapshots to offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, trunc

from shortlist.functions.ranking import is_deal
from shortlist.operators.enrichment import (
    column_verdict,
    current_snapshots,
    join_snapshots,
)
from shortlist.operators.profiling import profile_columns, count_columns_by_type
from shortlist.operators.skew import skew_join
from shortlist.schema import (
    APPLICANT_FEATURES,
    LABEL,
    OFFER_KEY,
    SNAPSHOT_KEY,
    TRAIN_OFFERS,
)
from shortlist.session import checkpointed, new_output_dir
from shortlist.sources.tables import Source, read_table, write_tables

UPSELL_FLAG = "profuct_upsell_flag"


def explore_applicants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exploration report on the applicant snapshots, and return their column profile."""
    source = Source.in_folder(data_dir, APPLICANT_FEATURES)
    return write_applicant_report(
        spark, source, out_dir or new_output_dir(spark, "applicant-report")
    )


def write_applicant_report(
    spark: SparkSession, source: Source, report_dir: str
) -> DataFrame:
    """Write the column profile, float columns, type counts, and upsell flag values and rows."""
    applicants = source.read(spark, APPLICANT_FEATURES)
    profile = checkpointed(
        profile_columns(applicants).select(
            "name_cols",
            "dtypes",
            "isna",
            "n_unique",
            "columns_of_type",
            (col("dtypes") == "double").alias("is_float"),
        )
    )
    write_tables(
        report_dir,
        profile=profile,
        float_columns=profile.filter("is_float"),
        type_census=count_columns_by_type(applicants).coalesce(1),
        upsell_flag_values=applicants.select(UPSELL_FLAG).distinct(),
        upsell_flagged=applicants.filter(isnotnull(UPSELL_FLAG)),
    )
    return profile


def upsell_flagged_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots where the sparse upsell flag is non-null (either 0 or 1)."""
    return read_table(spark, data_dir, APPLICANT_FEATURES).filter(
        isnotnull(UPSELL_FLAG)
    )


def drop_uninformative_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``applicants`` without empty and refresh-date columns; return the keep/drop decisions.

    Near-constant columns are kept and can be identified by ``top_share``.
    """
    applicants = read_table(spark, data_dir, APPLICANT_FEATURES)
    decisions = checkpointed(
        profile_columns(applicants).select(
            "name_cols", "n_unique", "top_share", column_verdict().alias("verdict")
        )
    )
    columns_to_drop = decisions.filter(col("verdict").startswith("drop_")).collect()
    write_tables(
        out_dir or new_output_dir(spark, "applicants"),
        applicants=applicants.drop(*[row.name_cols for row in columns_to_drop]),
    )
    return decisions


def enrich_offers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join training offers to their same-day applicant snapshots and write ``enriched_offers``.

    Unmatched offers are dropped. Returns the offer keys, labels and snapshot columns.
    """
    applicants = read_table(spark, data_dir, APPLICANT_FEATURES)
    offers = read_table(spark, data_dir, TRAIN_OFFERS)
    (enriched,) = write_tables(
        out_dir or new_output_dir(spark, "enrichment"),
        enriched_offers=join_snapshots(offers, current_snapshots(applicants)),
    )
    return enriched.select(*OFFER_KEY, LABEL, *applicants.columns)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers, deals and requests that the snapshot join would drop, by month.

    Each request is attributed to the month of its earliest filing date.
    """
    offers = read_table(spark, data_dir, TRAIN_OFFERS).select(
        *OFFER_KEY, *SNAPSHOT_KEY, LABEL
    )
    snapshot_keys = (
        read_table(spark, data_dir, APPLICANT_FEATURES).select(*SNAPSHOT_KEY).distinct()
    )
    is_unmatched = isnull("matched")
    request_stats = (
        skew_join(
            offers, snapshot_keys.withColumn("matched", lit(True)), SNAPSHOT_KEY, "left"
        )
        .drop("app_id")
        .distinct()
        .groupBy("request_id")
        .agg(
            trunc(F.min("date_part"), "month").alias("month_start"),
            count("*").alias("size"),
            count_if(is_unmatched).alias("lost"),
            count_if(is_unmatched & is_deal()).alias("lost_deals"),
        )
    )
    return request_stats.groupBy("month_start").agg(
        F.sum("size").alias("offers"),
        count("*").alias("requests"),
        F.sum("lost").alias("offers_lost"),
        F.sum("lost_deals").alias("deals_lost"),
        count_if(col("lost") == col("size")).alias("requests_lost"),
        count_if(col("lost").between(1, col("size") - 1)).alias("requests_cut"),
    )
