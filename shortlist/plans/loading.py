"""Data loading: load reports, CSV ingestion, request validation and the data dictionary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    trim,
    when,
    zeroifnull,
)

from shortlist.functions.ranking import is_deal
from shortlist.operators.enrichment import VERSION
from shortlist.operators.ordering import deduplicate_offers
from shortlist.operators.profiling import missing_counts
from shortlist.operators.skew import HotKeys
from shortlist.schema import (
    APPLICANT_FEATURES,
    FEATURE_DESCRIPTIONS,
    LABEL,
    OFFER_CSV_LINES,
    OFFER_KEY,
    SNAPSHOT_KEY,
    TEST_OFFERS,
    TRAIN_OFFERS,
)
from shortlist.session import checkpointed, new_output_dir, stored
from shortlist.sources.offer_csv import (
    MALFORMED_STATUSES,
    infer_field_types,
    parse_offer_lines,
)
from shortlist.sources.tables import Inputs, Source, read_table, write_tables

MAX_OFFERS_PER_REQUEST = 50


def load_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training, test and applicant tables, validate their schemas and summarise them."""
    return describe_datasets(
        Inputs.in_folder(data_dir, with_applicants=True).load(spark)
    )


def describe_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """Return each dataset's size, distinct row count, application count and date range."""
    return reduce(
        DataFrame.union, (_describe_dataset(name, df) for name, df in datasets.items())
    )


def _describe_dataset(name: str, table: DataFrame) -> DataFrame:
    # Rows with the same key are exact duplicates, so only the key columns need to be shuffled.
    candidate_keys = (OFFER_KEY, [*SNAPSHOT_KEY, VERSION], table.columns)
    key_cols = next(key for key in candidate_keys if set(key) <= set(table.columns))
    application_stats = (
        table.groupBy(*dict.fromkeys([*SNAPSHOT_KEY, *key_cols]))
        .agg(count("*").alias("copies"))
        .groupBy("app_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.min("date_part").alias("first_date"),
            F.max("date_part").alias("last_date"),
        )
    )
    return application_stats.agg(
        lit(name).alias("dataset"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        zeroifnull(F.sum("distinct_rows")).alias("distinct_rows"),
        lit(len(table.columns)).alias("column_count"),
        count("app_id").alias("applications"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        lit(LABEL in table.columns).alias("has_label"),
    )


def ingest_offer_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse CSV lines into a typed ``offers`` table and write rejected lines to ``quarantine``.

    Returns each record's status and values. With ``strict``, a malformed line fails the job
    before either table is overwritten.
    """
    parsed = stored(
        parse_offer_lines(read_table(spark, data_dir, OFFER_CSV_LINES)), "parsed"
    )
    status = col("status")
    columns = TEST_OFFERS.schema.names
    if strict and (
        bad_row := parsed.filter(status.isin(*MALFORMED_STATUSES))
        .orderBy("line_id")
        .first()
    ):
        raise ValueError(
            f"Line {bad_row.line_id} of {bad_row.file_name} is {bad_row.status}: {bad_row.line_text}"
        )
    write_tables(
        out_dir or new_output_dir(spark, "ingest"),
        offers=parsed.filter(status == "ok").select(*columns),
        quarantine=parsed.filter(status != "ok").select(
            "line_id", "file_name", "line_text", status
        ),
    )
    return parsed.select("line_id", status, *columns)


def infer_offer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all lines and report why a column is not numeric."""
    return infer_field_types(read_table(spark, data_dir, OFFER_CSV_LINES))


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that each request has 1 to 50 offers, valid labels and exactly one deal.

    Writes the deduplicated offers of valid requests to ``clean`` and all rows of invalid
    requests to ``quarantine``. Returns each request's counts and status.
    """
    offers = read_table(spark, data_dir, TRAIN_OFFERS)
    has_valid_label = is_deal() | col(LABEL).eqNullSafe(0)
    status = (
        when(col("bad_labels") > 0, "bad_label")
        .when(col("offers") > MAX_OFFERS_PER_REQUEST, "too_many_offers")
        .when(col("deals") == 0, "no_deal")
        .when(col("deals") > 1, "several_deals")
        .otherwise("ok")
    )
    requests = checkpointed(
        offers.groupBy(*OFFER_KEY, LABEL)
        .count()
        .groupBy("request_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("offers"),
            count_if(is_deal()).alias("deals"),
            count_if(~has_valid_label).alias("bad_labels"),
        )
        .withColumn("status", status)
    )
    hot_keys = HotKeys.from_counts(
        requests.withColumnRenamed("row_count", "count"), "request_id"
    )
    invalid_requests = requests.filter(col("status") != "ok").select(
        "request_id", "status"
    )
    write_tables(
        out_dir or new_output_dir(spark, "validation"),
        clean=deduplicate_offers(
            hot_keys.join(offers, invalid_requests, "left_anti").select(*offers.columns)
        ),
        quarantine=hot_keys.join(offers, invalid_requests).select(
            *offers.columns, "status"
        ),
    )
    return requests


def document_columns(
    spark: SparkSession, data_dir: str, *, dictionary_csv: str | None = None
) -> DataFrame:
    """Join the data dictionary to the table columns to find undocumented columns and stale entries.

    Entries that match no column are listed under the table name ``none``.
    """
    source = Source.in_folder(data_dir, FEATURE_DESCRIPTIONS)
    if dictionary_csv:
        source = Source(dictionary_csv, "csv")
    dictionary_entries = (
        source.read(spark, FEATURE_DESCRIPTIONS)
        .groupBy(lower(trim("feature_name")).alias("name_cols"))
        .agg(
            count("*").alias("entries"),
            F.min(nullif("description", lit(""))).alias("description"),
        )
        .filter(col("name_cols") != "")
    )
    train_stats, applicant_stats = (
        missing_counts(read_table(spark, data_dir, spec)).withColumn(
            "table", lit(spec.name)
        )
        for spec in (TRAIN_OFFERS, APPLICANT_FEATURES)
    )
    return (
        train_stats.union(applicant_stats)
        .join(dictionary_entries, "name_cols", "full")
        .select(
            coalesce("table", lit("none")).alias("table_name"),
            "name_cols",
            zeroifnull("entries").alias("entries"),
            "description",
            "isna",
        )
    )
