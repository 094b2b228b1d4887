"""Parse offers from raw CSV lines.

Spark's CSV reader pads short records, tolerates stray quotes and accepts loosely formatted
numbers and dates. This module validates lines against a strict grammar instead, so that a
malformed offer is quarantined rather than parsed incorrectly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from shortlist.functions.parsing import split_csv_fields, stated, try_parse, unquoted
from shortlist.schema import TEST_OFFERS
from shortlist.sources.literals import create_local_dataframe

MALFORMED_STATUSES = ("bad_shape", "bad_value")

_OFFER_SCHEMA = TEST_OFFERS.schema


def parse_offer_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed offer columns and add a ``status`` column.

    The status is ``bad_shape``, ``bad_value``, ``no_key`` or ``ok``. The offer columns are null
    unless the status is ``ok``. Headers and empty lines are dropped.
    """
    value_columns, typed_positions = [], []
    for position, field in enumerate(_OFFER_SCHEMA):
        if isinstance(field.dataType, StringType):
            value_columns.append(
                nullif(get("fields", position), lit("")).alias(field.name)
            )
        else:
            value_columns.append(
                try_parse(get("stated", position), field.dataType).alias(field.name)
            )
            typed_positions.append(position)

    is_null = array(*[isnull(f"values.{name}") for name in _OFFER_SCHEMA.names])
    is_malformed = exists(
        lit(typed_positions), lambda i: is_null[i] & isnotnull(get("stated", i))
    )
    status = (
        when(isnull("fields"), "bad_shape")
        .when(is_malformed, "bad_value")
        .when(isnull("values.request_id") | isnull("values.variant_no"), "no_key")
        .otherwise("ok")
    )
    return (
        _split_records(lines)
        .withColumn("stated", transform("fields", stated))
        .withColumn("values", struct(*value_columns))
        .withColumn("status", status)
        .withColumn("values", when(col("status") == "ok", col("values")))
        .select(*lines.columns, "status", "values.*")
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Count each column's missing, integer, fractional and text values, and infer its type."""
    fields = _split_records(lines).select(
        posexplode_outer("fields").alias("position", "field")
    )
    field_texts = fields.select("position", stated(col("field")).alias("text"))
    text = col("text")
    category = (
        when(text.isNull(), "missing_values")
        .when(try_parse(text, LongType()).isNotNull(), "integer_values")
        .when(try_parse(text, DoubleType()).isNotNull(), "fraction_values")
        .otherwise("text_values")
    )
    categories = ["missing_values", "integer_values", "fraction_values", "text_values"]
    counts = (
        field_texts.select("position", category.alias("kind"))
        .groupBy("position")
        .agg(*[count_if(col("kind") == name).alias(name) for name in categories])
    )
    columns_df = create_local_dataframe(
        lines.sparkSession,
        enumerate(_OFFER_SCHEMA.names),
        "position int, name_cols string",
    )
    inferred_type = (
        when(col("text_values") > 0, "string")
        .when((col("integer_values") > 0) & (col("fraction_values") == 0), "bigint")
        .otherwise("double")
    )
    return (
        columns_df.join(broadcast(counts), "position", "left")
        .fillna(0, categories)
        .select(
            (col("position") + 1).alias("field_no"),
            "name_cols",
            *categories,
            inferred_type.alias("inferred_type"),
        )
    )


def _split_records(lines: DataFrame) -> DataFrame:
    line = col("line_text")
    records = lines.filter(
        (line != "") & ~line.startswith(f"{_OFFER_SCHEMA.names[0]},")
    )
    # Parsing costs far more than reading, so repartition inputs with few files to use all cores.
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < parallelism:
        records = records.repartition(parallelism)
    return records.withColumn(
        "fields", transform(split_csv_fields(line, len(_OFFER_SCHEMA)), unquoted)
    )
