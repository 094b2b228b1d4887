"""Tests for reading CSV and Parquet tables, validating schemas and parsing CSV lines."""

import csv
from datetime import date, datetime

import duckdb
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, current_date, lit

from shortlist.operators.features import rescale_inputs
from shortlist.plans import loading
from shortlist.schema import (
    APPLICANT_FEATURES,
    CATEGORIES,
    OFFER_CSV_LINES,
    TEST_OFFERS,
    TRAIN_OFFERS,
)
from shortlist.sources.offer_csv import parse_offer_lines
from shortlist.sources.tables import Inputs, SchemaError, Source, conform_to_schema
from tests.builders import (
    VALID_CSV_LINE,
    make_df,
    make_csv_line,
    offer,
    make_offers_df,
    write_rows,
)
from tests.support import assert_same_rows, read_rows


def write_csv(path, rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(rows[0]), lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)
    return Source(str(path), "csv")


def test_csv_offers_use_declared_types_and_infer_extra_column_types(spark, tmp_path):
    row = offer(1, 2, rate=12.345, channel='a, "b"\\', need_2ndfl=None)
    row["limit"], row["visits"] = row.pop("offer_limit"), 3
    actual = write_csv(tmp_path / "offers.csv", [row]).read(spark, TRAIN_OFFERS).first()

    assert (actual.request_id, actual.offer_limit, actual.rate, actual.visits) == (
        1,
        5e5,
        12.345,
        3,
    )
    assert (actual.date_part, actual.request_received) == (
        date(2024, 6, 3),
        datetime(2024, 6, 3, 12),
    )
    assert (actual.channel, actual.need_2ndfl) == ('a, "b"\\', None)


def test_csv_applicants_support_multiline_values(spark, tmp_path):
    row = {"app_id": 1, "date_part": "2024-01-01", "employer_name": "First\nSecond"}
    actual_df = write_csv(tmp_path / "applicants.csv", [row]).read(
        spark, APPLICANT_FEATURES
    )
    assert actual_df.collect() == [(1, date(2024, 1, 1), "First\nSecond")]


def test_reads_column_dictionary_from_csv(spark, odd_dir, tmp_path):
    description = 'Commas, "quotes", a back\\slash\\\nand a second line '
    source = write_csv(
        tmp_path / "names.csv", [{"feature_name": " Rate", "description": description}]
    )
    documented_df = loading.document_columns(spark, odd_dir, dictionary_csv=source.path)
    assert documented_df.where("entries > 0").select(
        "name_cols", "description"
    ).collect() == [("rate", description)]


def test_rejects_unsupported_format():
    with pytest.raises(ValueError, match="xlsx"):
        Source("offers.xlsx", "xlsx")


def test_schema_error_names_missing_or_incompatible_column(spark):
    offers_df = make_offers_df(spark, [offer(1, 1)])
    with pytest.raises(SchemaError, match="req_term"):
        conform_to_schema(offers_df.drop("req_term"), TRAIN_OFFERS)
    with pytest.raises(SchemaError, match="rate"):
        conform_to_schema(offers_df.withColumn("rate", current_date()), TRAIN_OFFERS)


def test_casts_numeric_and_date_strings(spark):
    raw_values = {
        "rate": " 1.5 ",
        "eva": "",
        "ncl": "NaN",
        "date_part": "2024-02-29",
        "app_id": "A-1",
    }
    offers_df = make_offers_df(spark, [offer(1, 1)]).withColumns(
        {c: lit(v) for c, v in raw_values.items()}
    )
    actual = conform_to_schema(offers_df, TRAIN_OFFERS).select(*raw_values).first()
    assert actual == (1.5, None, None, date(2024, 2, 29), "A-1")


@pytest.mark.parametrize("writer", ["pandas", "duckdb", "spark"])
def test_csv_exports_match_parquet_numbers_and_dates(spark, odd_dir, tmp_path, writer):
    parquet_path = f"{odd_dir}/train_offers.parquet"
    csv_path = str(tmp_path / "offers.csv")
    if writer == "pandas":
        pd.read_parquet(parquet_path).to_csv(csv_path, index=False)
    elif writer == "duckdb":
        duckdb.read_parquet(parquet_path).write_csv(csv_path)
    else:
        spark.read.parquet(parquet_path).write.csv(csv_path, header=True, escape='"')

    actual_df, expected_df = (
        rescale_inputs(source.read(spark, TRAIN_OFFERS)).drop(*CATEGORIES)
        for source in (Source(csv_path, "csv"), Source(parquet_path))
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    ("column", "text"), [("rate", "abc"), ("term", "1.5"), ("date_part", "2023-02-29")]
)
def test_malformed_text_fails_the_job(spark, column, text):
    offers_df = make_offers_df(spark, [offer(1, 1, channel=text)]).withColumn(
        column, col("channel")
    )
    with pytest.raises(PySparkException, match=f"{column} holds a malformed"):
        conform_to_schema(offers_df, TRAIN_OFFERS).collect()


def test_loads_tables_only_for_enabled_steps(spark, tmp_path):
    inputs = Inputs.in_folder(write_rows(tmp_path, TEST_OFFERS, [offer(1, 1)]))
    assert list(inputs.load(spark, train=False)) == ["test"]
    with pytest.raises(ValueError, match="train_offers"):
        Inputs(test=inputs.test).load(spark)


def test_parser_assigns_status_to_valid_and_malformed_lines(spark):
    # Synthetic records, most of them deliberately malformed.
    expected = {
        VALID_CSV_LINE: "ok",
        make_csv_line(rate=" +.5e1 ", eva="NaN", term=""): "ok",
        make_csv_line(channel='"' + 'x,""' * 50_000 + '"'): "ok",
        make_csv_line(channel='"line\nbreak"'): "ok",
        VALID_CSV_LINE + ",": "bad_shape",
        make_csv_line(channel='we"b'): "bad_shape",
        make_csv_line(channel=' "web"'): "bad_shape",
        make_csv_line(need_2ndfl='"N'): "bad_shape",
        make_csv_line(rate='"21,9"'): "bad_value",
        make_csv_line(rate="1d"): "bad_value",
        make_csv_line(rate="Infinity"): "bad_value",
        make_csv_line(rate="1e999"): "bad_value",
        make_csv_line(rate="1\n"): "bad_value",
        make_csv_line(term="48.0"): "bad_value",
        make_csv_line(term="2147483648"): "bad_value",
        make_csv_line(date_part="2025-02-29"): "bad_value",
        make_csv_line(request_received="2025-05-01T03:28:03"): "bad_value",
        make_csv_line(request_received="2025-05-01 24:00:00"): "bad_value",
        make_csv_line(request_received="2025-05-01 03:28:03.1234567"): "bad_value",
        make_csv_line(request_id="", rate="x"): "bad_value",
        make_csv_line(variant_no=" NaN"): "no_key",
    }
    lines_df = make_df(
        spark, OFFER_CSV_LINES, [{"line_text": text} for text in expected]
    )
    parsed = parse_offer_lines(lines_df).collect()

    assert {row.line_text: row.status for row in parsed} == expected
    assert {row.channel for row in parsed} == {
        None,
        "web",
        'x,"' * 50_000,
        "line\nbreak",
    }
    assert {row.rate for row in parsed} == {None, 21.9, 5.0}


def test_ingestion_quarantines_invalid_lines_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        result_df = loading.ingest_offer_csv(spark, odd_dir, str(tmp_path))
    accepted_df = result_df.where("status = 'ok'").drop("line_id", "status")
    rejected = result_df.where("status != 'ok'").select("line_id", "status").collect()
    quarantined = read_rows(tmp_path / "quarantine")

    assert_same_rows(spark.read.parquet(str(tmp_path / "offers")), accepted_df)
    assert sorted((row["line_id"], row["status"]) for row in quarantined) == sorted(
        rejected
    )
    assert list(quarantined[0]) == ["line_id", "file_name", "line_text", "status"]


def test_strict_ingestion_fails_before_writing(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="Line 3 of a.csv is bad_shape"):
        loading.ingest_offer_csv(spark, odd_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
