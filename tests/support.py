"""Test helpers for locating sample tables and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shortlist.operators.skew import MAX_GROUP_ROWS_SETTING


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark runtime config, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def override_hot_key_threshold(spark: SparkSession, max_rows: int):
    """Temporarily treat any key with more than ``max_rows`` rows as a hot key."""
    return session_setting(spark, MAX_GROUP_ROWS_SETTING, max_rows)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, abs_tol: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order.

    Floats match within a relative tolerance of 1e-9 or an absolute tolerance of ``abs_tol``.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        rows_match = all(
            _values_match(actual_row[name], expected_row[name], abs_tol)
            for name in actual_row
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def mean_ndcg(
    rows: Iterable[Mapping], score_fn: Callable[[Mapping], float | None], k: int = 5
):
    """Compute mean NDCG@k over distinct offers, directly from the definition."""
    offers_by_request = defaultdict(dict)
    for row in rows:
        score = score_fn(row)
        sort_key = (score is None, -(score or 0), row["variant_no"])
        offers_by_request[row["request_id"]][sort_key] = row["is_deal"] == 1

    def dcg(labels: list[bool]) -> float:
        return sum(
            label / math.log2(rank + 1) for rank, label in enumerate(labels[:k], 1)
        )

    ranked_labels = [
        [offers[sort_key] for sort_key in sorted(offers)]
        for offers in offers_by_request.values()
    ]
    return fmean(
        dcg(labels) / dcg([True] * sum(labels))
        for labels in ranked_labels
        if any(labels)
    )


def read_rows(path: str | Path) -> list[dict]:
    """Read a Parquet file or directory into a list of dicts without using Spark."""
    return pq.read_table(path).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _values_match(actual: object, expected: object, abs_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected
