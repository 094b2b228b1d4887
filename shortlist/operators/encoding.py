"""Ordinal and one-hot encoding of categorical columns. Strings are always matched exactly."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    octet_length,
    when,
)

from shortlist.operators.ordering import with_row_number
from shortlist.operators.profiling import category_counts
from shortlist.operators.skew import MAX_BROADCAST_BYTES, HotKeys, skew_join
from shortlist.session import checkpointed
from shortlist.sources.tables import write_table

# The categories of each ordinal offer column, in ascending order.
CATEGORY_ORDERS = {
    "verif_compl": ["none", "light", "standard", "full"],
    "risk_level_map": ["minimal", "low", "medium", "high", "severe"],
    "verif_need": ["N", "Y"],
    "need_2ndfl": ["N", "Y"],
}
UNORDERED_CATEGORIES = ["channel", "offer_type"]

MAX_ONE_HOT_FEATURES = 5_000

_BYTES_PER_ENTRY = 48


class _DictionarySize(NamedTuple):
    categories: int = 0
    bytes: int = 0


class CategoryDictionary:
    """Maps each column's fitted categories to zero-based codes, in code point order.

    Entries are kept in a DataFrame because free-text cardinality can be as high as the row count.
    """

    SCHEMA = "name_cols string, category string, code int"

    def __init__(self, entries: DataFrame) -> None:
        self.entries = entries

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryDictionary:
        """Assign a code to each distinct non-null value of each column."""
        categories_df = checkpointed(
            category_counts(df, columns).filter(isnotnull("category"))
        )
        ranked_df = with_row_number(
            categories_df,
            ["name_cols"],
            ["category"],
            HotKeys.find(categories_df, "name_cols"),
        )
        code = (col("place") - 1).cast("int")
        return cls(ranked_df.select("name_cols", "category", code.alias("code")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryDictionary:
        """Load a dictionary written by :meth:`save`."""
        return cls(spark.read.schema(cls.SCHEMA).parquet(path))

    def save(self, path: str) -> CategoryDictionary:
        """Write the entries to ``path`` and return a dictionary backed by the saved table."""
        return CategoryDictionary(write_table(self.entries, path))

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_code``, which is null for null or unseen values."""
        for column in columns:
            codes_df = self._entries_of(column).select(
                col("category").alias(column), col("code").alias(f"{column}_code")
            )
            if self._size_of(column).bytes <= MAX_BROADCAST_BYTES:
                df = df.join(broadcast(codes_df), column, "left")
            else:
                df = skew_join(df, codes_df, [column], "left")
        return df

    def one_hot(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_hot``, a one-hot array that is all zeros for null or unseen values."""
        one_hot_columns = {}
        for column in columns:
            code = col(f"{column}_code")
            length = self._size_of(column).categories
            zero = lit(0)
            one_hot_array = concat(
                array_repeat(zero, code),
                lit([1]),
                array_repeat(zero, length - 1 - code),
            )
            one_hot_columns[f"{column}_hot"] = coalesce(
                one_hot_array, array_repeat(zero, length)
            )
        return self.encode(df, columns).withColumns(one_hot_columns)

    def as_lists(
        self, columns: Sequence[str], max_categories: float = math.inf
    ) -> dict[str, list[str]]:
        """Collect each column's categories, ordered by code. The lists are never truncated.

        Raises ``ValueError`` if a column exceeds ``max_categories`` or the combined size is too
        large to collect.
        """
        sizes = {column: self._size_of(column) for column in columns}
        counts = {column: size.categories for column, size in sizes.items()}
        too_large = sum(size.bytes for size in sizes.values()) > MAX_BROADCAST_BYTES
        if too_large or max(counts.values(), default=0) > max_categories:
            raise ValueError(f"These columns have too many values to list: {counts}")
        categories_by_column: dict[str, list[str]] = {column: [] for column in columns}
        entries = (
            self.entries.filter(col("name_cols").isin(*columns))
            .toArrow()
            .sort_by("code")
        )
        for entry in entries.to_pylist():
            categories_by_column[entry["name_cols"]].append(entry["category"])
        return categories_by_column

    def _entries_of(self, column: str) -> DataFrame:
        return self.entries.filter(col("name_cols") == column)

    def _size_of(self, column: str) -> _DictionarySize:
        return self._sizes.get(column, _DictionarySize())

    @cached_property
    def _sizes(self) -> dict[str, _DictionarySize]:
        sizes_df = self.entries.groupBy("name_cols").agg(
            count("*"), F.sum(octet_length("category") + _BYTES_PER_ENTRY)
        )
        return {column: _DictionarySize(*size) for column, *size in sizes_df.collect()}


def ordinal_code(column: str, order: Sequence[str]) -> Column:
    """Return the value's zero-based index in ``order``, or null if it is null or not listed."""
    position = array_position(lit(list(order)), col(column))
    return when(position > 0, position - 1).cast("int")


@dataclass(frozen=True)
class CategoricalEncoder:
    """Applies ordinal encoding to ordered categories and one-hot encoding to unordered ones.

    Categories are stored as plain lists so that the encoder can be saved with a model.
    """

    orders: Mapping[str, Sequence[str]]
    one_hot: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        offers: DataFrame,
        orders: Mapping[str, Sequence[str]] = CATEGORY_ORDERS,
        one_hot_columns: Sequence[str] = UNORDERED_CATEGORIES,
        max_categories: int = MAX_ONE_HOT_FEATURES,
    ) -> CategoricalEncoder:
        """Learn the categories of ``one_hot_columns``; raise if any exceeds ``max_categories``."""
        if not one_hot_columns:
            return cls(orders, {})
        dictionary = CategoryDictionary.fit(offers, one_hot_columns)
        return cls(orders, dictionary.as_lists(one_hot_columns, max_categories))

    def apply(self, offers: DataFrame) -> DataFrame:
        """Replace the categorical columns of ``offers`` with their encoded columns."""
        codes = {
            column: ordinal_code(column, order) for column, order in self.orders.items()
        }
        indicators = {
            f"{column}_is_{code}": col(column).eqNullSafe(category).cast("int")
            for column, categories in self.one_hot.items()
            for code, category in enumerate(categories)
        }
        return offers.withColumns(codes | indicators).drop(*self.one_hot)
