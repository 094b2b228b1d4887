"""Label, one-hot and ordinal encoding of categorical offer columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from shortlist.operators.encoding import (
    CATEGORY_ORDERS,
    UNORDERED_CATEGORIES,
    CategoryDictionary,
    ordinal_code,
)
from shortlist.schema import CATEGORIES, OFFER_KEY, TEST_OFFERS, TRAIN_OFFERS
from shortlist.session import new_output_dir
from shortlist.sources import files
from shortlist.sources.tables import read_table


def category_codes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    saved_dictionary: str | None = None,
) -> DataFrame:
    """Encode the test offers with dictionaries fitted on the training offers.

    The dictionaries are written to ``dictionary``. Pass that path as ``saved_dictionary`` to
    encode new offers without the training table.
    """
    if saved_dictionary:
        dictionary = CategoryDictionary.load(spark, saved_dictionary)
    else:
        dictionary = _fit_and_save(spark, data_dir, out_dir, CATEGORIES)
    encoded = dictionary.encode(read_table(spark, data_dir, TEST_OFFERS), CATEGORIES)
    return encoded.select(*OFFER_KEY, *[f"{column}_code" for column in CATEGORIES])


def one_hot_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode the test offers' channel and type using the training offers' categories.

    The ``dictionary`` table maps each vector index (``code``) to its category.
    """
    dictionary = _fit_and_save(spark, data_dir, out_dir, UNORDERED_CATEGORIES)
    encoded = dictionary.one_hot(
        read_table(spark, data_dir, TEST_OFFERS), UNORDERED_CATEGORIES
    )
    return encoded.select(
        *OFFER_KEY, *[f"{column}_hot" for column in UNORDERED_CATEGORIES]
    )


def ordinal_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    orders: Mapping[str, Sequence[str]] = CATEGORY_ORDERS,
) -> DataFrame:
    """Ordinal-encode categories by their index in ``orders`` and count unknown values per row."""
    codes = {column: ordinal_code(column, order) for column, order in orders.items()}
    unknown_count = sum(
        (isnotnull(c) & code.isNull()).cast("int") for c, code in codes.items()
    )
    return read_table(spark, data_dir, TRAIN_OFFERS).select(
        *OFFER_KEY,
        *[code.alias(f"{column}_code") for column, code in codes.items()],
        unknown_count.alias("unlisted"),
    )


def _fit_and_save(
    spark: SparkSession, data_dir: str, out_dir: str | None, columns: Sequence[str]
) -> CategoryDictionary:
    dictionary = CategoryDictionary.fit(
        read_table(spark, data_dir, TRAIN_OFFERS), columns
    )
    return dictionary.save(
        files.join_path(out_dir or new_output_dir(spark, "encoding"), "dictionary")
    )
