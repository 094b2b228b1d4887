"""Feature encoding for the Arrow UDFs that bin and score offers."""

from __future__ import annotations

from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit

from shortlist.functions.numeric import column_named

# Up to this many categories, a JVM lookup is cheaper than serializing the strings to Python.
_SHORT_LIST_MAX_SIZE = 64


def text_input(name: str, listed: Collection[str]) -> Column:
    """Return a categorical column in the format expected by :func:`text_codes`."""
    if len(listed) > _SHORT_LIST_MAX_SIZE:
        return column_named(name)
    return array_position(lit(list(listed)).cast("array<string>"), column_named(name))


def text_codes(column: pa.Array, places: Mapping[str, int]) -> np.ndarray:
    """Encode categories as 1-based indices, with 0 for unknown values and -1 for nulls.

    Only the batch's distinct values are looked up, so the cost is independent of vocabulary size.
    """
    if pa.types.is_integer(column.type):
        return column.fill_null(-1).to_numpy()
    encoded = pc.dictionary_encode(column)
    codes = [
        places.get(category, 0)
        for category in encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    return np.array([*codes, -1]).take(encoded.indices.fill_null(-1).to_numpy())


def finite_values(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to doubles, replacing null and non-finite values with NaN.

    Checking 60 columns in the JVM instead would make the generated code too large to compile.
    """
    values = np.asarray(column.to_numpy(zero_copy_only=False), float)
    return np.where(np.isinf(values), np.nan, values)
