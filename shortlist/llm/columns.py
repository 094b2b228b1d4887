"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from shortlist.functions.numeric import column_named
from shortlist.session import ship_package

# Kernels use tens of bytes per character, so Arrow batches are processed in slices of this size.
SLICE_SIZE = 2**20


def text_or_empty(col_name: str) -> Column:
    """Return the column as a string, replacing null with an empty string."""
    return coalesce(column_named(col_name).cast("string"), lit(""))


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with operator columns."""
    return struct("*").alias("row")


def unpacked(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the :func:`row_struct` column, adding or replacing the columns in ``results``."""
    input_cols = {name: col("row")[name] for name in rows.schema["row"].dataType.names}
    cols_by_name = {
        name.lower(): value.alias(name)
        for name, value in [*input_cols.items(), *results.items()]
    }
    return rows.select(*cols_by_name.values())


def document_identity(id_col: str, text_col: str) -> Column:
    """Build ``document``, a sortable composite key that tolerates duplicate or null ids.

    Keys sort by ``document.id``, nulls last. Rows with the same id and text are one document.
    """
    doc_id = column_named(id_col)
    return struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("id"),
        xxhash64(text_or_empty(text_col)).alias("content"),
    ).alias("document")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def iter_slices(column: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a column into row slices of about ``slice_size`` bytes or list elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(column).fill_null(0).to_numpy(), dtype=np.int64)
        // slice_size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(column)]))


def sliced_arrow_udf(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF with working memory independent of Spark's batch size."""
    ship_package(SparkSession.active())

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_slices(batch, slice_size):
                yield kernel(batch[rows])
        # Python workers are reused, and an idle one would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    return apply(column)


def sliced_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    col_name: str,
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply :func:`sliced_arrow_udf` to a text column, replacing nulls and invalid UTF-8 first."""
    return sliced_arrow_udf(
        kernel, make_valid_utf8(text_or_empty(col_name)), return_type, slice_size
    )
