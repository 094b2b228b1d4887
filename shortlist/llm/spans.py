"""Utilities for spans: zero-based, half-open ranges of a document's words or lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from shortlist.llm.columns import let


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Aggregate (``document``, ``start``, ``end``) rows into sorted ``spans`` per document.

    Overlapping and adjacent spans are merged.
    """
    window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    return (
        spans_df.select("document", "start", "end")
        .distinct()
        .withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy("document", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("document")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def spans_or_empty(spans: Column | str) -> Column:
    """Return ``spans``, replacing null with an empty array."""
    return coalesce(spans, F.array().cast("array<struct<start: int, end: int>>"))


def total_span_length(spans: Column) -> Column:
    """Return the number of elements covered by the merged spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def outside(elements: Column, spans: Column) -> Column:
    """Return the array elements not covered by any of the merged spans."""

    def slice_gaps(array: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(array))
        return zip_with(
            starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
        )

    return flatten(let(elements, slice_gaps))
