"""Quartiles, box plot statistics, histograms and equal-frequency bins of numeric columns.

The operators take long-format ``name_cols`` and ``value`` rows from :func:`unpivot_columns`,
with one *series* per source column, so that any number of columns can share each table scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    stddev_samp,
    when,
)

from shortlist.functions.numeric import column_named, finite, round_to_bits
from shortlist.operators.ordering import with_running_totals
from shortlist.operators.selection import OrderStatistics, select_by_rank
from shortlist.sources.literals import create_local_dataframe

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_REACH = 1.5

# Approximate quartiles have a relative rank error of at most 1/10,000.
APPROXIMATE_ACCURACY = 10_000


@dataclass(frozen=True)
class Summary:
    """The count and five-number summary of a non-empty series."""

    count: int
    minimum: float
    q1: float
    q2: float
    q3: float
    maximum: float

    @property
    def fences(self) -> tuple[float, float]:
        """The lower and upper outlier thresholds (Tukey's fences)."""
        margin = WHISKER_REACH * (self.q3 - self.q1)
        return self.q1 - margin, self.q3 + margin

    @property
    def automatic_bins(self) -> int:
        """The larger of the Sturges and Freedman-Diaconis bin counts, capped at ``2 * sqrt(n)``."""
        value_range = self.maximum - self.minimum
        if value_range == 0:
            return 1
        sturges = value_range / (math.log2(self.count) + 1)
        freedman_diaconis = 2 * (self.q3 - self.q1) / self.count ** (1 / 3)
        min_width = value_range / (2 * math.sqrt(self.count))
        return math.ceil(value_range / min(sturges, max(freedman_diaconis, min_width)))


Summaries = Mapping[str, Summary]


def unpivot_columns(
    rows: DataFrame,
    columns: Sequence[str],
    scale: Callable[[Column], Column] = finite,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``keep``, ``name_cols`` and the scaled ``value``.

    Applying ``scale`` once, after unpivoting, keeps the generated code for wide tables small
    enough for the JVM to compile.
    """
    values = array(*[column_named(name).cast("double") for name in columns])
    exploded_df = rows.select(*keep, posexplode(values).alias("_position", "value"))
    name = lit(list(columns))[col("_position")]
    return exploded_df.select(
        *keep, name.alias("name_cols"), scale(col("value")).alias("value")
    )


def describe_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the missing value count, min, max, mean and standard deviation of each column."""
    series_df = _with_placeholder_rows(unpivot_columns(rows, columns), columns)
    return series_df.groupBy("name_cols").agg(
        (count_if(isnull("value")) - 1).alias("isna"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
    )


def exact_summaries(series_df: DataFrame) -> dict[str, Summary]:
    """Compute summaries with exact, linearly interpolated quartiles, typically in two passes."""
    probabilities = (0, *QUARTILES, 1)

    def get_required_ranks(count: int) -> list[int]:
        return [
            round_fn(1 + p * (count - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate_quantile(order_stats: OrderStatistics, probability: float) -> float:
        rank = 1 + probability * (order_stats.count - 1)
        lower = order_stats.at_rank[math.floor(rank)]
        upper = order_stats.at_rank[math.ceil(rank)]
        return lower + (upper - lower) * (rank % 1)

    bucket_exprs = [round_to_bits(col("value"), bits) for bits in (6, 18, 30, 42)]
    return {
        name: Summary(
            order_stats.count,
            *(interpolate_quantile(order_stats, p) for p in probabilities),
        )
        for name, order_stats in select_by_rank(
            series_df, bucket_exprs, get_required_ranks
        ).items()
    }


def approximate_summaries(series_df: DataFrame) -> dict[str, Summary]:
    """Compute summaries with approximate quartiles in one pass; count, min and max are exact."""
    summary_df = (
        series_df.filter(col("value").isNotNull())
        .groupBy("name_cols")
        .agg(
            F.count("*"),
            F.min("value"),
            percentile_approx("value", list(QUARTILES), APPROXIMATE_ACCURACY),
            F.max("value"),
        )
    )
    return {
        name: Summary(count, minimum, *quartiles, maximum)
        for name, count, minimum, quartiles, maximum in summary_df.collect()
    }


def outlier_side(summaries: Summaries) -> Column:
    """Return ``low`` or ``high`` if ``value`` is outside its series' fences, otherwise null."""
    value = col("value")
    return when(
        value < _lookup_statistic(summaries, lambda s: s.fences[0]), "low"
    ).when(value > _lookup_statistic(summaries, lambda s: s.fences[1]), "high")


def box_statistics(
    series_df: DataFrame,
    names: Sequence[str],
    summaries: Summaries,
    **conditions: Column,
) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each series in ``names``.

    Each entry in ``conditions`` adds a column counting the values that match it.
    """
    value = col("value")
    side = outlier_side(summaries)
    inlier_value = when(side.isNull(), value)
    conditions = {
        "n_values": value.isNotNull(),
        "outliers": side.isNotNull(),
        **conditions,
    }
    return (
        _with_placeholder_rows(series_df, names)
        .groupBy("name_cols")
        .agg(
            F.min(inlier_value).alias("low_whisker"),
            F.max(inlier_value).alias("high_whisker"),
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
        .withColumns(
            {
                "q1": _lookup_statistic(summaries, lambda s: s.q1),
                "q2": _lookup_statistic(summaries, lambda s: s.q2),
                "q3": _lookup_statistic(summaries, lambda s: s.q3),
            }
        )
    )


def compute_histograms(
    series_df: DataFrame, summaries: Summaries, bins: int | None = None
) -> DataFrame:
    """Count values in equal-width bins from each series' min to its max, including empty bins.

    Bins include their lower edge; the last bin also includes its upper edge. If ``bins`` is
    omitted, the bin count is chosen per series.
    """
    bin_specs = []
    for name, summary in summaries.items():
        margin = 0.5 if summary.minimum == summary.maximum else 0.0
        num_bins = bins or summary.automatic_bins
        bin_specs.append(
            (name, summary.minimum - margin, summary.maximum + margin, num_bins)
        )
    bin_specs_df = create_local_dataframe(
        series_df.sparkSession,
        bin_specs,
        "name_cols string, low double, high double, bins int",
    )
    value = col("value")
    low = col("low")
    high = col("high")
    last_bin = col("bins")
    width = (high - low) / last_bin

    def get_upper_edge(bin_no: Column) -> Column:
        return when(bin_no == last_bin, high).otherwise(low + bin_no * width)

    # Floating-point division can be off by one bin, so check against the reported edges.
    estimated_bin = least(floor((value - low) / width).cast("int") + 1, last_bin)
    bin_no = (
        when(value < get_upper_edge(estimated_bin - 1), estimated_bin - 1)
        .when(
            (estimated_bin < last_bin) & (value >= get_upper_edge(estimated_bin)),
            estimated_bin + 1,
        )
        .otherwise(estimated_bin)
    )
    joined_df = series_df.filter(value.isNotNull()).join(
        broadcast(bin_specs_df), "name_cols"
    )
    binned_df = joined_df.select(
        *bin_specs_df.columns, bin_no.alias("bin_no"), lit(1).alias("rows")
    )
    empty_bins_df = bin_specs_df.select(
        "*", explode(sequence(lit(1), last_bin)), lit(0)
    )
    return (
        binned_df.union(empty_bins_df)
        .groupBy(*bin_specs_df.columns, "bin_no")
        .agg(F.sum("rows").alias("row_count"))
        .select(
            "name_cols",
            "bin_no",
            get_upper_edge(col("bin_no") - 1).alias("bin_low"),
            get_upper_edge(col("bin_no")).alias("bin_high"),
            "row_count",
        )
    )


def quantile_bins(
    series_df: DataFrame, max_bins: int, **conditions: Column
) -> DataFrame:
    """Split each series into at most ``max_bins`` bins of approximately equal frequency.

    Returns ``name_cols``, ``bin_no``, ``min_value``, ``max_value``, ``row_count`` and a count
    for each entry in ``conditions``. Missing values go in bin 0. Splits are based on exact
    counts, so unlike those from a quantile sketch they do not depend on row order.
    """
    conditions = {"row_count": lit(True), **conditions}
    counts_df = series_df.groupBy("name_cols", "value").agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return quantile_bins_from_counts(counts_df, max_bins)


def quantile_bins_from_counts(counts_df: DataFrame, max_bins: int) -> DataFrame:
    """Compute :func:`quantile_bins` from per-value ``row_count`` and any other count columns."""
    count_columns = counts_df.drop("name_cols", "value").columns
    value = col("value")
    row_count = col("row_count")
    has_value = value.isNotNull().cast("bigint")
    cumulative_df = with_running_totals(
        counts_df,
        ["name_cols"],
        ["value"],
        known_values=has_value,
        known_rows=has_value * row_count,
    )
    # Bin each value by the midpoint of its rank range so a very frequent value gets its own bin.
    mid_quantile = (col("known_rows") - row_count / 2) / col("known_rows_total")
    bucket = (
        when(value.isNull(), None)
        .when(col("known_values_total") <= max_bins, col("known_values"))
        .otherwise(floor(mid_quantile * max_bins))
    )
    bin_window = Window.partitionBy("name_cols").orderBy("slot")
    return (
        cumulative_df.groupBy("name_cols", bucket.alias("slot"))
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
        .withColumn("bin_no", F.count("slot").over(bin_window).cast("int"))
        .select("name_cols", "bin_no", "min_value", "max_value", *count_columns)
    )


def get_bin_splits(bins: DataFrame) -> dict[str, list[float]]:
    """Return the midpoints between adjacent :func:`quantile_bins` bins for each series."""
    ranges_df = bins.filter(col("bin_no") > 0).select(
        "name_cols", "min_value", "max_value"
    )

    def get_midpoint(lower: float, upper: float) -> float:
        return min(lower / 2 + upper / 2, math.nextafter(upper, lower))

    return {
        name: [
            get_midpoint(lower.max_value, upper.min_value)
            for lower, upper in pairwise(series_bins)
        ]
        for name, series_bins in groupby(
            sorted(ranges_df.collect()), key=lambda row: row.name_cols
        )
    }


def bin_index(value: Column, splits: Sequence[float]) -> Column:
    """Find a value's bin by binary search over :func:`get_bin_splits` output; 0 if missing."""

    def build_search_expr(low: int, high: int) -> Column:
        if low == high:
            return lit(low + 1)
        mid = (low + high) // 2
        return when(value <= splits[mid], build_search_expr(low, mid)).otherwise(
            build_search_expr(mid + 1, high)
        )

    return when(finite(value).isNull(), 0).otherwise(build_search_expr(0, len(splits)))


def _with_placeholder_rows(series_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Append one null row per name so every series is reported, even for an empty table."""
    null_rows = [(name, None) for name in names]
    placeholders_df = create_local_dataframe(
        series_df.sparkSession, null_rows, "name_cols string, value double"
    )
    return series_df.select("name_cols", "value").union(placeholders_df)


def _lookup_statistic(
    summaries: Summaries, get_statistic: Callable[[Summary], float]
) -> Column:
    """Build an expression that looks up a summary statistic by the row's ``name_cols``."""
    expr = lit(None).cast("double")
    for name, summary in summaries.items():
        expr = when(col("name_cols") == name, get_statistic(summary)).otherwise(expr)
    return expr
