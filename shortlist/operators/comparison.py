"""Per-group statistics and ranks for comparing each row with the rest of its group."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    rank,
    rint,
    stddev_samp,
    try_divide,
    when,
)

from shortlist.functions.numeric import column_named
from shortlist.operators.ordering import with_running_totals
from shortlist.operators.skew import (
    MAX_BROADCAST_BYTES,
    HotKeys,
    repartition_by_row_count,
)
from shortlist.session import stored

# Each task sorts its rows once per measure, and memory usage accumulates across those sorts.
ROWS_PER_TASK = 200_000

_BYTES_PER_RANK = 64


@dataclass(frozen=True)
class Measure:
    """A numeric column and its ranking direction. The column must not contain NaN.

    The properties are column expressions over the output of :func:`with_group_statistics`.
    """

    name: str
    column: str
    lowest_is_best: bool

    @property
    def value(self) -> Column:
        """The value in the current row."""
        return col(self.column)

    @property
    def best(self) -> Column:
        """The group's best value."""
        return col(self.helper("best"))

    @property
    def centred(self) -> Column:
        """The value minus the group mean."""
        return self.value - col(self.helper("mean"))

    @property
    def deviation(self) -> Column:
        """The sample standard deviation; null if the group has only one value."""
        return col(self.helper("deviation"))

    @property
    def dense_rank(self) -> Column:
        """The dense rank within the group, starting at 1 for the best value."""
        return col(self.helper("dense_rank"))

    @property
    def percentile(self) -> Column:
        """The rank (best first, ties averaged) divided by the group's non-null count."""
        return col(self.helper("percentile"))

    @property
    def best_first(self) -> Column:
        """The sort order from best to worst, with nulls last."""
        return (
            self.value.asc_nulls_last()
            if self.lowest_is_best
            else self.value.desc_nulls_last()
        )

    @property
    def badness(self) -> Column:
        """The value cast to double, negated if needed so that lower is always better."""
        return self.value.cast("double") * (1 if self.lowest_is_best else -1)

    def helper(self, statistic: str) -> str:
        """Return the name of this measure's helper column for ``statistic``."""
        return f"_{self.name}_{statistic}"


def with_group_statistics(
    rows: DataFrame,
    key: str,
    measures: Sequence[Measure],
    *,
    ranked: bool = True,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the helper columns used by the properties of ``measures``, plus any extra ``counts``.

    Null values are ignored and left unranked, and rows with a null key belong to no group.
    Regular groups use window functions over a single shuffle. Hot keys are never shuffled to one
    partition: their statistics are aggregated in parallel and joined back. Pass ``ranked=False``
    to skip ranking when only min/max, mean and standard deviation are needed.
    """
    hot_keys = HotKeys.find(rows, key)
    regular_df = repartition_by_row_count(
        hot_keys.without(rows), [key], rows.count(), ROWS_PER_TASK
    )
    windowed_df = _compare_in_windows(regular_df, key, measures, counts or {}, ranked)
    if not hot_keys:
        return windowed_df

    hot_df = stored(hot_keys.only(rows), "hot-rows") if ranked else hot_keys.only(rows)
    stats = _group_aggregates(measures, counts or {}, lambda agg: agg, _stable_mean)
    stats_df = hot_df.groupBy(key).agg(
        *[expr.alias(name) for name, expr in stats.items()]
    )
    if ranked:
        hot_df = _join_ranks(hot_df, key, measures)
    hot_df = hot_df.join(hot_keys.per_key(stats_df), key, "left")
    return windowed_df.select(*map(column_named, hot_df.columns)).union(hot_df)


def _group_aggregates(
    measures: Sequence[Measure],
    counts: Mapping[str, Column],
    wrap_agg: Callable[[Column], Column],
    mean_fn: Callable[[Column], Column] = avg,
) -> dict[str, Column]:
    stats = {name: wrap_agg(count) for name, count in counts.items()}
    for measure in measures:
        agg_fns = (F.min, F.max, mean_fn, stddev_samp)
        minimum, maximum, mean, stddev = (
            wrap_agg(agg_fn(measure.value)) for agg_fn in agg_fns
        )
        stats |= {
            measure.helper("best"): minimum if measure.lowest_is_best else maximum,
            # Clamp to [min, max] so that the mean of identical values is exactly that value.
            measure.helper("mean"): least(greatest(mean, minimum), maximum),
            measure.helper("deviation"): stddev,
        }
    return stats


def _stable_mean(value: Column) -> Column:
    """Average the nearest integers and remainders separately to limit cumulative rounding error."""
    rounded = rint(value)
    return avg(rounded) + avg(value - rounded)


def _compare_in_windows(
    rows: DataFrame,
    key: str,
    measures: Sequence[Measure],
    counts: Mapping[str, Column],
    ranked: bool,
) -> DataFrame:
    group_window = Window.partitionBy(key)
    has_key = isnotnull(key)
    # Sum in a fixed order so that the means do not depend on input order. The first measure's
    # ranks reuse this sort.
    unbounded_window = group_window.orderBy(
        *[measure.best_first for measure in measures]
    ).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stats = _group_aggregates(measures, counts, lambda agg: agg.over(unbounded_window))
    stats = {name: when(has_key, expr) for name, expr in stats.items()}

    def build_rank_columns(measure: Measure) -> dict[str, Column]:
        rank_window = group_window.orderBy(measure.best_first)
        has_rank = has_key & isnotnull(measure.value)
        min_rank = rank().over(rank_window)
        max_rank = F.count(measure.value).over(rank_window)
        dense_rank = F.dense_rank().over(rank_window).cast("bigint")
        return {
            measure.helper("dense_rank"): when(has_rank, dense_rank),
            measure.helper("mid_rank"): when(has_rank, (min_rank + max_rank) / 2),
        }

    if not ranked:
        return rows.withColumns(stats)
    first_ranks, *other_ranks = map(build_rank_columns, measures)
    stats |= {
        m.helper("values"): F.count(m.value).over(unbounded_window) for m in measures
    }
    percentiles = {
        m.helper("percentile"): try_divide(m.helper("mid_rank"), m.helper("values"))
        for m in measures
    }
    # Windows run in the order listed. Add the aggregates late so that most sorts use narrow rows.
    return rows.withColumns(
        reduce(or_, [*other_ranks, stats, first_ranks])
    ).withColumns(percentiles)


def _join_ranks(rows: DataFrame, key: str, measures: Sequence[Measure]) -> DataFrame:
    """Rank the distinct values per group and measure, then join the ranks back to ``rows``."""
    row_count = rows.count()
    exploded_values = posexplode(array(*[measure.badness for measure in measures]))
    counts_df = rows.select(key, exploded_values.alias("_measure", "_value"))
    counts_df = counts_df.groupBy(key, "_measure", "_value").count()
    ranks_df = stored(
        with_running_totals(
            counts_df,
            [key, "_measure"],
            [asc_nulls_last("_value")],
            most_rows=row_count * len(measures),
            dense_rank=lit(1),
            last_tied=when(isnull("_value"), 0).otherwise(col("count")),
        ),
        "ranks",
    )
    lookup_sizes = dict(ranks_df.groupBy("_measure").count().collect())

    if row_count > ROWS_PER_TASK:
        # Scan partitions are sized by compressed bytes. Materialized rows keep their IDs on retry.
        indexed_df = rows.withColumn("_row", monotonically_increasing_id())
        rows = repartition_by_row_count(
            indexed_df, ["_row"], row_count, ROWS_PER_TASK
        ).drop("_row")

    join_keys = [key, "_value"]
    mid_rank = col("last_tied") - (col("count") - 1) / 2
    for measure_index, measure in enumerate(measures):
        measure_df = ranks_df.filter(col("_measure") == measure_index)
        lookup_df = measure_df.select(
            *join_keys,
            col("dense_rank").alias(measure.helper("dense_rank")),
            try_divide(mid_rank, "last_tied_total").alias(measure.helper("percentile")),
        )
        rows = rows.withColumn("_value", measure.badness)
        if lookup_sizes.get(measure_index, 0) * _BYTES_PER_RANK <= MAX_BROADCAST_BYTES:
            rows = rows.join(broadcast(lookup_df), join_keys, "left")
        else:
            # Joins on double keys ignore existing partitioning. Adding zero turns -0.0 into 0.0.
            string_key = (col("_value") + 0.0).cast("string")
            measure_df, rows, lookup_df = (
                df.withColumn("_value", string_key)
                for df in (measure_df, rows, lookup_df)
            )
            rows = HotKeys.from_counts(measure_df, *join_keys).join(
                rows, lookup_df, "left", most_rows=row_count
            )
    return rows.drop("_value")
