"""Column profiling and category counts for any DataFrame. Null and NaN count as missing."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shortlist.functions.numeric import column_named, nan_as_null
from shortlist.sources.literals import create_local_dataframe

# 2**14 HyperLogLog registers keep the standard error of distinct counts under 1%.
_SKETCH_BITS = 14
_MERGE_BUCKETS = 1024


def column_types(df: DataFrame) -> DataFrame:
    """Return ``name_cols``, ``dtypes`` and ``columns_of_type`` per column, using only the schema."""
    type_counts = Counter(dtype for _, dtype in df.dtypes)
    return create_local_dataframe(
        df.sparkSession,
        [(name, dtype, type_counts[dtype]) for name, dtype in df.dtypes],
        "name_cols string, dtypes string, columns_of_type int",
    )


def count_columns_by_type(df: DataFrame) -> DataFrame:
    """Count the columns of each data type, most frequent first."""
    type_counts = Counter(dtype for _, dtype in df.dtypes).most_common()
    return create_local_dataframe(
        df.sparkSession, type_counts, "dtypes string, columns_of_type int"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, ``isna``, exact ``n_unique`` and its mode's share, ``top_share``.

    All columns are counted in one shuffle of pre-aggregated values. Unpivoting to one value
    column per data type keeps rows much narrower than a ``count_distinct`` per column would.
    """
    positions_by_type = defaultdict(list)
    for position, field in enumerate(df.schema):
        positions_by_type[field.dataType].append(position)

    unpivoted, value_cols = [], []
    for positions in positions_by_type.values():
        value_cols.append(f"value_{len(value_cols)}")
        values = array(*[_nan_as_null_at(df, position) for position in positions])
        exploded = df.select(posexplode(values).alias("index", value_cols[-1]))
        unpivoted.append(
            exploded.select(
                lit(positions)[col("index")].alias("position"), value_cols[-1]
            )
        )
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), unpivoted)

    has_value = array_contains(array(*[isnotnull(name) for name in value_cols]), True)
    non_null_count = when(has_value, col("count"))
    counts = (
        stacked.groupBy("position", *value_cols)
        .count()
        .groupBy(lit(df.columns)[col("position")].alias("name_cols"))
        .agg(
            F.sum(when(~has_value, col("count"))).alias("isna"),
            count(non_null_count).alias("n_unique"),
            (F.max(non_null_count) / F.sum(non_null_count)).alias("top_share"),
        )
    )
    profile = column_types(df).join(broadcast(counts), "name_cols", "left")
    return profile.fillna(0, ["isna", "n_unique"])


def approximate_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact ``row_count`` and ``isna``, and a HyperLogLog ``approx_unique``.

    Per-partition sketches are merged in two stages so that no single task receives them all.
    """

    def build_sketch(value: Column) -> Column:
        return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)

    grouped = df.withColumn("_merger", spark_partition_id() % _MERGE_BUCKETS).groupBy(
        "_merger"
    )
    return (
        grouped.agg(*_column_aggregates(df, sketch=build_sketch))
        .select("row_count", inline("columns"))
        .unionByName(missing_counts(df.limit(0)), allowMissingColumns=True)
        .groupBy("name_cols")
        .agg(
            *[F.sum(name).alias(name) for name in ("row_count", "isna")],
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_unique"),
        )
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``isna`` for each column in a single scan."""
    return df.agg(*_column_aggregates(df)).select("row_count", inline("columns"))


def category_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows for each ``name_cols`` and ``category``, including nulls."""
    values = posexplode(array(*map(column_named, columns))).alias(
        "position", "category"
    )
    counts = df.select(*by, values).groupBy(*by, "position", "category").count()
    name = lit(list(columns))[col("position")]
    return counts.select(*by, name.alias("name_cols"), "category", "count")


def _column_aggregates(
    df: DataFrame, **extra_aggs: Callable[[Column], Column]
) -> list[Column]:
    """Build ``row_count`` and a ``columns`` array of per-column name, ``isna`` and ``extra_aggs``."""
    column_stats = []
    for position, name in enumerate(df.columns):
        value = _nan_as_null_at(df, position)
        column_stats.append(
            struct(
                lit(name).alias("name_cols"),
                count_if(value.isNull()).alias("isna"),
                *[
                    aggregate(value).alias(alias)
                    for alias, aggregate in extra_aggs.items()
                ],
            )
        )
    return [count("*").alias("row_count"), array(*column_stats).alias("columns")]


def _nan_as_null_at(df: DataFrame, position: int) -> Column:
    field = df.schema[position]
    return nan_as_null(column_named(field.name), field.dataType)
