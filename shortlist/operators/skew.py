"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shortlist.schema import OFFER_KEY
from shortlist.session import stored
from shortlist.sources.literals import create_local_dataframe

MAX_GROUP_ROWS_SETTING = "spark.shortlist.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

# Maximum number of hot keys to broadcast, most frequent first. The rest stay distributed.
MAX_BROADCAST_KEYS = 10_000

# Maximum number of keys to inline in a filter, which is pushed down to the Parquet scan.
MAX_FILTER_KEYS = 32

MAX_BROADCAST_BYTES = 32 * 2**20

# Sorting this many offers with all their features takes under 200 MB.
ROWS_PER_SORT = 250_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], count: int, per_task: int
) -> DataFrame:
    """Repartition up to ``count`` rows by ``key``, targeting ``per_task`` rows per task.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count.
    Neither bounds the memory used by sorts and hash tables. The task count is rounded up to a
    multiple of the default parallelism. Small inputs are returned unchanged.
    """
    if count <= per_task:
        return rows
    return rows.repartition(_task_count(rows.sparkSession, count, per_task), *key)


def repartition_for_sort(
    rows: DataFrame, key: Sequence[Column | str], count: int, *, by_range: bool = False
) -> DataFrame:
    """Repartition up to ``count`` rows by ``key``, targeting at most ``ROWS_PER_SORT`` per task."""
    repartition = rows.repartitionByRange if by_range else rows.repartition
    if count <= ROWS_PER_SORT:
        return repartition(*key)
    return repartition(_task_count(rows.sparkSession, count, ROWS_PER_SORT), *key)


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` whose row count exceeds a limit (default: :func:`max_group_rows`).

    Null counts as a value. An instance is falsy when there are no hot keys, so operators can use
    a simpler plan. The set of hot keys affects only execution, never results.

    Attributes:
        listed: The most frequent hot keys, with a broadcast hint.
        further: Any hot keys beyond the broadcast limit.
        is_hot: A predicate matching rows with a hot key, if there are few enough keys to inline.
        searched: The DataFrame that was scanned for hot keys, if known.
    """

    columns: tuple[str, ...]
    listed: DataFrame | None = None
    further: DataFrame | None = None
    is_hot: Column | None = None
    searched: DataFrame | None = None

    @classmethod
    def find(cls, rows: DataFrame, *columns: str, limit: int | None = None) -> HotKeys:
        """Detect hot keys by counting rows per key, reading only the key columns."""
        hot_keys = cls.from_counts(
            rows.groupBy(*columns).count(), *columns, limit=limit
        )
        return replace(hot_keys, searched=rows)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, *columns: str, limit: int | None = None
    ) -> HotKeys:
        """Detect hot keys from a DataFrame with one row per key and a ``count`` column."""
        limit = limit or max_group_rows(counts.sparkSession)
        hot_df = counts.filter(col("count") > limit).select(
            *[col(name).alias(f"_hot_{name}") for name in columns],
            ceil(col("count") / limit).alias("_pieces"),
        )
        top_rows = hot_df.orderBy(desc("_pieces"), *hot_df.columns[:-1]).take(
            MAX_BROADCAST_KEYS + 1
        )
        if not top_rows:
            return cls(columns)
        top_keys = create_local_dataframe(
            counts.sparkSession, top_rows[:MAX_BROADCAST_KEYS], hot_df.schema
        )
        hot_keys = cls(columns, broadcast(top_keys))
        if len(top_rows) > MAX_BROADCAST_KEYS:
            overflow_keys = hot_df.subtract(top_keys).withColumn("_unsettled", lit(-1))
            return replace(hot_keys, further=stored(overflow_keys, "hot-keys"))
        if len(top_rows) <= MAX_FILTER_KEYS and len(columns) == 1:
            return replace(
                hot_keys,
                is_hot=_build_isin_filter(*columns, [row[0] for row in top_rows]),
            )
        return hot_keys

    def __bool__(self) -> bool:
        return self.listed is not None

    @cached_property
    def searched_rows(self) -> int:
        """The total row count of the scanned DataFrame, or 0 if unknown."""
        return 0 if self.searched is None else self.searched.count()

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        if not self:
            return rows.limit(0)
        if self.is_hot is not None:
            return rows.filter(self.is_hot)
        return self.with_pieces(rows).filter(col("_pieces") > 1).drop("_pieces")

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        if not self:
            return rows
        if self.is_hot is not None:
            return rows.filter(~self.is_hot)
        return self.with_pieces(rows).filter(col("_pieces") == 1).drop("_pieces")

    def per_key(self, summary: DataFrame) -> DataFrame:
        """Prepare a DataFrame with one row per hot key for joining back to those keys' rows.

        It is broadcast if small enough, otherwise materialized so Spark can split skewed join tasks.
        """
        return (
            broadcast(summary) if self.further is None else stored(summary, "per-key")
        )

    def colocated(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if there are no hot keys, so that later steps share one shuffle."""
        return rows if self else rows.repartition(*self.columns)

    def with_pieces(self, rows: DataFrame) -> DataFrame:
        """Add ``_pieces``, the number of task-sized salt buckets for the row's key (at least 1)."""
        if not self:
            return rows.withColumn("_pieces", lit(1).cast("bigint"))
        joined = self._left_join(rows, self.listed)
        if self.further is not None:
            # Rows that matched a broadcast key need no second match, so spread them across tasks.
            salt = when(isnull("_pieces"), -1).otherwise(spark_partition_id())
            joined = joined.withColumn("_scatter", salt).withColumnRenamed(
                "_pieces", "_settled"
            )
            joined = self._left_join(
                joined, self.further, col("_scatter") == col("_unsettled")
            )
            joined = joined.withColumn("_pieces", coalesce("_settled", "_pieces"))
        joined = joined.drop("_scatter", "_settled", "_unsettled")
        return joined.withColumn("_pieces", coalesce("_pieces", lit(1)))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = OFFER_KEY,
        most_rows: int = 0,
    ) -> DataFrame:
        """Inner, left, semi or anti join to a ``lookup`` with few rows per key, salting hot keys.

        Adaptive query execution cannot split a skewed join whose other side comes directly from
        an aggregate or window, as lookups do. The salt includes the input partition ID, so exact
        duplicates are spread too; unlike a random salt, it is stable across task retries.
        If given, ``most_rows`` is an upper bound on the row count and scales the task count.
        """
        if not self:
            rows = repartition_by_row_count(
                rows, self.columns, most_rows, ROWS_PER_SORT
            )
            return rows.join(lookup, list(self.columns), how)
        salt_hash = xxhash64(
            spark_partition_id(), *[c for c in spread_by if c in rows.columns]
        )
        salted = self.with_pieces(rows).withColumn("_salt", pmod(salt_hash, "_pieces"))
        salted = repartition_by_row_count(
            salted, [*self.columns, "_salt"], most_rows, ROWS_PER_SORT
        )
        all_salts = explode(sequence(lit(0).cast("bigint"), col("_pieces") - 1))
        replicated = (
            self.with_pieces(lookup).withColumn("_salt", all_salts).drop("_pieces")
        )
        return salted.join(replicated, [*self.columns, "_salt"], how).drop(
            "_pieces", "_salt"
        )

    def _left_join(
        self, rows: DataFrame, keys: DataFrame, *extra_conditions: Column
    ) -> DataFrame:
        key_conditions = [
            col(name).eqNullSafe(col(f"_hot_{name}")) for name in self.columns
        ]
        joined = rows.join(keys, [*key_conditions, *extra_conditions], "left")
        return joined.drop(*[f"_hot_{name}" for name in self.columns])


def skew_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the hot keys in ``rows`` and join to ``lookup`` using :meth:`HotKeys.join`."""
    return HotKeys.find(rows, *join_keys).join(rows, lookup, how)


def _task_count(spark: SparkSession, count: int, per_task: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(count / per_task / cores)


def _build_isin_filter(column: str, values: Sequence[object]) -> Column | None:
    """Build a null-safe IN predicate, or return None if a non-null value is not an int or str."""
    non_null_values = [value for value in values if value is not None]
    if not all(isinstance(value, (int, str)) for value in non_null_values):
        return None
    if len(non_null_values) < len(values):
        return isnull(column) | col(column).isin(non_null_values)
    return isnotnull(column) & col(column).isin(non_null_values)
