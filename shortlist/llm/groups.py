"""Helpers for joining rows to lookup tables and group aggregates of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, struct, to_json

from shortlist.operators.skew import MAX_BROADCAST_BYTES, HotKeys
from shortlist.session import stored

_BYTES_PER_ROW = 48


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_duplicate_groups(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to the aggregates (``agg_exprs``) of groups with more than one row.

    Unlike a window function, this avoids shuffling a large group into one partition: it uses
    partial aggregation, and hot keys are salted by ``spread_by``. ``rows`` is read twice.
    """
    groups = rows.groupBy(*keys).agg(*agg_exprs, count("*").alias("count"))
    duplicate_groups = stored(groups.filter(col("count") > 1), "repeated")
    if _is_broadcastable(duplicate_groups):
        return rows.join(broadcast(duplicate_groups.drop("count")), list(keys), how)
    hot_keys = HotKeys.from_counts(duplicate_groups, *keys)
    return hot_keys.join(rows, duplicate_groups.drop("count"), how, [spread_by])


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a per-document lookup table for joining to the full corpus.

    If it is small enough to broadcast, no text is shuffled. Otherwise the texts are shuffled once.
    """
    lookup = stored(lookup, "findings")
    return broadcast(lookup) if _is_broadcastable(lookup) else lookup


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table fits within the broadcast size limit.

    Rows are measured as JSON because compressed file size does not bound in-memory size.
    """
    if table.count() * _BYTES_PER_ROW > MAX_BROADCAST_BYTES:
        return False
    (size,) = table.agg(
        F.sum(octet_length(to_json(struct("*"))) + _BYTES_PER_ROW)
    ).first()
    return (size or 0) <= MAX_BROADCAST_BYTES
