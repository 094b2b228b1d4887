"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Packing follows the dot-product heuristic of Panigrahy et al. (2011): in descending size order,
each group goes to the shard whose remaining capacity has the largest dot product with its demand.

Groups are packed in waves of decreasing group size. Each wave is hash-partitioned into lanes,
which tasks pack independently, each into its share of the capacity left by earlier waves. Later
waves have more lanes and smaller groups, so lane size is bounded regardless of corpus size. Only
the first wave, which has a single lane, sees groups that are large relative to a lane's capacity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_count,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from shortlist.functions.numeric import column_named
from shortlist.llm.columns import text_or_empty, unpacked, row_struct
from shortlist.llm.groups import get_shuffle_partitions
from shortlist.session import intermediates, ship_package, stored
from shortlist.sources.tables import write_table

ROW_OVERHEAD_BYTES = 8

# Approximate number of groups per shard in each lane.
GROUPS_PER_LANE_AND_SHARD = 256
LANE_GROWTH = 16

# One in this many small groups is deferred to a final wave to correct the lanes' imbalance.
_HELD_BACK = 8

# Bytes take priority when not all three can be balanced, e.g. with many copies of a short text.
_WEIGHTS = {"bytes": 1.0, "tokens": 0.25, "rows": 0.05}
_NEEDS = list(_WEIGHTS)


def stored_size(text: str = "text") -> Column:
    """Return a document's size in bytes: its UTF-8 text length plus a fixed row overhead."""
    return octet_length(text_or_empty(text)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Identical texts form a group, which gets consecutive slots in one shard. A group is split, by
    ``key``, only if it exceeds a shard's byte capacity. ``tokens`` defaults to the word count.

    All rows are kept, including duplicates. Null text is treated as empty, a null token count as
    zero, and a null key as a regular key. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    spark = documents.sparkSession
    ship_package(spark)
    if tokens is None:
        tokens = regexp_count(text_or_empty(text), lit(r"\S+"))
    # To avoid skew, groups are salted by key into cells and rows are only processed per cell.
    cells_per_group = max(get_shuffle_partitions(spark), 16 * num_shards)
    rows_df = documents.select(
        row_struct(),
        column_named(key).alias("key"),
        unhex(md5(text_or_empty(text))).alias("group"),
        pmod(F.hash(column_named(key)), lit(cells_per_group)).alias("cell"),
        stored_size(text).alias("bytes"),
        greatest(tokens.cast("long"), lit(0)).alias("tokens"),
        lit(1).alias("rows"),
    )
    cells_df = stored(rows_df.groupBy("group", "cell").agg(*_sums()), "cells")
    count, *totals = cells_df.agg(F.count("*"), *_sums()).first()
    capacity = np.array([total or 1 for total in totals]) / num_shards

    packed_df = _pack_items(
        stored(_build_packing_items(cells_df, capacity[0]), "groups"),
        count,
        capacity,
        num_shards,
    )
    row_index = (
        row_number().over(Window.partitionBy("group", "cell").orderBy("key")) - 1
    )
    joined_df = rows_df.join(_compute_slot_offsets(packed_df), ["group", "cell"])
    return unpacked(
        joined_df, {"shard": col("shard"), "slot": col("first_slot") + row_index}
    )


def write_shards(
    documents: DataFrame, path: str, num_shards: int, **options: object
) -> DataFrame:
    """Write the output of :func:`assign_shards` partitioned by shard and return the table."""
    with intermediates():
        sharded_df = assign_shards(documents, num_shards, **options)
        # Each task writes one file per shard, so limit the task count to avoid small files.
        spark = documents.sparkSession
        num_tasks = max(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // 8
        )
        return write_table(
            sharded_df.coalesce(num_tasks).sortWithinPartitions("shard", "slot"),
            path,
            "shard",
        )


def allocate_to_shards(demands: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Return a shard per row of ``demands``, scaling ``remaining`` capacity to the total demand."""
    remaining = (
        remaining * demands.sum(axis=0) / np.maximum(remaining.sum(axis=0), 1e-300)
    )
    available = remaining.copy()
    weighted_demands = demands * list(_WEIGHTS.values())
    assignments = np.empty(len(demands), np.int32)
    for item in np.argsort(-weighted_demands.sum(axis=1), kind="stable"):
        assignments[item] = shard = (available @ weighted_demands[item]).argmax()
        remaining[shard] -= demands[item]
        available[shard] = np.maximum(remaining[shard], 0)
    return assignments


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _NEEDS]


def _build_packing_items(cells_df: DataFrame, shard_bytes: float) -> DataFrame:
    """Build one packing item per group, or one per cell for groups larger than a shard."""
    is_oversized = F.sum("bytes").over(Window.partitionBy("group")) > shard_bytes
    return (
        cells_df.withColumn("piece", when(is_oversized, col("cell")).otherwise(-1))
        .groupBy("group", "piece")
        .agg(*_sums(), collect_list(struct("cell", "rows")).alias("cells"))
    )


def _pack_items(
    items: DataFrame, count: int, capacity: np.ndarray, num_shards: int
) -> DataFrame:
    """Assign a ``shard`` to each item. ``count`` is an upper bound on the number of items."""
    remaining = np.ones((num_shards, len(_NEEDS)))
    waves = []
    for predicate, num_lanes in _plan_waves(count, capacity, num_shards):
        if waves:
            for shard, *used in waves[-1].groupBy("shard").agg(*_sums()).collect():
                remaining[shard] -= used / capacity
        waves.append(
            _pack_wave(items.filter(predicate), num_lanes, capacity, remaining.clip(0))
        )
        items = items.filter(~predicate)
    return reduce(DataFrame.union, waves)


def _plan_waves(
    count: int, capacity: np.ndarray, num_shards: int
) -> Iterator[tuple[Column, int]]:
    """Yield each wave's filter on the remaining items and its number of lanes."""
    num_lanes = 1
    max_lanes = math.ceil(count / (GROUPS_PER_LANE_AND_SHARD * num_shards)) or 1
    size = greatest(
        *[col(name) / limit for name, limit in zip(_NEEDS, capacity.tolist())]
    )
    while num_lanes < max_lanes:
        yield size > 1 / (GROUPS_PER_LANE_AND_SHARD * num_lanes), num_lanes
        num_lanes *= LANE_GROWTH
    if max_lanes > 1:
        yield xxhash64("group", "piece") % _HELD_BACK != 0, max_lanes
    yield lit(True), math.ceil(max_lanes / _HELD_BACK)


def _pack_wave(
    items: DataFrame, num_lanes: int, capacity: np.ndarray, remaining: np.ndarray
) -> DataFrame:
    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("group", "ascending"), ("piece", "ascending")])
        demands = np.column_stack([lane[name].to_numpy() for name in _NEEDS]) / capacity
        return lane.append_column(
            "shard", pa.array(allocate_to_shards(demands, remaining))
        )

    lanes_df = items.withColumn("lane", pmod(F.hash("group", "piece"), lit(num_lanes)))
    num_tasks = min(num_lanes, get_shuffle_partitions(items.sparkSession))
    schema = StructType([*lanes_df.schema, StructField("shard", IntegerType())])
    packed_df = (
        lanes_df.repartitionById(num_tasks, "lane")
        .groupBy("lane")
        .applyInArrow(pack_lane, schema)
    )
    return stored(packed_df, "wave")


def _compute_slot_offsets(packed_df: DataFrame) -> DataFrame:
    """Return each cell's shard and first slot.

    Uses a two-level prefix sum so that no single task has to sort an entire shard.
    """
    num_sections = get_shuffle_partitions(packed_df.sparkSession)
    section = pmod(xxhash64("group"), lit(num_sections)).alias("section")
    cells_df = packed_df.select("group", "shard", section, inline("cells"))

    def count_preceding_rows(keys: list[str], order_by: list[str]) -> Column:
        return F.sum("rows").over(Window.partitionBy(*keys).orderBy(*order_by)) - col(
            "rows"
        )

    offsets_df = (
        cells_df.groupBy("shard", "section")
        .agg(F.sum("rows").alias("rows"))
        .select(
            "shard",
            "section",
            count_preceding_rows(["shard"], ["section"]).alias("start"),
        )
    )
    first_slot = col("start") + count_preceding_rows(
        ["shard", "section"], ["group", "cell"]
    )
    return cells_df.join(offsets_df, ["shard", "section"]).select(
        "group", "cell", "shard", first_slot.alias("first_slot")
    )
