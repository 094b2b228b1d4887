"""Row numbers, running totals, top-k and deduplication for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, zeroifnull

from shortlist.operators.skew import HotKeys, repartition_for_sort
from shortlist.schema import OFFER_KEY
from shortlist.session import checkpointed, stored


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    most_rows: int = 0,
    **weights: Column,
) -> DataFrame:
    """Add each weight's inclusive running sum per group, and its group total as ``<name>_total``.

    A plain window would send an entire group to one task. Instead, the rows are range-partitioned,
    summed within each partition and offset by the totals of the preceding partitions.
    Range boundaries are sampled, so the partitions are checkpointed before use.
    If given, ``most_rows`` is an upper bound on the row count and scales the partition count.
    """
    partitioned = repartition_for_sort(rows, [*group, *order], most_rows, by_range=True)
    partitioned = checkpointed(partitioned.withColumn("_slice", spark_partition_id()))
    slice_key = [*group, "_slice"]
    partial_sums = partitioned.groupBy(*slice_key).agg(
        *[F.sum(weight).alias(name) for name, weight in weights.items()]
    )
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partial_sums.select(
        *[col(name).alias(f"_of_{name}") for name in slice_key],
        *[
            zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in weights
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in weights],
    )
    # Materialize the offsets so Spark knows their size and broadcasts them if they are small enough.
    offsets = stored(offsets, "offsets")
    running_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(
            offsets, [col(name).eqNullSafe(col(f"_of_{name}")) for name in slice_key]
        )
        .withColumns(
            {
                name: col(name) + F.sum(w).over(running_window)
                for name, w in weights.items()
            }
        )
        .drop("_slice", *[f"_of_{name}" for name in slice_key])
    )


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], hot: HotKeys
) -> DataFrame:
    """Add ``place``, the 1-based row number per group. ``hot`` is keyed on a subset of ``group``."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    ranked = hot.without(rows).withColumn("place", row_number.cast("bigint"))
    if not hot:
        return ranked
    hot_ranked = with_running_totals(hot.only(rows), group, order, place=lit(1))
    return ranked.unionByName(hot_ranked.drop("place_total"))


def top_k_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark also applies the group limit before the shuffle, so even a very large group sends at
    most ``k`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(place, row_number).filter(col(place) <= k)


def get_latest_records(
    rows: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Return one row per key, keeping the one with the highest ``version_col``."""
    return top_k_per_group(rows, key, [desc(version_col)], 1, "_place").drop("_place")


def deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Deduplicate by offer key. Rows that share a key are identical, so any one can be kept."""
    return top_k_per_group(offers, OFFER_KEY, ["variant_no"], 1, "_place").drop(
        "_place"
    )


def deduplicate_wide_offers(offers: DataFrame, hot: HotKeys) -> DataFrame:
    """Run :func:`deduplicate_offers` with bounded task sizes, given the table's ``hot`` requests.

    Only hot requests can have many duplicates, so only their rows are also sorted pre-shuffle.
    """
    deduped = deduplicate_offers(
        repartition_for_sort(hot.without(offers), OFFER_KEY, hot.searched_rows)
    )
    return deduped.unionByName(deduplicate_offers(hot.only(offers))) if hot else deduped
