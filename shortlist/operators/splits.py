"""Grouped holdout and cross-validation splits.

Each assignment is an expression over a seeded hash of the group key. It needs no join, keeps
each group in one split, and is deterministic regardless of row order or retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from shortlist.operators.selection import select_by_rank
from shortlist.operators.skew import HotKeys, repartition_for_sort
from shortlist.schema import OFFER_KEY

SEED = 42
HOLDOUT_SHARE = 0.2
NUM_FOLDS = 5

_HASH_BITS = 64


def is_holdout(
    unit: Sequence[Column | str] = ("request_id",),
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> Column:
    """Flag about ``share`` of the groups as holdout. A group's split is independent of other rows."""
    _validate_holdout_share(share)
    return _seeded_hash(unit, seed) < int(share * 2**_HASH_BITS) - 2 ** (_HASH_BITS - 1)


def exact_holdout(
    rows: DataFrame,
    unit: Sequence[Column | str] = ("request_id",),
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> Column:
    """Flag exactly ``ceil(share * n)`` of the ``n`` groups in ``rows``, taking the lowest hashes.

    The cutoff hash is found by radix selection, twelve bits per pass, without sorting.
    """
    _validate_holdout_share(share)

    def get_cutoff_ranks(num_groups: int) -> list[int]:
        return [math.ceil(Fraction(str(share)) * num_groups)]

    hashes = rows.select(_seeded_hash(unit, seed).alias("value")).distinct()
    prefixes = [shiftright("value", shift) for shift in (52, 40, 28, 16, 4)]
    stats = select_by_rank(
        hashes.withColumn("name_cols", lit("draw")), prefixes, get_cutoff_ranks
    )
    if not stats:
        return lit(False)
    (cutoff,) = stats["draw"].at_rank.values()
    return _seeded_hash(unit, seed) <= cutoff


def assign_fold(
    unit: Sequence[Column | str] = ("request_id",),
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> Column:
    """Return the 0-based fold index of each group."""
    if folds < 2:
        raise ValueError(f"At least two folds are needed, not {folds}")
    return pmod(_seeded_hash(unit, seed), lit(folds)).cast("int")


def split_name(holdout_flag: Column) -> Column:
    """Return the split label, ``holdout`` or ``fit``."""
    return when(holdout_flag, "holdout").otherwise("fit")


def cluster_by_request(
    offers: DataFrame, hot_keys: HotKeys, *partition_cols: str
) -> DataFrame:
    """Cluster offers so that each request's rows are contiguous when files are read in order.

    Only hot requests span multiple files, and those files are consecutive. Pass the output's
    partition columns as ``partition_cols`` so that the writer preserves the sort order.
    """
    if hot_keys:
        salt = pmod(xxhash64(spark_partition_id(), "variant_no"), "_pieces")
        salted = hot_keys.with_pieces(offers).withColumn("_piece", salt).drop("_pieces")
        key = [*partition_cols, "request_id", "_piece"]
        partitioned = repartition_for_sort(
            salted, key, hot_keys.searched_rows, by_range=True
        )
        clustered = partitioned.drop("_piece")
    else:
        clustered = repartition_for_sort(offers, ["request_id"], hot_keys.searched_rows)
    return clustered.sortWithinPartitions(*partition_cols, *OFFER_KEY)


def _seeded_hash(unit: Sequence[Column | str], seed: int) -> Column:
    return xxhash64(lit(seed).cast("bigint"), *unit)


def _validate_holdout_share(share: float) -> None:
    if not 0 < share < 1:
        raise ValueError(f"The holdout share must lie between 0 and 1, not {share}")
