"""Range predicates over the keys of a batch, used for Parquet data skipping."""

from __future__ import annotations

import os
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    floor,
    lit,
    rpad,
    substring,
    try_divide,
    zeroifnull,
)

MAX_RANGES = 16

# Number of buckets across the key range. Bounds the rows collected to the driver.
_NUM_BUCKETS = 4096


def build_range_filter(
    df: DataFrame, column: str, min_key: object, max_key: object
) -> Column:
    """Build a tight range predicate that covers every value of a numeric or string column.

    The range from ``min_key`` to ``max_key`` is split at its widest gaps, so a late-arriving row
    gets its own range instead of widening the main one.
    """
    value = col(column)
    if min_key == max_key:
        return value == lit(min_key)
    start, end = (
        _position(lit(bound), min_key, max_key) for bound in (min_key, max_key)
    )
    bucket = floor(
        try_divide(_position(value, min_key, max_key) - start, end - start)
        * _NUM_BUCKETS
    )
    grouped = df.filter(value.isNotNull()).groupBy(zeroifnull(bucket).alias("step"))
    buckets = sorted(
        grouped.agg(F.min(column).alias("low"), F.max(column).alias("high")).collect()
    )

    gaps = [
        (b.step - a.step, index) for index, (a, b) in enumerate(pairwise(buckets), 1)
    ]
    split_indices = sorted(
        index for width, index in sorted(gaps)[1 - MAX_RANGES :] if width > 1
    )
    ranges = pairwise([0, *split_indices, len(buckets)])
    return reduce(
        or_, (value.between(buckets[a].low, buckets[b - 1].high) for a, b in ranges)
    )


def _position(value: Column, min_key: object, max_key: object) -> Column:
    """Map a value to an order-preserving number. Strings use six bytes after the common prefix."""
    if not isinstance(min_key, str):
        return value.cast("double")
    prefix_len = len(os.path.commonprefix([min_key.encode(), max_key.encode()]))
    hex_digits = rpad(
        F.hex(substring(value.cast("binary"), prefix_len + 1, 6)), 12, "0"
    )
    return conv(hex_digits, 16, 10).cast("double")
