"""Exact order statistics without sorting or shuffling the values."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


@dataclass
class OrderStatistics:
    """The number of values in a series and the values at the requested ranks."""

    count: int
    at_rank: dict[int, float] = field(default_factory=dict)


class _Bucket(NamedTuple):
    lowest: float
    highest: float
    size: int


class _RankSearch(NamedTuple):
    """Search state: the value at ``rank`` is the ``offset``-th smallest in the bucket ``cell``."""

    series: str
    rank: int
    offset: int
    cell: _Bucket


def select_by_rank(
    df: DataFrame,
    bucket_exprs: Sequence[Column],
    get_ranks: Callable[[int], Iterable[int]],
) -> dict[str, OrderStatistics]:
    """Find the values at the given 1-based ranks in each non-empty series of ``df``.

    ``df`` has the columns ``name_cols`` and ``value``; nulls are ignored. ``get_ranks`` maps a
    series' count to the ranks to find. ``bucket_exprs`` are increasingly fine step functions of
    ``value``.

    Uses radix selection: each pass counts the values per bucket to locate the bucket containing
    a rank, and the next pass searches only that bucket. Only bucket statistics are collected,
    so their number is bounded by ``bucket_exprs`` rather than by the data size.
    """
    df = df.filter(col("value").isNotNull())
    remaining_exprs = iter([*bucket_exprs, col("value")])
    histograms = _count_buckets(df, next(remaining_exprs))

    stats, searches = {}, []
    for series, buckets in histograms.items():
        full_range = _Bucket(
            buckets[0].lowest,
            buckets[-1].highest,
            sum(bucket.size for bucket in buckets),
        )
        stats[series] = OrderStatistics(full_range.size)
        searches += [
            _RankSearch(series, rank, rank, full_range)
            for rank in set(get_ranks(full_range.size))
        ]

    while True:
        narrowed, searches = [
            _narrow_search(search, histograms[search.series]) for search in searches
        ], []
        for search in narrowed:
            if search.offset == 1 or search.cell.lowest == search.cell.highest:
                stats[search.series].at_rank[search.rank] = search.cell.lowest
            elif search.offset == search.cell.size:
                stats[search.series].at_rank[search.rank] = search.cell.highest
            else:
                searches.append(search)
        if not searches:
            return stats
        histograms = _count_buckets(
            df.filter(_in_any_bucket(searches)), next(remaining_exprs)
        )


def _count_buckets(df: DataFrame, bucket_expr: Column) -> dict[str, list[_Bucket]]:
    bucket_stats = df.groupBy("name_cols", bucket_expr.alias("cell")).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    histograms = defaultdict(list)
    for series, *bucket in sorted(bucket_stats.drop("cell").collect()):
        histograms[series].append(_Bucket(*bucket))
    return histograms


def _narrow_search(search: _RankSearch, buckets: list[_Bucket]) -> _RankSearch:
    candidates = [
        bucket
        for bucket in buckets
        if search.cell.lowest <= bucket.lowest <= search.cell.highest
    ]
    cumulative_counts = list(accumulate(bucket.size for bucket in candidates))
    index = bisect_left(cumulative_counts, search.offset)
    bucket = candidates[index]
    return search._replace(
        offset=search.offset - (cumulative_counts[index] - bucket.size), cell=bucket
    )


def _in_any_bucket(searches: list[_RankSearch]) -> Column:
    buckets = sorted({(search.series, search.cell) for search in searches})
    return reduce(
        or_,
        (
            (col("name_cols") == series)
            & col("value").between(bucket.lowest, bucket.highest)
            for series, bucket in buckets
        ),
    )
