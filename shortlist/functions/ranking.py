"""Column expressions for ranking offers within a request and for NDCG with binary relevance."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc_nulls_last,
    element_at,
    least,
    lit,
    log2,
    when,
)

from shortlist.schema import LABEL

TOP_K = 5


def is_deal() -> Column:
    """Return true for a purchased offer; null or any label other than 1 is false."""
    return col(LABEL).eqNullSafe(1)


def deal_flag() -> Column:
    """Normalise the label to 0 or 1, keeping its column name."""
    return is_deal().cast("int").alias(LABEL)


def best_first(score_col: str = "score") -> list[Column]:
    """Sort by descending score, nulls last, breaking ties by lowest variant and never by label."""
    return [desc_nulls_last(score_col), asc("variant_no")]


def dcg_discount(rank: Column) -> Column:
    """Return the DCG discount for a 1-based rank."""
    return 1 / log2(rank + 1)


def normalise_dcg(dcg: Column, num_deals: Column, k: int) -> Column:
    """Divide DCG by the ideal DCG@k for ``num_deals`` deals; null if there are no deals."""
    idcg_lookup = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    idcg = element_at(lit(idcg_lookup), least(num_deals, lit(k)).cast("int"))
    # Cap at 1: a different floating-point summation order can slightly exceed the ideal DCG.
    return when(num_deals > 0, least(dcg / idcg, lit(1.0)))


def ndcg(k: int = TOP_K) -> Column:
    """Aggregate the ``place`` and label columns of one request's offers into NDCG@k."""
    rank = col("place")
    dcg = F.sum(when(is_deal() & (rank <= k), dcg_discount(rank)).otherwise(0.0))
    return normalise_dcg(dcg, count_if(is_deal()), k)
