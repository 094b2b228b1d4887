"""NDCG of scored offers, by request and in summary."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    when,
)

from shortlist.functions.lists import RankingGroups
from shortlist.functions.numeric import finite
from shortlist.functions.ranking import (
    TOP_K,
    best_first,
    deal_flag,
    dcg_discount,
    is_deal,
    ndcg,
    normalise_dcg,
)
from shortlist.operators.ordering import (
    deduplicate_offers,
    top_k_per_group,
    with_row_number,
)
from shortlist.operators.skew import HotKeys, max_group_rows, repartition_for_sort
from shortlist.schema import LABEL, OFFER_KEY, SCORE_KEY
from shortlist.session import checkpointed, ship_package

MODEL_REQUEST = ["model_name", "request_id"]

# Whole requests are worked on in memory, so they count as hot sooner than groups that can spill.
MAX_REQUEST_ROWS = 10_000

# Mean NDCG values closer than this count as equal.
NDCG_TOLERANCE = 1e-9


def hot_requests(*tables: DataFrame) -> HotKeys:
    """The requests whose rows in all these tables together are too many for one task."""
    keys = tables[0].select("request_id")
    for table in tables[1:]:
        keys = keys.union(table.select("request_id"))
    limit = min(max_group_rows(keys.sparkSession), MAX_REQUEST_ROWS)
    return HotKeys.find(keys, "request_id", limit=limit)


def rank_offers_by_model(
    offers: DataFrame,
    scores: DataFrame,
    carry: Sequence[str] = (),
    unscored: float | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Order the offers of every request that a model has scored, by that model's scores.

    Returns one row per model and distinct offer, with the label, the ``carry`` columns, ``score``
    and ``place``. An offer without a finite score is given ``unscored``, by default null, which
    comes last. Scores of unknown offers are ignored.
    """
    hot = hot_requests(offers, scores) if hot is None else hot
    offered = hot.join(
        offers.select(*OFFER_KEY, deal_flag(), *carry),
        scores.select(*MODEL_REQUEST).distinct(),
    )
    scored = scores.select(*SCORE_KEY, finite("score").alias("score"))
    # One aggregate both matches the scores to the offers and folds the repeats of either.
    matched = (
        hot.colocated(offered.unionByName(scored, allowMissingColumns=True))
        .groupBy(*SCORE_KEY)
        .agg(*[F.max(name).alias(name) for name in (LABEL, "score", *carry)])
        .filter(col(LABEL).isNotNull())
        .withColumn("score", coalesce("score", lit(unscored)))
    )
    return with_row_number(matched, MODEL_REQUEST, best_first(), hot)


def request_metrics(placed: DataFrame, *more: Column, k: int = TOP_K) -> DataFrame:
    """One row per model and request of :func:`place_by_models`, with any ``more`` aggregates."""
    return placed.groupBy(*MODEL_REQUEST).agg(
        count("*").alias("offers"),
        count_if(is_deal()).alias("deals"),
        F.min(when(is_deal(), col("place"))).alias("first_deal_place"),
        ndcg(k).alias("ndcg"),
        *more,
    )


def mean_ndcg() -> list[Column]:
    """Aggregate requests to their number and mean, skipping those without a deal."""
    return [count("ndcg").alias("requests"), avg("ndcg").alias("mean_ndcg")]


def mean_ndcg_at_k(
    scored: DataFrame,
    k: int = TOP_K,
    *,
    request: str = "request_id",
    variant: str = "variant_no",
    score: str = "score",
    label: str = LABEL,
) -> float | None:
    """Mean NDCG@k of any table of scored, labelled offers; ``None`` if no request has a deal."""
    offers = scored.select(request, variant, label, array(finite(score)))
    offers = offers.toDF(*OFFER_KEY, LABEL, "scores")
    return ndcg_by_scoring(offers, col("scores"), 1, hot_requests(offers), k)[
        0
    ].mean_ndcg


class ScoringResult(NamedTuple):
    """Over the requests with a deal: their number, mean NDCG and share with a deal on top."""

    requests: int = 0
    mean_ndcg: float | None = None
    top_hit_share: float | None = None


def ndcg_by_scoring(
    offers: DataFrame, scores: Column, scorings: int, hot: HotKeys, k: int = TOP_K
) -> list[ScoringResult]:
    """Evaluate many alternative scorings of the same labelled offers in one shuffle.

    The array ``scores`` has a finite or null score for each of the ``scorings``. Repeated offers
    count once.
    """
    sums = ndcg_sums(offers, scores, hot, k)
    totals = sums.groupBy("scoring").agg(
        F.sum("requests"), F.sum("ndcg"), F.sum("hits")
    )
    results = {
        scoring: ScoringResult(requests, min(total / requests, 1.0), hits / requests)
        for scoring, requests, total, hits in totals.collect()
        if requests
    }
    return [results.get(scoring, ScoringResult()) for scoring in range(scorings)]


def ndcg_sums(
    offers: DataFrame, scores: Column, hot: HotKeys, k: int = TOP_K
) -> DataFrame:
    """Partial sums of ``requests``, ``ndcg`` and ``hits`` for each ``scoring`` in ``scores``.

    Only the columns that ``scores`` is computed from are shuffled. So pass an expression for many
    scorings of few inputs, and a column that was added before for few scorings of many inputs.
    """
    labelled = offers.withColumn(LABEL, deal_flag())
    sums = _measure_whole_requests(hot.without(labelled), hot.searched_rows, scores, k)
    if not hot:
        return sums
    oversized = checkpointed(deduplicate_offers(hot.only(labelled)))
    return sums.unionByName(_evaluate_hot_requests(oversized, scores, hot, k))


def _measure_whole_requests(
    offers: DataFrame, most_rows: int, scores: Column, k: int
) -> DataFrame:
    """Shuffle each offer once, and re-sort batches of whole requests for every scoring.

    Array functions in the JVM are interpreted, which makes the same sorts twenty times slower.
    """
    ship_package(offers.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for offers in _rebatch_by_request(batches):
            request = pc.dictionary_encode(offers["request_id"]).indices.to_numpy()
            variant = offers["variant_no"].to_numpy()
            deal = offers[LABEL].to_numpy()
            once = np.append(True, (np.diff(request) != 0) | (np.diff(variant) != 0))
            lists = RankingGroups(request[once], deal[once] == 1)
            scores = offers["scores"].flatten().fill_null(-math.inf).to_numpy()
            by_scoring = scores.reshape(len(offers), -1)[once].T
            ranked = [lists.deal[lists.best_first(score)] for score in by_scoring]
            yield pa.record_batch(
                {
                    "scoring": np.arange(len(ranked), dtype=np.int32),
                    "requests": [np.count_nonzero(lists.deals)] * len(ranked),
                    "ndcg": [lists.ndcg(deals, k).sum() for deals in ranked],
                    "hits": [np.count_nonzero(deals[lists.starts]) for deals in ranked],
                }
            )

    return (
        repartition_for_sort(offers, ["request_id"], most_rows)
        .sortWithinPartitions(*OFFER_KEY)
        .select(*OFFER_KEY, LABEL, scores.alias("scores"))
        .mapInArrow(measure, "scoring int, requests bigint, ndcg double, hits bigint")
    )


def _rebatch_by_request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew, so that no request spans two."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        if last_start := pc.index(held["request_id"], held["request_id"][-1]).as_py():
            yield held[:last_start]
            held = held[last_start:]
    if held is not None:
        yield held


def _evaluate_hot_requests(
    offers: DataFrame, scores: Column, hot: HotKeys, k: int
) -> DataFrame:
    """Cut every partition's share of a hot request to ``k`` offers per scoring before shuffling."""
    each = offers.select(
        *OFFER_KEY, LABEL, posexplode(scores).alias("scoring", "score")
    )
    deals = offers.filter(is_deal()).groupBy("request_id").count()
    gain = F.sum(col(LABEL) * dcg_discount(col("place")))
    return (
        top_k_per_group(each, ["request_id", "scoring"], best_first(), k)
        .join(hot.per_key(deals), "request_id")
        .groupBy("request_id", "scoring")
        .agg(
            lit(1).alias("requests"),
            normalise_dcg(gain, F.max("count"), k).alias("ndcg"),
            min_by(LABEL, "place").alias("hits"),
        )
        .drop("request_id")
    )


def bootstrap_interval(
    requests: DataFrame, resamples: int = 1000, coverage: float = 0.95, seed: int = 42
) -> DataFrame:
    """Each model's mean ``ndcg`` with a percentile bootstrap interval over its requests.

    NDCG@k of 0/1 labels takes fewer than ``2**(k + 1)`` values. Drawing requests with
    replacement is therefore the same as one multinomial draw over the counts of those values,
    and the cost of resampling does not grow with the data.
    """
    tails = [(1 - coverage) / 2, (1 + coverage) / 2]

    def resample(frequencies: pa.Table) -> pa.Table:
        frequencies = frequencies.sort_by("ndcg")
        values = frequencies["ndcg"].to_numpy()
        counts = frequencies["count"].to_numpy()
        total = int(counts.sum())
        draws = np.random.default_rng(seed).multinomial(
            total, counts / total, resamples
        )
        low, high = np.quantile(draws @ values / total, tails)
        return pa.table(
            {
                "model_name": frequencies["model_name"][:1],
                "requests": [total],
                "mean_ndcg": [counts @ values / total],
                "ndcg_low": [low],
                "ndcg_high": [high],
            }
        )

    # Rounding merges values that differ only by the order of summation, so that reruns agree.
    return (
        requests.filter(col("ndcg").isNotNull())
        .groupBy("model_name", F.round("ndcg", 13).alias("ndcg"))
        .count()
        .groupBy("model_name")
        .applyInArrow(
            resample,
            "model_name string, requests bigint, mean_ndcg double, "
            "ndcg_low double, ndcg_high double",
        )
    )
