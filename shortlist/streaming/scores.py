"""Streaming jobs for incoming scores: top-k offers and daily ranking metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, to_date

from shortlist.functions.numeric import finite
from shortlist.functions.ranking import TOP_K, best_first
from shortlist.operators.evaluation import (
    MODEL_REQUEST,
    rank_offers_by_model,
    request_metrics,
)
from shortlist.operators.incremental import build_key_filter, upsert_latest
from shortlist.operators.ordering import top_k_per_group
from shortlist.schema import (
    HOLDOUT_SCORES,
    LABEL,
    OFFER_KEY,
    SCORE_KEY,
    SUBMISSION_SCORES,
    TRAIN_OFFERS,
)
from shortlist.session import run_concurrently
from shortlist.sources.batch_table import RowFilter
from shortlist.streaming.landing import LandingZone, StreamingJob


class TopOffers(StreamingJob):
    """Maintains each model's top-k offers per request in the ``top_offers`` table.

    All current scores are stored too, because a correction can move a previously evicted offer
    back into the top k.
    """

    def __init__(
        self, spark: SparkSession, scores: LandingZone, out_dir: str, k: int = TOP_K
    ) -> None:
        super().__init__(spark, out_dir)
        self._landing, self._k = scores, k
        self._scores = self.table("scores", "request_id", key=SCORE_KEY)
        self._lists = self.table("top_offers", "request_id", key=MODEL_REQUEST)

    def stream(self) -> DataFrame:
        return self._landing.read(self.spark, SUBMISSION_SCORES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_latest(self._scores, batch_id, batch_df, "exported_at")
        current_scores = self._scores.read(
            build_key_filter(batch_df, MODEL_REQUEST, "request_id")
        )
        cleaned_scores = current_scores.withColumn("score", finite("score"))
        top_offers = top_k_per_group(
            cleaned_scores, MODEL_REQUEST, best_first(), self._k
        )
        self._lists.commit(
            batch_id,
            top_offers.select(
                *MODEL_REQUEST, "place", "variant_no", "score", "exported_at"
            ),
        )

    def result(self) -> DataFrame:
        return self._lists.read()


class DailyNdcg(StreamingJob):
    """Maintains each model's daily mean NDCG@5 from separate score and labelled offer streams.

    Either side may arrive first, so both are stored. Each batch re-evaluates the affected
    requests and applies the deltas to the daily totals, which also reassigns a request whose
    date has changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        offers: LandingZone,
        scores: LandingZone,
        out_dir: str,
    ) -> None:
        super().__init__(spark, out_dir)
        self._offer_landing = offers
        self._score_landing = scores
        self._offers = self.table("offers", "request_id")
        self._scores = self.table("scores", "request_id")
        self._requests = self.table("requests", "request_id", key=["request_id"])
        self._days = self.table("days", None, key=["model_day"])

    def stream(self) -> DataFrame:
        offers = self._offer_landing.read(self.spark, TRAIN_OFFERS)
        scores = self._score_landing.read(self.spark, HOLDOUT_SCORES)
        offers = offers.select(
            struct(*OFFER_KEY, LABEL, "request_received").alias("offer")
        )
        scores = scores.select(struct("*").alias("score"))
        return offers.unionByName(scores, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._days.has(batch_id):
            return
        appends = [
            partial(
                table.commit,
                batch_id,
                batch_df.filter(isnotnull(side)).select(f"{side}.*"),
            )
            for side, table in (("offer", self._offers), ("score", self._scores))
        ]
        run_concurrently(self.spark, appends)
        request_id = coalesce("offer.request_id", "score.request_id").alias(
            "request_id"
        )
        request_filter = build_key_filter(batch_df.select(request_id), ["request_id"])
        self._requests.commit(batch_id, self._evaluate(request_filter))
        self._days.commit(batch_id, self._revised_days(batch_id, request_filter))

    def result(self) -> DataFrame:
        daily_totals = self._days.read().filter(col("requests") > 0)
        mean_ndcg = col("ndcg").cast("double") / col("requests")
        return daily_totals.select(
            "model_day.*", "requests", mean_ndcg.alias("mean_ndcg")
        )

    def _revised_days(self, batch_id: int, request_filter: RowFilter) -> DataFrame:
        new_metrics = self._requests.rows_of(batch_id).drop("request_id")
        if self._days.is_empty():
            return _sum_by_day(new_metrics)
        previous_metrics = self._requests.read(request_filter, before=batch_id)
        retractions = previous_metrics.select(
            "model_day", -col("requests"), -col("ndcg")
        )
        deltas = _sum_by_day(new_metrics.union(retractions))
        return _sum_by_day(
            deltas.union(self._days.read().join(deltas, "model_day", "left_semi"))
        )

    def _evaluate(self, request_filter: RowFilter) -> DataFrame:
        offers = self._offers.read(request_filter)
        scores = self._scores.read(request_filter)
        metrics = request_metrics(
            rank_offers_by_model(offers, scores, carry=["request_received"]),
            to_date(F.min("request_received")).alias("request_day"),
        )
        # A struct key keeps joins null-safe for requests with a null date.
        return metrics.filter(isnotnull("ndcg")).select(
            "request_id",
            struct("model_name", "request_day").alias("model_day"),
            lit(1).cast("bigint").alias("requests"),
            _to_decimal(col("ndcg")).alias("ndcg"),
        )


def _sum_by_day(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("model_day").agg(
        F.sum("requests").alias("requests"), _to_decimal(F.sum("ndcg")).alias("ndcg")
    )


def _to_decimal(ndcg: Column) -> Column:
    """Cast to decimal so that adding and later retracting a value leaves no rounding error."""
    return ndcg.cast("decimal(28,15)")
