"""Streaming jobs for incoming offers: ingestion, application statistics and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    stddev_samp,
    to_date,
)

from shortlist.functions.ranking import is_deal
from shortlist.operators import features
from shortlist.operators.incremental import build_key_filter
from shortlist.operators.ordering import deduplicate_offers
from shortlist.ranker.model import RankerModel
from shortlist.schema import OFFER_KEY, TEST_OFFERS, TRAIN_OFFERS
from shortlist.streaming.landing import LandingZone, StreamingJob


class OfferIngestion(StreamingJob):
    """Appends each incoming offer to the ``offers`` table exactly once.

    Deduplication uses an anti-join against the table itself, since a state store would have to
    retain every key indefinitely. Only the key columns are read, and only within the batch's
    request ID ranges.
    """

    def __init__(self, spark: SparkSession, offers: LandingZone, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self._landing, self._offers = offers, self.table("offers", "request_id")

    def stream(self) -> DataFrame:
        return self._landing.read(self.spark, TRAIN_OFFERS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_offers = deduplicate_offers(batch_df)
        if not self._offers.is_empty():
            existing_keys = self._offers.read(
                build_key_filter(batch_df, ["request_id"])
            ).select(*OFFER_KEY)
            new_offers = new_offers.join(existing_keys, OFFER_KEY, "left_anti")
        self._offers.commit(batch_id, new_offers.select(*batch_df.columns))

    def result(self) -> DataFrame:
        return self._offers.read()


def summarize_daily_intake(offers: DataFrame) -> DataFrame:
    """Count offers, requests, deals and late-arriving offers per ``date_part``."""
    return offers.groupBy("date_part").agg(
        count("*").alias("offers"),
        count_distinct("request_id").alias("requests"),
        count_if(is_deal()).alias("deals"),
        count_if(col("date_part") > to_date("request_received")).alias("late_offers"),
    )


class ApplicationStatistics(StreamingJob):
    """Maintains per-application statistics in the ``applications`` table.

    Tracks the offer count, best values, means and standard deviations. The state is a fixed-size
    aggregate per application, so a hot key needs no more state than any other.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, offers: LandingZone, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self._landing = offers
        self._applications = self.table("applications", "app_id", key=["app_id"])

    def stream(self) -> DataFrame:
        offers = features.rescale_inputs(self._landing.read(self.spark, TRAIN_OFFERS))
        return (
            offers.filter(isnotnull("app_id"))
            .groupBy("app_id")
            .agg(
                count("offer_id").alias("offers_cnt_per_app"),
                *[
                    F.min(m.value).alias(f"best_{m.name}")
                    for m in (features.RATE, features.NCL)
                ],
                *[
                    F.max(m.value).alias(f"best_{m.name}")
                    for m in (features.LIMIT, features.EVA)
                ],
                *[
                    avg(m.value).alias(f"mean_{m.name}")
                    for m in features.CENTRED_MEASURES
                ],
                *[
                    stddev_samp(m.value).alias(f"std_{m.name}")
                    for m in features.MAIN_MEASURES
                ],
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._applications.has(batch_id):
            # Spark commits a batch's state only after its rows are consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._applications.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._applications.read()


class OfferScoring(StreamingJob):
    """Incrementally updates ``scores`` to match a full batch run over all offers received.

    A new offer changes the comparison features of its whole application, so the application's
    earlier offers are read from the ``offers`` table and rescored.
    """

    def __init__(
        self, spark: SparkSession, offers: LandingZone, model: RankerModel, out_dir: str
    ) -> None:
        super().__init__(spark, out_dir)
        self._landing, self._model = offers, model
        self._offers = self.table("offers", "app_id")
        self._scores = self.table("scores", "request_id", key=OFFER_KEY)

    def stream(self) -> DataFrame:
        return self._landing.read(self.spark, TEST_OFFERS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._offers.commit(batch_id, batch_df)
        application_offers = self._offers.read(build_key_filter(batch_df, ["app_id"]))
        affected_offers = application_offers.unionByName(
            batch_df.filter(isnull("app_id"))
        )
        scored_offers = self._model.transform(features.prepare_offers(affected_offers))
        self._scores.commit(
            batch_id, scored_offers.select(*OFFER_KEY, "score").distinct()
        )

    def result(self) -> DataFrame:
        return self._scores.read()
