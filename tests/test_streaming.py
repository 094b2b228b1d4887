"""Tests that streaming output matches a batch run across micro-batches and mid-batch failures."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shortlist.operators.features import prepare_offers
from shortlist.ranker.model import RankerModel
from shortlist.schema import (
    HOLDOUT_SCORES,
    SUBMISSION_SCORES,
    TEST_OFFERS,
    TRAIN_OFFERS,
)
from shortlist.session import get_shared_dir, ship_package
from shortlist.sources import batch_table, files
from shortlist.sources.batch_table import BatchTable
from shortlist.streaming.landing import LandingZone
from shortlist.streaming.offers import (
    ApplicationStatistics,
    OfferIngestion,
    OfferScoring,
)
from shortlist.streaming.scores import DailyNdcg, TopOffers
from tests.builders import (
    make_arrow_table,
    make_edge_case_offers,
    offer,
    make_offers_df,
    score,
    write_rows,
)
from tests.support import assert_same_rows, override_hot_key_threshold


class LandingZoneWriter:
    """Writes test input to a landing directory, one file per micro-batch."""

    def __init__(self, root, spec):
        self.folder, self.spec = root / spec.name, spec
        self.folder.mkdir()
        self.landing = LandingZone(str(self.folder), files_per_batch=1)

    def deliver(self, *rows):
        write_rows(
            self.folder / f"delivery-{len(list(self.folder.iterdir()))}",
            self.spec,
            rows,
        )


@pytest.fixture(autouse=True)
def compact_early(monkeypatch):
    """Lower the compaction threshold so a few batches trigger compaction, as a long run would."""
    monkeypatch.setattr(batch_table, "MAX_LIVE_FOLDERS", 2)


def crash_after_commit(table_name, job):
    """Run the job and inject a failure immediately after it commits to the given table."""
    original_commit = BatchTable.commit

    def commit_and_fail(table, batch_id, df):
        original_commit(table, batch_id, df)
        if table.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "commit", commit_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped"):
            job.catch_up()


def test_offers_are_ingested_exactly_once(spark, tmp_path):
    rows = make_edge_case_offers(3)
    writer = LandingZoneWriter(tmp_path, TRAIN_OFFERS)
    job = OfferIngestion(spark, writer.landing, str(tmp_path / "out"))
    writer.deliver(*rows[:300])
    job.catch_up()
    writer.deliver(*rows[200:])
    crash_after_commit("offers", job)
    writer.deliver(*[row for row in rows if row["date_part"] is None])
    writer.deliver(*rows[:50])

    assert_same_rows(job.catch_up(), make_offers_df(spark, rows).distinct())


def test_application_statistics_do_not_double_count_rows(spark, tmp_path):
    writer = LandingZoneWriter(tmp_path, TRAIN_OFFERS)
    job = ApplicationStatistics(spark, writer.landing, str(tmp_path / "out"))
    writer.deliver(
        offer(1, 1, rate=10), offer(2, 1, app_id=2, rate=9), offer(3, 1, app_id=None)
    )
    job.catch_up()
    writer.deliver(offer(1, 1, rate=10), offer(4, 1, rate=16))
    crash_after_commit("applications", job)
    writer.deliver(offer(5, 1, rate=12), offer(5, 2, rate=None, offer_id=None))

    columns = ["app_id", "offers_cnt_per_app", "best_rate", "mean_rate", "std_rate"]
    assert sorted(map(tuple, job.catch_up().select(*columns).collect())) == [
        pytest.approx((1, 4, 10, 12, 8**0.5)),
        (2, 1, 9, 9, None),
    ]


def test_streaming_scores_match_batch_scores(spark, odd_dir, tmp_path):
    model = RankerModel.load(spark, f"{odd_dir}/ranker_trees.parquet", "leafwise")
    rows = make_edge_case_offers(5)
    writer = LandingZoneWriter(tmp_path, TEST_OFFERS)
    job = OfferScoring(spark, writer.landing, model, str(tmp_path / "out"))
    writer.deliver(*rows[:-30])
    job.catch_up()
    writer.deliver(*rows[-30:])
    crash_after_commit("offers", job)

    expected_df = model.transform(prepare_offers(make_offers_df(spark, rows)))
    assert_same_rows(
        job.catch_up(),
        expected_df.select("request_id", "variant_no", "score").distinct(),
    )


@pytest.fixture
def scoring(spark, odd_dir, tmp_path):
    """Return a scoring job that reads all landing files in one micro-batch, and its model."""
    model = RankerModel.load(spark, f"{odd_dir}/ranker_trees.parquet", "leafwise")
    (tmp_path / "in").mkdir()
    return (
        OfferScoring(
            spark, LandingZone(str(tmp_path / "in")), model, str(tmp_path / "out")
        ),
        model,
    )


def test_streaming_scores_match_batch_scores_with_column_alias(
    spark, scoring, tmp_path
):
    (job, model), rows = scoring, make_edge_case_offers(5)
    table = make_arrow_table(TEST_OFFERS, rows)
    pq.write_table(table[:200], tmp_path / "in" / "usual.parquet")
    pq.write_table(
        table[200:].rename_columns({"offer_limit": "limit"}),
        tmp_path / "in" / "alias.parquet",
    )

    expected_df = model.transform(prepare_offers(make_offers_df(spark, rows)))
    assert_same_rows(
        job.catch_up(),
        expected_df.select("request_id", "variant_no", "score").distinct(),
    )


@pytest.mark.parametrize(
    "column",
    [
        "rate",
        "offer_limit",
        "term",
        "app_id",
        "channel",
        "date_part",
        "request_received",
    ],
)
def test_missing_column_error_names_file_and_column(scoring, tmp_path, column):
    table = make_arrow_table(TEST_OFFERS, [offer(1, 1), offer(2, 1, **{column: None})])
    pq.write_table(table, tmp_path / "in" / "whole.parquet")
    pq.write_table(table.drop_columns(column), tmp_path / "in" / "cut.parquet")
    with pytest.raises(
        StreamingQueryException, match=f"cut.parquet lacks the required column {column}"
    ):
        scoring[0].catch_up()


def test_batch_with_hot_application_cleans_up_temporary_tables(
    spark, scoring, tmp_path
):
    write_rows(tmp_path / "in", TEST_OFFERS, make_edge_case_offers(5))
    ship_package(spark)
    names_before = files.list_names(spark, get_shared_dir(spark))
    with override_hot_key_threshold(spark, 50):
        scoring[0].catch_up()
    assert set(files.list_names(spark, get_shared_dir(spark))) <= set(names_before)


def test_score_correction_restores_offer_to_top_k(spark, tmp_path):
    writer = LandingZoneWriter(tmp_path, SUBMISSION_SCORES)
    job = TopOffers(spark, writer.landing, str(tmp_path / "out"), k=2)

    def collect_top_offers():
        return [row[1:4] for row in sorted(job.catch_up().collect())]

    writer.deliver(
        *[score("m", 1, v, float(v), day=5) for v in (1, 2, 3)], score("m", 2, 1, None)
    )
    assert collect_top_offers() == [(1, 1, 3), (1, 2, 2), (2, 1, 1)]
    writer.deliver(score("m", 1, 3, float("inf"), day=6), score("m", 1, 2, -9.0, day=4))
    crash_after_commit("scores", job)
    assert collect_top_offers() == [(1, 1, 2), (1, 2, 1), (2, 1, 1)]


def test_late_offers_and_scores_update_daily_ndcg(spark, tmp_path):
    offer_writer = LandingZoneWriter(tmp_path, TRAIN_OFFERS)
    score_writer = LandingZoneWriter(tmp_path, HOLDOUT_SCORES)
    job = DailyNdcg(
        spark, offer_writer.landing, score_writer.landing, str(tmp_path / "out")
    )

    def collect_daily_ndcg():
        return {
            row.request_day: (row.requests, row.mean_ndcg)
            for row in job.catch_up().collect()
        }

    score_writer.deliver(
        score("m", 1, 1, 0.5), score("m", 1, 2, 0.9), score("m", 2, 1, 0.1)
    )
    assert collect_daily_ndcg() == {}

    offer_writer.deliver(
        offer(1, 1, is_deal=1), offer(2, 1, is_deal=1, request_received=None)
    )
    assert collect_daily_ndcg() == {date(2024, 6, 3): (1, 1.0), None: (1, 1.0)}

    offer_writer.deliver(
        offer(1, 2, request_received=datetime(2024, 6, 1)),
        offer(3, 1, is_deal=1, request_received=None),
    )
    score_writer.deliver(score("m", 3, 7, 0.0))
    crash_after_commit("requests", job)
    assert collect_daily_ndcg() == {
        date(2024, 6, 1): (1, pytest.approx(0.630930)),
        None: (2, 1.0),
    }
