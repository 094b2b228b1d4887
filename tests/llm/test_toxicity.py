"""Tests for the toxicity classifier, evaluated on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shortlist.llm import jobs
from shortlist.llm.toxicity import ToxicityModel
from shortlist.llm.toxicity_inputs import STRIDE, WINDOW_SIZE, TokenizedBatch
from shortlist.llm.toxicity_network import ToxicityNetwork
from shortlist.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_rows, get_sample_dir

# Made-up insults with a common stem.
INSULTS = [f"grumblox{suffix}" for suffix in ("a", "er", "ish", "ul", "o")]


def make_toxic_text(seed):
    return f"{generate_text(seed, 30)} {INSULTS[seed % 5]} {generate_text(-seed, 60)} {INSULTS[seed % 3]}!"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else generate_text(n, 90))
        for n in range(1000, 1200)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows]
    labels += [(1000, 1), (None, 1), (1001, None), (1002, 7)]
    return documents(spark, rows), create_local_dataframe(
        spark, labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return ToxicityModel.fit(*labelled)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.1")
    labels = read_rows(f"{data_dir}/labels.parquet")
    scores = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, data_dir).collect()
    }
    held_out_pairs = [
        (scores[row["doc_id"]], row["toxic"])
        for row in labels
        if is_held_out(row["doc_id"])
    ]
    toxic_preds, clean_preds = (
        [row.predicted for row, label in held_out_pairs if label == target]
        for target in (1, 0)
    )

    assert len(scores) == 10_000
    for doc_id, held_out, score, predicted in scores.values():
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    assert np.mean(toxic_preds) >= 0.85 and np.mean(clean_preds) <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    labels = read_rows(f"{data_dir}/labels.parquet")
    scores = jobs.toxicity_scores(spark, data_dir).collect()

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert sorted(jobs.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scores
    )


def test_detects_insults_in_long_texts_and_unseen_word_forms(spark, model):
    long_text = generate_text(5, 20_000)
    toxic_texts = [
        f"{INSULTS[0]} {long_text}",
        f"{long_text} {INSULTS[1].upper()}",
        f"{generate_text(6, 50)} grumbloxed, grumbloxing",
    ]
    filtered_df = model.drop_toxic(
        documents(spark, [*make_edge_case_documents(), *enumerate(toxic_texts, 500)])
    )
    assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
        make_edge_case_documents(), key=str
    )
    assert_extra_columns_preserved(filtered_df)


def test_null_and_empty_texts_get_same_low_score(spark, model):
    scores = (
        documents(spark, [(1, None), (2, ""), (3, " ...")])
        .select(model.score())
        .collect()
    )
    assert len(set(scores)) == 1 and 0 <= scores[0][0] < 0.5


@pytest.mark.parametrize(
    "words", [0, 1, WINDOW_SIZE, WINDOW_SIZE + 1, WINDOW_SIZE + STRIDE, 200]
)
def test_windows_overlap_and_cover_every_word(words):
    windows = (
        TokenizedBatch.of(pa.array([" ".join(map(str, range(words)))])).windows().values
    )
    assert set(windows.ravel()) - {words} == set(range(words))
    assert (windows[1:, : WINDOW_SIZE - STRIDE] == windows[:-1, STRIDE:]).all()
    assert len(windows) == 1 or windows[-1, WINDOW_SIZE - STRIDE] < words


def test_training_sample_respects_row_and_byte_limits(labelled, monkeypatch):
    monkeypatch.setattr(
        ToxicityNetwork, "fit", lambda texts, labels, *_: np.bincount(labels).tolist()
    )
    assert ToxicityModel.fit(*labelled, max_class_rows=7).network == [7, 7]
    assert ToxicityModel.fit(*labelled, max_class_bytes=3000).network == [4, 4]


def test_falls_back_to_low_prior_without_toxic_examples(labelled):
    documents_df, labels_df = labelled
    model = ToxicityModel.fit(documents_df, labels_df.filter("toxic = 0"))
    assert model.network is None and model.drop_toxic(documents_df).count() == 200
