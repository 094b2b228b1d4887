"""Tests for winnowing fingerprints against a naive per-window reference implementation."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shortlist.llm.arrays import RollingHash
from shortlist.llm.winnowing import (
    NGRAM_SIZE,
    WINDOW_SIZE,
    fingerprint,
    jaccard_similarity,
    rightmost_minima,
)
from shortlist.sources.literals import create_local_dataframe
from tests.llm.corpora import documents, make_edge_case_documents, generate_text


def rightmost_argmin(values):
    return len(values) - 1 - values[::-1].index(min(values))


def compute_ngram_hashes(text, ngram_size):
    return RollingHash(np.array([*map(ord, text)], np.uint32)).grams(ngram_size)


@settings(max_examples=100)
@given(st.lists(st.integers(0, 3), min_size=20, max_size=60), st.integers(1, 20))
def test_ties_resolve_to_rightmost_minimum(values, window):
    expected = [
        rightmost_argmin(values[n : n + window])
        for n in range(len(values) - window + 1)
    ]
    assert rightmost_minima(np.array(values, np.uint64), window).tolist() == expected


def test_rolling_hash_matches_individual_ngram_hashes():
    text = generate_text(1, 20)
    expected = [
        compute_ngram_hashes(text[n : n + 5], 5)[0] for n in range(len(text) - 4)
    ]
    assert compute_ngram_hashes(text, 5).tolist() == expected
    assert len(set(expected)) == len({text[n : n + 5] for n in range(len(text) - 4)})


@pytest.mark.parametrize(
    ("gram", "window"), [(NGRAM_SIZE, WINDOW_SIZE), (1, 1), (3, 4)]
)
def test_selects_minimum_hash_per_window_on_edge_cases(spark, gram, window):
    df = documents(spark, make_edge_case_documents()).select(
        "text", fingerprint("text", gram, window)
    )
    for text, (hashes, positions) in df.collect():
        if len(text or "") < gram:
            assert positions == [0] * bool(text) and len(hashes) == bool(text)
            continue
        ngram_hashes = compute_ngram_hashes(text, gram)
        values, starts = ngram_hashes.tolist(), range(
            max(len(ngram_hashes) - window + 1, 1)
        )
        assert positions == sorted(
            {n + rightmost_argmin(values[n : n + window]) for n in starts}
        )
        assert hashes == ngram_hashes[positions].view(np.int64).tolist()


def test_locates_shared_passage_at_guarantee_threshold(spark):
    passages = [generate_text(n, 12)[: NGRAM_SIZE + WINDOW_SIZE - 1] for n in range(50)]
    pairs = [
        ("1" * n + passage, "2" * 7 + passage + "3" * n)
        for n, passage in enumerate(passages)
    ]
    df = create_local_dataframe(spark, pairs, "a string, b string")
    for n, (a, b) in enumerate(df.select(fingerprint("a"), fingerprint("b")).collect()):
        assert {(h, pos - n) for h, pos in zip(*a)} & {
            (h, pos - 7) for h, pos in zip(*b)
        }


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 3000)
    unrelated_text = generate_text(2, 3000)
    edited_text = text[: 2 * len(text) // 3] + unrelated_text[: len(text) // 3]
    pairs = [
        (text, text),
        (text, edited_text),
        (text, unrelated_text),
        ("", None),
        ("a", ""),
        ("a", "b"),
    ]
    fingerprints_df = create_local_dataframe(spark, pairs, "a string, b string").select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    actual = [
        value
        for (value,) in fingerprints_df.select(
            jaccard_similarity(col("a"), col("b"))
        ).collect()
    ]
    assert actual == pytest.approx([1, 0.5, 0, 1, 0, 0], abs=0.03)
