"""Tests for detecting and removing benchmark contamination, including reference SQL checks."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from shortlist.llm import decontamination, jobs
from shortlist.llm.decontamination import BenchmarkIndex
from shortlist.llm.jobs_sql import BENCHMARK_CONTAMINATION
from shortlist.sources.literals import create_local_dataframe
from tests.llm.corpora import assert_extra_columns_preserved, documents
from tests.support import assert_same_rows, get_physical_plan, run_sql, get_sample_dir

ROWS = [
    (1, "- Keep: ONE, two;three four! Keep this. solo"),
    (2, "one two x three four É"),
    (2, "two three four"),
    (None, "Solo"),
    (None, None),
]


def build_benchmark_index(spark):
    rows = [("b", "one two three four"), ("a", "solo"), ("c", "é")]
    return BenchmarkIndex.of(
        create_local_dataframe(spark, rows, "item_id string, text string"), window=3
    )


@pytest.fixture(scope="module")
def items(spark):
    return build_benchmark_index(spark)


def test_sample_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.001")
    result = jobs.benchmark_contamination(spark, data_dir).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_same_rows(result, run_sql(BENCHMARK_CONTAMINATION, data_dir))


@pytest.mark.usefixtures("like_a_large_corpus")
def test_edge_cases_match_reference_sql_without_broadcast(
    spark, odd_corpus, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 0)
    result = jobs.benchmark_contamination(spark, odd_corpus).toArrow()
    assert_same_rows(result, run_sql(BENCHMARK_CONTAMINATION, odd_corpus))


def test_merges_overlapping_spans_and_lists_matched_items(spark, items):
    result = items.find(documents(spark, ROWS[:1]))
    assert result.select("n_words", "n_hit").first() == (8, 5)
    assert result.select("spans", "items").first() == ([(1, 5), (7, 8)], ["a", "b"])
    assert_extra_columns_preserved(result, replaced=("spans", "items"))


def test_finds_matches_throughout_long_text(spark, items):
    result = items.find(documents(spark, [(1, "one two three x x " * 700)]))
    assert result.first().spans == [(n, n + 3) for n in range(0, 3500, 5)]


def test_removes_only_matched_spans(spark, items):
    result = items.remove_spans(documents(spark, ROWS))
    expected = {(1, "- Keep: Keep this. "), ROWS[1], (2, ""), (None, ""), ROWS[4]}
    assert {row[:2] for row in result.collect()} == expected
    assert_extra_columns_preserved(result)


def test_drops_only_contaminated_documents(spark, items):
    result = items.drop_documents(documents(spark, [*ROWS, ROWS[1]]))
    assert sorted((row[:2] for row in result.collect()), key=str) == [
        ROWS[1],
        ROWS[1],
        ROWS[4],
    ]
    assert_extra_columns_preserved(result)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda x: original_hash(x) % 2 if isinstance(x, str) else original_hash(x),
    )
    assert (
        build_benchmark_index(spark).drop_documents(documents(spark, ROWS)).count() == 2
    )


def test_corpus_scan_avoids_python_udfs_and_shuffle(spark, items, monkeypatch):
    plans = {}
    original_stored = decontamination.stored

    def capture_plan(df, purpose):
        plans[purpose] = get_physical_plan(df)
        return original_stored(df, purpose)

    monkeypatch.setattr(decontamination, "stored", capture_plan)
    result = items.find(
        spark.read.parquet(f"{get_sample_dir('sf0.001')}/documents.parquet")
    )
    assert "BroadcastHashJoin LeftSemi" in plans["suspects"]
    assert ") Exchange" not in plans["suspects"]
    assert plans["suspects"].count("regexp_extract_all") == 1
    assert not re.search(
        "Python|Arrow", "".join([*plans.values(), get_physical_plan(result)])
    )
