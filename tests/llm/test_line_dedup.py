"""Tests for line-level deduplication against a sequential in-memory reference implementation."""

import random
from collections import Counter

import pytest
import xxhash

from shortlist.llm import jobs
from shortlist.llm.line_dedup import MIN_LINES, MIN_WORDS, delete_repeated_runs
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_rows, get_sample_dir


def document_order(row):
    doc_id, text = row
    return (
        doc_id is None,
        doc_id,
        xxhash.xxh64_intdigest((text or "").encode(), 42) ^ 2**63,
    )


def reference_dedup(rows, min_lines=MIN_LINES, min_words=MIN_WORDS):
    """Return a Counter of the expected (doc_id, deduplicated text, lines deleted) rows."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=document_order):
        lines, deleted_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices)):
            for end in range(
                start + 1, min(start + 2 * min_lines, len(nonblank_indices)) + 1
            ):
                run = tuple(lines[i].strip() for i in nonblank_indices[start:end])
                if (
                    len(run) >= min_lines
                    or len(" ".join(run).encode().split()) >= min_words
                ):
                    if run in seen:
                        deleted_indices.update(
                            range(
                                nonblank_indices[start], nonblank_indices[end - 1] + 1
                            )
                        )
                    seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted_indices
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(deleted_indices))
    return Counter(results[row] for row in rows)


def collect_row_counts(df):
    return Counter(map(tuple, df.select("doc_id", "text", "lines_deleted").collect()))


def test_removes_later_duplicate_runs_and_keeps_short_repeats(spark):
    passage = generate_text(1, 51, per_line=51)
    rows = [
        (1, f"a\nb\nc\nd\n{passage}"),
        (2, "x\n\n a\n\nb\r\nc\nd\n\ny"),
        (3, f"a\nb\nz\n{passage}"),
    ]
    deduped_df = delete_repeated_runs(documents(spark, rows))
    assert set(collect_row_counts(deduped_df)) == {
        (*rows[0], 0),
        (2, "x\n\n\ny", 5),
        (3, "a\nb\nz", 1),
    }
    assert_extra_columns_preserved(deduped_df)


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 99), (4, 6), (6, 99)])
@pytest.mark.usefixtures("like_a_large_corpus")
def test_matches_reference_with_skewed_fingerprints(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c c", "d d d d d", "", " a"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(60)]
    actual = collect_row_counts(
        delete_repeated_runs(documents(spark, rows), min_lines, min_words)
    )
    assert actual == reference_dedup(rows, min_lines, min_words)


def test_matches_reference_on_edge_cases(spark, odd_corpus):
    assert collect_row_counts(
        jobs.deduplicate_lines(spark, odd_corpus)
    ) == reference_dedup(make_edge_case_documents())


def test_matches_reference_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(f"{data_dir}/documents.parquet")
    ]
    assert collect_row_counts(
        jobs.deduplicate_lines(spark, data_dir)
    ) == reference_dedup(rows)
