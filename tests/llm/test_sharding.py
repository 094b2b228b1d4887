"""Tests that sharding balances bytes, tokens and rows, co-locates groups and preserves all rows."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shortlist.llm import jobs, sharding
from shortlist.llm.sharding import assign_shards, allocate_to_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
)
from tests.support import read_rows


def make_skewed_texts(count):
    """Generate (doc_id, text) rows with log-normal word counts and either short or long words."""
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(3, 1)) for _ in range(count)]
    return [
        (n, f"{n} " + rng.choice(["a ", "abcdefghi "]) * size)
        for n, size in enumerate(sizes)
    ]


def compute_shard_imbalance(rows, size_fn):
    """Return (max - min) / mean of the shard loads, as measured by ``size_fn``."""
    loads = np.bincount(
        [row.shard for row in rows], [size_fn(row.text) for row in rows]
    )
    return np.ptp(loads) / loads.mean()


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_allocates_groups_to_shards_with_matching_capacity():
    capacity = np.array([[1.0, 0.0, 1.0], [0.9, 1.0, 1.0]])
    assert allocate_to_shards(
        np.array([[0.5, 1.0, 0.1], [0.5, 0.0, 0.1]]), capacity
    ).tolist() == [1, 0]


@pytest.mark.parametrize("per_lane", [256, 24], ids=["two waves", "four waves"])
def test_balances_bytes_tokens_and_rows(spark, monkeypatch, per_lane):
    monkeypatch.setattr(sharding, "GROUPS_PER_LANE_AND_SHARD", per_lane)
    monkeypatch.setattr(sharding, "LANE_GROWTH", 4)
    input_rows = make_skewed_texts(6000)
    input_rows += [(10_000 + n, input_rows[n % 40][1]) for n in range(400)]
    rows = assign_shards(
        documents(spark, input_rows).select("doc_id", "text"), 6
    ).collect()
    slots_by_text = defaultdict(list)
    for row in rows:
        slots_by_text[row.text].append((row.shard, row.slot))

    assert sorted(row[:2] for row in rows) == input_rows
    assert_contiguous_slots(rows)
    assert compute_shard_imbalance(rows, lambda text: len(text) + 8) < 0.01
    assert compute_shard_imbalance(rows, lambda text: len(text.split())) < 0.02
    assert compute_shard_imbalance(rows, lambda text: 1) < 0.05
    assert all(
        max(slots) == (min(slots)[0], min(slots)[1] + len(slots) - 1)
        for slots in slots_by_text.values()
    )


def test_splits_oversized_group_across_shards(spark):
    input_rows = [
        *make_skewed_texts(2000),
        *((5000 + n, "the same text " * 20) for n in range(1000)),
    ]
    df = documents(spark, input_rows).select("doc_id", "text")
    rows = assign_shards(df, 8).collect()

    assert_contiguous_slots(rows)
    assert compute_shard_imbalance(rows, lambda text: len(text) + 8) < 0.01
    assert sorted(assign_shards(df.repartition(5), 8).collect()) == sorted(rows)


def test_writes_edge_case_documents_unchanged(spark, odd_corpus, tmp_path):
    actual = jobs.shard_documents(spark, odd_corpus, str(tmp_path / "shards")).collect()
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_documents()
    ]
    written_rows = read_rows(tmp_path / "shards")

    assert_contiguous_slots(actual)
    assert Counter(row[:3] for row in actual) == Counter(
        (doc_id, len(content) + 8, zlib.crc32(content))
        for doc_id, content in encoded_docs
    )
    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        make_edge_case_documents()
    )
    assert all(written_rows[0][name] == name for name in CONFLICTING_COLUMN_NAMES)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0)
