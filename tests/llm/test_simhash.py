"""Tests for SimHash fingerprints, similar pairs and clusters against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from shortlist.llm import jobs
from shortlist.llm.components import connected_components
from shortlist.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shortlist.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import override_hot_key_threshold, read_rows, get_sample_dir


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def reference_similar_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def reference_duplicate_classes(rows):
    """Yield ((doc_id, hex fingerprint, cluster ID), cluster fingerprints) for each row."""
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        distinct_fingerprints, reference_similar_pairs(distinct_fingerprints, 3)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fingerprint] and other_id is not None
        ]
        yield (doc_id, f"{fingerprint:016x}", min(member_ids, default=None)), frozenset(
            components[fingerprint]
        )


@pytest.mark.usefixtures("like_a_large_corpus")
def test_matches_reference_on_edge_cases_with_hot_keys(spark, odd_corpus):
    actual = Counter(jobs.simhash_classes(spark, odd_corpus).collect())
    assert actual == Counter(
        row for row, _ in reference_duplicate_classes(make_edge_case_documents())
    )


def test_matches_reference_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(f"{data_dir}/documents.parquet")
    ]
    expected = dict(reference_duplicate_classes(rows))
    assert sorted(jobs.simhash_classes(spark, data_dir).collect()) == sorted(expected)


def test_clusters_near_duplicates_transitively(spark):
    words = generate_text(1, 1500).split()
    rows = [(n, " ".join(words[n : n + 1400])) for n in range(100)]
    expected = [
        (doc_id, int(hex_fp, 16), cluster_id)
        for (doc_id, hex_fp, cluster_id), _ in reference_duplicate_classes(rows)
    ]
    assert max((row[1] ^ expected[0][1]).bit_count() for row in expected) > 3
    assert {row[2] for row in expected} == {0}
    actual = cluster_near_duplicates(documents(spark, rows)).collect()
    assert (
        sorted(
            (doc_id, signed_fp % 2**64, cluster_id)
            for doc_id, signed_fp, cluster_id in actual
        )
        == expected
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    deduped_df = drop_near_duplicates(documents(spark, make_edge_case_documents()))
    canonical_ids = {
        members: row[2]
        for row, members in reference_duplicate_classes(make_edge_case_documents())
    }
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        canonical_ids.values()
    )
    assert_extra_columns_preserved(deduped_df)


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 512), (1, 512), (3, 512), (3, 6), (5, 40)]
)
def test_finds_all_similar_pairs_regardless_of_bucket_size(spark, distance, max_bucket):
    rng, fingerprints = random.Random(distance), set()
    for base_fingerprint, bit_positions in [
        (0, range(64)),
        (2**64 - 1, range(56, 64)),
        (rng.getrandbits(64), range(26, 38)),
    ]:
        for _ in range(70):
            flipped = base_fingerprint ^ sum(
                1 << bit for bit in rng.sample(bit_positions, rng.randrange(6))
            )
            fingerprints.add(flipped - (flipped >> 63 << 64))
    df = create_local_dataframe(spark, zip(fingerprints), "fingerprint long")
    assert set(
        find_similar_pairs(df, distance, max_bucket).collect()
    ) == reference_similar_pairs(fingerprints, distance)


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 160)
    edges = [*pairwise(nodes[:60]), *((nodes[60], node) for node in nodes[61:130])]
    edges += [*zip(nodes[130::2], nodes[131::2]), edges[0][::-1], (999, 999)]
    components = reference_connected_components([*nodes, 999], edges)
    with override_hot_key_threshold(spark, 20):
        edges_df = create_local_dataframe(spark, edges, "a long, b long").repartition(6)
        actual = connected_components(edges_df, edges_per_task=50).collect()
    assert sorted(actual) == sorted(
        (n, min(members)) for n, members in components.items() if n != min(members)
    )
