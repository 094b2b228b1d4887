"""Near-duplicate detection using 64-bit SimHash (Charikar, 2002) and deletion-variant signatures.

When split into ``max_distance // 2 + 1`` segments, two similar fingerprints differ by at most one
bit in some segment. Each segment is indexed once per bit, with that bit as a wildcard, so similar
fingerprints share a signature. At distance 3 a signature has 31 bits, versus 16 for exact matching
on four segments, so its bucket contains far fewer false positives.

Only distinct fingerprints are searched. Oversized buckets are not self-joined. Instead, their
members are recursively reindexed on their remaining bits, without losing any pairs.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    expr,
    least,
    lit,
    sequence,
)
from xxhash import xxh64_intdigest

from shortlist.llm.arrays import RaggedArray
from shortlist.llm.columns import document_identity, sliced_text_udf, row_struct
from shortlist.llm.components import connected_components
from shortlist.llm.groups import (
    materialize_lookup,
    join_duplicate_groups,
    get_shuffle_partitions,
)
from shortlist.operators.skew import HotKeys
from shortlist.session import stored

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 3

# Buckets that need more than this many comparisons per member are subdivided.
MAX_BUCKET_SIZE = 512

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(text: str = "text", shingle: int = SHINGLE_SIZE) -> Column:
    """Compute the SimHash fingerprint: the bitwise majority of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``shingle`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError(f"A shingle has at least one word, not {shingle}")
    return sliced_text_udf(partial(_compute_fingerprints, shingle), text, "long")


def cluster_near_duplicates(
    documents: DataFrame,
    shingle: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (its cluster's minimum key).

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, so all null
    and blank texts share a cluster. Rows with null or duplicate keys are linked only by their own
    text, and a cluster with only null keys has a null id. Other columns are ignored.
    """
    return _assign_clusters(documents, shingle, max_distance, key, text).select(
        col("document.id").alias(key),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the minimum key, per :func:`cluster_near_duplicates` cluster."""
    clusters_df = _assign_clusters(documents, shingle, max_distance, key, text)
    duplicates_df = materialize_lookup(
        clusters_df.groupBy("document")
        .agg(
            count("*").alias("copies"), every(expr("document = leader")).alias("leads")
        )
        .filter((col("copies") > 1) | ~col("leads"))
    )
    rows_df = documents.select(row_struct(), document_identity(key, text))
    deduped_df = rows_df.join(duplicates_df, "document", "left_anti")
    dup_leaders_df = duplicates_df.filter("leads")
    if not dup_leaders_df.isEmpty():
        copies_df = rows_df.join(dup_leaders_df, "document", "left_semi")
        deduped_df = deduped_df.unionByName(copies_df.dropDuplicates(["document"]))
    return deduped_df.select("row.*")


def find_similar_pairs(
    df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all (``low``, ``high``) fingerprint pairs within Hamming distance ``max_distance``.

    Expects distinct ``fingerprint`` values. A pair appears once for each segment it matches on.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"The distance must be from 0 to 63 bits, not {max_distance}")
    num_segments = max_distance // 2 + 1
    remaining_bits = 64
    pair_dfs = []
    zero_cols = {
        name: lit(0).cast("long") for name in ("signature", "hidden", "must_differ")
    }
    pending_df = df.select("fingerprint").withColumns(
        {"rest": col("fingerprint"), **zero_cols}
    )
    while True:
        variants_df = _explode_signatures(
            pending_df, num_segments, remaining_bits // num_segments
        )
        remaining_bits -= remaining_bits // num_segments
        buckets_df = stored(
            _with_bucket_size(variants_df).filter(col("size") > 0), "signatures"
        )
        pending_df = buckets_df.filter(col("size") > max_bucket_size)
        if remaining_bits < 2 * num_segments or pending_df.isEmpty():
            return reduce(
                DataFrame.union, pair_dfs, _verify_candidates(buckets_df, max_distance)
            )
        pair_dfs.append(
            _verify_candidates(
                buckets_df.filter(col("size") <= max_bucket_size), max_distance
            )
        )


def _assign_clusters(
    documents: DataFrame, shingle: int, max_distance: int, key: str, text: str
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and ``leader`` (its cluster's minimum)."""
    fingerprint = simhash(text, shingle).alias("fingerprint")
    rows_df = stored(
        documents.select(document_identity(key, text), fingerprint), "fingerprints"
    )
    agg_exprs = F.min("document").alias("first"), count("*").alias("count")
    distinct_df = stored(rows_df.groupBy("fingerprint").agg(*agg_exprs), "distinct")

    roots_df = connected_components(find_similar_pairs(distinct_df, max_distance))
    clusters_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    root = coalesce("root", "fingerprint").alias("root")
    clusters_df = stored(clusters_df.select("fingerprint", "first", root), "rooted")
    joined_df = join_duplicate_groups(
        clusters_df, ["root"], [F.min("first").alias("leader")], "fingerprint", "left"
    )
    leaders_df = joined_df.select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )
    return HotKeys.from_counts(distinct_df, "fingerprint").join(
        rows_df, leaders_df, spread_by=["document"]
    )


def _explode_signatures(df: DataFrame, num_segments: int, width: int) -> DataFrame:
    """Emit one row per bit of each segment of ``rest``, moving that segment into ``signature``.

    Identical segments would match on every wildcard bit. To match them only once, ``must_differ``
    flags all but a segment's first wildcard as requiring the masked bits in ``hidden`` to differ.
    """
    segment_mask = f"shiftrightunsigned(-1L, {64 - width})"
    low_mask = "(shiftleft(1L, start) - 1)"
    masked_segment = f"rest & shiftleft({segment_mask}, start) & ~shiftleft(1L, bit)"
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), "fingerprint")
        .withColumn("bit", explode(sequence(lit(0), lit(num_segments * width - 1))))
        .withColumn("start", col("bit") - col("bit") % width)
        .selectExpr(
            "fingerprint",
            f"xxhash64(signature, bit, {masked_segment}) AS signature",
            f"(rest & {low_mask}) | (shiftrightunsigned(rest, {width}) & ~{low_mask}) AS rest",
            "shiftleft(hidden, 1) | if(bit > start, getbit(rest, bit), 0) AS hidden",
            "shiftleft(must_differ, 1) | int(bit > start) AS must_differ",
        )
    )


def _with_bucket_size(variants_df: DataFrame) -> DataFrame:
    """Add ``size``, the approximate number of comparisons per member in the row's bucket.

    Only rows with opposite ``hidden`` bits are compared, so the smaller side determines the cost.
    """
    hidden = col("hidden")
    opposite = col("hidden").bitwiseXOR(col("must_differ"))
    window = Window.partitionBy("signature", least(hidden, opposite))
    counts = [
        count_if(side).over(window) for side in (hidden <= opposite, hidden >= opposite)
    ]
    return variants_df.withColumn(
        "size", least(*counts) - (hidden == opposite).cast("int")
    )


def _verify_candidates(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    join_condition = expr(f"""
        a.signature = b.signature AND a.hidden = (b.hidden ^ b.must_differ)
        AND a.fingerprint < b.fingerprint
        AND bit_count(a.fingerprint ^ b.fingerprint) <= {max_distance}
    """)
    joined_df = candidates_df.alias("a").join(candidates_df.alias("b"), join_condition)
    return joined_df.selectExpr("a.fingerprint AS low", "b.fingerprint AS high")


def _shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    words = text.lower().split()
    ngrams = zip(*(words[start:] for start in range(min(shingle, len(words)))))
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, ngrams), repeat(_SEED)), "<u8"
    )


def _compute_fingerprints(shingle: int, texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash. Byte histograms count the bits in 8 passes instead of 64."""
    per_text = [
        _shingle_hashes(text, shingle) for text in texts.cast(pa.binary()).to_pylist()
    ]
    hashes = RaggedArray.of_lengths(np.concatenate(per_text), [*map(len, per_text)])
    bin_offset = hashes.owners * 256
    bit_counts = [
        np.bincount(bin_offset + byte, minlength=256 * len(hashes)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > hashes.lengths[:, None]
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))
