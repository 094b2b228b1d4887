"""Assemble WARC records into one nested row per capture.

The records of a capture reference each other through ``WARC-Concurrent-To``. Link direction
varies by crawler and the records may span files, so links are resolved by joining both ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    md5,
    row_number,
    struct,
    transform,
    unhex,
    when,
)

from shortlist.llm.columns import unpacked, row_struct
from shortlist.operators.skew import HotKeys
from shortlist.session import stored

# Record types that hold the captured content.
RESPONSE_TYPES = ("response", "revisit", "resource")

# The longest path within a capture is metadata -> request -> response.
_MAX_HOPS = 2


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``records`` must have ``record_id``, ``type`` and the array ``concurrent_to``, and is scanned
    twice. All its columns are nested in the output, so drop unused ones first, especially payloads.

    Each response, revisit or resource record defines a capture and supplies its id. Request and
    metadata records are assigned to the nearest linked capture, with ties broken by id hash.
    Those that reach no capture form their own, with a null ``response``. Dangling links are
    ignored and records are deduplicated by id. Records with a null id or of another type, such
    as ``warcinfo``, are dropped.
    """
    record_type = col("type")
    type_priority = (
        when(record_type.isin(*RESPONSE_TYPES), 0)
        .when(record_type == "request", 1)
        .when(record_type == "metadata", 2)
    )
    keyed_records = records.select(
        row_struct(),
        _hash_record_id(col("record_id")).alias("record"),
        type_priority.alias("standing"),
        transform("concurrent_to", _hash_record_id).alias("links"),
    ).dropna(subset=["record", "standing"])

    def collect_sorted(priority: int) -> Column:
        return array_sort(
            collect_list(when(col("standing") == priority, col("row"))),
            lambda a, b: when(a["record_id"] < b["record_id"], -1).otherwise(1),
        )

    is_root = col("record") == col("head")
    row_num = row_number().over(Window.partitionBy("record").orderBy("standing"))
    return (
        keyed_records.join(
            _find_capture_roots(stored(keyed_records.drop("row"), "links")), "record"
        )
        .withColumn("copy", row_num)
        .filter(col("copy") == 1)
        .repartition("head")
        .groupBy("head")
        .agg(
            first(when(is_root, col("row.record_id")), True).alias("capture_id"),
            first(when(col("standing") == 0, col("row")), True).alias("response"),
            collect_sorted(1).alias("requests"),
            collect_sorted(2).alias("metadata"),
        )
        .drop("head")
    )


def resolve_revisits(captures: DataFrame, value: Column) -> DataFrame:
    """Add an ``original`` column with ``value`` evaluated on the capture each revisit refers to.

    The column is null for non-revisits and when the original is missing from ``captures``, which
    is scanned several times.
    """
    referenced_id = when(col("response.type") == "revisit", col("response.refers_to"))
    reference_counts = captures.groupBy(referenced_id.alias("target")).count().dropna()
    candidates = captures.select(
        col("capture_id").alias("target"), value.alias("original")
    )
    originals = stored(candidates.join(reference_counts, "target"), "originals")

    # Non-revisits use their own id as the join key, avoiding the skew a null key would cause.
    keyed_captures = captures.select(
        row_struct(),
        "capture_id",
        referenced_id.isNotNull().alias("revisits"),
        coalesce(referenced_id, "capture_id").alias("target"),
    )
    joined = HotKeys.from_counts(originals, "target").join(
        keyed_captures, originals, "left", ["capture_id"]
    )
    return unpacked(joined, {"original": when(col("revisits"), col("original"))})


def _hash_record_id(record_id: Column) -> Column:
    """Hash an arbitrary-length URI id to a 16-byte join key to reduce shuffle size."""
    return unhex(md5(record_id))


def _find_capture_roots(records: DataFrame) -> DataFrame:
    """Map each ``record`` to its capture root, ``head``, chosen by type priority then distance."""
    directed_edges = records.select(
        "record", explode("links").alias("neighbour")
    ).dropna()
    edges = directed_edges.union(directed_edges.select("neighbour", "record"))
    hot_keys = HotKeys.find(edges, "record")

    initial_label = struct(
        "standing", lit(0).alias("hops"), col("record").alias("head")
    )
    labels = records.select("record", initial_label.alias("claim"))
    for _ in range(_MAX_HOPS):
        propagated_label = col("claim").withField("hops", col("claim.hops") + 1)
        messages = hot_keys.join(edges, labels, spread_by=["neighbour"]).select(
            "neighbour", propagated_label
        )
        labels = (
            labels.union(messages).groupBy("record").agg(F.min("claim").alias("claim"))
        )
    return labels.select("record", "claim.head")
