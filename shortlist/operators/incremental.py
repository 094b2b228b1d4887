"""Incremental upserts whose compute and write costs scale with the size of the incoming batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat_ws,
    isnull,
    lit,
    octet_length,
    when,
    xxhash64,
)

from shortlist.functions.numeric import column_named
from shortlist.operators.enrichment import VERSION
from shortlist.operators.features import (
    rescale_inputs,
    with_derived_features,
    with_offer_features,
)
from shortlist.operators.key_ranges import build_range_filter
from shortlist.operators.ordering import get_latest_records
from shortlist.operators.skew import MAX_BROADCAST_BYTES
from shortlist.schema import SCORE_KEY, SNAPSHOT_KEY
from shortlist.session import intermediates
from shortlist.sources.batch_table import BatchTable, RowFilter

_BYTES_PER_KEY = 48


def build_key_filter(
    batch_df: DataFrame, key: Sequence[str], range_col: str | None = None
) -> RowFilter:
    """Build a filter that keeps the stored rows whose key appears in ``batch_df``.

    Range predicates on ``range_col`` (default: the first key column) are pushed down to Parquet.
    Small key sets are broadcast. Large ones are rebalanced, which leaves a plain shuffle on both
    sides of the join so that Spark can split skewed partitions.
    """
    batch_keys, range_col = batch_df.select(*key).distinct(), range_col or key[0]
    stats = batch_df.agg(
        approx_count_distinct(xxhash64(*key)).alias("keys"),
        F.max(octet_length(concat_ws("", *key))).alias("width"),
        F.min(range_col).alias("lowest"),
        F.max(range_col).alias("highest"),
    ).first()
    in_range = build_range_filter(
        batch_df, range_col, stats["lowest"], stats["highest"]
    )
    can_broadcast = (
        stats["keys"] * (_BYTES_PER_KEY + (stats["width"] or 0)) <= MAX_BROADCAST_BYTES
    )
    batch_keys = batch_keys.hint("broadcast" if can_broadcast else "rebalance")

    def filter_by_keys(df: DataFrame) -> DataFrame:
        return df.filter(in_range).join(batch_keys, list(key), "left_semi")

    return filter_by_keys


def upsert_latest(
    table: BatchTable, batch_id: str | int, df: DataFrame, version_col: str
) -> None:
    """Insert new keys and update existing rows for which ``df`` has a higher ``version_col``.

    Stale and duplicate rows are skipped, so batches can arrive out of order or be replayed.
    """
    if table.has(batch_id):
        return
    key = list(table.key)
    changes = get_latest_records(df, key, version_col)
    if not table.is_empty():
        existing = table.read(build_key_filter(df, key, table.lookup))
        stored_versions = existing.select(*key, col(version_col).alias("_stored"))
        is_newer = isnull("_stored") | (col(version_col) > col("_stored"))
        changes = changes.join(stored_versions, key, "left").filter(is_newer)
    table.commit(batch_id, changes.select(*df.columns))


def upsert_scores(path: str, batch_id: str | int, exports: DataFrame) -> DataFrame:
    """Upsert score exports and return the table of latest scores per model and offer."""
    table = BatchTable(exports.sparkSession, path, SCORE_KEY, "request_id")
    upsert_latest(
        table,
        batch_id,
        exports.select(*SCORE_KEY, "score", "exported_at"),
        "exported_at",
    )
    return table.read()


def upsert_snapshots(
    path: str, batch_id: str | int, applicants: DataFrame
) -> DataFrame:
    """Upsert applicant snapshots and return the table, with one row per application and day."""
    table = BatchTable(applicants.sparkSession, path, SNAPSHOT_KEY, "app_id")
    upsert_latest(table, batch_id, applicants, VERSION)
    return table.read()


class FeatureTable:
    """Incrementally maintained offer features that always match a full rebuild.

    ``delivered_in`` identifies the batch that inserted a row, and ``computed_in`` the batch that
    last recomputed its features.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(spark, path, key=["app_id"], lookup="app_id")

    def merge(self, batch_id: str, offers: DataFrame) -> None:
        """Add offers and recompute only their applications. Skip already committed batches."""
        if self._table.has(batch_id):
            return
        affected = rescale_inputs(offers).withColumn("delivered_in", lit(batch_id))
        if not self._table.is_empty():
            existing = self._table.read(build_key_filter(offers, ["app_id"]))
            affected = affected.union(existing.select(*affected.columns))
        with intermediates():
            recomputed = with_derived_features(affected).withColumn(
                "computed_in", lit(batch_id)
            )
            leading_cols = [*with_offer_features(offers).columns, "delivered_in"]
            output_cols = dict.fromkeys([*leading_cols, *recomputed.columns])
            self._table.commit(
                batch_id, recomputed.select(*map(column_named, output_cols))
            )

    def read(self) -> DataFrame:
        """Return one row for every offer row ingested so far."""
        return self._table.read()


def change_kind(batch_id: str) -> Column:
    """Return the change type of each :class:`FeatureTable` row, given the latest batch ID."""
    return (
        when(col("delivered_in") == batch_id, "inserted")
        .when(col("computed_in") == batch_id, "refreshed")
        .otherwise("kept")
    )
