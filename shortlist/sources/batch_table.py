"""A merge-on-read Parquet table with atomic batch commits, for upserts and streaming sinks.

Each batch is one directory, written to a staging path and renamed into place. A batch therefore
writes only its own rows, an interrupted writer leaves the table unchanged, and a replayed batch is
detected by its directory. A small manifest tracks the live directories to avoid listing them. A
batch is recorded in the manifest before it is written, and the rename commits it. Only one writer
per table is supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from shortlist.sources import files
from shortlist.sources.tables import SchemaError

# Reads merge all live directories, so they are compacted before exceeding this limit.
MAX_LIVE_FOLDERS = 16

_MANIFEST = "_table.json"

RowFilter = Callable[[DataFrame], DataFrame]


class _Manifest(NamedTuple):
    """Table metadata. ``earlier`` lists the live directories before ``latest``, oldest first."""

    key: list[str]
    schema: dict[str, Any]
    earlier: list[str]
    latest: str


@dataclass(frozen=True)
class BatchTable:
    """An upsert table in which each batch replaces all earlier rows with the same ``key``.

    The key need not be unique, so a batch can replace whole groups. Rows with a null in the key,
    and all rows of a table without a key, are append-only. The first batch defines the table's
    key and schema. Rows are sorted by the ``lookup`` column so that lookups from later batches
    can skip most of the data.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    lookup: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BatchTable:
        """Open an existing table using the key recorded in its manifest."""
        return cls(spark, path, cls(spark, path)._existing_manifest().key)

    def is_empty(self) -> bool:
        """Return ``True`` if no batch has been committed yet."""
        return not self._live_folders(self._manifest())

    def has(self, batch_id: str | int) -> bool:
        """Return whether the given batch has been committed."""
        return files.exists(self.spark, self._path_of(_batch_dir_name(batch_id)))

    def commit(self, batch_id: str | int, rows: DataFrame) -> None:
        """Commit ``rows`` as a batch. Idempotent: an already committed ``batch_id`` is skipped."""
        if self.has(batch_id):
            return
        manifest = self._manifest()
        if live_dirs := self._live_folders(manifest):
            self._check_fits(manifest, rows)
        else:
            manifest = _Manifest(list(self.key), rows.schema.jsonValue(), [], "")
        if len(live_dirs) >= MAX_LIVE_FOLDERS:
            live_dirs = self._compact(manifest, live_dirs)
        new_manifest = manifest._replace(
            earlier=live_dirs, latest=_batch_dir_name(batch_id)
        )
        files.write_json(self.spark, self._path_of(_MANIFEST), new_manifest._asdict())
        self._write(new_manifest.latest, rows)

    def read(
        self, key_filter: RowFilter | None = None, before: str | int | None = None
    ) -> DataFrame:
        """Read a snapshot of the table that is unaffected by later commits.

        Pass the latest batch ID as ``before`` to read the snapshot preceding that batch.
        ``key_filter`` selects rows by key. It is applied to each directory before merging, so
        the rest of the table is never shuffled.
        """
        manifest = self._existing_manifest()
        if before is None:
            return self._reconcile(manifest, self._live_folders(manifest), key_filter)
        if _batch_dir_name(before) != manifest.latest:
            raise ValueError(f"{before!r} is not the latest batch of {self.path}")
        return self._reconcile(manifest, manifest.earlier, key_filter)

    def rows_of(self, batch_id: str | int) -> DataFrame:
        """Read the rows written by a committed batch."""
        return self._reconcile(self._existing_manifest(), [_batch_dir_name(batch_id)])

    def _check_fits(self, manifest: _Manifest, rows: DataFrame) -> None:
        if manifest.key != list(self.key):
            raise SchemaError(
                f"{self.path} has the key {manifest.key}, not {list(self.key)}"
            )
        schema = StructType.fromJson(manifest.schema)
        schema_diff = {(f.name, f.dataType.simpleString()) for f in schema} ^ set(
            rows.dtypes
        )
        if schema_diff:
            raise SchemaError(
                f"The batch and {self.path} differ in {sorted(schema_diff)}"
            )

    def _compact(self, manifest: _Manifest, live_dirs: list[str]) -> list[str]:
        """Compact the newest directories into one and return the updated live directories.

        Previously compacted directories are skipped while each is larger than all newer ones
        combined, so a row is rewritten about once per doubling of the table. The source
        directories are retained for active readers and as a record of committed batch IDs.
        """
        sizes = [
            files.size_in_bytes(self.spark, self._path_of(dir_name))
            for dir_name in live_dirs
        ]
        num_skipped = 0
        while num_skipped < len(live_dirs) - 2 and _is_compacted_dir(
            live_dirs[num_skipped]
        ):
            if sizes[num_skipped] <= sum(sizes[num_skipped + 1 :]):
                break
            num_skipped += 1
        compacted_df = self._reconcile(manifest, live_dirs[num_skipped:])
        if self.lookup:
            # Salt with the input partition ID so that a hot key does not end up in a single file.
            salted_df = compacted_df.withColumn("_origin", spark_partition_id())
            compacted_df = salted_df.repartitionByRange(self.lookup, "_origin").drop(
                "_origin"
            )
        self._write(_compacted_dir_name(live_dirs[-1]), compacted_df)
        return [*live_dirs[:num_skipped], _compacted_dir_name(live_dirs[-1])]

    def _reconcile(
        self,
        manifest: _Manifest,
        dir_names: list[str],
        key_filter: RowFilter | None = None,
    ) -> DataFrame:
        if not dir_names:
            raise FileNotFoundError(f"No batch has been committed to {self.path}")
        key_cols = manifest.key
        schema = StructType.fromJson(manifest.schema)

        def read_dirs(*names: str) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(*map(self._path_of, names))
            return key_filter(df) if key_filter else df

        if not key_cols or len(dir_names) == 1:
            return read_dirs(*dir_names)
        dfs = [
            read_dirs(name).withColumn("_number", lit(i))
            for i, name in enumerate(dir_names)
        ]
        # The oldest directory, usually by far the largest, supersedes no rows and is only probed.
        newer_keys_df = (
            reduce(DataFrame.union, dfs[1:]).select(*key_cols, "_number").distinct()
        )
        newer_keys_df = newer_keys_df.toDF(
            *[f"_later_{name}" for name in key_cols], "_later"
        )
        key_matches = [col(name) == col(f"_later_{name}") for name in key_cols]
        # The rebalance hint adds a plain shuffle below the join, so Spark can split skewed keys.
        retained_df = reduce(DataFrame.union, dfs[:-1]).join(
            newer_keys_df.hint("rebalance"),
            [*key_matches, col("_number") < col("_later")],
            "anti",
        )
        return retained_df.union(dfs[-1]).drop("_number")

    def _manifest(self) -> _Manifest | None:
        path = files.resolve_readable_path(self.spark, self._path_of(_MANIFEST))
        return path and _Manifest(**files.read_json(self.spark, path))

    def _existing_manifest(self) -> _Manifest:
        if manifest := self._manifest():
            return manifest
        raise FileNotFoundError(f"No batch has been committed to {self.path}")

    def _live_folders(self, manifest: _Manifest | None) -> list[str]:
        if manifest is None:
            return []
        is_committed = files.exists(self.spark, self._path_of(manifest.latest))
        return (
            [*manifest.earlier, manifest.latest] if is_committed else manifest.earlier
        )

    def _write(self, dir_name: str, rows: DataFrame) -> None:
        with files.replacing(self.spark, self._path_of(dir_name)) as staged:
            (
                rows.sortWithinPartitions(self.lookup) if self.lookup else rows
            ).write.parquet(staged)

    def _path_of(self, name: str) -> str:
        return files.join_path(self.path, name)


def _batch_dir_name(batch_id: str | int) -> str:
    return f"batch-{files.sanitize_name(str(batch_id))}"


def _compacted_dir_name(dir_name: str) -> str:
    return f"up-to-{dir_name}"


def _is_compacted_dir(dir_name: str) -> bool:
    return dir_name.startswith("up-to-")
