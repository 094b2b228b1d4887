"""Landing zone reader and micro-batch base class shared by the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from shortlist.schema import TableSpec
from shortlist.session import intermediates
from shortlist.sources import files
from shortlist.sources.batch_table import BatchTable
from shortlist.sources.tables import COLUMN_ALIASES

# Spark's Parquet reader fills a column missing from a file with the value under this metadata key.
_DEFAULT_METADATA_KEY = "EXISTS_DEFAULT"

# Sentinels that mark a missing column: arbitrary values that will never occur in source data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9174265530817406293L",
    "double": "-7.318460295513874E-291D",
    "string": "'absent column 5c1f0be7a94d4d62'",
    "date": "DATE '9873-02-11'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9873-02-11 07:41:53.618204'",
}


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming Parquet files, with a limit on files per micro-batch."""

    path: str
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read the files as a stream with the table's declared schema.

        Column aliases are resolved per file. If a file is missing a column that the job reads,
        the batch fails with an error naming the file and column. By default, Spark would read
        nulls instead.
        """
        fields = [
            _build_read_field(name, f.dataType)
            for f in spec.schema
            for name in _get_name_and_aliases(f)
        ]
        return (
            spark.readStream.schema(StructType(fields))
            .option("maxFilesPerTrigger", self.files_per_batch)
            .option("recursiveFileLookup", True)
            # By default a file is ignored if it is a week older than the newest one seen.
            .option("maxFileAge", "36500d")
            .parquet(self.path)
            .select(*map(_require_column, spec.schema))
        )


class StreamingJob(ABC):
    """Base class for streaming jobs that commit micro-batches to tables in ``out_dir``.

    Spark checkpoints each batch's file list before processing and replays an interrupted batch
    on restart. Table commits are idempotent by batch ID, which gives exactly-once semantics.
    The checkpoint and tables must therefore stay together, so both are stored in ``out_dir``.
    There is no watermark: corrections and duplicates are handled however late they arrive.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark, self.out_dir = spark, out_dir

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``.

        Without an interval, process all available files and then stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_and_tidy)
            .option("checkpointLocation", files.join_path(self.out_dir, "progress"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the result."""
        self.start().awaitTermination()
        return self.result()

    def table(
        self, name: str, lookup_column: str | None, key: Sequence[str] = ()
    ) -> BatchTable:
        """Return the job's table at ``<out_dir>/<name>``."""
        return BatchTable(
            self.spark, files.join_path(self.out_dir, name), key, lookup_column
        )

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with intermediates():
            self.apply(batch_df, batch_id)


def _get_name_and_aliases(field: StructField) -> list[str]:
    return [
        field.name,
        *(alias for alias, name in COLUMN_ALIASES.items() if name == field.name),
    ]


def _build_read_field(name: str, data_type: DataType) -> StructField:
    """Build a field that defaults to a sentinel when the column is missing from a file.

    Decimal and integer types are widened so that the sentinel is outside the declared range.
    """
    if isinstance(data_type, DecimalType):
        sentinel = (
            f"{10 ** (data_type.precision - data_type.scale)}.{'0' * data_type.scale}BD"
        )
        data_type = DecimalType(data_type.precision + 1, data_type.scale)
    else:
        data_type = LongType() if isinstance(data_type, IntegerType) else data_type
        sentinel = _MISSING_COLUMN_SENTINELS[data_type.simpleString()]
    return StructField(name, data_type, metadata={_DEFAULT_METADATA_KEY: sentinel})


def _require_column(field: StructField) -> Column:
    error_suffix = lit(f" lacks the required column {field.name}")
    value = raise_error(concat(col("_metadata.file_path"), error_suffix))
    for name in reversed(_get_name_and_aliases(field)):
        sentinel = expr(
            _build_read_field(name, field.dataType).metadata[_DEFAULT_METADATA_KEY]
        )
        value = when(col(name) == sentinel, value).otherwise(col(name))
    return value.cast(field.dataType).alias(field.name)
