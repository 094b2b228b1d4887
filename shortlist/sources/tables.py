"""Read input tables with schema validation, and write output tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shortlist.functions.parsing import parse_or_fail
from shortlist.schema import (
    APPLICANT_FEATURES,
    IDENTIFIERS,
    LABEL,
    TEST_OFFERS,
    TRAIN_OFFERS,
    TableSpec,
)
from shortlist.session import run_concurrently
from shortlist.sources import files

FORMATS = {"parquet": "parquet", "pq": "parquet", "csv": "csv"}

# Maps column aliases used by upstream feeds to their declared names.
COLUMN_ALIASES = {"limit": "offer_limit"}

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_PARSEABLE_TYPES = (NumericType, DateType, TimestampNTZType)


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has an incompatible type."""


@dataclass(frozen=True)
class Source:
    """The path and file format of a table: Parquet, or CSV with a header."""

    path: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"Unknown format {self.format!r}; use one of {sorted(FORMATS)}"
            )

    @classmethod
    def in_folder(cls, data_dir: str, spec: TableSpec) -> Source:
        """Create a source for the table's default path, ``<data_dir>/<name>.parquet``."""
        return cls(files.join_path(data_dir, f"{spec.name}.parquet"))

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read the table and validate it against ``spec``. Undeclared columns are preserved."""
        if FORMATS[self.format] == "csv":
            return conform_to_schema(
                _read_csv(spark, self.path, spec), spec, text_identifiers=False
            )
        return conform_to_schema(spark.read.parquet(self.path), spec)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from its default path in ``data_dir``."""
    return Source.in_folder(data_dir, spec).read(spark, spec)


@dataclass(frozen=True)
class Inputs:
    """Input sources for a ranking job. Sources that a run does not need may be omitted."""

    train: Source | None = None
    test: Source | None = None
    applicants: Source | None = None

    @classmethod
    def in_folder(cls, data_dir: str, *, with_applicants: bool = False) -> Inputs:
        """Create inputs from the default table paths in ``data_dir``."""
        return cls(
            Source.in_folder(data_dir, TRAIN_OFFERS),
            Source.in_folder(data_dir, TEST_OFFERS),
            Source.in_folder(data_dir, APPLICANT_FEATURES) if with_applicants else None,
        )

    def load(
        self,
        spark: SparkSession,
        *,
        train: bool = True,
        submit: bool = True,
        label: str = LABEL,
    ) -> dict[str, DataFrame]:
        """Load ``train`` when training, ``test`` when submitting and ``feat`` if configured.

        The training column given by ``label`` is renamed to ``LABEL``, replacing any existing
        column of that name.
        """
        source_configs = {
            "train": (train, self.train, TRAIN_OFFERS.renamed(LABEL, label)),
            "test": (submit, self.test, TEST_OFFERS),
            "feat": (self.applicants is not None, self.applicants, APPLICANT_FEATURES),
        }
        datasets = {}
        for name, (is_required, source, spec) in source_configs.items():
            if is_required and source is None:
                raise ValueError(
                    f"This run needs {spec.name}, but no path is configured"
                )
            if is_required:
                datasets[name] = source.read(spark, spec)
        if train and label != LABEL:
            datasets["train"] = (
                datasets["train"].drop(LABEL).withColumnRenamed(label, LABEL)
            )
        return datasets


def conform_to_schema(
    df: DataFrame, spec: TableSpec, *, text_identifiers: bool = True
) -> DataFrame:
    """Validate the declared columns and parse numeric and date strings to their declared types.

    Malformed strings fail the job that reads them. Identifiers may remain strings, since they
    are only compared and hashed.
    """
    df = df.withColumnsRenamed(_resolve_aliases(df.columns, spec))
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [
        name for name in spec.required or spec.schema.names if name not in actual_types
    ]
    if missing:
        raise SchemaError(
            f"{spec.name} lacks the required column(s) {', '.join(missing)}"
        )
    conversions = {
        field.name: _cast_to_declared_type(field, actual_types[field.name], spec.name)
        for field in spec.schema
        if field.name in actual_types
        and actual_types[field.name].simpleString() != field.dataType.simpleString()
        and not (
            text_identifiers
            and field.name in IDENTIFIERS
            and _is_string_type(actual_types[field.name])
        )
    }
    return df.withColumns(conversions) if conversions else df


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write Parquet to ``path``, overwriting any existing table, and return the written table."""
    spark = rows.sparkSession
    with files.replacing(spark, path) as staging_path:
        rows.write.parquet(staging_path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def write_tables(out_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Write tables concurrently with :func:`write_table`, each to ``<out_dir>/<name>``."""
    writes = [
        partial(write_table, df, files.join_path(out_dir, name))
        for name, df in tables.items()
    ]
    return run_concurrently(next(iter(tables.values())).sparkSession, writes)


def _cast_to_declared_type(
    field: StructField, actual_type: DataType, table_name: str
) -> Column:
    column = col(field.name)
    target_type = field.dataType
    if isinstance(actual_type, NumericType) and isinstance(target_type, NumericType):
        return column
    if _is_string_type(actual_type) and isinstance(target_type, _PARSEABLE_TYPES):
        return parse_or_fail(column, target_type, field.name)
    if (
        isinstance(actual_type, NullType)
        or (
            isinstance(actual_type, _TEMPORAL_TYPES)
            and isinstance(target_type, _TEMPORAL_TYPES)
        )
        or (
            isinstance(actual_type, BooleanType)
            and isinstance(target_type, NumericType)
        )
    ):
        return column.cast(target_type)
    raise SchemaError(
        f"Column {field.name} of {table_name} is {actual_type.simpleString()}, "
        f"which cannot be used as {target_type.simpleString()}"
    )


def _read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read CSV, leaving declared columns as strings for :func:`conform_to_schema`.

    The extra schema inference pass runs only if there are undeclared columns.
    """
    options = dict(header=True, escape='"', multiLine=spec.free_text, mode="FAILFAST")
    read_schema = spark.read.csv(path, **options).schema
    declared_names = {*spec.schema.names, *_resolve_aliases(read_schema.names, spec)}
    if not declared_names.issuperset(read_schema.names):
        inferred = spark.read.csv(path, inferSchema=True, **options).schema
        read_schema = StructType(
            [
                read_schema[name] if name in declared_names else inferred[name]
                for name in read_schema.names
            ]
        )
    return spark.read.csv(path, schema=read_schema, enforceSchema=False, **options)


def _resolve_aliases(columns: list[str], spec: TableSpec) -> dict[str, str]:
    return {
        alias: name
        for alias, name in COLUMN_ALIASES.items()
        if alias in columns and name not in columns and name in spec.schema.names
    }


def _is_string_type(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)
