"""Write pages as WARC 1.1 archives (ISO 28500) and read archives into a DataFrame of records.

Record serialization and header parsing use built-in Spark functions. Python only handles
compression and finding record boundaries in a stream.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    url_encode,
    when,
)

from shortlist.functions.numeric import column_named
from shortlist.llm import task_files
from shortlist.llm.columns import let, text_or_empty
from shortlist.operators.skew import HotKeys
from shortlist.session import intermediates, ship_package, stored
from shortlist.sources import files

# Metadata record field that stores the page key.
PAGE_ID_FIELD = "page-id"

# Constants defined by the WARC specification.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CRLF = "\r\n"
_GZIP_WBITS = 31
_BATCH_BYTES = 4 * 2**20

_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_END_OF_HEADER = re.compile(rb"\n\r?\n|\Z")
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "header": pa.binary(),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase Base32, as WARC stores it after ``sha1:``."""

    def to_base32hex(digest: Column) -> Column:
        chunks = [
            conv(substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
        ]
        return concat(*[lpad(chunk, 8, "0") for chunk in chunks])

    digits = let(sha1(payload), to_base32hex)
    return translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_DIGITS)


def get_header_value(fields: Column, name: str) -> Column:
    """Return the first value for ``name`` (case-insensitive) in ``name: value`` lines, or null."""
    return nullif(regexp_extract(fields, _field_pattern(name), 1), lit(""))


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write each row as request, response and metadata records, overwriting ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: exactly one row with the largest
    ``key`` is written as a response, and its duplicates become revisit records that refer to it.
    Each record is a separate gzip member, and each task writes one file.

    Null HTML is treated as empty, and a null or empty URL becomes ``about:blank``. Spaces and
    control characters in a URL become ``%20``. A null key sorts lowest and is omitted from the
    metadata. Other columns are ignored. An empty DataFrame produces a directory with no archives.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = text_or_empty(html).cast("binary")
    target_uri = nullif(
        regexp_replace(text_or_empty(url), r"[\x00-\x20\x7F]", "%20"), lit("")
    )
    page = struct(
        column_named(key).alias("id"),
        coalesce(target_uri, lit("about:blank")).alias("url"),
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    hashed_df = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    with intermediates(), files.replacing(spark, folder) as staging_dir:
        captures_df = _serialize_captures(
            _mark_revisits(hashed_df, min_revisit_bytes), captured_at
        )
        write_partition = partial(_write_part, files.qualify_path(spark, staging_dir))
        captures_df.mapInArrow(write_partition, "name string").write.format(
            "noop"
        ).mode("append").save()
        files.write_bytes(spark, files.join_path(staging_dir, "_SUCCESS"), b"")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed archives under ``path`` as one row per record, streaming each file.

    ``header`` is the full WARC header. Common fields are extracted into columns, which are null
    if the field is missing. For HTTP messages, ``http_header`` holds the headers and ``payload``
    the raw body. For other records, ``payload`` is the entire content block. A malformed or
    truncated archive fails the job with an error that includes the file path.
    """
    ship_package(spark)
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.warc*"
    )
    raw_df = files_df.select("path").mapInArrow(
        _read_files, "file string, header binary, http_header binary, payload binary"
    )
    header = col("header")
    return raw_df.withColumns(
        {name: _unfold_header(name) for name in ("header", "http_header")}
    ).select(
        "file",
        get_header_value(header, "WARC-Record-ID").alias("record_id"),
        lower(get_header_value(header, "WARC-Type")).alias("type"),
        btrim(get_header_value(header, "WARC-Target-URI"), lit("<>")).alias("url"),
        get_header_value(header, "WARC-Date").try_cast("timestamp").alias("date"),
        regexp_extract_all(header, lit(_field_pattern("WARC-Concurrent-To"))).alias(
            "concurrent_to"
        ),
        get_header_value(header, "WARC-Refers-To").alias("refers_to"),
        get_header_value(header, "WARC-Payload-Digest").alias("payload_digest"),
        "header",
        "http_header",
        "payload",
    )


def _field_pattern(name: str) -> str:
    return rf"(?imd)^{name}:[ \t]*([^\r\n]*[^\r\n \t])"


def _unfold_header(col_name: str) -> Column:
    return regexp_replace(
        make_valid_utf8(col(col_name).cast("string")), r"\r\n[ \t]+", " "
    )


def _mark_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page for each duplicated payload and flag duplicates as ``revisits``."""
    eligible_df = df.filter(length("payload") >= min_bytes)
    page_counts_df = eligible_df.groupBy("content", "page").count()
    duplicates_df = stored(
        page_counts_df.groupBy("content")
        .agg(
            F.max(struct("page", "count")).alias("last"), F.sum("count").alias("count")
        )
        .filter(col("count") > 1)
        .selectExpr(
            "content", "count", "last.page AS original", "last.count > 1 AS tied"
        ),
        "originals",
    )
    hot_keys = HotKeys.from_counts(duplicates_df, "content")
    joined_df = hot_keys.join(df, duplicates_df.drop("count"), "left", ["page"])
    marked_df = joined_df.withColumn(
        "revisits", expr("original IS NOT NULL AND page != original")
    )
    if duplicates_df.filter("tied").isEmpty():
        return marked_df
    is_tied = expr("tied IS TRUE AND NOT revisits")
    is_duplicate = row_number().over(Window.partitionBy("content").orderBy("page")) > 1
    return marked_df.filter(~is_tied).union(
        marked_df.filter(is_tied).withColumn("revisits", is_duplicate)
    )


def _serialize_captures(df: DataFrame, captured_at: datetime | None) -> DataFrame:
    """Serialize each row into binary request, response (or revisit) and metadata records."""
    archive_id = uuid.uuid4().hex
    is_revisit = col("revisits")
    payload = col("payload")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # Derive an original's ID from its payload hash so that revisits in other tasks can refer to it.
    is_original = isnotnull("original") & ~is_revisit
    row_id = col("number").cast("string")
    df = df.withColumn("number", monotonically_increasing_id()).withColumn(
        "response_id",
        _record_id(archive_id, when(is_original, col("content")).otherwise(row_id)),
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": col("page.url")}

    def format_concurrent_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(archive_id + record_type, row_id),
            **common_fields,
            "WARC-Concurrent-To": col("response_id"),
            "Content-Type": content_type,
        }
        return _format_record(fields, block.cast("binary")).alias(record_type)

    response_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("response_id"),
        **common_fields,
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(payload)),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(archive_id, col("content"))),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": "application/http;msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length(payload),
    }
    http_header = _format_header(lit("HTTP/1.1 200 OK"), http_fields)
    response = when(is_revisit, http_header).otherwise(concat(http_header, payload))
    page_id = url_encode(col("page.id").cast("string"))
    return df.select(
        format_concurrent_record(
            "request",
            "application/http;msgtype=request",
            _format_http_request(col("page.url")),
        ),
        _format_record(response_fields, response).alias("response"),
        format_concurrent_record(
            "metadata",
            "application/warc-fields",
            _format_fields({PAGE_ID_FIELD: page_id}),
        ),
    )


def _format_http_request(url: Column) -> Column:
    url_regex = r"^(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)"
    request_line = concat(
        lit("GET /"), regexp_extract(url, url_regex, 2), lit(" HTTP/1.1")
    )
    return _format_header(request_line, {"Host": regexp_extract(url, url_regex, 1)})


def _record_id(namespace: str, name: Column) -> Column:
    """Build a record ID as a name-based (version 3) UUID URN."""
    digest = md5(concat(lit(f"{namespace}:"), name))
    uuid_regex = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_regex, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_record(fields: Mapping[str, Column | str], block: Column) -> Column:
    header = _format_header(
        lit("WARC/1.1"), {**fields, "Content-Length": length(block)}
    )
    return concat(header, block, lit(2 * _CRLF.encode()))


def _format_header(first_line: Column, fields: Mapping[str, Column | str]) -> Column:
    return concat(first_line, lit(_CRLF), _format_fields(fields), lit(_CRLF)).cast(
        "binary"
    )


def _format_fields(fields: Mapping[str, Column | str]) -> Column:
    """Format each non-null field as a ``name: value`` line."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"), lit(_CRLF))
        for name, value in fields.items()
    ]
    return concat_ws("", *lines)


def _write_part(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = task_files.part_name(".warc.gz")
    with task_files.creating(folder, file_name) as stream:
        for batch in chain([first_batch], batches):
            for record in chain.from_iterable(zip(*batch.columns)):
                stream.write(zlib.compress(record.as_buffer(), wbits=_GZIP_WBITS))
    yield pa.record_batch({"name": [file_name]})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            with task_files.open_input_stream(path) as stream:
                for header, http_header, payload in _parse_records(stream):
                    rows.append((path, header, http_header, payload))
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(
                            list(zip(*rows)), schema=_RAW_RECORD_SCHEMA
                        )
                        rows, buffered_bytes = [], 0
        except (EOFError, OSError, ValueError) as error:
            raise OSError(f"Cannot read the archive {path}: {error}") from error
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RAW_RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes | None, bytes]]:
    for header in stream:
        if header.isspace():
            continue
        if not header.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {header[:20]!r}")
        for line in stream:
            if line in (b"\r\n", b"\n"):
                break
            header += line
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError("A record has no Content-Length")
        block = task_files.read_exactly(stream, int(length_match[1]))
        if _HTTP_CONTENT_TYPE.search(header):
            body_offset = _END_OF_HEADER.search(block).end()
            yield header, block[:body_offset], block[body_offset:]
        else:
            yield header, None, block
