"""Tests for WARC round trips, spec compliance and assembling captures from linked records."""

import gzip
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col

from shortlist.llm import jobs
from shortlist.llm.captures import assemble_captures, resolve_revisits
from shortlist.llm.jobs_sql import ARCHIVE_PAGES
from shortlist.llm.warc import read_warc, write_warc
from shortlist.session import stored
from shortlist.sources.literals import create_local_dataframe
from tests.support import (
    assert_same_rows,
    override_hot_key_threshold,
    run_sql,
    get_sample_dir,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic page content that mimics a WARC record boundary.
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def record(record_type, record_id, *concurrent_ids, block=b""):
    """Build a synthetic WARC record with another crawler's header formatting."""
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n  <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-Id:<{record_id}> \r\n{concurrent_headers}"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_matches_reference_sql_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.001")
    assert_same_rows(
        jobs.archive_pages(spark, data_dir), run_sql(ARCHIVE_PAGES, data_dir)
    )


def test_matches_reference_sql_on_edge_cases_with_skewed_payloads(spark, odd_corpus):
    with override_hot_key_threshold(spark, 4):
        assert_same_rows(
            jobs.archive_pages(spark, odd_corpus), run_sql(ARCHIVE_PAGES, odd_corpus)
        )


def test_each_record_is_a_gzip_member_with_correct_content_length(spark, tmp_path):
    pages_df = create_local_dataframe(
        spark, [(7, "http://example.org/a?b#c", EMBEDDED_WARC_HEADER)], PAGES_SCHEMA
    )
    write_warc(
        pages_df, str(tmp_path / "out"), captured_at=datetime(2025, 1, 2, tzinfo=UTC)
    )
    (path,) = tmp_path.rglob("*.warc.gz")
    remaining_bytes, blocks = path.read_bytes(), []
    while remaining_bytes:
        decompressor = zlib.decompressobj(wbits=31)
        header, block = decompressor.decompress(remaining_bytes).split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and fields["WARC-Date"] == "2025-01-02T00:00:00Z"
        )
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        remaining_bytes = decompressor.unused_data
        blocks = [*blocks, block[:-4].decode()]

    assert blocks[0] == "GET /a?b HTTP/1.1\r\nHost: example.org\r\n\r\n"
    assert blocks[1].startswith("HTTP/1.1 200 OK") and blocks[1].endswith(
        f"\r\n\r\n{EMBEDDED_WARC_HEADER}"
    )
    assert blocks[2:] == ["page-id: 7\r\n"]


def test_resolves_revisits_and_does_not_deduplicate_small_payloads(spark, tmp_path):
    rows = [
        (1, "a", EMBEDDED_WARC_HEADER),
        (2, "b", EMBEDDED_WARC_HEADER),
        (3, "c", "tiny"),
        (4, None, "tiny"),
    ]
    write_warc(
        create_local_dataframe(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "a b"),
        min_revisit_bytes=5,
    )
    captures_df = stored(
        assemble_captures(read_warc(spark, str(tmp_path / "a b"))), "captures"
    )
    resolved_df = resolve_revisits(captures_df, col("response.payload"))
    payload = coalesce("original", "response.payload").cast("string")

    assert sorted(
        resolved_df.select("response.url", "response.type", payload).collect()
    ) == [
        ("a", "revisit", EMBEDDED_WARC_HEADER),
        ("about:blank", "response", "tiny"),
        ("b", "response", EMBEDDED_WARC_HEADER),
        ("c", "response", "tiny"),
    ]


def test_follows_concurrent_to_links_bidirectionally_across_files(spark, tmp_path):
    plain_records = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("response", "r2"),
    ]
    plain_records += [record("metadata", "m1", "q1"), record("request", "q3", "gone")]
    gzip_records = [
        record("response", "r1", "q1"),
        record("request", "q2", "r2"),
        record("resource", "r4"),
    ]
    gzip_records += [
        record("metadata", record_id, "r2", "q2") for record_id in ("m2b", "m2a", "m2a")
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*plain_records, record("metadata", "m3", "q3")])
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    id_columns = [
        f"{field}.record_id" for field in ("response", "requests", "metadata")
    ]

    assert sorted(
        map(tuple, captures_df.select("capture_id", *id_columns).collect())
    ) == [
        ("<q3>", None, ["<q3>"], ["<m3>"]),
        ("<r1>", "<r1>", ["<q1>"], ["<m1>"]),
        ("<r2>", "<r2>", ["<q2>"], ["<m2a>", "<m2b>"]),
        ("<r4>", "<r4>", [], []),
    ]


# These archives are deliberately corrupt.
@pytest.mark.parametrize(
    "content", [record("response", "r", block=b"long")[:-6], b"<html>", b"WARC/1.1\r\n"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="bad.warc"):
        read_warc(spark, str(tmp_path)).collect()
