"""Tests that token files round-trip the tokenizer's IDs exactly, in document order."""

import json
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from shortlist.llm import jobs, stream_vbyte, word_cache
from shortlist.llm.token_files import TextEncoding, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    get_tokenizer_path,
)
from tests.support import session_setting

BOUNDARY_TOKEN_IDS = [0, 255, 256, 65535, 65536, 2**24, 2**32 - 1]


def encode_with_reference_tokenizer(tokenizer_json, texts):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_stream_vbyte_byte_layout():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control, data) == (bytes([0b11100100, 0]), bytes(range(1, 12)))


@settings(max_examples=60)
@given(st.lists(st.sampled_from(BOUNDARY_TOKEN_IDS) | st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trip(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert len(data) == sum(max(1, (n.bit_length() + 7) // 8) for n in values)
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        ("word_bpe_49k.json", {}),
        ("byte_bpe_50k.json", {}),
        ("byte_bpe_50k.json", {"add_prefix_space": True}),
        ("byte_bpe_50k.json", {"use_regex": False}),
    ],
)
def test_word_cache_preserves_token_ids(name, changes, monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 2000)
    tokenizer_config = json.loads(get_tokenizer_path(name).read_text())
    tokenizer_config["pre_tokenizer"] |= changes
    encoding = TextEncoding(json.dumps(tokenizer_config), 7)
    random_text = "".join(
        random.Random(0).choices("aSΣé\u0301\xa0\u2003  \n\n.,'s7", k=3000)
    )
    for texts in (
        [""],
        EDGE_CASE_TEXTS,
        [generate_text(1, 200), *EDGE_CASE_TEXTS],
        [generate_text(1, 300), random_text],
    ):
        packed = encoding.packed("<u4", pa.array(texts)).to_pylist()
        actual = [np.frombuffer(ids, "<u4").tolist() for ids in packed]
        assert actual == [
            [*ids, 7]
            for ids in encode_with_reference_tokenizer(encoding.definition, texts)
        ]


def test_edge_case_documents_round_trip_in_order_across_files(
    spark, odd_corpus, tmp_path
):
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        actual = jobs.export_token_files(
            spark, odd_corpus, str(tmp_path / "a b")
        ).collect()
    actual.sort(key=lambda row: row.start)
    doc_ids, texts = zip(*make_edge_case_documents())
    tokenizer_json = get_tokenizer_path(jobs.WORD_TOKENIZER).read_text()
    expected = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference_tokenizer(tokenizer_json, texts)
    ]
    index = json.loads((tmp_path / "a b" / "index.json").read_text())
    token_counts = Counter(np.concatenate(expected).tolist())

    assert [row.doc_id for row in actual] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == Counter(
        (doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in zip(doc_ids, expected)
    )
    assert index["ids_by_rank"] == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert len(index["files"]) > 1
    assert (
        sum(p.stat().st_size for p in tmp_path.rglob("*.svb"))
        < 1.4 * token_counts.total()
    )


@pytest.mark.parametrize(
    ("damage", "complaint"), [(b"", "too early"), (b"\xff", "checksum")]
)
def test_preserves_ids_above_uint16_and_detects_corruption(
    spark, tmp_path, damage, complaint
):
    encoding = TextEncoding(
        get_tokenizer_path(jobs.WORD_TOKENIZER).read_text(), end_id=70_000
    )
    write_token_files(documents(spark, [(1, None)]), str(tmp_path / "ids"), encoding)
    tokens_df = read_token_files(spark, str(tmp_path / "ids"))
    assert tokens_df.first().ids == (70_000).to_bytes(4, "little")

    # Deliberately corrupt the file by dropping or overwriting its last byte.
    (part_file,) = tmp_path.rglob("*.svb")
    part_file.write_bytes(part_file.read_bytes()[:-1] + damage)
    with pytest.raises(PySparkException, match=complaint):
        tokens_df.collect()
