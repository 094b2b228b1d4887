"""Store a tokenized corpus as compact binary files in document order.

Token IDs are remapped to their corpus frequency rank so that most fit in one Stream VByte byte.
The output directory contains the part files and ``index.json``, which maps ranks to token IDs and
lists the files in order. Each file is a sequence of little-endian blocks of whole documents:

    "SVB1", document count (4 bytes), token count (8), data size (8), CRC-32 of the body (4)
    per document: ID (8), null ID flag (1), token count (4)
    control bytes, data bytes
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from shortlist.functions.numeric import column_named
from shortlist.llm import stream_vbyte, task_files, word_cache
from shortlist.llm.arrays import RaggedArray, lengths_to_offsets
from shortlist.llm.columns import sliced_text_udf, iter_slices
from shortlist.session import intermediates, ship_package, stored
from shortlist.sources import files

_INDEX_FILE = "index.json"
_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sIQQI")
_ENTRY_DTYPE = np.dtype([("id", "<i8"), ("anonymous", "?"), ("tokens", "<u4")])

# The tokenizers library uses about 1 KB of memory per input while encoding a batch.
_TOKENIZER_SLICE_SIZE = 2**17

# One character from each class that pre-tokenizers distinguish.
_PROBE_CHARACTERS = "sZé語7.,'_$ \t\r\n"


@dataclass(frozen=True)
class TextEncoding:
    """Tokenizer configuration for encoding text as token IDs.

    Attributes:
        definition: A tokenizer serialized in the ``tokenizers`` library's JSON format.
        end_id: The EOS token ID appended to every document. No other special token is added.
    """

    definition: str
    end_id: int

    def id_count(self) -> int:
        """Return the largest token ID plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    def packed(self, dtype: str, texts: pa.Array) -> pa.Array:
        """Tokenize each text, append the EOS token and pack the IDs as a binary ``dtype`` array."""
        ids = _get_encoder(self)(texts)
        ids_with_eos = np.insert(ids.values.astype(dtype), ids.offsets[1:], self.end_id)
        return RaggedArray.of_lengths(ids_with_eos, ids.lengths + 1).as_binary()


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoding: TextEncoding,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize documents and write them by ascending integer ``key``, overwriting ``folder``.

    Rows are not deduplicated. Null text is treated as empty and produces only the EOS token.
    Null keys sort last, and ties are broken by a hash of the token IDs. An empty DataFrame
    produces an index with no files. Other columns are ignored.
    """
    spark = documents.sparkSession
    vocab_size = encoding.id_count()
    dtype = "<u2" if vocab_size <= 2**16 else "<u4"
    ids = sliced_text_udf(
        partial(encoding.packed, dtype), text, "binary", word_cache.SLICE_SIZE
    )
    encoded_df = documents.select(
        column_named(key).cast("long").alias("id"), ids.alias("ids")
    )

    with intermediates(), files.replacing(spark, folder) as staging_dir:
        encoded_df = stored(encoded_df, "token-ids", "zstd")
        ids_by_rank = _token_ids_by_frequency(encoded_df, dtype, vocab_size)
        ranks = np.zeros(vocab_size, np.uint32)
        ranks[ids_by_rank] = np.arange(len(ids_by_rank))

        # The last two sort keys let duplicate keys or duplicate rows span range partitions.
        sort_keys = [asc_nulls_last("id"), xxhash64("ids"), col("origin")]
        write_partition = partial(
            _write_part, files.qualify_path(spark, staging_dir), ranks, dtype
        )
        parts = (
            encoded_df.withColumn("origin", spark_partition_id())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, "name string, tokens long")
            .collect()
        )
        index = {
            "ids_by_rank": ids_by_rank,
            "files": [part.asDict() for part in sorted(parts)],
        }
        files.write_json(spark, files.join_path(staging_dir, _INDEX_FILE), index)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds the original token IDs as
    little-endian unsigned 32-bit integers. A corrupt or truncated file fails the job.
    """
    ship_package(spark)
    index = files.read_json(spark, files.join_path(folder, _INDEX_FILE))
    read_partition = partial(_read_parts, files.qualify_path(spark, folder), index)
    parts_df = spark.range(len(index["files"]), numPartitions=len(index["files"]) or 1)
    return parts_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


@lru_cache(maxsize=1)
def _get_encoder(encoding: TextEncoding) -> Callable[[pa.Array], RaggedArray]:
    """Build the encoder once per worker so that its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(encoding.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> RaggedArray:
        chunks = []
        for rows in iter_slices(texts, _TOKENIZER_SLICE_SIZE):
            results = tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([result.ids for result in results], pa.list_(pa.int32()))
            )
        ids = pa.concat_arrays(chunks)
        return RaggedArray.of_lengths(
            ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        )

    delimiters = "".join(
        filter(partial(_always_splits_at, tokenizer), word_cache.BREAKS)
    )
    return word_cache.WordCache(encode, delimiters) if " " in delimiters else encode


def _always_splits_at(tokenizer: Tokenizer, character: str) -> bool:
    """Check whether the tokenizer splits wherever the word cache would for this delimiter."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or word_cache.splits_any_token(
        added_tokens, character
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    probe = "".join(
        f"{a}{character}{b}" for a in _PROBE_CHARACTERS for b in _PROBE_CHARACTERS
    )
    words = word_cache.split(pa.array([probe]), character)[0].to_pylist()
    return pre_tokenize(probe) == [
        token for word in words for token in pre_tokenize(word)
    ]


def _token_ids_by_frequency(
    encoded_df: DataFrame, dtype: str, vocab_size: int
) -> list[int]:
    """Return observed token IDs, most frequent first. Collects at most ``vocab_size`` rows."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows in iter_slices(batch["ids"]):
                ids = RaggedArray.of_bytes(batch["ids"][rows], dtype)
                counts += np.bincount(ids.values, minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_tokens, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    return totals.sort_by([("count", "descending"), ("id", "ascending")])[
        "id"
    ].to_pylist()


def _write_part(
    folder: str, ranks: np.ndarray, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (batch[rows] for batch in batches for rows in iter_slices(batch["ids"]))
    if (first_block := next(blocks, None)) is None:
        return
    file_name = task_files.part_name(".svb")
    num_tokens = 0
    with task_files.creating(folder, file_name) as stream:
        for block in chain([first_block], blocks):
            ids = RaggedArray.of_bytes(block["ids"], dtype)
            stream.write(
                _serialize_block(
                    block["id"], RaggedArray(ranks.take(ids.values), ids.offsets)
                )
            )
            num_tokens += len(ids.values)
    yield pa.record_batch({"name": [file_name], "tokens": [num_tokens]})


def _serialize_block(doc_ids: pa.Array, ranks: RaggedArray) -> bytes:
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        np.asarray(doc_ids.is_null()),
        ranks.lengths,
    ]
    control, data = stream_vbyte.encode(ranks.values)
    body = np.rec.fromarrays(columns, _ENTRY_DTYPE).tobytes() + control + data
    return (
        _HEADER.pack(
            _MAGIC, len(doc_ids), len(ranks.values), len(data), zlib.crc32(body)
        )
        + body
    )


def _read_parts(
    folder: str, index: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids_by_rank = np.array(index["ids_by_rank"], "<u4")
    token_offsets = lengths_to_offsets([part["tokens"] for part in index["files"]])
    for part_id in (
        part_id for batch in batches for part_id in batch["id"].to_pylist()
    ):
        position = token_offsets[part_id]
        with task_files.open_input_stream(
            files.join_path(folder, index["files"][part_id]["name"])
        ) as stream:
            while position < token_offsets[part_id + 1]:
                doc_ids, ranks = _read_block(stream)
                ids = RaggedArray(ids_by_rank.take(ranks.values), ranks.offsets)
                columns = [doc_ids, position + ids.starts, ids.lengths, ids.as_binary()]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                position += len(ids.values)


def _read_block(stream: BinaryIO) -> tuple[pa.Array, RaggedArray]:
    header = task_files.read_exactly(stream, _HEADER.size)
    magic, num_docs, num_tokens, data_size, checksum = _HEADER.unpack(header)
    if magic != _MAGIC:
        raise ValueError("This is no block of a token file")
    control_offset = num_docs * _ENTRY_DTYPE.itemsize
    data_offset = control_offset + stream_vbyte.control_size(num_tokens)
    body = task_files.read_exactly(stream, data_offset + data_size)
    if zlib.crc32(body) != checksum:
        raise ValueError("A block of a token file does not match its checksum")
    entries = np.frombuffer(body, _ENTRY_DTYPE, num_docs)
    ranks = stream_vbyte.decode(
        body[control_offset:data_offset], body[data_offset:], num_tokens
    )
    doc_ids = pa.array(entries["id"].copy(), mask=entries["anonymous"].copy())
    return doc_ids, RaggedArray.of_lengths(ranks, entries["tokens"])
