"""Jobs that run the corpus operators on the tables in a data directory with production settings.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable. Output files are written to ``out_dir``, which defaults to a new
subdirectory of the session's shared directory.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    substring_index,
    when,
)

from shortlist.llm.captures import assemble_captures, resolve_revisits
from shortlist.llm.columns import text_or_empty
from shortlist.llm.decontamination import BenchmarkIndex
from shortlist.llm.html_extraction import fit_on_synthetic_pages, extract_main_text
from shortlist.llm.line_dedup import delete_repeated_runs
from shortlist.llm.sentence_pieces import SentencePieceTokenizer
from shortlist.llm.sharding import stored_size, write_shards
from shortlist.llm.simhash import cluster_near_duplicates
from shortlist.llm.token_files import TextEncoding, read_token_files, write_token_files
from shortlist.llm.toxicity import THRESHOLD, ToxicityModel
from shortlist.llm.warc import PAGE_ID_FIELD, get_header_value, read_warc, write_warc
from shortlist.session import new_output_dir, stored
from shortlist.sources import files

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_ID = 2
NUM_SHARDS = 24


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet corpus, repartitioning across all cores if too small to be split by size."""
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < num_cores
        and files.size_in_bytes(spark, path) < num_cores * 2**23
    ):
        return df.repartition(num_cores)
    return df


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a Parquet table in the data directory."""
    return files.join_path(data_dir, f"{name}.parquet")


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to binary files, then read them back and return one row per document."""
    output_path = out_dir or new_output_dir(spark, "token-files")
    encoding = TextEncoding(
        _read_tokenizer_file(tokenizer_dir, WORD_TOKENIZER).decode(), EOS_ID
    )
    write_token_files(_read_documents(spark, data_dir), output_path, encoding)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write documents to shards of similar byte size and return each document's location.

    Shard assignment does not depend on the id alone, so ``grown_shard`` (the assignment after
    adding one shard) is null.
    """
    output_path = out_dir or new_output_dir(spark, "shards")
    return write_shards(
        _read_documents(spark, data_dir), output_path, NUM_SHARDS
    ).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and matched benchmark items."""
    return (
        benchmark(spark, data_dir)
        .find(_read_documents(spark, data_dir))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            size("items").cast("long").alias("n_items"),
            sha2(array_join("items", ","), 256).alias("items_sha256"),
            (col("n_hit") > 0).alias("contaminated"),
        )
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    deduplicated = delete_repeated_runs(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", n_chars(), "lines_deleted")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus(spark, table_path(data_dir, "pages"))
    articles = pages.select(
        "page_id", "url", extract_main_text(fit_on_synthetic_pages(pages)).alias("text")
    )
    return articles.select("*", n_chars())


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to deduplicated WARC files, read them back and return one row per capture."""
    output_path = out_dir or new_output_dir(spark, "archives")
    write_warc(read_corpus(spark, table_path(data_dir, "pages")), output_path)

    metadata_fields = when(col("type") == "metadata", col("payload").cast("string"))
    records = read_warc(spark, output_path).select(
        "record_id",
        "type",
        "concurrent_to",
        "refers_to",
        "payload_digest",
        length("payload").cast("long").alias("size"),
        get_header_value(metadata_fields, PAGE_ID_FIELD).cast("long").alias("page_id"),
    )
    captures = stored(
        assemble_captures(stored(records, "records", "zstd")), "captures", "zstd"
    )
    page_id = col("metadata")[0]["page_id"].alias("page_id")
    return resolve_revisits(captures, struct(page_id, "response.size")).select(
        page_id,
        coalesce("original.size", "response.size").alias("payload_bytes"),
        substring_index("response.payload_digest", ":", -1).alias("payload_digest"),
        col("response.type").alias("record_type"),
        col("original.page_id").alias("refers_to"),
    )


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_with_sentencepiece(_read_documents(spark, data_dir), tokenizer_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    score = fit_toxicity_model(spark, data_dir).score().alias("score")
    scored = _read_documents(spark, data_dir).select(
        "doc_id", _is_holdout().alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def encode_with_sentencepiece(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` using the production model."""
    tokenizer = SentencePieceTokenizer(_read_tokenizer_file(tokenizer_dir, PIECE_MODEL))
    encoded = documents.select("doc_id", tokenizer.encode_checked().alias("encoded"))
    n_tokens = size("encoded.ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "encoded.ids", n_tokens, "encoded.round_trip")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels table, holding out 20% of the labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return ToxicityModel.fit(
        _read_documents(spark, data_dir), labels.filter(~_is_holdout())
    )


def benchmark(spark: SparkSession, data_dir: str) -> BenchmarkIndex:
    """Build an index of the benchmark table in the data directory."""
    return BenchmarkIndex.of(spark.read.parquet(table_path(data_dir, "benchmark")))


def n_chars() -> Column:
    """Return the length of ``text`` in code points."""
    return length("text").cast("long").alias("n_chars")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, table_path(data_dir, "documents"))


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _read_tokenizer_file(tokenizer_dir: str | None, filename: str) -> bytes:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_bytes()
