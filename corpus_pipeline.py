"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. All
stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shortlist.llm import jobs
from shortlist.llm.line_dedup import delete_repeated_runs
from shortlist.llm.simhash import drop_near_duplicates
from shortlist.session import intermediates, new_output_dir
from shortlist.sources import files
from shortlist.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``."""
    return jobs.fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated line runs, dropping documents this leaves blank."""
    # Longer than every input column name, so it cannot collide with any of them.
    deleted_count_col = "_" * max(map(len, docs.columns)) + "deleted"
    has_deletions = col(deleted_count_col) > 0
    return (
        delete_repeated_runs(docs, count=deleted_count_col)
        .filter(~has_deletions | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(has_deletions, jobs.n_chars()).otherwise(col("n_chars"))
        )
        .drop(deleted_count_col)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark in ``sf_dir``."""
    return jobs.benchmark(spark, sf_dir).drop_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, verified by round-trip decoding."""
    return jobs.encode_with_sentencepiece(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output under ``out_dir``."""
    out_dir = out_dir or new_output_dir(spark, "corpus")
    docs = jobs.read_corpus(spark, jobs.table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with intermediates():
            docs = write_table(
                stage(spark, docs, sf_dir), files.join_path(out_dir, name)
            )
    return docs
