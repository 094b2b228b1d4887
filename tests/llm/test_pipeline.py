"""Tests for the end-to-end pipeline on injected cases, and for every job on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shortlist.llm import jobs
from tests.llm.corpora import make_edge_case_documents, generate_text, write_corpus
from tests.support import read_rows

JOBS = [
    corpus_pipeline.run,
    jobs.export_token_files,
    jobs.shard_documents,
    jobs.benchmark_contamination,
    jobs.deduplicate_lines,
    jobs.extract_articles,
    jobs.simhash_classes,
    jobs.archive_pages,
    jobs.encode_sentence_pieces,
    jobs.toxicity_scores,
]


@pytest.fixture(scope="module")
def empty_results(spark, empty_corpus):
    """Run the jobs concurrently on the empty corpus, since each leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return {
            job: pool.submit(lambda job_fn: job_fn(spark, empty_corpus).collect(), job)
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_produces_empty_output(empty_results, job):
    assert empty_results[job].result() == []


def test_each_stage_removes_its_injected_cases(spark, tmp_path):
    # "grumblox" is a made-up insult.
    toxic_docs = [
        (n, f"{generate_text(n, 40)} grumblox {generate_text(-n, 20)} Grumblox!")
        for n in range(1000, 1040)
    ]
    clean_docs = [(n, generate_text(n, 60)) for n in range(1100, 1200)]
    original_text = clean_docs[0][1]
    benchmark_question = generate_text(7000, 15)
    injected_docs = [
        (2000, original_text),
        (2001, f"{generate_text(2001, 16)}\n{original_text}"),
        (2002, original_text.replace("\n", " ").replace("S", "s")),
        (2003, f"{generate_text(2003, 30)} {benchmark_question}"),
        (2004, f"{generate_text(2004, 300)} grumblox"),
    ]
    data_dir = write_corpus(
        tmp_path,
        [*make_edge_case_documents(), *toxic_docs, *clean_docs, *injected_docs],
        [(1, benchmark_question)],
    )
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id < 1100)}
        for doc_id, _ in [*toxic_docs, *clean_docs]
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")

    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    stage_outputs = [
        read_rows(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    remaining_ids = [
        {row["doc_id"] for row in rows} & set(range(1000, 3000))
        for rows in stage_outputs
    ]
    final_docs = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in stage_outputs[-1]
    }

    assert [ids - dict(clean_docs).keys() for ids in remaining_ids] == [
        {2000, 2001, 2002, 2003},
        {2001, 2002, 2003},
        {2001, 2003},
        {2001},
    ]
    assert all(
        final_docs[doc_id] == (text, len(text))
        for doc_id, text in [*clean_docs, (2001, generate_text(2001, 16))]
    )
    assert all(
        [*rows[0]] == pq.read_schema(tmp_path / "documents.parquet").names
        for rows in stage_outputs
    )
    assert len(result) == len(stage_outputs[-1]) and all(
        row.round_trip for row in result
    )
