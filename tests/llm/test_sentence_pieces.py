"""Tests for the suffix-array encoder and the decoder against the SentencePiece library."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shortlist.llm import jobs, piece_lattice
from shortlist.llm.piece_lattice import Segmenter
from shortlist.llm.piece_model import PieceModel
from shortlist.llm.sentence_pieces import SentencePieceTokenizer
from shortlist.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    get_tokenizer_path,
)
from tests.support import read_rows, get_sample_dir

PieceType = ModelProto.SentencePiece


@pytest.fixture(scope="module")
def content():
    return get_tokenizer_path(jobs.PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


def generate_random_texts(alphabet, count=300):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(count)]


def make_tiny_model(model_type, *extra_pieces):
    """Return a tiny serialized model with no byte fallback and one piece spanning two words."""
    model = ModelProto(trainer_spec=TrainerSpec(model_type=model_type))
    model.pieces.add(piece="<unk>", type=PieceType.UNKNOWN)
    scores = {
        "▁": -3,
        "a": -2,
        "b": -2.5,
        "aa": -4,
        "ab": -3.25,
        "▁a": -2.75,
        "bab": -1,
        "b▁a": -3.5,
    }
    model.pieces.extend(
        [
            *(PieceType(piece=text, score=score) for text, score in scores.items()),
            *extra_pieces,
        ]
    )
    return model.SerializeToString()


def test_encoding_matches_library_and_round_trips_on_edge_cases(
    spark, odd_corpus, library
):
    actual = jobs.encode_sentence_pieces(spark, odd_corpus).collect()
    expected = [
        (doc_id, tuple(library.encode(text or "")))
        for doc_id, text in make_edge_case_documents()
    ]
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == Counter(expected)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in actual)


def test_encoding_matches_library_on_sample_data(spark, library):
    data_dir = get_sample_dir("sf0.001")
    actual = {
        row.doc_id: row.ids
        for row in jobs.encode_sentence_pieces(spark, data_dir).collect()
    }
    rows = read_rows(f"{data_dir}/documents.parquet")
    assert actual == {row["doc_id"]: library.encode(row["text"]) for row in rows}


@pytest.mark.parametrize(
    "kind", [TrainerSpec.BPE, TrainerSpec.UNIGRAM], ids=["bpe", "unigram"]
)
def test_ties_unknown_runs_and_cross_word_pieces_match_library(spark, kind):
    texts = generate_random_texts("aaabb  x?")
    library = SentencePieceProcessor(model_proto=make_tiny_model(kind))
    tokenizer = SentencePieceTokenizer(make_tiny_model(kind))
    encoded_df = documents(spark, [*enumerate(texts)]).select(
        "doc_id", tokenizer.encode().alias("ids")
    )
    actual = sorted(encoded_df.select("*", tokenizer.decode()).collect())
    assert [row[1:] for row in actual] == [
        (ids, library.decode(ids)) for ids in library.encode(texts)
    ]


def test_finds_pieces_across_index_section_boundaries(content, library, monkeypatch):
    monkeypatch.setattr(piece_lattice, "SECTION", 997)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        " " * 100,
        "-" * 333,
        *generate_random_texts("  ▁--==.eers\n"),
    ]
    model = PieceModel(content)
    actual = Segmenter(model)(model.normalized(pa.array(texts)))
    assert actual.as_lists().to_pylist() == library.encode(texts)


def test_pair_cache_collisions_do_not_affect_encoding(content, library, monkeypatch):
    monkeypatch.setattr(piece_lattice, "_VERDICT_SLOTS", 7)
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 300)]
    model = PieceModel(content)
    segmenter = Segmenter(model)
    for batch in (texts, texts[::-1]):
        actual = segmenter(model.normalized(pa.array(batch)))
        assert actual.as_lists().to_pylist() == library.encode(batch)


def test_decoding_matches_library_on_arbitrary_ids(spark, content, library):
    rng = random.Random(0)
    ids = [0, 35, 100, 0xC3 + 3, 0xA9 + 3, 0xE2 + 3, 259, 264, 500, 28705]
    id_sequences = [[1, *rng.choices(ids, k=rng.randrange(8)), 2] for _ in range(300)]
    df = create_local_dataframe(
        spark, zip([*id_sequences, None, [None, 264], [-5, 10**6]]), "ids array<int>"
    )
    actual = [
        text
        for (text,) in df.select(SentencePieceTokenizer(content).decode()).collect()
    ]
    assert actual == [*library.decode(id_sequences), None, "a", library.decode([0, 0])]


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(
            make_tiny_model(
                TrainerSpec.BPE, PieceType(piece="<mask>", type=PieceType.USER_DEFINED)
            )
        )
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(make_tiny_model(TrainerSpec.CHAR))
