"""Fixtures shared by the corpus tests."""

import pytest

from shortlist.llm import groups
from tests.llm.corpora import make_edge_case_documents, generate_text, write_corpus
from tests.support import override_hot_key_threshold, session_setting


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write edge-case documents with long, short, empty, null and duplicate benchmark items."""
    items = [
        (10, generate_text(100, 25)),
        (9, generate_text(100, 12)),
        (9, generate_text(100, 12)),
        (2, "two, WORDS!"),
    ]
    items += [
        (3, None),
        (4, "..."),
        (None, generate_text(91, 11)),
        (5, generate_text(999, 30)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), make_edge_case_documents(), items
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture
def like_a_large_corpus(spark, monkeypatch):
    """Simulate a large corpus by disabling broadcast joins and lowering the hot key threshold."""
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ), override_hot_key_threshold(spark, 3):
        yield
