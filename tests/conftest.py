"""Spark session and data directory fixtures shared by all tests."""

import pytest
from hypothesis import HealthCheck, settings

from shortlist.session import build_session
from tests.builders import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # On tiny tables the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small tables with nulls, duplicates, ties, non-finite numbers and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
