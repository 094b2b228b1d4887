"""Check that every plan with reference SQL returns the same rows as that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from shortlist.operators.skew import MAX_GROUP_ROWS_SETTING
from shortlist.plans.catalog import discover_plans
from tests.support import assert_same_rows, run_sql, get_sample_dir

PLANS = discover_plans()


def get_reference_sql(name):
    module_name = f"{PLANS[name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), name.upper(), None
    )


REFERENCE_SQL = {name: sql for name in PLANS if (sql := get_reference_sql(name))}


@pytest.fixture(scope="module")
def setups(spark, odd_dir):
    """Map each dataset to its Spark session and data directory.

    The edge-case ("odd") session lowers the skew threshold so that many keys count as hot,
    and disables automatic broadcasts so that joins shuffle.
    """
    skew_session = spark.newSession()
    skew_session.conf.set(MAX_GROUP_ROWS_SETTING, 20)
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return {
        "sample": (spark, get_sample_dir("sf0.001")),
        "odd": (skew_session, odd_dir),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    items = [
        item
        for item in request.session.items
        if item.function is test_plan_matches_its_sql
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]

    def run_plan(name, tables):
        return PLANS[name](*setups[tables]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_plan, *case) for case in cases}


def test_discovers_reference_sql():
    assert len(REFERENCE_SQL) >= 46


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_plan_matches_its_sql(results, setups, name, tables):
    # This case needs a looser tolerance: it averages centred values of up to 2**31,
    # which cancel out and leave only floating-point rounding error.
    abs_tol = 1e-6 if (name, tables) == ("prepared_feature_profile", "odd") else 1e-9
    _, data_dir = setups[tables]
    assert_same_rows(
        results[name, tables].result(), run_sql(REFERENCE_SQL[name], data_dir), abs_tol
    )
