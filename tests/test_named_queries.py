"""Test named queries against their reference SQL and on empty tables."""

import importlib
import importlib.util
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from farehouse.plans.catalog import discover_queries
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def row_counts(request, spark, data_root, awkward_dir, empty_dir):
    """Run the checks for all selected tests concurrently, since small queries leave most cores idle."""
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def check_query(name: str, data: str) -> int:
        session = spark.newSession()
        if data == "awkward":
            for key, value in (
                CLUSTER_LIKE_CONF | {"spark.sql.session.timeZone": "America/St_Johns"}
            ).items():
                session.conf.set(key, value)
        result = QUERIES[name](session, data_dirs[data])
        return (
            len(result.collect())
            if data == "empty"
            else assert_matches_sql(result, get_reference_sql(name), data_dirs[data])
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "row_counts" in item.fixturenames
    ]
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(check_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query_matches_reference_sql(row_counts, name, data):
    """The edge-case dataset is queried with cluster-like settings and a different session time zone."""
    assert row_counts[name, data].result() > 0


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_query_returns_no_rows_for_empty_tables(row_counts, name, data):
    assert row_counts[name, data].result() == 0
