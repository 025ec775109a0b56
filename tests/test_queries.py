"""Test each query against its reference SQL on ordinary tables, edge-case tables with hot keys, and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from loadbay.queries.catalog import discover_queries, get_reference_sql
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import write_tables

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def setups(spark, strained, data_root, odd_dir, tmp_path_factory) -> dict[str, tuple]:
    return {
        "ordinary": (spark, str(data_root / "sf0.001")),
        "odd": (strained, odd_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def results(request, setups) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since a single query on so few rows leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                lambda name, tables: QUERIES[name](*setups[tables]).toArrow(), **case
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["odd", "ordinary", "empty"])
def test_query_matches_reference_sql(name, tables, setups, results):
    result = results[name, tables].result()
    if reference_sql := get_reference_sql(QUERIES[name]):
        assert_same_table(result, run_sql(reference_sql, setups[tables][1]))
    if tables != "ordinary":
        assert (result.num_rows == 0) == (tables == "empty")
