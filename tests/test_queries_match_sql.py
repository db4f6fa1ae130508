"""Verify that each query with reference SQL matches the result of running that SQL in DuckDB."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from buycast.catalog import discover_queries
from tests.support import assert_matches_sql

WITH_SQL = {
    name: (query, statement)
    for name, query in discover_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since each spends most of its time waiting on Spark."""
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = request.getfixturevalue("sample_dir")

    def compare_results(name, tables):
        query, statement = WITH_SQL[name]
        assert_matches_sql(
            query(spark.newSession(), data_dirs[tables]), statement, data_dirs[tables]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [case for case in cases if case["tables"] in data_dirs]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare_results, **case)
            for case in cases
        }


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    request.getfixturevalue(f"{tables}_dir")
    comparisons[name, tables].result()
