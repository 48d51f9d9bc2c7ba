"""Test that every query with a reference SQL statement returns exactly the same result as that statement."""

import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from rollbook.queries import catalog, sql
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_table,
    get_physical_plan,
    run_reference_sql,
)

QUERIES_WITH_SQL = [name for name in catalog() if name in sql.names()]
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|Broadcast|EvalPython|InPandas|InArrow|collect_list|collect_set"
)


def run_queries(request, spark, data_dir):
    """Run the selected tests' queries concurrently, because such small jobs leave most cores idle.

    Return each query's result as a completed future, plus the physical plans of all DataFrames written or returned.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in selected_tests
        if "name" in item.fixturenames
    )
    plans = []
    original_init = DataFrameWriter.__init__

    def init_and_record_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    def run_query(name):
        df = catalog()[name](spark, data_dir)
        plans.append(get_physical_plan(df))
        return df.toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "__init__", init_and_record_plan)
        results = {name: pool.submit(run_query, name) for name in names or catalog()}
    return SimpleNamespace(folder=data_dir, results=results, plans=plans)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_messy(request, spark, messy_dir, configured):
    with configured(CLUSTER_LIKE_SETTINGS):
        return run_queries(request, spark, messy_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir, configured):
    with configured(CLUSTER_LIKE_SETTINGS):
        return run_queries(request, spark, empty_dir)


def assert_matches_reference_sql(run, name):
    expected = run_reference_sql(run.folder, name)
    assert expected.num_rows > 0
    assert_same_table(run.results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_census(on_sample, name):
    assert_matches_reference_sql(on_sample, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_messy_census_with_cluster_settings(on_messy, name):
    assert_matches_reference_sql(on_messy, name)


@pytest.mark.parametrize("name", catalog())
def test_query_handles_empty_tables(on_empty, name):
    result = on_empty.results[name].result()
    if name in QUERIES_WITH_SQL:
        assert_same_table(result, run_reference_sql(on_empty.folder, name))
    elif name == "retention_regression":
        assert (
            result.drop_columns("term").to_pylist()
            == [{"coefficient": None, "n": 0}] * 7
        )
    else:
        assert result.num_rows == 0
