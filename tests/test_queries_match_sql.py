"""Test that every query with a reference SQL statement returns the same rows as that statement.

Queries run on the sample tables and on synthetic edge-case tables. The edge-case runs disable automatic
broadcast joins so that every join uses the strategy it would use at scale.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fiberbooks.catalog import get_named_queries
from fiberbooks.statements import has_sql, load_sql
from tests.awkward import EdgeCaseTables
from tests.builders import get_physical_plan
from tests.compare import assert_matches_sql

QUERIES = {name: query for name, query in get_named_queries().items() if has_sql(name)}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def runs(request, spark, data_root, tmp_path_factory):
    """Yield the data directory and a future per selected query. Small queries mostly wait, so run them concurrently."""
    session = spark.newSession()
    data_dir = str(data_root / "sf0.01")
    if request.param == "awkward":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        data_dir = EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward"))

    def run_query(name):
        result = QUERIES[name](session, data_dir)
        return result.toArrow(), get_physical_plan(result)

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(run_query, name) for name in QUERIES if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(runs, name):
    data_dir, futures = runs
    result, plan = futures[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, load_sql(name), data_dir)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
