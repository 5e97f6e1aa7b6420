"""Run every built-in query on typical, edge-case, uniform and empty tables, and compare with any reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest

from lendscope.queries.catalog import all_queries
from lendscope.queries.sql import expected_results_sql
from tests.awkward_tables import awkward_tables, uniform_tables, write_tables
from tests.support import assert_same_table, get_physical_plan, run_sql

QUERIES = all_queries()
EXPECTED = expected_results_sql()
SYNTHETIC_TABLE_FACTORIES = {
    "awkward": awkward_tables,
    "uniform": uniform_tables,
    "empty": dict,
}


class QueryRuns(NamedTuple):
    data_dir: Path
    results: dict[str, Future]


@pytest.fixture(scope="module", params=["sf0.01", *SYNTHETIC_TABLE_FACTORIES])
def runs(
    request, spark, strained_spark, data_root, tmp_path_factory
) -> Iterator[QueryRuns]:
    """Run the selected queries in a thread pool, since a single query on tables this small leaves most cores idle."""
    if request.param in SYNTHETIC_TABLE_FACTORIES:
        data_dir = write_tables(
            tmp_path_factory.mktemp(request.param),
            SYNTHETIC_TABLE_FACTORIES[request.param](),
        )
    else:
        data_dir = data_root / request.param
    session = strained_spark if request.param == "awkward" else spark

    def run_query(name: str) -> tuple:
        result_df = QUERIES[name](session, str(data_dir))
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    query_names = [
        params["name"] for params in selected_params if params["runs"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield QueryRuns(
        data_dir, {name: pool.submit(run_query, name) for name in query_names}
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(runs, name):
    result, plan = runs.results[name].result()
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan
    if name in EXPECTED:
        assert_same_table(result, run_sql(EXPECTED[name], runs.data_dir))


def test_every_sql_file_has_matching_query():
    assert EXPECTED.keys() <= QUERIES.keys()
