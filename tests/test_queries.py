"""Test that each built-in query matches its reference SQL on dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from telemark.queries import get_sql_statements
from telemark.queries.index import QUERIES
from telemark.sources.schemas import INPUT_COLUMNS
from telemark.sources.telemetry import table_path
from tests.support import make_arrow_table, assert_same_rows, run_sql

STATEMENTS = get_sql_statements()
QUERIES_REQUIRING_ROWS = {"training_data_snapshot"}
PYTHON_UDF_QUERIES = {"robust_latency_baseline"}
CARTESIAN_JOIN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_OPERATORS = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "MapInPandas",
    "FlatMapGroupsInPandas",
)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in INPUT_COLUMNS:
        pq.write_table(make_arrow_table(table, []), table_path(folder, table))
    return folder


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Submit the selected cases to a thread pool up front, since each mostly waits on Spark."""

    def run_query(name: str, folder: str):
        result = QUERIES[name](spark, folder)
        return result._jdf.queryExecution().executedPlan().toString(), result.collect()

    selected = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["dirty_folder", "empty_folder"])
def test_query(request, outcomes, name, tables):
    if tables == "empty_folder" and name in QUERIES_REQUIRING_ROWS:
        with pytest.raises(ValueError, match="no question and answer pairs"):
            outcomes[name, tables].result()
        return
    plan, rows = outcomes[name, tables].result()

    assert rows or tables == "empty_folder"
    assert not any(operator in plan for operator in CARTESIAN_JOIN_OPERATORS)
    assert name in PYTHON_UDF_QUERIES or not any(
        operator in plan for operator in PYTHON_OPERATORS
    )
    if name in STATEMENTS:
        columns, expected = run_sql(request.getfixturevalue(tables), STATEMENTS[name])
        assert_same_rows(
            ([row[column] for column in columns] for row in rows), expected
        )


def test_every_sql_statement_has_a_registered_query():
    assert STATEMENTS.keys() <= QUERIES.keys()
