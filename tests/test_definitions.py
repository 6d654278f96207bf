"""Test that every query with a SQL definition returns the same rows as that SQL.

Also check that every query has its documented schema, handles empty tables, and uses no cross join in any step.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from claimgraph.definitions import get_all_queries, get_sql_definition
from claimgraph.schema import CLAIMS_SCHEMA, KEY_COLUMNS
from claimgraph.session import settings_applied
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, run_duckdb_query

QUERIES = get_all_queries()
SCENARIOS = {"sample": {}, "awkward": LARGE_SCALE_SETTINGS, "empty": {}}
CASES = [
    (name, data)
    for data in SCENARIOS
    for name in QUERIES
    if data == "empty" or get_sql_definition(QUERIES[name])
]


def get_documented_schema(query_name):
    catalog_lines = (
        (Path(__file__).parents[1] / "docs/queries.md").read_text().splitlines()
    )
    ddl = (
        next(line for line in catalog_lines if line.startswith(f"| `{query_name}` |"))
        .split("|")[-2]
        .strip()
        .strip("`")
    )
    return ddl.replace("CLAIM", CLAIMS_SCHEMA).replace(
        "KEY", ", ".join(f"{key} string" for key in KEY_COLUMNS)
    )


def assert_no_cross_join(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.fixture(scope="module")
def checked_writes():
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_no_cross_join(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, checked_writes):
    """Run the selected cases concurrently in separate sessions, since a single case leaves most cores idle."""
    data_dirs = {data: request.getfixturevalue(f"{data}_dir") for data in SCENARIOS}

    def run_case(name, data):
        session = spark.newSession()
        with settings_applied(session, SCENARIOS[data]):
            result_df = QUERIES[name](session, data_dirs[data])
            assert_no_cross_join(result_df)
            return result_df.dtypes, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query(request, outcomes, name, data):
    dtypes, rows = outcomes[name, data].result()
    assert ", ".join(map(" ".join, dtypes)) == get_documented_schema(name)
    if sql := get_sql_definition(QUERIES[name]):
        expected_columns, expected_rows = run_duckdb_query(
            sql, request.getfixturevalue(f"{data}_dir")
        )
        assert expected_rows or data == "empty"
        assert list(dict(dtypes)) == expected_columns
        assert_same_rows(rows, expected_rows)
    else:
        # Exclude disk_bytes because even an empty table occupies some database pages.
        values = [
            value
            for row in rows
            for column, value in row.asDict().items()
            if column != "disk_bytes"
        ]
        assert not any(value for value in values if not isinstance(value, str))
