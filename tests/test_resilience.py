"""Tests that results stay exact under simulated executor loss, which repeatedly drops shuffle output and cached data."""

import pytest

from claimgraph.definitions import get_all_queries, get_sql_definition
from tests.support import assert_same_rows, run_duckdb_query


@pytest.mark.parametrize(
    "name",
    [
        "upsert_claim_feed",
        "load_progress",
        "provider_communities",
        "shortest_paths",
        "stream_procedure_spending",
    ],
)
def test_query_tolerates_executor_loss(
    spark, awkward_dir, as_if_huge, losing_executors, name
):
    query = get_all_queries()[name]
    assert_same_rows(
        query(spark, awkward_dir),
        run_duckdb_query(get_sql_definition(query), awkward_dir)[1],
    )
