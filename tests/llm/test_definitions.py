import duckdb
import pytest

from claimgraph.definitions import get_sql_definition
from claimgraph.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.best_inner_products,
        queries.near_duplicate_components,
    ],
)
def test_query_matches_sql_definition(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(get_sql_definition(query))
        actual = query(spark, sample_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
