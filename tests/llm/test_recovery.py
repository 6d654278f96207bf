"""Test that corpus queries return the same rows when shuffle output is repeatedly lost, simulating executor loss."""

import pytest

from claimgraph.llm import queries
from claimgraph.llm.__main__ import main
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", ["near_duplicate_components", "stored_token_ids"])
def test_query_recovers_from_executor_loss(request, spark, data_root, tmp_path, name):
    data_dir = str(data_root / "sf0.001")
    main([name, data_dir, str(tmp_path / "undisturbed")])
    expected = spark.read.parquet(str(tmp_path / "undisturbed")).collect()
    request.getfixturevalue("losing_executors")
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)
