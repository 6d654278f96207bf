"""Tests for per-iteration task and shuffle cost when the graph is too large to broadcast."""

from claimgraph.operators.joins import FanOutTable
from claimgraph.session import settings_applied
from tests.support import stage_metrics


def test_iteration_uses_few_tasks_and_shuffles_only_probe_side(spark):
    num_cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(25 * num_cores),
    }
    with settings_applied(spark, settings):
        edge_table = FanOutTable(
            spark.range(5000).selectExpr("id % 100 AS node", "id AS next"),
            "node",
            resident=True,
        )
        probe_df = spark.range(100).selectExpr("id % 50 AS node").distinct()
        assert edge_table.expand(probe_df).count() == 2500
        with stage_metrics(spark) as get_metric:
            assert edge_table.expand(probe_df).count() == 2500
            assert max(get_metric("numCompleteTasks")) <= 2 * num_cores
            assert sum(get_metric("shuffleWriteRecords")) < 1000
