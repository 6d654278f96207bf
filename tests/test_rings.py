"""Tests for monthly cycle detection in a graph that is too large to broadcast."""

from claimgraph.graph.rings import monthly_cycles
from tests.support import make_claim, make_df, generate_claims, stage_metrics


def test_prunes_dead_end_edges_before_shuffle(spark, as_if_huge):
    edge_claims = [make_claim(*edge) for edge in ("AB", "BA", "CD", "DE", "EC", "AA")]
    with stage_metrics(spark) as get_metric:
        cycles_df = monthly_cycles(
            generate_claims(spark, 300).union(make_df(spark, edge_claims)), max_length=3
        )
        assert sorted("".join(row.members) for row in cycles_df.collect()) == [
            "AB",
            "CDE",
        ]
        assert sum(get_metric("shuffleWriteRecords")) < 4500
