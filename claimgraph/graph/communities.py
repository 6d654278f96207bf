"""Referral community detection by label propagation, and payment flows within and between communities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.money import sum_totals
from claimgraph.graph.network import AdjacencyGraph, ReferralNetwork
from claimgraph.operators.iteration import iterate
from claimgraph.operators.joins import LookupTable
from claimgraph.scratch import materialize


def propagate_labels(graph: AdjacencyGraph, iterations: int = 5) -> DataFrame:
    """Assign each node a ``community`` using synchronous label propagation (Raghavan et al., 2007).

    A node takes the most frequent label among its neighbors and itself. Ties go to the smallest label, so the
    result does not depend on partitioning or timing.
    """

    def update_labels(labels_df: DataFrame) -> DataFrame:
        counts_df = (
            graph.send(labels_df, colocate=True).groupBy("node", "community").count()
        )
        return counts_df.groupBy("node").agg(
            F.expr("min(struct(-count, community)).community AS community")
        )

    # Each iteration takes several shuffles. Checkpoint every one so a lost executor does not recompute earlier ones.
    return iterate(
        graph.nodes.selectExpr("node", "node AS community"),
        update_labels,
        max_steps=iterations,
        steps_per_write=1,
    )


def detect_label_communities(network: ReferralNetwork) -> DataFrame:
    """Return each provider's ``npi`` and the NPI that labels its ``community``."""
    return materialize(
        network.named(
            propagate_labels(network.undirected), npi="node", community="community"
        )
    )


def summarize_community_flows(
    edges_df: DataFrame, communities_df: DataFrame
) -> DataFrame:
    """Return each community's member count and its internal, outgoing and incoming referral payments."""
    membership = LookupTable(communities_df)
    for npi_col, community_col in (("from_npi", "origin"), ("to_npi", "destination")):
        edges_df = membership.join(
            edges_df,
            npi_col,
            columns=[f"npi AS {npi_col}", f"community AS {community_col}"],
        )
    flows_df = edges_df.selectExpr(
        """stack(2, origin, if(origin = destination, 'internal', 'outgoing'),
                    destination, if(origin = destination, NULL, 'incoming')) AS (community, kind)""",
        "paid",
    )
    members_df = communities_df.selectExpr(
        "community", "'member' AS kind", "NULL AS paid"
    )
    flow_aggs = (
        sum_totals(F.when(F.col("kind") == kind, F.col("paid"))).alias(f"{kind}_paid")
        for kind in ("internal", "outgoing", "incoming")
    )
    return (
        flows_df.union(members_df)
        .groupBy("community")
        .agg(F.expr("count_if(kind = 'member') AS members"), *flow_aggs)
    )
