"""Per-provider structural metrics: degrees, triangle counts and reach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import is_referral, all_non_empty
from claimgraph.functions.money import sum_totals
from claimgraph.functions.numbers import ratio_or_zero
from claimgraph.graph.network import ReferralNetwork
from claimgraph.scratch import materialize


def degrees(pairs: DataFrame) -> DataFrame:
    """Compute each provider's in-degree, out-degree, mutual partner count and referral paid totals by direction."""
    endpoints = pairs.selectExpr(
        "stack(2, from_npi, to_npi, true, to_npi, from_npi, false) AS (npi, partner, bills)",
        "paid",
    )
    is_referral_edge = is_referral("npi", "partner")
    partners = (
        endpoints.where(all_non_empty("npi"))
        .groupBy("npi", "partner")
        .agg(
            F.max(F.when(is_referral_edge & F.col("bills"), F.col("paid"))).alias(
                "sent"
            ),
            F.max(F.when(is_referral_edge & ~F.col("bills"), F.col("paid"))).alias(
                "received"
            ),
        )
    )
    return partners.groupBy("npi").agg(
        F.count("sent").alias("out_degree"),
        F.count("received").alias("in_degree"),
        F.expr("count(sent, received)").alias("mutual_partners"),
        sum_totals("sent").alias("out_paid"),
        sum_totals("received").alias("in_paid"),
    )


def triangles(network: ReferralNetwork) -> DataFrame:
    """Compute each provider's exact triangle count and local clustering coefficient.

    Each edge is oriented towards its higher-degree endpoint (Schank and Wagner, 2005). With m edges, this bounds
    every out-degree by sqrt(2m) and leaves hubs with very few outgoing edges. Each triangle is then found once by
    intersecting two adjacency lists.
    """
    node_degrees = materialize(network.undirected.degrees)
    oriented_adjacency = materialize(
        network.undirected.ties.join(node_degrees, "node")
        .join(node_degrees.toDF("neighbor", "their_neighbors"), "neighbor")
        .where(
            "neighbors < their_neighbors OR (neighbors = their_neighbors AND node < neighbor)"
        )
        .groupBy("node")
        .agg(F.collect_list("neighbor").alias("above"))
    )
    triangle_counts = (
        oriented_adjacency.where(F.size("above") > 1)
        .withColumn("second", F.explode("above"))
        .join(oriented_adjacency.toDF("second", "above_second"), "second")
        .select(
            "node",
            "second",
            F.explode(F.array_intersect("above", "above_second")).alias("third"),
        )
        .select(F.explode(F.array("node", "second", "third")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("triangles"))
    )
    max_triangles = F.col("neighbors") * (F.col("neighbors") - 1.0) / 2
    provider_stats = network.named(
        node_degrees.join(triangle_counts, "node", "left").fillna({"triangles": 0}),
        npi="node",
    )
    return provider_stats.withColumn(
        "clustering", ratio_or_zero(F.col("triangles"), max_triangles)
    )


def estimate_reach(
    network: ReferralNetwork, max_hops: int = 3, precision_bits: int = 10
) -> DataFrame:
    """Estimate the number of other providers within ``max_hops`` undirected hops of each provider.

    Neighbourhoods that pass through a hub are too large to enumerate, so nodes propagate HyperLogLog sketches
    instead (Boldi et al., 2011). The default precision has a standard error of about 3%.
    """
    neighbor_count = F.expr("count(*) - 1 AS neighbors")
    graph = network.undirected
    sketches = graph.closed.groupBy("node").agg(
        F.hll_sketch_agg("neighbor", precision_bits).alias("sketch"), neighbor_count
    )
    for _ in range(max_hops - 1):
        messages = graph.send(sketches.select("node", "sketch"))
        sketches = messages.groupBy("node").agg(
            F.hll_union_agg("sketch").alias("sketch"), neighbor_count
        )
    reach = F.greatest(F.hll_sketch_estimate("sketch") - 1, "neighbors")
    return network.named(
        sketches.select("node", "neighbors", reach.alias("reach")), npi="node"
    )
