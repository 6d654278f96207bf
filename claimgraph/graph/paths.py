"""Path enumeration and shortest paths from given source providers in the referral network."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import all_non_empty
from claimgraph.graph.network import ReferralNetwork
from claimgraph.graph.traversal import breadth_first_search, bellman_ford
from claimgraph.operators.iteration import iterate
from claimgraph.operators.joins import FanOutTable
from claimgraph.scratch import materialize, create_snapshot

PATH_SEPARATOR = ">"


def find_simple_paths(
    edges: DataFrame, sources: DataFrame, max_depth: int = 3
) -> DataFrame:
    """Return every simple path of up to ``max_depth`` edges from a source, with the minimum ``paid`` along it."""
    out_edges = FanOutTable(edges.select("from_npi", "to_npi", "paid"), "from_npi")
    frontier = sources.selectExpr(
        "npi AS from_npi", "array(npi) AS route", "NULL AS weakest_paid"
    )
    paths_by_depth = []
    for depth in range(1, max_depth + 1):
        frontier = (
            out_edges.expand(frontier)
            .where("NOT array_contains(route, to_npi)")
            .selectExpr(
                "to_npi AS from_npi",
                "array_append(route, to_npi) AS route",
                "least(weakest_paid, paid) AS weakest_paid",
            )
        )
        if depth < max_depth:
            # All paths through a hub are produced by one task; repartition to avoid skew in the next expansion.
            frontier = materialize(frontier.repartition("route"))
        paths_by_depth.append(frontier)
    return reduce(DataFrame.union, paths_by_depth).select(
        F.get("route", 0).alias("source_npi"),
        F.col("from_npi").alias("target_npi"),
        (F.size("route") - 1).alias("depth"),
        F.array_join("route", PATH_SEPARATOR).alias("path"),
        "weakest_paid",
    )


def compute_hop_distances(
    network: ReferralNetwork, sources: DataFrame, max_hops: int = 20
) -> DataFrame:
    """Compute the minimum hop count from each source to every other provider reachable within ``max_hops``."""
    source_lanes, visited = breadth_first_search(
        network, network.links, sources, max_hops
    )
    reached = network.named(visited.where("hops > 0"), target_npi="node").join(
        source_lanes, "block"
    )
    return reached.where("bit_get(lanes, lane) = 1").selectExpr(
        "source_npi", "target_npi", "hops AS distance"
    )


def compute_weighted_distances(
    network: ReferralNetwork, sources: DataFrame, cost: Column, max_hops: int = 20
) -> DataFrame:
    """Compute the minimum cost from each source to every other provider, over paths of at most ``max_hops`` edges.

    ``cost`` is a non-negative expression over the columns of ``network.links``.
    """
    reached = bellman_ford(
        network, network.links.withColumn("cost", cost), sources, max_hops
    ).where("source != node")
    return network.named(
        reached.select("source_npi", "node", "distance"), target_npi="node"
    )


def find_case_connections(network: ReferralNetwork, watchlist: DataFrame) -> DataFrame:
    """Return the undirected distance and the first shortest path in NPI order for each provider pair in a case."""
    members = (
        watchlist.where(F.col("case_id").isNotNull() & all_non_empty("npi"))
        .select("case_id", "npi")
        .distinct()
    )
    pairs = materialize(
        members.toDF("case_id", "npi_a")
        .join(members.toDF("case_id", "npi_b"), "case_id")
        .where("npi_a < npi_b")
    )
    undirected_edges = network.undirected.ties.toDF("src", "dst")
    source_lanes, visited = breadth_first_search(
        network, undirected_edges, pairs.selectExpr("npi_b AS npi")
    )
    # Each provider's distance from the second provider of a pair (npi_b).
    distances_to_target = FanOutTable(
        visited.join(network.providers, "node"), "block", "node"
    )
    pair_cols = ["npi_a", "npi_b", "block", "lane", "distance"]
    start_nodes = (
        pairs.select("npi_a", "npi_b")
        .distinct()
        .join(source_lanes.withColumnRenamed("source_npi", "npi_b"), "npi_b")
        .join(network.providers.toDF("npi_a", "node"), "npi_a")
    )
    initial_paths = create_snapshot(
        distances_to_target.expand(start_nodes)
        .where("bit_get(lanes, lane) = 1")
        .withColumn("distance", F.col("hops"))
        .selectExpr(*pair_cols, "node", "array(npi) AS route"),
        longest=F.max("distance"),
    )

    def extend_paths(state: DataFrame) -> DataFrame:
        """Extend each path to the smallest neighbour one hop closer to its target; complete paths are unchanged."""
        return (
            distances_to_target.expand(network.undirected.send(state))
            .where(
                "bit_get(lanes, lane) = 1 AND hops = greatest(distance - size(route), 0)"
            )
            .groupBy(*pair_cols, "route")
            .agg(F.min("node").alias("node"), F.min("npi").alias("npi"))
            .selectExpr(*pair_cols, "node", "array_union(route, array(npi)) AS route")
        )

    shortest_paths = iterate(
        initial_paths.rows,
        extend_paths,
        max_steps=initial_paths["longest"] or 0,
        steps_per_write=8,
    )
    path = F.array_join("route", PATH_SEPARATOR).alias("path")
    return pairs.join(shortest_paths, ["npi_a", "npi_b"], "left").select(
        *pairs.columns, "distance", path
    )
