"""Community detection by modularity maximisation.

Label propagation produces the initial assignment. Three refinements follow, none of which can lower its modularity:
local moving of individual providers (Blondel et al., 2008), splitting of disconnected communities, and merging of
communities while the modularity gain is large enough.

A community's *volume* is the sum of its members' degrees; ``total_volume`` is the volume of the whole network.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.graph.communities import propagate_labels
from claimgraph.graph.components import (
    find_component_representatives,
    resolve_representatives,
    label_groups_by_min_npi,
)
from claimgraph.graph.network import AdjacencyGraph, ReferralNetwork
from claimgraph.operators.joins import LookupTable
from claimgraph.scratch import Snapshot, materialize, create_snapshot

# Individual merge gains are small in a large network, so merging also continues while their sum exceeds this value.
_MIN_MODULARITY_GAIN = 0.01


def maximize_modularity(
    network: ReferralNetwork, move_passes: int = 4, tolerance: float = 0.001
) -> DataFrame:
    """Return each provider's ``community``, labelled by its smallest NPI, and the overall ``modularity``.

    Every community is connected, and merging any two would not raise the modularity by more than ``tolerance``.
    """
    graph = network.undirected
    total_volume = graph.ties.count()
    if not total_volume:
        return network.providers.selectExpr(
            "npi", "npi AS community", "0D AS modularity"
        )
    labels = _run_local_moving(
        graph, propagate_labels(graph), total_volume, move_passes
    )
    internal_edges = (
        graph.send(labels)
        .join(labels, ["node", "community"], "left_semi")
        .where("node <= neighbor")
    )
    representatives = find_component_representatives(
        AdjacencyGraph(internal_edges.selectExpr("node AS src", "neighbor AS dst"))
    )
    contracted = _contract_graph(
        graph.ties.withColumn("weight", F.lit(1)), representatives
    )
    merge_mappings, modularity = _merge_communities(contracted, total_volume, tolerance)
    communities = label_groups_by_min_npi(
        network, resolve_representatives([representatives, *merge_mappings])
    )
    return communities.select(
        "npi",
        F.col("component").alias("community"),
        F.lit(modularity).alias("modularity"),
    )


def _run_local_moving(
    graph: AdjacencyGraph, labels: DataFrame, total_volume: int, num_passes: int
) -> DataFrame:
    """Move providers to the neighbouring community with the highest gain, and return the best assignment seen.

    Only a hash-selected half of the nodes, different in each pass, may move, because neighbours that move
    simultaneously can swap communities indefinitely.
    """
    state = materialize(labels.join(graph.degrees, "node"))
    best_modularity, best_state = float("-inf"), state
    for pass_index in range(num_passes + 1):
        volumes = LookupTable(
            state.groupBy("community").agg(F.sum("neighbors").alias("volume")),
            expected=F.sum((F.col("volume") / total_volume) ** 2),
        )
        candidates = (
            graph.send(state.select("node", "community"), colocate=True)
            .groupBy("node", "community")
            .agg(
                F.expr("count_if(node != neighbor) AS ties"),
                F.expr("bool_or(node = neighbor) AS is_own"),
            )
            .join(state.select("node", "neighbors"), "node")
        )
        move_gain = F.expr(
            f"ties - neighbors / {total_volume} * (volume - if(is_own, neighbors, 0))"
        )
        candidates = volumes.join(candidates, "community").withColumn("pull", move_gain)
        is_eligible = F.expr(
            f"is_own OR pmod(xxhash64({pass_index // 2}, node), 2) = {pass_index % 2}"
        )
        next_state = create_snapshot(
            candidates.where(is_eligible)
            .groupBy("node", "neighbors")
            .agg(
                F.expr("max(struct(pull, is_own, community)).community AS community"),
                F.expr("sum(if(is_own, ties, 0)) AS ties_inside_before"),
            ),
            inside=F.sum("ties_inside_before"),
        )
        modularity = next_state["inside"] / total_volume - volumes.stored["expected"]
        if modularity > best_modularity:
            best_modularity, best_state = modularity, state
        state = next_state.rows
    return best_state.select("node", "community")


def _contract_graph(edges: DataFrame, representatives: DataFrame) -> Snapshot:
    """Sum edge weights per pair of community representatives. Intra-community edges become self-loops."""
    for endpoint in ("node", "neighbor"):
        edges = (
            edges.join(representatives.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    contracted_edges = edges.groupBy("node", "neighbor").agg(
        F.sum("weight").alias("weight")
    )
    return create_snapshot(
        contracted_edges, inside=F.expr("sum(if(node = neighbor, weight, 0))")
    )


def _merge_communities(
    graph: Snapshot, total_volume: int, tolerance: float
) -> tuple[list[DataFrame], float]:
    """Merge communities until convergence; return each pass's representative mapping and the final modularity."""
    merge_mappings = []
    while True:
        volume_shares = create_snapshot(
            graph.rows.groupBy("node").agg(
                (F.sum("weight") / total_volume).alias("share")
            ),
            expected=F.expr("sum(share * share)"),
        )
        candidates = create_snapshot(
            graph.rows.join(volume_shares.rows, "node")
            .join(volume_shares.rows.toDF("neighbor", "their_share"), "neighbor")
            .where("share < their_share OR (share = their_share AND node < neighbor)")
            .withColumn(
                "gain", F.expr(f"2 * (weight / {total_volume} - share * their_share)")
            )
            .where("gain > 0")
            .groupBy("node", "share")
            .agg(
                F.expr("max(gain) AS gain"),
                F.expr("max(struct(gain, neighbor)).neighbor AS leader"),
            ),
            is_settled=F.expr(
                f"count(*) = 0 OR (max(gain) <= {tolerance} AND sum(gain) <= {_MIN_MODULARITY_GAIN})"
            ),
        )
        if candidates["is_settled"]:
            return (
                merge_mappings,
                graph["inside"] / total_volume - volume_shares["expected"],
            )
        assignments = volume_shares.rows.join(
            _select_compatible_merges(candidates.rows), "node", "left"
        )
        merge_mappings.append(
            materialize(
                assignments.selectExpr("node", "coalesce(leader, node) AS leader")
            )
        )
        graph = _contract_graph(graph.rows, merge_mappings[-1])


def _select_compatible_merges(candidates: DataFrame) -> DataFrame:
    """Select candidate merges into a larger neighbour that can be applied together and still raise the modularity.

    A community is either a merge source or a merge target, whichever has the higher priority (``bid``, the gain per
    volume share). Sources with the same target incur a pairwise modularity penalty, so apart from the one with the
    highest priority, a source is accepted only if its gain exceeds its penalty against all the others.
    """
    candidates = candidates.withColumn(
        "bid", F.expr("struct(gain / share AS keenness, node)")
    )
    targets = candidates.groupBy("leader").agg(
        F.max("bid").alias("best_bid"), F.sum("share").alias("guest_share")
    )
    non_conflicting = (
        candidates.join(
            targets.selectExpr("leader AS node", "best_bid AS bid_received"),
            "node",
            "left",
        )
        .join(targets, "leader")
        .join(
            candidates.selectExpr("node AS leader", "bid AS host_bid"), "leader", "left"
        )
        .where(
            "coalesce(bid > bid_received, true) AND coalesce(best_bid > host_bid, true)"
        )
    )
    return non_conflicting.where(
        "bid = best_bid OR gain > 2 * share * (guest_share - share)"
    ).select("node", "leader")
