"""Connected and strongly connected components, exact for chains and cycles of any length.

Both algorithms rank nodes pseudo-randomly to avoid worst-case node ID orderings. ``xxhash64`` is one-to-one on 64-bit
integers, so a node's hash is a unique rank and can also be used in place of its ID.
"""

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.graph.network import AdjacencyGraph, ReferralNetwork
from claimgraph.operators.iteration import iterate
from claimgraph.operators.joins import (
    FanOutTable,
    LookupTable,
    lookup_join,
    with_group_aggregates,
)
from claimgraph.scratch import materialize
from claimgraph.session import get_max_group_rows

_HOPS_PER_ITERATION = 4


def connected_components(network: ReferralNetwork) -> DataFrame:
    """Return each provider's ``component``, labeled by its smallest NPI, and the ``component_size``."""
    return label_groups_by_min_npi(
        network, find_component_representatives(network.undirected)
    )


def find_component_representatives(graph: AdjacencyGraph) -> DataFrame:
    """Map each ``node`` to a representative ID (``leader``) that uniquely identifies its connected component.

    Uses randomized contraction (Bögeholz et al., 2020): each node picks the lowest-ranked node within a few hops, and
    the graph is contracted to those representatives. It shrinks severalfold per iteration, regardless of diameter.
    """
    mappings = []
    while not (mappings and graph.is_empty):
        mapping_df = graph.nodes.selectExpr("node", "node AS leader")
        representative = F.min_by(
            "leader", F.xxhash64(F.lit(len(mappings)), "leader")
        ).alias("leader")
        for _ in range(_HOPS_PER_ITERATION):
            mapping_df = graph.send(mapping_df).groupBy("node").agg(representative)
        mappings.append(mapping_df := materialize(mapping_df))
        graph = AdjacencyGraph(
            graph.ties.join(mapping_df.toDF("node", "src"), "node")
            .join(mapping_df.toDF("neighbor", "dst"), "neighbor")
            .where("src < dst")
        )
    return resolve_representatives(mappings)


def resolve_representatives(mappings: list[DataFrame]) -> DataFrame:
    """Compose successive ``node`` to ``leader`` mappings, joining the smallest (last) first.

    A representative that is missing from the next mapping is left unchanged.
    """

    def compose(later_df: DataFrame, earlier_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            earlier_df, later_df.toDF("leader", "final_leader"), "leader", how="left"
        )
        return joined_df.select(
            "node", F.coalesce("final_leader", "leader").alias("leader")
        )

    return materialize(reduce(compose, reversed(mappings)))


def label_groups_by_min_npi(
    network: ReferralNetwork, mapping_df: DataFrame
) -> DataFrame:
    """Label each group of nodes sharing a representative with its smallest NPI, and count its members."""
    groups_df = with_group_aggregates(
        mapping_df,
        ["leader"],
        F.min("node").alias("first"),
        F.count("*").alias("component_size"),
    )
    return network.named(groups_df.drop("leader"), npi="node", component="first")


def strongly_connected_components(network: ReferralNetwork) -> DataFrame:
    """Return each provider's strongly connected ``component``, labeled by its smallest NPI, and ``component_size``.

    Finds the minimum rank upstream and downstream of each node. If both belong to the same node, the two nodes share a
    component; this resolves the large ones. Otherwise the pair of ranks identifies a *region* that no component spans.
    Small regions are solved locally within tasks (Slota et al., 2014), and large ones go through another iteration.
    """
    max_task_rows = get_max_group_rows(network.providers.sparkSession)
    links = materialize(
        network.links.selectExpr("xxhash64(src) AS src", "xxhash64(dst) AS dst")
    )
    resolved_dfs = []
    while True:
        min_ranks_df = _propagate_best_ranks(links)
        resolved_dfs.append(
            min_ranks_df.where("upstream = downstream").select("node", "upstream")
        )
        unresolved = LookupTable(min_ranks_df.where("upstream != downstream"))
        region_cols = ["upstream", "downstream"]
        out_edges_df = unresolved.join(
            links, "src", columns=["node AS src", *region_cols]
        )
        region_edges_df = materialize(
            unresolved.join(
                out_edges_df, "dst", *region_cols, columns=["node AS dst", *region_cols]
            )
        )
        region_sizes = LookupTable(
            region_edges_df.groupBy(region_cols).count(),
            largest=F.max("count"),
            total=F.sum("count"),
        )
        edges_with_size_df = region_sizes.join(region_edges_df, *region_cols)
        size_stats = region_sizes.stored
        task_id = F.pmod(
            F.xxhash64(*region_cols),
            F.lit((size_stats["total"] or 0) // max_task_rows + 8),
        ).alias("task")
        small_regions_df = edges_with_size_df.where(
            F.col("count") <= max_task_rows
        ).select("src", "dst", task_id)
        resolved_dfs.append(
            small_regions_df.groupBy("task").applyInArrow(
                _find_scc_representatives, "node bigint, leader bigint"
            )
        )
        if (size_stats["largest"] or 0) <= max_task_rows:
            break
        links = materialize(
            edges_with_size_df.where(F.col("count") > max_task_rows).select(
                "src", "dst"
            )
        )
    ranks_df = network.providers.selectExpr("node", "xxhash64(node) AS leader")
    return label_groups_by_min_npi(
        network,
        resolve_representatives([ranks_df, reduce(DataFrame.union, resolved_dfs)]),
    )


def _propagate_best_ranks(links: DataFrame) -> DataFrame:
    """Trim source and sink nodes, then return the minimum rank ``upstream`` and ``downstream`` of each other node."""
    interior_nodes_df = materialize(
        links.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
        .groupBy("node")
        .agg(F.expr("bool_or(leaves) AND bool_or(NOT leaves) AS is_passable"))
        .where("is_passable")
        .select("node")
    )
    interior_edges_df = links.join(interior_nodes_df.toDF("src"), "src").join(
        interior_nodes_df.toDF("dst"), "dst"
    )
    with_self_loops_df = interior_edges_df.union(
        interior_nodes_df.select("node", "node")
    )
    bidirectional_df = with_self_loops_df.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, node, next)"
    )
    adjacency = FanOutTable(bidirectional_df, "forward", "node", resident=True)

    def propagate_ranks(state_df: DataFrame) -> DataFrame:
        # Pointer jumping: adopt the best rank of each node's current best, so long chains take O(log n) iterations.
        pointers_df = state_df.selectExpr("forward", "node AS via", "best")
        state_df = state_df.selectExpr(
            "forward", "node", "best AS via", "improved"
        ).join(pointers_df, ["forward", "via"])
        state_df = state_df.withColumn("improved", F.expr("improved OR best < via"))
        for _ in range(_HOPS_PER_ITERATION):
            # Only send improved ranks to neighbors; unchanged ones have already been propagated.
            state_df = (
                adjacency.expand(state_df)
                .where("improved OR node = next")
                .groupBy("forward", "next")
                .agg(
                    F.expr("min(best) AS best"),
                    F.expr("min(best) < min(if(node = next, best, NULL)) AS improved"),
                )
                .withColumnRenamed("next", "node")
            )
        return state_df

    initial_df = interior_nodes_df.selectExpr(
        "explode(array(true, false)) AS forward",
        "node",
        "node AS best",
        "true AS improved",
    )
    converged_df = iterate(
        initial_df, propagate_ranks, while_any=F.col("improved"), steps_per_write=1
    )
    upstream_df = converged_df.where("forward").selectExpr("node", "best AS upstream")
    return materialize(
        upstream_df.join(
            converged_df.where("NOT forward").selectExpr("node", "best AS downstream"),
            "node",
        )
    )


def _find_scc_representatives(links: pa.Table) -> pa.Table:
    """Map each node in a few small regions to its SCC representative using Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(links["src"].to_pylist(), links["dst"].to_pylist()):
        successors[src].append(dst)
        predecessors[dst].append(src)

    postorder = []
    visited = set()
    stack = [(node, False) for node in successors]
    while stack:
        node, is_explored = stack.pop()
        if is_explored:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack += [
                (node, True),
                *((successor, False) for successor in successors[node]),
            ]

    representatives = {}
    stack = [(node, node) for node in postorder]
    while stack:
        node, representative = stack.pop()
        if node not in representatives:
            representatives[node] = representative
            stack += [
                (predecessor, representative) for predecessor in predecessors[node]
            ]
    return pa.table(
        {"node": list(representatives), "leader": list(representatives.values())}
    )
