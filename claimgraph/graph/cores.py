"""K-core decomposition. A provider's core number is the largest k such that it is in a subgraph of minimum degree k."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.graph.components import find_component_representatives
from claimgraph.graph.network import AdjacencyGraph, ReferralNetwork
from claimgraph.operators.iteration import iterate

# Most networks converge within this many steps. Slower convergence means updates are cascading along long chains.
_STEPS_BEFORE_SHORTCUT = 25


def compute_core_numbers(network: ReferralNetwork) -> DataFrame:
    """Return each provider's degree (``neighbors``) and exact ``core_number``.

    Each node's estimate starts at its degree and is repeatedly replaced by the h-index of its neighbors' estimates,
    which decreases monotonically and converges to the core number (Montresor et al., 2013).
    """
    graph = network.undirected
    has_decreased = F.col("core") < F.col("previous")
    state = graph.degrees.withColumn("core", F.col("neighbors"))
    while True:
        state = iterate(
            state,
            partial(_apply_h_index_step, graph),
            max_steps=_STEPS_BEFORE_SHORTCUT,
            while_any=has_decreased,
        )
        if state.where(has_decreased).isEmpty():
            return network.named(
                state.selectExpr("node", "neighbors", "int(core) AS core_number"),
                npi="node",
            )
        state = _resolve_cascades(graph, state)


def _apply_h_index_step(graph: AdjacencyGraph, state: DataFrame) -> DataFrame:
    """Run one h-index step. ``support`` counts the neighbors whose estimate was at least the node's ``previous`` one.

    Messages are pre-aggregated by value. With m edges there are at most about 2 * sqrt(m) distinct values, so the
    window partition stays small even for high-degree nodes.
    """
    cumulative_window = (
        Window.partitionBy("node")
        .orderBy(F.desc("core"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        graph.send(state.select("node", "core"), colocate=True)
        .groupBy("node", "core")
        .agg(
            F.expr("count_if(node != neighbor) AS holders"),
            F.expr("bool_or(node = neighbor) AS is_own"),
        )
        .withColumn("at_least", F.sum("holders").over(cumulative_window))
        .groupBy("node")
        .agg(
            F.expr("max(at_least) AS neighbors"),
            F.expr("max(least(core, at_least)) AS core"),
            F.expr("max(if(is_own, core, NULL)) AS previous"),
            F.expr("max(if(is_own, at_least, NULL)) AS support"),
        )
    )


def _resolve_cascades(graph: AdjacencyGraph, state: DataFrame) -> DataFrame:
    """Apply in one pass the decreases that would otherwise cascade over many iterations.

    A node is *critical* if its support does not exceed its estimate, so it decreases as soon as a neighbor with the
    same estimate does. A connected component of such nodes therefore decreases as a whole if any member has decreased.
    """
    critical_df = state.where("support <= previous")
    same_core_edges_df = (
        graph.send(critical_df.select("node", "previous"))
        .join(critical_df, ["node", "previous"], "left_semi")
        .selectExpr("node AS src", "neighbor AS dst")
    )
    components_df = find_component_representatives(AdjacencyGraph(same_core_edges_df))
    decreased_df = components_df.join(
        state.where("core < previous"), "node"
    ).selectExpr("leader", "previous - 1 AS bound")
    upper_bounds_df = components_df.join(decreased_df.distinct(), "leader")
    return state.join(upper_bounds_df, "node", "left").select(
        "node", F.least("core", "bound").alias("core")
    )
