"""Multi-source graph traversal with one join and one shuffle per hop.

Searches from different sources quickly visit the same providers, so they share rows (Then et al., 2014). Each
source is assigned a ``lane`` within a ``block``, and one row holds a node's state for all lanes of a block.

The join key includes the ``improved`` flag. Rows updated in the previous hop match the node's outgoing edges and a
self-loop; all other rows match only the self-loop. This expands only the frontier while scanning the state once per hop.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.graph.network import ReferralNetwork
from claimgraph.operators.iteration import STEPS_PER_CHECKPOINT, iterate
from claimgraph.operators.joins import FanOutTable
from claimgraph.scratch import materialize, create_snapshot

_BIT_LANES = 64
# With more columns, the generated aggregation code is too large for the JVM to compile efficiently.
_COST_LANES = 8
_INFINITE_DISTANCE = "double('infinity')"


def breadth_first_search(
    network: ReferralNetwork,
    edges: DataFrame,
    sources: DataFrame,
    max_hops: float = math.inf,
) -> tuple[DataFrame, DataFrame]:
    """Run a multi-source BFS over ``edges`` and return the source lane assignments and the node visits.

    Each visit has a ``block``, a ``node``, a number of ``hops``, and a bitmask of the ``lanes`` that first reach the
    node at that hop count.
    """
    source_lanes = _place(network, sources, _BIT_LANES)
    transitions = _steps(network, edges.select("src", "dst"))
    state = source_lanes.selectExpr(
        "block", "source AS node", "true AS improved", "shiftleft(1L, lane) AS seen_0"
    )
    visits, hops = [
        state.selectExpr("block", "node", "0 AS hops", "seen_0 AS lanes")
    ], 0
    while hops < max_hops:
        checkpoint_hop = hops
        for hops in range(
            checkpoint_hop + 1, min(checkpoint_hop + STEPS_PER_CHECKPOINT, max_hops) + 1
        ):
            prior_masks = (
                F.expr(f"bit_or(if(node = dst, seen_{hop}, 0)) AS seen_{hop}")
                for hop in range(checkpoint_hop, hops)
            )
            state = (
                transitions.expand(state)
                .groupBy("block", "dst")
                .agg(*prior_masks, F.expr(f"bit_or(seen_{hops - 1}) AS seen_{hops}"))
                .selectExpr(
                    "* EXCEPT (dst)",
                    "dst AS node",
                    f"seen_{hops} != seen_{hops - 1} AS improved",
                )
            )
        snapshot = create_snapshot(state, frontier=F.count_if("improved"))
        state = snapshot.rows
        stack_args = ", ".join(
            f"{hop}, seen_{hop} ^ seen_{hop - 1}"
            for hop in range(checkpoint_hop + 1, hops + 1)
        )
        visits.append(
            state.selectExpr(
                "block", "node", f"stack({hops - checkpoint_hop}, {stack_args})"
            )
        )
        if not snapshot["frontier"]:
            break
    return source_lanes, reduce(DataFrame.union, visits).where("lanes != 0")


def bellman_ford(
    network: ReferralNetwork, edges: DataFrame, sources: DataFrame, max_hops: int
) -> DataFrame:
    """Compute the shortest-path ``distance``, weighted by ``cost``, from each source to each reachable ``node``."""
    source_lanes = _place(network, sources, _COST_LANES)
    transitions = _steps(network, edges.select("src", "dst", "cost"))
    cost_cols = [f"cost_{lane}" for lane in range(_COST_LANES)]
    fingerprint = f"xxhash64({', '.join(cost_cols)})"
    min_costs = [F.expr(f"min({name} + cost) AS {name}") for name in cost_cols]

    def relax(state: DataFrame) -> DataFrame:
        return (
            transitions.expand(state)
            .groupBy("block", "dst")
            .agg(
                F.expr(f"max(if(node = dst, {fingerprint}, NULL)) AS before"),
                *min_costs,
            )
            .selectExpr(
                "block",
                "dst AS node",
                f"NOT before <=> {fingerprint} AS improved",
                *cost_cols,
            )
        )

    initial_costs = (
        f"if(lane = {lane}, 0D, {_INFINITE_DISTANCE}) AS {name}"
        for lane, name in enumerate(cost_cols)
    )
    initial_state = source_lanes.selectExpr(
        "block", "source AS node", "true AS improved", *initial_costs
    )
    return (
        iterate(initial_state, relax, max_steps=max_hops, while_any=F.col("improved"))
        .select(
            "block", "node", F.posexplode(F.array(*cost_cols)).alias("lane", "distance")
        )
        .where(f"distance < {_INFINITE_DISTANCE}")
        .join(source_lanes, ["block", "lane"])
    )


def _place(network: ReferralNetwork, sources: DataFrame, num_lanes: int) -> DataFrame:
    return materialize(
        network.providers.join(sources, "npi", "left_semi")
        .hint("rebalance", "node")
        .selectExpr(
            "npi AS source_npi",
            "node AS source",
            "monotonically_increasing_id() AS place",
        )
        .selectExpr(
            "source_npi",
            "source",
            f"place DIV {num_lanes} AS block",
            f"int(place % {num_lanes}) AS lane",
        )
    )


def _steps(network: ReferralNetwork, edges: DataFrame) -> FanOutTable:
    self_loops = network.providers.selectExpr(
        "node", "node AS dst", "explode(array(true, false)) AS improved"
    )
    out_edges = edges.withColumnRenamed("src", "node").withColumn(
        "improved", F.lit(True)
    )
    return FanOutTable(
        out_edges.unionByName(self_loops, allowMissingColumns=True).fillna(0),
        "node",
        "improved",
        resident=True,
    )
