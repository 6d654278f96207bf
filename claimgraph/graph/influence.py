"""Influence scores on the referral graph: PageRank (Page et al., 1999) and personalised PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.graph.network import ReferralNetwork
from claimgraph.operators.iteration import iterate
from claimgraph.operators.joins import FanOutTable
from claimgraph.scratch import materialize, create_snapshot

DAMPING = 0.85

# ID of PageRank's virtual node. Provider node IDs are never negative, so it cannot collide.
_DANGLING_POOL_NODE = -1


def page_rank(
    network: ReferralNetwork, iterations: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Compute each provider's PageRank, weighting edges by their claims row count. The scores sum to 1.

    Dangling nodes (providers with no outgoing referrals) distribute their score uniformly. To avoid a global sum in
    every iteration, one virtual node pools them: it receives a copy of their incoming scores and has an edge to
    every provider.
    """
    edges = materialize(network.links)
    out_weights = edges.selectExpr("src AS node", "edge_rows").union(
        network.providers.selectExpr("node", "0")
    )
    nodes = create_snapshot(
        out_weights.groupBy("node").agg(F.sum("edge_rows").alias("sent")),
        count=F.count("*"),
        dead_ends=F.expr("count_if(sent = 0)"),
    )
    uniform_prob = 1 / max(nodes["count"], 1)

    edge_transitions = edges.join(nodes.rows.toDF("src", "sent"), "src").select(
        "src",
        "dst",
        (F.expr("edge_rows / sent") * damping).alias("weight"),
        F.lit(0.0).alias("base"),
    )
    pool_transitions = nodes.rows.select(
        F.lit(_DANGLING_POOL_NODE),
        "node",
        F.lit(damping * uniform_prob),
        F.lit((1 - damping) * uniform_prob),
    )
    pool_node = edges.sparkSession.sql(f"SELECT {_DANGLING_POOL_NODE} AS node")
    transitions = (
        edge_transitions.union(pool_transitions)
        .join(nodes.rows.toDF("dst", "sent"), "dst")
        .selectExpr(
            "src",
            f"explode(if(sent = 0, array(dst, {_DANGLING_POOL_NODE}), array(dst))) AS dst",
            "weight",
            "base",
        )
        .union(pool_node.selectExpr("node", "node", "0", "0"))
        .groupBy(F.col("src").alias("node"), "dst")
        .agg(F.sum("weight").alias("weight"), F.sum("base").alias("base"))
    )
    pool_score = pool_node.withColumn("score", F.lit(nodes["dead_ends"] * uniform_prob))
    initial_scores = nodes.rows.select(
        "node", F.lit(uniform_prob).alias("score")
    ).union(pool_score)
    return network.named(
        _run_power_iteration(initial_scores, transitions, iterations), npi="node"
    )


def propagate_risk(
    network: ReferralNetwork,
    watchlist_npis: DataFrame,
    iterations: int = 10,
    damping: float = DAMPING,
) -> DataFrame:
    """Score proximity to ``watchlist_npis`` with personalised PageRank on the undirected graph, restarting at them."""
    seed_nodes = network.providers.join(watchlist_npis, "npi", "left_semi").selectExpr(
        "node", "true AS watched"
    )
    flagged_nodes = network.undirected.degrees.join(seed_nodes, "node", "left").fillna(
        {"watched": False}
    )
    nodes = create_snapshot(flagged_nodes, watched=F.count_if("watched"))
    restart_prob = F.col("watched").cast("int") / max(nodes["watched"], 1)
    is_self_loop = F.col("node") == F.col("neighbor")
    transition_prob = (
        F.when(F.col("neighbors") == 0, 1.0)
        .when(is_self_loop, 0.0)
        .otherwise(1 / F.col("neighbors"))
    )
    transitions = network.undirected.closed.join(nodes.rows, "node").select(
        "node",
        F.col("neighbor").alias("dst"),
        (transition_prob * damping).alias("weight"),
        F.when(is_self_loop, restart_prob * (1 - damping)).otherwise(0.0).alias("base"),
    )
    scores = _run_power_iteration(
        nodes.rows.select("node", restart_prob.alias("score")), transitions, iterations
    )
    return network.named(
        nodes.rows.join(scores, "node").select("node", "watched", "score"), npi="node"
    )


def _run_power_iteration(
    initial_scores: DataFrame, transitions: DataFrame, iterations: int
) -> DataFrame:
    """Iteratively set each ``dst`` score to the sum of ``base + weight * score`` over its incoming transitions."""
    transitions_by_node = FanOutTable(transitions, "node", resident=True)

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = transitions_by_node.expand(scores).groupBy(
            F.col("dst").alias("node")
        )
        return contributions.agg(F.expr("sum(base + weight * score) AS score"))

    return iterate(
        initial_scores, update_scores, max_steps=iterations, steps_per_write=10
    )
