"""Provider embeddings learned only from the referral network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.graph.network import ReferralNetwork
from claimgraph.operators.iteration import iterate


def embed_network(
    network: ReferralNetwork, dimensions: int = 32, iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each provider with neighbours, placing closely linked providers nearby.

    Embeddings are randomly initialised and repeatedly averaged over each neighbourhood, which amounts to a random
    projection of short random-walk transition probabilities (Chen et al., 2019). Providers are down-weighted by
    degree so that a hub does not collapse its neighbours' embeddings to a single point.
    """
    graph = network.undirected
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    norm_expr = f"sqrt({' + '.join(f'{col} * {col}' for col in dim_cols)})"
    weighted_sums = [F.expr(f"sum({col} * pull) AS {col}") for col in dim_cols]

    def propagate(state_df: DataFrame) -> DataFrame:
        messages_df = graph.send(
            state_df.selectExpr(
                "node", *dim_cols, f"pow(neighbors, -0.25) / {norm_expr} AS pull"
            )
        )
        return messages_df.groupBy("node").agg(
            F.expr("count(*) - 1 AS neighbors"), *weighted_sums
        )

    init_exprs = (
        f"double(xxhash64({seed}, '{col}', npi)) AS {col}" for col in dim_cols
    )
    initial_df = (
        graph.degrees.where("neighbors > 0")
        .join(network.providers, "node")
        .selectExpr("*", *init_exprs)
    )
    propagated_df = iterate(initial_df, propagate, max_steps=iterations).withColumn(
        "length", F.expr(norm_expr)
    )
    embedding_expr = (
        f"array({', '.join(f'{col} / length' for col in dim_cols)}) AS embedding"
    )
    return network.named(
        propagated_df.selectExpr("node", "neighbors", embedding_expr), npi="node"
    )
