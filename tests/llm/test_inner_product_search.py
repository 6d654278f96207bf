import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimgraph.llm.ball_tree import NO_SCORE, BallTree
from claimgraph.llm.inner_product_search import quantise_embedding, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("limit", [3, 2**30], ids=["many ties", "beyond doubles"])
def test_matches_brute_force_across_shards_and_blocks(spark, limit):
    rows = list(
        enumerate(np.random.default_rng(0).integers(-limit, limit, (1500, 4)).tolist())
    )
    rows += [(2000 + n, rows[0][1]) for n in range(700)] + [
        (-50, []),
        (-100, [1]),
        (-150, [0, 0, 0, 0, 9]),
    ]
    query_rows = [row for row in rows if row[0] % 50 == 0]
    ignored_rows = [(None, [9] * 4), (5000, None), (5050, [1, None]), rows[0]]
    input_dfs = (
        spark.createDataFrame(side + ignored_rows, VECTORS_SCHEMA).withColumn(
            "score", F.lit(1)
        )
        for side in (query_rows, rows)
    )
    actual = top_inner_products(*input_dfs, 5, shard_rows=200, block_rows=20)
    assert sorted(actual.collect()) == sorted(brute_force_top_k(query_rows, rows, 5))


@pytest.mark.parametrize(
    "rows", [[], [(0, [1])], [(0, [1, 2]), (1, [-3, 0]), (2, [-3, 0])]]
)
def test_fewer_than_k_candidates(spark, rows):
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert sorted(top_inner_products(df, df, 5).collect()) == list(
        brute_force_top_k(rows, rows, 5)
    )


def test_bounds_prune_clusters_and_shared_score_threshold_prunes_more():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-900, 900, (40, 8)).repeat(100, axis=0) + rng.integers(
        -9, 9, (4000, 8)
    )
    ids, pair_counts = np.arange(4000), []
    for min_score in (NO_SCORE, 4_000_000):
        tree = BallTree(ids, vectors, leaf_size=16)
        tree.search(ids[::100], vectors[::100], np.full(40, min_score), 5)
        pair_counts.append(tree.scored_pairs)
    assert pair_counts[1] < pair_counts[0] < 40 * 4000 / 2


def test_quantisation_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [
        row[0]
        for row in df.select(quantise_embedding(F.col("embedding"), 256)).collect()
    ] == [[128, -1], [], *[None] * 5]
