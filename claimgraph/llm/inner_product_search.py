"""Exact top-k search by inner product over shards of ball trees.

Queries are partitioned into blocks. Each block first searches one shard; each query's k-th best score there is then
used as the initial lower bound for branch and bound in all other shards. Neither side is broadcast.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.llm.arrays import from_list_array, offsets_to_row_indices
from claimgraph.llm.ball_tree import NO_SCORE, BallTree
from claimgraph.llm.corpus import evaluate_once, compute_partition_count
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.scratch import materialize, create_snapshot

_MAX_SQUARED_NORM = 9.2e18


def quantise_embedding(embedding: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, so that scores are exact integers.

    Returns null if the vector is null, contains a null or non-finite component, or has a squared norm that would
    overflow a 64-bit integer.
    """

    def floor_if_in_range(scaled: Column) -> Column:
        squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
        return F.when(
            squared_norm < _MAX_SQUARED_NORM, F.transform(scaled, lambda x: F.floor(x))
        )

    return evaluate_once(
        F.transform(embedding, lambda x: x.cast("double") * scale), floor_if_in_range
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_rows: int = 32_768,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates for each query, excluding self-matches.

    Both inputs need a ``vec_id`` and an integer ``vector``. The output columns are ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Ties are broken by the smaller id, and a query with fewer than ``k`` candidates gets all
    of them. Rows with a null id or vector are dropped, and duplicate ids keep the smallest vector. Shorter vectors,
    including empty ones, are zero-padded.
    """
    query_snapshot, candidate_snapshot = (
        create_snapshot(_clean_vectors(df), count=F.count("*"))
        for df in (queries, candidates)
    )
    n_shards = compute_partition_count(
        candidates, candidate_snapshot["count"], shard_rows
    )
    n_blocks = max(math.ceil(query_snapshot["count"] / block_rows), 1)
    block, shard = (
        F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")
        for n_buckets in (n_blocks, n_shards)
    )
    replicated_df = candidate_snapshot.rows.withColumn("shard", shard).withColumn(
        "block", _explode_range(n_blocks)
    )
    is_first_shard = F.col("shard") == F.col("block") % n_shards

    def search(query_df: DataFrame, shard_filter: Column) -> DataFrame:
        query_df = query_df.withColumn("block", block).withColumn(
            "shard", _explode_range(n_shards)
        )
        grouped = [
            df.where(shard_filter).groupBy("shard", "block")
            for df in (query_df, replicated_df)
        ]
        schema = "query_id bigint, vec_id bigint, score bigint"
        return (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(partial(_search_shard, k=k), schema)
        )

    first_pass = materialize(
        search(
            query_snapshot.rows.withColumn("floor", F.lit(None).cast("bigint")),
            is_first_shard,
        )
    )
    kth_score = F.when(F.count("*") == k, F.min("score"))
    lower_bounds = first_pass.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score.alias("floor")
    )
    matches = first_pass.union(
        search(
            query_snapshot.rows.join(lower_bounds, "vec_id", "left"), ~is_first_shard
        )
    )
    ranked = top_k_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    ).dropna()
    return (
        typed_df.where(~F.exists("vector", F.isnull))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _explode_range(stop: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(stop - 1)))


def _search_shard(queries: pa.Table, shard: pa.Table, *, k: int) -> pa.Table:
    query_ids = np.asarray(queries["vec_id"], np.int64)
    ids = scores = np.full((len(queries), k), NO_SCORE)
    if len(queries) and len(shard):
        vectors = _to_padded_matrix(
            pa.chunked_array([*queries["vector"].chunks, *shard["vector"].chunks])
        )
        tree = BallTree(np.asarray(shard["vec_id"]), vectors[len(queries) :])
        lower_bounds = np.asarray(queries["floor"].fill_null(NO_SCORE))
        ids, scores = tree.search(query_ids, vectors[: len(queries)], lower_bounds, k)
    rows, cols = np.nonzero(scores > NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[rows, cols],
            "score": scores[rows, cols],
        }
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    components, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max(initial=1)), np.int64)
    rows = offsets_to_row_indices(offsets)
    matrix[rows, np.arange(len(components)) - offsets[rows]] = components
    return matrix
