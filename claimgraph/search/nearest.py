"""Nearest-neighbor search by cosine similarity over unit vectors, given as ``npi`` and ``embedding`` columns.

A search is partitioned into tiles with a bounded number of queries and candidates, and each tile is scored with one
matrix multiplication. Results have the columns ``query_npi``, ``rank``, ``npi`` and ``score``.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from claimgraph.operators.joins import LookupTable
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.scratch import materialize, create_snapshot

TILE_ROWS = 2048
CALIBRATION_QUERIES = 256

_SCORE_ROUNDING_SCALE = 1e9
_SCORES_SCHEMA = "query_npi string, npi string, score double"


def find_exact_neighbors(
    queries: DataFrame, vectors: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the ``k`` nearest neighbors of each query, excluding itself. The cost is O(queries * vectors).

    Scores are compared to nine decimal places, and ties are broken by ascending NPI.
    """
    return _rank_neighbors(
        _search_brute_force(queries, vectors, k + 1, tile_rows),
        F.rint(F.col("score") * _SCORE_ROUNDING_SCALE),
        k,
    )


def find_approximate_neighbors(
    vectors: DataFrame, k: int, target_recall: float = 0.97, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``k`` approximate nearest neighbors per vector, using an inverted file (IVF) index (Jégou et al., 2011).

    Each vector is assigned to the cell of its nearest pivot, and probes only its nearest few cells. The number of
    probes is calibrated to reach ``target_recall`` on the exact neighbors of ``CALIBRATION_QUERIES`` sampled vectors.
    The index uses about sqrt(n) pivots, equal to the average cell size, and they are searched like any other table.
    """
    # Only the first k + 1 of a set of identical vectors can appear in a result, so the rest are not indexed.
    candidates = create_snapshot(
        top_k_per_group(vectors, ["embedding"], ["npi"], k + 1), count=F.count("*")
    )
    pivots = materialize(
        _sample_vectors(
            candidates.rows.where("rank = 1"), math.isqrt(candidates["count"]), "pivots"
        )
    )

    def find_nearest_cells(df: DataFrame, num_cells: int) -> DataFrame:
        similarity_window = Window.partitionBy("query_npi").orderBy(
            F.rint(F.col("score") * _SCORE_ROUNDING_SCALE).desc(), "npi"
        )
        ranked_cells = _search_brute_force(df, pivots, num_cells, tile_rows).withColumn(
            "place", F.row_number().over(similarity_window)
        )
        return ranked_cells.where(F.col("place") <= num_cells).selectExpr(
            "query_npi AS npi", "npi AS cell", "place"
        )

    cell_assignments = materialize(find_nearest_cells(candidates.rows, 1).drop("place"))
    calibration_sample = materialize(
        _sample_vectors(vectors, CALIBRATION_QUERIES, "calibration")
    )
    num_probes = (
        find_exact_neighbors(calibration_sample, candidates.rows, k, tile_rows)
        .join(cell_assignments, "npi")
        .join(
            find_nearest_cells(
                calibration_sample, candidates["count"]
            ).withColumnRenamed("npi", "query_npi"),
            ["query_npi", "cell"],
        )
        .agg(F.percentile_approx("place", target_recall))
        .first()[0]
    )
    queries = materialize(
        vectors.join(find_nearest_cells(vectors, num_probes or 1), "npi")
    )
    return _rank_neighbors(
        _search_cells(
            queries, candidates.rows.join(cell_assignments, "npi"), k + 1, tile_rows
        ),
        F.col("score"),
        k,
    )


def _rank_neighbors(scored_pairs: DataFrame, similarity: Column, k: int) -> DataFrame:
    neighbors = top_k_per_group(
        scored_pairs.where("query_npi != npi"),
        ["query_npi"],
        [similarity.desc(), "npi"],
        k,
    )
    return neighbors.select("query_npi", "rank", "npi", "score")


def _sample_vectors(vectors: DataFrame, sample_size: int, seed: str) -> DataFrame:
    return vectors.orderBy(F.xxhash64(F.lit(seed), "npi")).limit(sample_size)


def _search_brute_force(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Score every query against every candidate. If one side fits in a tile, broadcast it to avoid a shuffle."""
    queries, candidates = (
        df.select("npi", "embedding") for df in (queries, candidates)
    )
    if len(small_table := queries.limit(tile_rows + 1).toArrow()) <= tile_rows:
        return _search_broadcast(
            candidates,
            small_table,
            lambda batch, broadcast: _top_k_in_tile(broadcast, batch, k),
            tile_rows,
        )
    if len(small_table := candidates.limit(tile_rows + 1).toArrow()) <= tile_rows:
        return _search_broadcast(
            queries,
            small_table,
            lambda batch, broadcast: _top_k_in_tile(batch, broadcast, k),
            tile_rows,
        )
    grid = {
        "cell": F.lit(0),
        "grid_rows": F.lit(queries.count() // tile_rows + 1),
        "grid_columns": F.lit(candidates.count() // tile_rows + 1),
    }
    return _search_tiles(queries.withColumns(grid), candidates.withColumns(grid), k)


def _search_broadcast(
    large_df: DataFrame,
    small_table: pa.Table,
    score_fn: Callable[[pa.Table, pa.Table], pa.Table],
    tile_rows: int,
) -> DataFrame:
    broadcast_table = large_df.sparkSession.sparkContext.broadcast(small_table)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, tile_rows):
                yield from score_fn(
                    pa.table(batch.slice(start, tile_rows)), broadcast_table.value
                ).to_batches()

    return large_df.mapInArrow(search_partition, _SCORES_SCHEMA)


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Score each query against the candidates in its ``cell``, splitting large cells into a grid of tiles."""
    cell_members = queries.selectExpr("cell", "true AS is_query").union(
        candidates.selectExpr("cell", "false")
    )
    grid_sizes = LookupTable(
        cell_members.groupBy("cell").agg(
            F.expr(f"count_if(is_query) DIV {tile_rows} + 1 AS grid_rows"),
            F.expr(f"count_if(NOT is_query) DIV {tile_rows} + 1 AS grid_columns"),
        )
    )
    return _search_tiles(
        grid_sizes.join(queries, "cell"), grid_sizes.join(candidates, "cell"), k
    )


def _search_tiles(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Replicate each query across one row of its cell's grid and each candidate across one column, and score each tile."""

    def group_by_tile(
        vectors: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        tile_columns = {
            f"grid_{hash_axis}": F.expr(f"pmod(xxhash64(npi), grid_{hash_axis}s)"),
            f"grid_{replicate_axis}": F.expr(
                f"explode(sequence(0L, grid_{replicate_axis}s - 1))"
            ),
        }
        tiled_vectors = vectors.select(
            "npi", "embedding", "cell", *tile_columns.values()
        )
        return tiled_vectors.toDF("npi", "embedding", "cell", *tile_columns).groupBy(
            "cell", "grid_row", "grid_column"
        )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_queries, tile_candidates, k)

    return (
        group_by_tile(queries, "row", "column")
        .cogroup(group_by_tile(candidates, "column", "row"))
        .applyInArrow(search_tile, _SCORES_SCHEMA)
    )


def _to_embedding_matrix(vectors: pa.Table) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors["embedding"]), np.float64).reshape(
        vectors.num_rows, -1
    )


def _top_k_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("npi")
    k = min(k, candidates.num_rows) if queries.num_rows else 0
    top_idx = np.empty((queries.num_rows, k), np.int64)
    scores = np.empty((queries.num_rows, k))
    if k:
        similarities = (
            _to_embedding_matrix(queries) @ _to_embedding_matrix(candidates).T
        )
        sort_keys = (
            np.arange(candidates.num_rows)
            - np.rint(similarities * _SCORE_ROUNDING_SCALE) * candidates.num_rows
        )
        top_idx = np.argpartition(sort_keys, k - 1, axis=1)[:, :k]
        scores = np.take_along_axis(similarities, top_idx, axis=1).clip(-1, 1)
    query_npi = queries["npi"].take(np.repeat(np.arange(queries.num_rows), k))
    return pa.table(
        {
            "query_npi": query_npi,
            "npi": candidates["npi"].take(top_idx.ravel()),
            "score": scores.ravel(),
        }
    )
