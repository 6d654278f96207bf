"""Market analysis per procedure: top billers, market concentration and co-billed procedures."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.money import sum_totals
from claimgraph.operators.ranking import top_k, top_k_per_group
from claimgraph.operators.running import with_preceding_sums
from claimgraph.schema import CODE
from claimgraph.scratch import materialize, create_snapshot
from claimgraph.spending.totals import aggregate_by_biller_and_procedure

# Approximate dimensions of one block of the biller-by-code matrix. Counts this small are exact in float32.
CODES_PER_TILE = 768
BILLERS_PER_SHARD = 10_000


def rank_top_billers(claims: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` billers for each procedure by amount paid."""
    ranked = top_k_per_group(
        aggregate_by_biller_and_procedure(claims), [CODE], [F.desc("paid"), "npi"], k
    )
    return ranked.select(CODE, "rank", "npi", "claims", "paid")


def compute_market_concentration(claims: DataFrame) -> DataFrame:
    """Compute each procedure's top share, Herfindahl-Hirschman index and fewest billers covering half of spending."""
    biller_totals = materialize(
        aggregate_by_biller_and_procedure(claims).where("paid > 0").select(CODE, "paid")
    )
    ranked = with_preceding_sums(
        biller_totals, [CODE], [F.desc("paid")], paid_before=F.col("paid")
    )
    market_totals = materialize(
        biller_totals.groupBy(CODE).agg(sum_totals("paid").alias("market"))
    )
    share = F.col("paid").cast("double") / F.col("market").cast("double")
    return (
        ranked.join(market_totals, CODE)
        .groupBy(CODE)
        .agg(
            F.count("*").alias("billers"),
            F.max("market").alias("paid"),
            F.max(share).alias("top_share"),
            F.least(F.sum(share * share), F.lit(1.0)).alias("hhi"),
            F.count_if(F.col("paid_before") * 2 < F.col("market")).alias(
                "billers_for_half"
            ),
        )
    )


def find_cobilled_procedures(claims: DataFrame, min_billers: int = 5) -> DataFrame:
    """Return procedure pairs billed by at least ``min_billers`` common providers, along with their lift.

    Multiplies the sparse biller-by-code matrix by its transpose, with two pruning steps that keep the result exact.
    First, codes with too few billers are dropped. Second, the ``min_billers - 1`` billers with the most codes are
    excluded from pair generation, since they cannot meet the threshold on their own. A bitmask per code adds them
    back to the counts of the pairs generated from the remaining billers.
    """
    if not 1 <= min_billers <= 64:
        raise ValueError("min_billers must lie between 1 and 64")
    biller_codes = materialize(
        aggregate_by_biller_and_procedure(claims).select("npi", CODE)
    )
    billers = create_snapshot(biller_codes.groupBy("npi").count(), count=F.count("*"))
    heavy_hitters = top_k(
        billers.rows, [-F.col("count"), F.col("npi")], min_billers - 1
    )
    flagged = biller_codes.join(
        materialize(heavy_hitters.selectExpr("npi", "shiftleft(1L, rank - 1) AS bit")),
        "npi",
        "left",
    )
    code_stats = flagged.groupBy(CODE).agg(
        F.count("*").alias("billers"), F.expr("coalesce(bit_or(bit), 0) AS widest")
    )
    codes = create_snapshot(
        code_stats.where(F.col("billers") >= min_billers), count=F.count("*")
    )

    pruned = flagged.where("bit IS NULL").join(codes.rows, CODE, "left_semi")
    pairs = _count_pairs(
        pruned,
        codes["count"] // CODES_PER_TILE + 1,
        billers["count"] // BILLERS_PER_SHARD + 1,
    )
    for side in "ab":
        pairs = pairs.join(
            codes.rows.toDF(f"code_{side}", f"billers_{side}", f"widest_{side}"),
            f"code_{side}",
        )
    lift = (
        F.col("billers_both")
        * float(billers["count"])
        / (F.col("billers_a").cast("double") * F.col("billers_b"))
    )
    return (
        pairs.withColumn(
            "billers_both", F.expr("count + bit_count(widest_a & widest_b)")
        )
        .where(F.col("billers_both") >= min_billers)
        .select(
            "code_a",
            "code_b",
            "billers_both",
            "billers_a",
            "billers_b",
            lift.alias("lift"),
        )
    )


def _count_pairs(biller_codes: DataFrame, tiles: int, shards: int) -> DataFrame:
    """Count billers per code pair using block matrix multiplication, without exploding each biller's pairs.

    A block covers one biller shard and one pair of code tiles, so its size is bounded even if a biller has many codes.
    """
    code_lists = materialize(
        biller_codes.groupBy("npi", _hash_bucket(CODE, tiles).alias("tile")).agg(
            F.collect_list(CODE).alias("codes")
        )
    )
    blocks = (
        code_lists.toDF("npi", "tile_x", "xs")
        .join(code_lists.toDF("npi", "tile_y", "ys"), "npi")
        .where("tile_x <= tile_y")
    )
    return (
        blocks.withColumn("shard", _hash_bucket("npi", shards))
        .groupBy("tile_x", "tile_y", "shard")
        .applyInArrow(_multiply_block, "x string, y string, count bigint")
        .where(
            (_hash_bucket("x", tiles) < _hash_bucket("y", tiles))
            | (F.col("x") < F.col("y"))
        )
        .groupBy(
            F.least("x", "y").alias("code_a"), F.greatest("x", "y").alias("code_b")
        )
        .agg(F.sum("count").alias("count"))
    )


def _hash_bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets))


def _multiply_block(block: pa.Table) -> pa.Table:
    def build_incidence_matrix(code_lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
        codes = code_lists.flatten().dictionary_encode()
        matrix = np.zeros((len(code_lists), len(codes.dictionary)), np.float32)
        matrix[
            code_lists.value_parent_indices().to_numpy(), codes.indices.to_numpy()
        ] = 1
        return matrix, codes.dictionary

    (left, x_codes), (right, y_codes) = (
        build_incidence_matrix(block[side].combine_chunks()) for side in ("xs", "ys")
    )
    counts = (left.T @ right).astype(np.int64)
    x_indices, y_indices = counts.nonzero()
    return pa.table(
        {
            "x": x_codes.take(x_indices),
            "y": y_codes.take(y_indices),
            "count": counts[x_indices, y_indices],
        }
    )
