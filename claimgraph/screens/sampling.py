"""Stratified sampling of claims for manual audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import all_non_empty
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.schema import BILLING, CLAIM_COLUMNS, PAID

_SAMPLE_KEYS_PER_BLOCK = 4096


def stratified_sample(
    claims: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per biller uniformly without replacement, with weights for extrapolation.

    Each row, including every duplicate, gets a sampling key (``ticket``) hashed from the seed, its values and its copy
    number. The rows with the lowest keys are selected for each biller, so the sample does not depend on storage layout
    or row order.
    """
    valid_claims = claims.where(all_non_empty(BILLING))
    # xxhash64 skips null arguments, so add a null mask to distinguish rows that differ only in null positions.
    null_mask = F.array(*map(F.isnull, CLAIM_COLUMNS))
    # groupBy normalizes -0.0 to 0.0. Preserve the sign, because sampled rows must match the stored rows exactly.
    signed_zero = F.when(F.col(PAID) == 0, F.col(PAID).cast("string")).alias("zero")
    row_counts = (
        valid_claims.groupBy(*CLAIM_COLUMNS, signed_zero)
        .agg(F.count("*").alias("copies"))
        .withColumn(PAID, F.coalesce(F.col("zero").cast("double"), PAID))
    )
    # Repartition the overflow blocks of heavily duplicated rows, so that no single task explodes all their copies.
    overflow_blocks = (
        row_counts.where(F.col("copies") > _SAMPLE_KEYS_PER_BLOCK)
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence({_SAMPLE_KEYS_PER_BLOCK + 1}L, copies, {_SAMPLE_KEYS_PER_BLOCK}L))"
            ),
        )
        .repartition(
            int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *CLAIM_COLUMNS,
            "block",
        )
    )
    keyed_rows = (
        row_counts.withColumn("block", F.lit(1))
        .union(overflow_blocks)
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(block, least(copies, block + {_SAMPLE_KEYS_PER_BLOCK - 1})))"
            ),
        )
        .select(
            *CLAIM_COLUMNS,
            F.xxhash64(F.lit(seed), "copy", null_mask, *CLAIM_COLUMNS).alias("ticket"),
        )
    )
    sampled_rows = top_k_per_group(keyed_rows, [BILLING], ["ticket"], sample_size)
    weight = F.col("biller_rows") / F.least("biller_rows", F.lit(sample_size))
    stratum_sizes = valid_claims.groupBy(BILLING).agg(F.count("*").alias("biller_rows"))
    return sampled_rows.join(stratum_sizes, BILLING).select(
        *CLAIM_COLUMNS, "biller_rows", weight.alias("weight")
    )
