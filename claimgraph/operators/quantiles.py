"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers all values of a group in the memory of one task. This module instead ranks the values
within each group and selects those at the target positions.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.operators.joins import null_safe_join
from claimgraph.operators.running import has_skewed_group, with_preceding_sums
from claimgraph.scratch import materialize

# Log-scale buckets are about 0.4% wide, which bounds a group's histogram size over the whole range of doubles.
_BUCKETS_PER_LOG_UNIT = 256


def exact_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    count_as: str,
) -> DataFrame:
    """Return one row per group with its non-null value count and linearly interpolated quantiles.

    Quantile ``q`` is the value at zero-based position ``q * (count - 1)`` in ascending order.
    """
    values_df = df.select(*group_keys, F.col(value_column).alias("_value")).where(
        "_value IS NOT NULL"
    )
    if has_skewed_group(values_df, group_keys):
        rank_ranges = _compute_rank_ranges_by_histogram(
            values_df, group_keys, list(quantiles.values())
        )
    else:
        rank_ranges = _compute_rank_ranges(
            values_df.withColumn("_rows", F.lit(1)), group_keys, "_value"
        )
    return rank_ranges.groupBy(*group_keys).agg(
        F.max("_count").alias(count_as),
        *(_interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )


def _compute_rank_ranges(
    counts_df: DataFrame, group_keys: Sequence[str], order_column: str
) -> DataFrame:
    """Add the starting position ``_first`` of each run of ``_rows`` values, and its group's total ``_count``."""
    window = Window.partitionBy(*group_keys).orderBy(order_column)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "_first": F.sum("_rows").over(running_window) - F.col("_rows"),
            "_count": F.sum("_rows").over(full_window),
        }
    )


def _compute_rank_ranges_by_histogram(
    values_df: DataFrame, group_keys: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Find the histogram buckets that contain a target position, and rank only the values in those buckets."""
    signed_log = F.signum("_value") * F.log1p(F.abs("_value"))
    bucketed_df = values_df.withColumn(
        "_bucket", F.floor(signed_log * _BUCKETS_PER_LOG_UNIT)
    )
    bucket_keys = [*group_keys, "_bucket"]
    histogram = _compute_rank_ranges(
        bucketed_df.groupBy(*bucket_keys).agg(F.count("*").alias("_rows")),
        group_keys,
        "_bucket",
    )
    is_target = reduce(
        operator.or_,
        (
            _contains_position(round_func(_quantile_position(q)))
            for q in quantiles
            for round_func in (F.floor, F.ceil)
        ),
    )
    target_buckets = materialize(histogram.where(is_target).drop("_rows"))
    candidates_df = materialize(
        null_safe_join(bucketed_df, target_buckets, bucket_keys)
        .groupBy(*target_buckets.columns, "_value")
        .agg(F.count("*").alias("_rows"))
    )
    ranked_df = with_preceding_sums(
        candidates_df, bucket_keys, ["_value"], _within=F.col("_rows")
    )
    return ranked_df.withColumn("_first", F.col("_first") + F.col("_within"))


def _quantile_position(quantile: float) -> Column:
    return (F.col("_count") - 1) * float(quantile)


def _contains_position(position: Column) -> Column:
    return (position - F.col("_first")).between(0, F.col("_rows") - 1)


def _interpolate_quantile(quantile: float) -> Column:
    position = _quantile_position(quantile)
    lower, upper = (
        F.max(F.when(_contains_position(round_func(position)), F.col("_value")))
        for round_func in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position % 1)
