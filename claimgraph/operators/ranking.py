"""Top-k and latest-record selection. Rows are pruned on the map side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, sort_exprs: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in ascending order of ``sort_exprs``, with a 1-based ``rank``."""
    entry = F.struct(
        F.struct(*sort_exprs).alias("position"), F.struct(*df.columns).alias("row")
    )
    top_df = (
        df.orderBy(*sort_exprs)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_df.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("rank"), "col.row.*"
    )


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For small ``k``, Spark also applies the window group limit on the map side, so a group's task receives at most
    ``k`` rows from each input partition regardless of group size.
    """
    max_k = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not 1 <= k <= max_k:
        raise ValueError(
            f"k must be between 1 and spark.sql.optimizer.windowGroupLimitThreshold ({max_k})"
        )
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Deduplicate to the highest-version row per key, adding any ``aggregates`` over all of that key's rows."""
    payload_columns = [
        name for name in df.columns if name not in (*keys, *version_columns)
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*version_columns, *payload_columns)).alias("_latest"),
        *aggregates,
    )
    return latest_df.select("*", "_latest.*").drop("_latest")
