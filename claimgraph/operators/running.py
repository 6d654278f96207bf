"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.scratch import materialize
from claimgraph.session import get_max_group_rows


def has_skewed_group(df: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether any group exceeds the per-task row limit."""
    max_group_size = (
        df.groupBy(*group_keys)
        .agg(F.count("*").alias("size"))
        .agg(F.max("size"))
        .first()[0]
    )
    return (max_group_size or 0) > get_max_group_rows(df.sparkSession)


def with_preceding_sums(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    /,
    **values: Column,
) -> DataFrame:
    """Add a column for each entry in ``values`` with its sum over the preceding rows of the group.

    Small groups use a plain window. If a group is skewed, or ``group_keys`` is empty so that the whole table is one
    group, the rows are range-partitioned. Each partition is summed independently and then offset by the total of
    the preceding partitions, so only one row per partition of a group is gathered into a single task. ``df`` is
    read more than once.
    """
    if group_keys and not has_skewed_group(df, group_keys):
        return df.withColumns(_preceding_sum_columns(values, group_keys, order))

    partition_columns = {
        "_slice": F.spark_partition_id(),
        "_group": F.struct(*group_keys) if group_keys else F.lit(0),
    }
    partitioned_df = materialize(
        df.repartitionByRange(*group_keys, *order).withColumns(partition_columns)
    )
    offset_names = {name: f"_carried_{name}" for name in values}
    partition_totals = partitioned_df.groupBy(*partition_columns).agg(
        *(F.sum(values[name]).alias(offset_names[name]) for name in values)
    )
    offsets_df = partition_totals.withColumns(
        _preceding_sum_columns(
            {name: F.col(name) for name in offset_names.values()},
            ["_group"],
            ["_slice"],
        )
    ).where(" OR ".join(f"{name} != 0" for name in offset_names.values()))

    local_sums_df = partitioned_df.withColumns(
        _preceding_sum_columns(values, list(partition_columns), order)
    )
    return (
        local_sums_df.join(offsets_df, list(partition_columns), "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(offset_names[name], F.lit(0))
                for name in values
            }
        )
        .drop(*partition_columns, *offset_names.values())
    )


def _preceding_sum_columns(
    values: dict[str, Column], group_keys: Sequence[str], order: Sequence[Column | str]
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
        for name, value in values.items()
    }
