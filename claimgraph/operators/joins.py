"""Null-safe and skew-aware joins."""

import math
import re
import threading
import weakref
from collections.abc import Sequence
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from claimgraph.scratch import create_snapshot
from claimgraph.session import get_broadcast_threshold, get_max_group_rows

_SHARD_COUNT_EXPR = "coalesce(_shards, 1)"
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) join that treats null keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, avoiding a window that would process each group in a single task.

    ``df`` is read more than once, and rows with a null key are dropped.
    """
    group_stats = LookupTable(
        df.groupBy(*keys).agg(*aggregates, F.count("*").alias("_rows")),
        largest=F.max("_rows"),
    )
    joined_df = group_stats.join(
        df, *keys, largest_group=group_stats.stored["largest"] or 0
    )
    return joined_df.select(*df.columns, *group_stats.rows.columns[len(keys) : -1])


def lookup_join(
    df: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``table`` through a single-use ``LookupTable``."""
    return LookupTable(table).join(df, *keys, how=how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "inner",
    largest_group: float = math.inf,
) -> DataFrame:
    """Perform an inner or left join, salting each hot key of ``df`` across multiple shards.

    The matching rows of ``table`` are replicated to each shard. Detecting hot keys takes an extra pass over ``df``,
    which is skipped if ``largest_group``, a known upper bound on the rows per key, rules them out.
    """
    join_keys = list(keys)
    hot_keys = (
        _hot_keys(df, join_keys)
        if largest_group > get_max_group_rows(df.sparkSession)
        else None
    )
    if hot_keys is None:
        return df.join(table, join_keys, how)
    return (
        _salt_rows(df, hot_keys)
        .join(_replicate_across_shards(table, hot_keys), [*join_keys, "_shard"], how)
        .drop("_shard")
    )


class LookupTable:
    """The "one" side of a many-to-one join, materialized and sized once for reuse across joins."""

    def __init__(self, table: DataFrame, /, **metrics: Column):
        self.stored = create_snapshot(
            table, _bytes=F.sum(_estimate_row_bytes(table)), **metrics
        )
        self.rows = self.stored.rows

    def join(
        self,
        df: DataFrame,
        *keys: str,
        how: str = "inner",
        columns: Sequence[str] = ("*",),
        largest_group: float = math.inf,
    ) -> DataFrame:
        """Join ``df``, which may be skewed, with this table projected to the SQL expressions in ``columns``.

        Supports inner and left (outer, semi, anti) joins. The table is broadcast if it fits within the session's
        broadcast threshold. Otherwise this falls back to ``salted_join``.
        """
        table = self.rows.selectExpr(*columns)
        if (self.stored["_bytes"] or 0) <= get_broadcast_threshold(df.sparkSession):
            return df.join(F.broadcast(table), list(keys), how)
        return salted_join(df, table, *keys, how=how, largest_group=largest_group)


class FanOutTable:
    """The "many" side of a one-to-many join, such as the edges of a graph, prepared for repeated joins.

    The rows are materialized and sized once, and broadcast if they fit within the session's broadcast threshold.
    Otherwise each hot key is salted across shards, and its probe rows are replicated to every shard.

    ``resident`` is intended for iterative algorithms with only a few probe rows per key. A table that is not
    broadcast then stays cached, partitioned and sorted for the lifetime of this object, so that each join shuffles
    only the probe side. The partition count is sized to the row count, because adaptive query execution cannot
    coalesce cached partitions.
    """

    def __init__(self, df: DataFrame, *keys: str, resident: bool = False):
        spark = df.sparkSession
        snapshot = create_snapshot(
            df, count=F.count("*"), size=F.sum(_estimate_row_bytes(df))
        )
        self.rows = snapshot.rows
        self.count = snapshot["count"]
        self._join_keys = list(keys)
        self._hot_keys = self._probe_partitions = None
        if (snapshot["size"] or 0) <= get_broadcast_threshold(spark):
            self._side = F.broadcast(self.rows)
            return

        self._side = self.rows
        if self.count > get_max_group_rows(spark):
            self._hot_keys = _hot_keys(self.rows, keys)
        if self.is_sharded:
            self._join_keys = [*keys, "_shard"]
            self._side = _salt_rows(self.rows, self._hot_keys)
        if resident:
            num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            required_partitions = max(
                math.ceil(self.count / get_max_group_rows(spark)),
                spark.sparkContext.defaultParallelism,
            )
            if required_partitions < num_partitions:
                num_partitions = self._probe_partitions = required_partitions
            self._side = (
                self._side.repartition(num_partitions, *self._join_keys)
                .sortWithinPartitions(self._join_keys)
                .persist()
            )
            weakref.finalize(self, _unpersist_async, self._side).atexit = False

    @property
    def is_sharded(self) -> bool:
        """Whether hot keys were salted. If False, the rows of each key are known to fit in a single task."""
        return self._hot_keys is not None

    def expand(self, probe_df: DataFrame) -> DataFrame:
        """Inner join ``probe_df`` with this table, returning one row per matching pair."""
        if self.is_sharded:
            probe_df = _replicate_across_shards(probe_df, self._hot_keys)
        if self._probe_partitions:
            # If the probe side had more partitions, Spark would reshuffle the cached side to match it.
            probe_df = probe_df.repartition(self._probe_partitions, *self._join_keys)
        return probe_df.join(self._side, self._join_keys).drop("_shard")


def _hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task and their ``_shards`` count, or None if there are none."""
    shard_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / get_max_group_rows(df.sparkSession)).alias("_shards")
    )
    snapshot = create_snapshot(
        shard_counts.where("_shards > 1"), size=F.sum(_estimate_row_bytes(shard_counts))
    )
    if not snapshot["size"]:
        return None
    return (
        F.broadcast(snapshot.rows)
        if snapshot["size"] <= get_broadcast_threshold(df.sparkSession)
        else snapshot.rows
    )


def _salt_rows(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt rows by hashing their values and partition ID, which spreads duplicates and is stable on task retry."""
    hashable_columns = (
        f"`{name}`"
        for name, sql_type in df.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(sql_type)
    )
    salted_df = df.withColumn(
        "_salt", F.xxhash64(F.spark_partition_id(), *hashable_columns)
    )
    return _with_shard(salted_df, hot_keys, f"pmod(_salt, {_SHARD_COUNT_EXPR})").drop(
        "_salt"
    )


def _replicate_across_shards(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    return _with_shard(df, hot_keys, f"explode(sequence(0, {_SHARD_COUNT_EXPR} - 1))")


def _with_shard(df: DataFrame, hot_keys: DataFrame, shard_expr: str) -> DataFrame:
    joined_df = null_safe_join(df, hot_keys, hot_keys.columns[:-1], "left")
    return joined_df.withColumn("_shard", F.expr(shard_expr)).drop("_shards")


def _unpersist_async(cached: DataFrame) -> None:
    """Unpersist on a separate thread, because garbage collection can trigger this during another JVM call."""

    def unpersist() -> None:
        with suppress(Py4JError, PySparkException, ConnectionError):
            cached.unpersist()

    threading.Thread(target=unpersist, daemon=True).start()


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper-bound estimate of each row's in-memory size in bytes."""
    return F.expr(
        " + ".join(
            [
                "8",
                *(
                    _value_bytes_sql(f"`{field.name}`", field.dataType)
                    for field in df.schema
                ),
            ]
        )
    )


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    sql_type = data_type.simpleString()
    if sql_type in ("string", "binary"):
        return f"16 + coalesce(octet_length({value}), 0)"
    if sql_type in ("array<int>", "array<bigint>", "array<float>", "array<double>"):
        return f"24 + 9L * coalesce(size({value}), 0)"
    if sql_type.startswith(("array", "map")):
        raise TypeError(f"cannot bound the size of the nested column {value}")
    return "24" if sql_type.startswith("decimal") else "8"
