"""A directory of Parquet tables, each with a physical layout optimized for its query patterns."""

import atexit
import hashlib
import json
import threading
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimgraph.files import AnyPath, Location
from claimgraph.operators.joins import null_safe_join
from claimgraph.operators.sifting import anti_join_keys
from claimgraph.scratch import ManagedFolder, create_scratch_folder, create_snapshot

_SUCCESS_MARKER = "_SUCCESS"
_APPLIED = "_APPLIED"
# Entries expected in the directory of a fully or partially written table.
_TABLE_ENTRIES_GLOB = "{_SUCCESS,_temporary,*.parquet,*=*}"
# Small Parquet pages make page skipping more effective on sorted files.
_SORTED_PAGE_ROWS = 1024
# Partitioned tables store clusters as small row groups, because one file per cluster would create many small files.
_CLUSTERS_PER_FILE, _CLUSTER_ROWS = 16, 16_384
# Compaction runs once pending changes are as large as the base table, which keeps the total work linear.
# These values bound the number of pending revisions at which it is triggered.
_FEWEST_REVISIONS, _MOST_REVISIONS = 4, 64

_database_creation_lock = threading.Lock()


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column. It is computed by ``derive`` if set, and must otherwise be present in the input."""

    column: str
    sql_type: str
    derive: Callable[[], Column] | None = None

    @classmethod
    def by_hash(cls, column: str, num_buckets: int) -> "Partitioning":
        return cls(
            "bucket", "bigint", lambda: F.pmod(F.xxhash64(column), F.lit(num_buckets))
        )


@dataclass(frozen=True)
class Table:
    """A table definition. If ``columns`` is omitted, the schema comes from the data written to the table.

    Data skipping takes the place of indexes. Rows with the same ``cluster_by`` values are colocated in row groups, and
    ``bloom_filters`` let readers skip row groups that lack the requested value. Within a row group, rows are sorted by
    the ``sort_by`` expressions to enable page skipping. ``keys`` are the columns that ``upsert`` matches on.
    """

    name: str
    columns: str | None = None
    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.name.isidentifier() or self.name.startswith("_"):
            raise ValueError(f"not a usable table name: {self.name!r}")

    @property
    def partition_columns(self) -> list[str]:
        return [self.partitioning.column] if self.partitioning else []

    @property
    def stored_schema(self) -> str | None:
        if self.columns and self.partitioning:
            return f"{self.columns}, {self.partitioning.column} {self.partitioning.sql_type}"
        return self.columns


class TableSize(NamedTuple):
    rows: int
    disk_bytes: int


class Warehouse:
    """Manages the tables under a root directory. Each table supports only one writer at a time.

    The file system is the source of truth for which tables exist. ``register`` also adds a table to the session
    catalog under ``database``, making it available to SQL users and the optimizer.
    """

    def __init__(self, spark: SparkSession, root: AnyPath, database: str | None = None):
        self.spark = spark
        self.root = Location(spark, root)
        self.database = (
            database
            or f"claimgraph_{hashlib.sha256(str(self.root).encode()).hexdigest()[:12]}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory that lasts until this process exits."""
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse"))

        @atexit.register
        def drop_database() -> None:
            with suppress(Py4JError, PySparkException, ConnectionError):
                spark.sql(f"DROP DATABASE IF EXISTS `{warehouse.database}` CASCADE")

        return warehouse

    def location(self, table: Table) -> Location:
        return self.root / table.name

    def exists(self, table: Table) -> bool:
        """Return whether the table exists and its last overwrite completed."""
        return (self.location(table) / _SUCCESS_MARKER).exists()

    def create_if_absent(self, table: Table) -> None:
        """Create an empty table if it does not exist. Requires a declared schema."""
        if not self.exists(table):
            self.truncate(table)

    def read(self, table: Table, partitions: Sequence | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``partitions``. A derived partition column is dropped."""
        if not self.exists(table):
            raise FileNotFoundError(
                f"table {table.name} is missing or unfinished in {self.root}"
            )
        reader = (
            self.spark.read.schema(table.stored_schema)
            if table.columns
            else self.spark.read
        )
        df = reader.parquet(str(self.location(table)))
        if revisions := self._revisions(table):
            pending = self._latest(table, revisions).withColumn(
                table.partitioning.column, table.partitioning.derive()
            )
            df = anti_join_keys(
                df, self._changes(table, revisions).select(*table.keys)
            ).unionByName(pending)
        if partitions is not None:
            df = df.where(F.col(table.partitioning.column).isin(list(partitions)))
        return (
            df.drop(table.partitioning.column)
            if table.partitioning and table.partitioning.derive
            else df
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.location(table).check_replaceable(_TABLE_ENTRIES_GLOB)
        self._writer(table, df).option("partitionOverwriteMode", "static").save()

    def truncate(self, table: Table) -> None:
        """Delete all rows but keep the table definition. Requires a declared schema."""
        if self.location(table).exists():
            self.replace(
                table, self.spark.createDataFrame([], table.stored_schema).limit(0)
            )
        else:
            (self.location(table) / _SUCCESS_MARKER).touch()

    def append(self, table: Table, df: DataFrame) -> None:
        self._writer(table, df).mode("append").save()

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(table, df).option("partitionOverwriteMode", "dynamic").save()

    def stage(self, table: Table, df: DataFrame) -> ManagedFolder:
        """Stage new partitions in the table's layout. Readers do not see them until ``publish`` is called."""
        staging_dir = ManagedFolder(self.spark, self.location(table), "_incoming")
        self._writer(table, df).option("path", str(staging_dir)).save()
        return staging_dir

    def publish(self, table: Table, staging_dir: Location, partition: int) -> None:
        """Move a staged partition into the table. Does nothing if it is empty or already published."""
        name = f"{table.partitioning.column}={partition}"
        if (staging_dir / name).exists() and not (self.location(table) / name).exists():
            (staging_dir / name).move_to(self.location(table) / name)

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with the result of ``merge_fn(existing_rows, changes)``.

        The result is fully staged before any partition is modified. If the job is interrupted during the overwrite,
        the next merge completes it first, so no existing rows are lost.
        """
        self.finish_merges(table)
        snapshot = create_snapshot(
            changes, partitions=F.collect_set(table.partitioning.derive())
        )
        if snapshot["partitions"]:
            staging_dir = ManagedFolder(self.spark, self._staging(table), "merge")
            merged = merge_fn(self.read(table, snapshot["partitions"]), snapshot.rows)
            _with_success_marker(merged.write).parquet(str(staging_dir))
            self._apply(table, staging_dir)
            staging_dir.remove()
        snapshot.folder.remove()

    def upsert(self, table: Table, changes: DataFrame) -> None:
        """Upsert ``changes``, replacing all existing rows for each key. Key comparison is null-safe.

        This is merge-on-read: only ``changes`` are written, as a revision that ``read`` applies once it is committed.
        Readers that access the files or the catalog directly see the changes only after ``compact``.
        """
        self.finish_merges(table)
        log_dir = self._change_log(table)
        revision = len(log_dir.children())
        conformed = changes.to(StructType.fromDDL(table.columns))
        _with_success_marker(
            conformed.withColumn("_revision", F.lit(revision)).write
        ).parquet(str(log_dir / f"{revision:09d}"))
        if revision + 1 >= _FEWEST_REVISIONS:
            base_bytes = (
                self.location(table).size() - (self.location(table) / "_changes").size()
            )
            if revision + 1 >= _MOST_REVISIONS or log_dir.size() >= base_bytes:
                self.compact(table)

    def compact(self, table: Table) -> None:
        """Merge pending revisions into the affected partitions. The revision files are retained as history."""
        if revisions := self._revisions(table):
            self.merge(
                table, self._latest(table, revisions), lambda current, _: current
            )
            (self._change_log(table) / _APPLIED).touch()

    def finish_merges(self, table: Table) -> None:
        """Complete any interrupted merge whose output was fully staged."""
        for staging_dir in self._staging(table).children():
            if (staging_dir / _SUCCESS_MARKER).exists() and not (
                staging_dir / _APPLIED
            ).exists():
                self._apply(table, staging_dir)

    def register(self, table: Table, columns: str | None = None) -> str:
        """Register the table in the catalog, optionally with stricter column types, and return its qualified name.

        An existing entry is kept if the table has a declared schema, and recreated if the schema is inferred.
        """
        name = f"`{self.database}`.`{table.name}`"
        # Give the database its own directory so that dropping it from the catalog cannot delete the table data.
        db_location = _quote_location(self.root / "_catalog")
        with _database_creation_lock:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {db_location}"
            )
        if self.spark.catalog.tableExists(name):
            metadata = self._describe(name)
            location_matches = self.location(table).contains(
                Location(self.spark, metadata.get("location", "/"))
            )
            if metadata["type"] != "EXTERNAL" or not location_matches:
                raise ValueError(f"the catalog already has another table named {name}")
            if not table.columns:
                self.spark.sql(f"DROP TABLE {name}")
        definition = (
            f"({columns or table.columns}) USING parquet"
            if table.columns
            else "USING parquet"
        )
        if table.partitioning:
            definition += f" PARTITIONED BY ({table.partitioning.column} {table.partitioning.sql_type})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {definition} LOCATION {_quote_location(self.location(table))}"
        )
        if table.partitioning:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(name)
        return name

    def analyze(self, table: Table, columns: str | None = None) -> TableSize:
        """Refresh the table's catalog statistics and return its row count and size in bytes."""
        name = self.register(table, columns)
        self.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
        statistics = self._describe(name)["statistics"]
        return TableSize(statistics["num_rows"], statistics["size_in_bytes"])

    def _describe(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )

    def _staging(self, table: Table) -> Location:
        # Stage inside the table directory so that overwriting the table also discards its incomplete merges.
        return self.location(table) / "_staged"

    def _change_log(self, table: Table) -> Location:
        """Return the directory holding the revisions written since the last compaction."""
        log_root = self.location(table) / "_changes"
        log_dirs = log_root.children()
        return (
            log_dirs[-1]
            if log_dirs and not (log_dirs[-1] / _APPLIED).exists()
            else log_root / f"{len(log_dirs):09d}"
        )

    def _revisions(self, table: Table) -> list[Location]:
        revision_dirs = self._change_log(table).children() if table.keys else []
        return [
            revision
            for revision in revision_dirs
            if (revision / _SUCCESS_MARKER).exists()
        ]

    def _changes(self, table: Table, revisions: list[Location]) -> DataFrame:
        return self.spark.read.schema(f"{table.columns}, _revision int").parquet(
            *map(str, revisions)
        )

    def _latest(self, table: Table, revisions: list[Location]) -> DataFrame:
        """Return each changed key's rows from the latest revision containing that key."""
        changes = self._changes(table, revisions)
        if len(revisions) > 1:
            latest_revisions = changes.groupBy(*table.keys).agg(
                F.max("_revision").alias("_revision")
            )
            changes = null_safe_join(
                changes, latest_revisions, latest_revisions.columns, "left_semi"
            )
        return changes.drop("_revision")

    def _apply(self, table: Table, staging_dir: Location) -> None:
        self.overwrite_partitions(
            table, self.spark.read.schema(table.columns).parquet(str(staging_dir))
        )
        (staging_dir / _APPLIED).touch()

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        options = {"path": str(self.location(table))}
        for column in df.columns:
            if column.lower() in table.bloom_filters:
                options[f"parquet.bloom.filter.enabled#{column}"] = True
                if table.partitioning and table.cluster_by:
                    options[f"parquet.bloom.filter.expected.ndv#{column}"] = (
                        _CLUSTER_ROWS
                    )
        if table.partitioning and table.cluster_by:
            options["parquet.block.row.count.limit"] = _CLUSTER_ROWS
        if table.sort_by:
            options["parquet.page.row.count.limit"] = _SORTED_PAGE_ROWS
        writer = (
            _with_success_marker(_apply_table_layout(table, df).write)
            .format("parquet")
            .options(**options)
        )
        return writer.mode("overwrite").partitionBy(table.partition_columns)


def _apply_table_layout(table: Table, df: DataFrame) -> DataFrame:
    """Cluster and sort rows with one shuffle and no sampling pass. Rebalancing splits skewed keys across files."""
    rebalance_columns = []
    sort_exprs = [F.expr(expression) for expression in table.sort_by]
    if table.partitioning and table.partitioning.derive:
        df = df.withColumn(table.partitioning.column, table.partitioning.derive())
        rebalance_columns = table.partition_columns
    if table.cluster_by and table.partitioning:
        rebalance_columns = table.partition_columns
        sort_exprs.insert(
            0, F.pmod(F.xxhash64(*table.cluster_by), F.lit(_CLUSTERS_PER_FILE))
        )
    elif table.cluster_by:
        df = df.withColumn("_cluster", F.xxhash64(*table.cluster_by))
        rebalance_columns = ["_cluster"]
    if rebalance_columns:
        df = df.hint("rebalance", *rebalance_columns).drop("_cluster")
    if not sort_exprs:
        return df
    # Project the sort expressions to columns so they are evaluated once per row instead of once per comparison.
    sort_columns = {
        f"_order_{i}": expression for i, expression in enumerate(sort_exprs)
    }
    return (
        df.withColumns(sort_columns)
        .sortWithinPartitions(*table.partition_columns, *sort_columns)
        .drop(*sort_columns)
    )


def _with_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _quote_location(location: Location) -> str:
    return "'" + str(location).replace("\\", "\\\\").replace("'", "\\'") + "'"
