"""Sources, sinks and query startup logic shared by the streaming jobs."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from claimgraph.files import AnyPath
from claimgraph.operators.ranking import latest_per_key
from claimgraph.scratch import create_scratch_folder, scratch_scope, create_snapshot
from claimgraph.session import settings_applied
from claimgraph.sources.warehouse import Partitioning, Table, Warehouse

# Change log tables have one partition per micro-batch. A replayed batch overwrites it, so writes are idempotent.
MICRO_BATCH_PARTITIONING = Partitioning("batch_id", "bigint")

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROWS_PER_STATE_PARTITION = 10_000
# A streaming query copies the session config at startup, so queries must be started one at a time.
_query_start_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    path: AnyPath,
    schema: StructType | str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(str(path))
    )


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, regardless of how often or how late a row is delivered.

    Spark shuffles all duplicates of a key to the one task that holds its state. Each Arrow batch is therefore
    deduplicated before the shuffle, so that a hot key cannot stall a micro-batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "position", pa.arange(0, batch.num_rows)
            )
            first_positions = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("position", "min")]
            )
            yield batch.take(first_positions["position_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming jobs whose tables and checkpoints are stored in ``warehouse``.

    A job triggers every ``interval``, such as ``"1 minute"``; if unset, it processes the available data and stops.
    A restarted job resumes from its checkpoint. ``state_partitions`` only takes effect on a job's first run.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None

    def append(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append ``df`` to ``table`` using Spark's file sink, whose commit log provides exactly-once semantics."""
        writer = df.writeStream.format("parquet").option(
            "path", str(self.warehouse.location(table))
        )
        return self._start(writer.partitionBy(*table.partition_columns), table)

    def for_each_batch(
        self,
        df: DataFrame,
        table: Table,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Update ``table`` with ``write_batch``, which must be idempotent because a restart can replay a batch.

        ``write_batch`` receives a snapshot of the batch in the warehouse's session. It can read the snapshot repeatedly,
        and its joins use adaptive query execution, which Spark disables in the session of a stateful stream.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.warehouse.spark):
                write_batch(
                    self.warehouse.spark.read.schema(batch_df.schema).parquet(
                        str(create_snapshot(batch_df).folder)
                    ),
                    batch_id,
                )

        return self._start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch), table
        )

    def _start(self, writer: DataStreamWriter, table: Table) -> StreamingQuery:
        spark = self.warehouse.spark
        self.warehouse.create_if_absent(table)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self.warehouse.root / "_checkpoints" / table.name
        settings = {
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            _SHUFFLE_PARTITIONS_KEY: self.state_partitions
            or spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
        }
        with _query_start_lock, settings_applied(spark, settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", str(checkpoint))
                .start()
            )


def append_change_log(
    warehouse: Warehouse, table: Table, batch_id: int, changes: DataFrame
) -> None:
    """Append a micro-batch to a change log. The cost is independent of the log's size."""
    warehouse.overwrite_partitions(
        table, changes.withColumn(MICRO_BATCH_PARTITIONING.column, F.lit(batch_id))
    )


def get_current_rows(change_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key in a change log."""
    return latest_per_key(change_log, keys, [MICRO_BATCH_PARTITIONING.column]).drop(
        MICRO_BATCH_PARTITIONING.column
    )


def backfill(
    history: DataFrame,
    job: Callable[[DataFrame, StreamRunner], StreamingQuery],
    num_batches: int = 3,
) -> Warehouse:
    """Replay ``history`` through ``job`` in about ``num_batches`` micro-batches and return its temporary warehouse."""
    spark = history.sparkSession
    row_count = history.count()
    source_dir = str(create_scratch_folder(spark, "backfill"))
    history.write.option(
        "maxRecordsPerFile", math.ceil(row_count / num_batches)
    ).parquet(source_dir)
    file_count = (
        spark.read.schema(history.schema)
        .parquet(source_dir)
        .select("_metadata.file_name")
        .distinct()
        .count()
    )
    state_partitions = min(
        row_count // _ROWS_PER_STATE_PARTITION + 2,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )
    runner = StreamRunner(Warehouse.temporary(spark), state_partitions=state_partitions)
    job(
        read_file_stream(
            spark,
            source_dir,
            history.schema,
            max(math.ceil(file_count / num_batches), 1),
        ),
        runner,
    ).awaitTermination()
    return runner.warehouse
