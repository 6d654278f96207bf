"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a result there truncates its lineage and makes it resilient to executor loss. Compared with
``DataFrame.checkpoint``, a Parquet table is smaller, supports column pruning, and gives the optimizer its true size.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimgraph.files import AnyPath, Location
from claimgraph.session import is_local, settings_applied

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Makes Spark delete a query's shuffle files when the query ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ManagedFolder(Location):
    """A folder with a unique random name. This is the only kind of path that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: AnyPath, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)


_run_folders: dict[str, ManagedFolder] = {}
_job_folder: ContextVar[ManagedFolder | None] = ContextVar("job_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set in ``spark.checkpoint.dir``. Only local sessions fall back to the system temp folder."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new shared folder, deleted when the enclosing ``scratch_scope`` ends, or otherwise at process exit."""
    if (job_folder := _job_folder.get()) is not None:
        return ManagedFolder(spark, job_folder, prefix)
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _run_folders:
        _run_folders.setdefault(
            shared_folder, ManagedFolder(spark, shared_folder, "claimgraph")
        )
    return ManagedFolder(spark, _run_folders[shared_folder], prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate tables on exit. Any results needed afterwards must be written elsewhere first."""
    folder = create_scratch_folder(spark, "job")
    token = _job_folder.set(folder)
    try:
        yield
    finally:
        _job_folder.reset(token)
        folder.remove()


@atexit.register
def clear_scratch() -> None:
    """Delete this process's intermediate tables. Results that have not been written elsewhere become unreadable.

    This runs automatically at exit; long-running applications can also call it between jobs.
    """
    for folder in _run_folders.values():
        with suppress(Py4JError, ConnectionError):
            folder.remove()


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    folder: ManagedFolder
    metrics: dict[str, Any]

    def __getitem__(self, metric: str) -> Any:
        return self.metrics[metric]


def create_snapshot(df: DataFrame, /, **metrics: Column) -> Snapshot:
    """Materialize ``df`` and compute the aggregates in ``metrics`` in the same pass."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    df.write.parquet(str(folder))
    materialized_df = spark.read.schema(df.schema).parquet(str(folder))
    return Snapshot(materialized_df, folder, observation.get if metrics else {})


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so downstream steps can reuse it without recomputation."""
    return create_snapshot(df).rows


def run_with_cleanup(spark: SparkSession, job: Callable[[], DataFrame]) -> Snapshot:
    """Run a job, materialize its result, and delete its intermediate tables and shuffle files."""
    folder = create_scratch_folder(spark, "result")
    with scratch_scope(spark), settings_applied(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        result_df = job()
        result_df.write.parquet(str(folder))
    return Snapshot(
        spark.read.schema(result_df.schema).parquet(str(folder)), folder, {}
    )
