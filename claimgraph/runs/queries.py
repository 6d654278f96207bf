"""Queries on load runs over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from claimgraph.runs import documents, ledger
from claimgraph.sources.tables import read_documents, read_table
from claimgraph.sources.warehouse import Warehouse


def run_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON run documents into a typed run log and return its contents."""
    warehouse = Warehouse.temporary(spark)
    documents.ingest_run_log(_read_run_records(spark, data_dir), warehouse)
    return documents.read_run_log(warehouse)


def filter_successful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that finished without an error, with all their metrics."""
    return documents.get_successful_runs(_read_run_records(spark, data_dir))


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's row count, elapsed time, throughput, percent complete and status after every batch."""
    return ledger.progress(read_table(spark, data_dir, "load_batches"))


def load_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stalled batches, which are not visible in a run's average throughput."""
    return ledger.find_stalled_batches(read_table(spark, data_dir, "load_batches"))


def load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batched load is complete and matches its run record, and where it would resume."""
    return ledger.reconcile_loads(
        read_table(spark, data_dir, "load_batches"), _read_run_records(spark, data_dir)
    )


def _read_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "run_records")
