"""Test that streaming jobs stay correct across restarts, replayed batches, late data and duplicate delivery."""

from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from claimgraph.schema import TABLE_SCHEMAS
from claimgraph.sources.tables import read_table
from claimgraph.sources.warehouse import Warehouse
from claimgraph.streaming import ingest, queries, spending
from claimgraph.streaming.runtime import StreamRunner, read_file_stream, backfill
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_claim,
    make_df,
    get_local_table_path,
    rows_scanned,
)


def stored(table):
    return partial(Warehouse.read, table=table)


def test_every_record_is_stored_or_rejected_exactly_once(spark, awkward_dir):
    feed_df = read_table(spark, awkward_dir, "claim_feed")
    warehouse = backfill(feed_df, ingest.start_feed_ingest)
    rejected_df = ingest.read_rejected_records(warehouse)
    assert {row.reason.partition(":")[0] for row in rejected_df.collect()} == {
        "too_long"
    }
    assert_same_rows(
        ingest.read_stored_records(warehouse).union(rejected_df.drop("reason")),
        feed_df.dropDuplicates(["record_id"]),
    )
    assert len((warehouse.root / "_checkpoints/feed_records/commits").children()) == 3


def test_small_late_batch_avoids_full_scan_of_latest_records(
    spark, large_dir, warehouse
):
    def process_batch(batch_id, batch_df):
        def fake_for_each_batch(df, table, mode, write_batch):
            warehouse.create_if_absent(table)
            write_batch(df, batch_id)

        spending.start_procedure_spending(
            batch_df,
            SimpleNamespace(warehouse=warehouse, for_each_batch=fake_for_each_batch),
        )

    history_df = read_table(spark, large_dir, "claim_feed")
    process_batch(0, history_df)
    warehouse.compact(spending.LATEST_FEED_RECORDS)
    year_partition_row_count = warehouse.read(
        spending.PROCEDURE_SPENDING, [2021]
    ).count()
    with rows_scanned(spark) as get_scanned_row_count:
        process_batch(
            1,
            make_df(
                spark,
                [(1, datetime(2025, 1, 1), *make_claim("B", month="2021-02"))],
                TABLE_SCHEMAS["claim_feed"],
            ),
        )
        assert (
            get_scanned_row_count() - 3 * year_partition_row_count
            < history_df.count() / 10
        )


def test_load_monitor_does_not_rewrite_completed_loads(spark, warehouse, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    files_by_run = []
    for name, run_ids in (("early", range(50)), ("late", [9000])):
        rows = [
            (run_id, 1, 10, 1.0, 10, False, datetime(2025, 1, 1)) for run_id in run_ids
        ]
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS["load_batches"]),
            input_dir / f"{name}.parquet",
        )
        stream_df = read_file_stream(spark, input_dir, TABLE_SCHEMAS["load_batches"])
        ingest.start_load_monitor(
            stream_df, StreamRunner(warehouse, state_partitions=1)
        ).awaitTermination()
        warehouse.compact(ingest.LOAD_MONITOR)
        files_by_run.append(
            set(
                get_local_table_path(warehouse, ingest.LOAD_MONITOR).glob(
                    "run_range=*/part-*"
                )
            )
        )
    assert files_by_run[0] < files_by_run[1]
    assert [
        pq.read_metadata(path).num_rows for path in files_by_run[1] - files_by_run[0]
    ] == [1]
