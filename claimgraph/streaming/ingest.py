"""Streaming ingestion of the claim feed, and monitoring of feed volume and load progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimgraph.functions.keys import null_if_empty, get_rejection_reason, too_long
from claimgraph.functions.money import sum_amounts
from claimgraph.functions.months import to_month_index
from claimgraph.runs.ledger import (
    ENTRY_KEY_COLUMNS,
    load_status,
    percent_complete,
    with_batch_metrics,
)
from claimgraph.schema import BILLING, FEED_SCHEMA, MONTH, PAID
from claimgraph.sources.warehouse import Partitioning, Table, Warehouse
from claimgraph.streaming.runtime import StreamRunner, deduplicate_stream

# Run IDs increase over time, so partitions containing only finished loads are never rewritten.
_RUN_IDS_PER_PARTITION = 1024

FEED_RECORDS = Table(
    "feed_records", f"{FEED_SCHEMA}, reason string", Partitioning("outcome", "string")
)
DAILY_VOLUME = Table(
    "feed_daily_volume",
    "published_on date, records bigint, billers bigint, paid decimal(28,2), old_records bigint",
)
LOAD_MONITOR = Table(
    "load_monitor",
    "run_id bigint, last_batch bigint, total_rows bigint, logged_at timestamp_ntz, rows_loaded bigint, "
    "elapsed_seconds double, pct_complete double, status string",
    Partitioning(
        "run_range", "bigint", lambda: F.expr(f"run_id DIV {_RUN_IDS_PER_PARTITION}")
    ),
    keys=("run_id",),
)


def start_feed_ingest(feed: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Ingest each record exactly once. Valid and rejected records share a table so that they commit atomically."""
    outcome = F.when(too_long(), "refused").otherwise("stored")
    validated = deduplicate_stream(feed, ["record_id"]).withColumns(
        {"reason": get_rejection_reason(), "outcome": outcome}
    )
    return runner.append(validated, FEED_RECORDS)


def read_stored_records(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(FEED_RECORDS, ["stored"]).drop("outcome", "reason")


def read_rejected_records(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(FEED_RECORDS, ["refused"]).drop("outcome")


def start_daily_volume(
    feed: DataFrame, runner: StreamRunner, old_after_months: int = 3
) -> StreamingQuery:
    """Maintain totals per publication date: records, distinct billers, amount paid and records for old claim months.

    Streaming aggregations do not support exact distinct counts, so each record is expanded into a record event and
    a (day, biller) event. A single deduplication covers both event types, after which plain counts are exact.
    """
    day = F.to_date("published_at")
    is_record = F.isnotnull("record_id")
    events = feed.withColumns(
        {"day": day, "biller": null_if_empty(BILLING)}
    ).selectExpr(
        "day",
        MONTH,
        PAID,
        "stack(2, record_id, NULL, NULL, biller) AS (record_id, biller)",
    )
    age_in_months = F.year("day") * 12 + F.month("day") - 1 - to_month_index()
    distinct_events = deduplicate_stream(events, ["day", "record_id", "biller"])
    daily_totals = distinct_events.groupBy(F.col("day").alias("published_on")).agg(
        F.count("record_id").alias("records"),
        F.count("biller").alias("billers"),
        sum_amounts(where=is_record).alias("paid"),
        F.count_if(is_record & (age_in_months > old_after_months)).alias("old_records"),
    )
    return runner.for_each_batch(
        daily_totals,
        DAILY_VOLUME,
        "complete",
        lambda batch_df, _: runner.warehouse.replace(DAILY_VOLUME, batch_df),
    )


def start_load_monitor(ledger: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Maintain one progress row per load, upserted whenever a ledger entry for that load arrives."""
    load_progress = (
        with_batch_metrics(deduplicate_stream(ledger, ENTRY_KEY_COLUMNS))
        .groupBy("run_id")
        .agg(
            F.max("batch_no").alias("last_batch"),
            F.max_by("total_rows", "batch_no").alias("total_rows"),
            F.max_by("logged_at", "batch_no").alias("logged_at"),
            F.sum("committed_rows").alias("rows_loaded"),
            F.bround(F.sum("seconds"), 1).cast("double").alias("elapsed_seconds"),
            F.bool_or("failed").alias("failed"),
        )
        .select("*", percent_complete(), load_status())
        .drop("failed")
    )
    return runner.for_each_batch(
        load_progress,
        LOAD_MONITOR,
        "update",
        lambda batch_df, _: runner.warehouse.upsert(LOAD_MONITOR, batch_df),
    )
