"""Streaming jobs exposed as queries over a data directory. Each replays a stored table through its job to completion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimgraph.sources.tables import read_claims, read_table
from claimgraph.streaming import alerts, ingest, spending
from claimgraph.streaming.runtime import backfill


def stream_claims_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated feed records that conform to the typed table's schema."""
    return ingest.read_stored_records(
        backfill(_read_feed(spark, data_dir), ingest.start_feed_ingest)
    )


def stream_feed_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's record count, distinct billers and amount paid by publication date."""
    return backfill(_read_feed(spark, data_dir), ingest.start_daily_volume).read(
        ingest.DAILY_VOLUME
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest progress record for each load."""
    return backfill(
        read_table(spark, data_dir, "load_batches"), ingest.start_load_monitor
    ).read(ingest.LOAD_MONITOR)


def stream_procedure_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per procedure and month, retracting values superseded by restatements."""
    return spending.read_spending_totals(
        backfill(_read_feed(spark, data_dir), spending.start_procedure_spending)
    )


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for watchlist cases whose providers appear in the feed."""
    job = partial(
        alerts.start_watchlist_alerts,
        watchlist=read_table(spark, data_dir, "watchlist"),
    )
    return backfill(_read_feed(spark, data_dir), job).read(alerts.WATCHLIST_ALERTS)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each feed record priced far above its procedure's baseline price."""
    job = partial(alerts.start_price_alerts, history=read_claims(spark, data_dir))
    return backfill(_read_feed(spark, data_dir), job).read(alerts.PRICE_ALERTS)


def stream_new_referral_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referral pairs first seen in the feed, with the length of the cycle that each would close."""
    job = partial(alerts.start_new_pairs, history=read_claims(spark, data_dir))
    return alerts.new_pairs(backfill(_read_feed(spark, data_dir), job))


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_feed")
