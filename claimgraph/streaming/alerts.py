"""Streaming alerts on incoming claim records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimgraph.functions.keys import is_referral, all_non_empty
from claimgraph.functions.money import to_amount, price_per_claim, sum_amounts
from claimgraph.functions.numbers import to_exact_decimal
from claimgraph.graph.network import filter_referral_edges, aggregate_provider_pairs
from claimgraph.schema import BILLING, CLAIMS, CODE, MONTH, PAID, SERVICING
from claimgraph.scratch import materialize
from claimgraph.sources.warehouse import Table, Warehouse
from claimgraph.spending.prices import get_priced_claims
from claimgraph.streaming.runtime import (
    MICRO_BATCH_PARTITIONING,
    StreamRunner,
    get_current_rows,
    deduplicate_stream,
    append_change_log,
)

WATCHLIST_ALERTS = Table(
    "watchlist_alerts",
    "record_id bigint, case_id bigint, npi_role string, npi string, published_at timestamp_ntz, "
    f"{CODE} string, {MONTH} string, {PAID} double",
)
PRICE_ALERTS = Table(
    "price_alerts",
    f"record_id bigint, {BILLING} string, {CODE} string, {MONTH} string, price double, usual_price double",
)
NEW_PAIR_LOG = Table(
    "new_referral_pair_log",
    "from_npi string, to_npi string, records bigint, first_published_at timestamp_ntz, ring_length int",
    MICRO_BATCH_PARTITIONING,
)

_EDGE_COLUMNS = ["from_npi", "to_npi"]


def start_watchlist_alerts(
    feed: DataFrame, runner: StreamRunner, watchlist: DataFrame
) -> StreamingQuery:
    """Emit one alert per record, case and provider role that matches the watchlist."""
    watched_npis = materialize(
        watchlist.where(F.isnotnull("case_id") & all_non_empty("npi"))
        .select("case_id", "npi")
        .distinct()
    )
    alerts = (
        feed.selectExpr(
            "*",
            f"stack(2, 'billing', {BILLING}, 'servicing', {SERVICING}) AS (npi_role, npi)",
        )
        .join(watched_npis, "npi")
        .select(
            "record_id", "case_id", "npi_role", "npi", "published_at", CODE, MONTH, PAID
        )
    )
    return runner.append(
        deduplicate_stream(alerts, ["record_id", "case_id", "npi_role"]),
        WATCHLIST_ALERTS,
    )


def start_price_alerts(
    feed: DataFrame, runner: StreamRunner, history: DataFrame, factor: int = 3
) -> StreamingQuery:
    """Emit one alert per record priced above ``factor`` times its procedure's baseline price in ``history``."""
    baseline_prices = materialize(compute_baseline_prices(history))
    alerts = (
        get_priced_claims(feed)
        .join(baseline_prices, CODE)
        .where(
            to_amount() * to_exact_decimal(F.col("usual_claims"))
            > F.col("usual_paid") * to_exact_decimal(F.col(CLAIMS)) * factor
        )
        .select("record_id", BILLING, CODE, MONTH, "price", "usual_price")
    )
    return runner.append(deduplicate_stream(alerts, ["record_id"]), PRICE_ALERTS)


def compute_baseline_prices(history: DataFrame, min_rows: int = 30) -> DataFrame:
    """Compute the average payment per claim for procedures with enough priced rows (``min_rows``) to be reliable."""
    return (
        get_priced_claims(history)
        .groupBy(CODE)
        .agg(
            F.count("*").alias("priced_rows"),
            sum_amounts().alias("usual_paid"),
            F.sum(CLAIMS).alias("usual_claims"),
        )
        .where(F.col("priced_rows") >= min_rows)
        .withColumn(
            "usual_price",
            price_per_claim(F.col("usual_paid") * 100, F.col("usual_claims")),
        )
    )


def start_new_pairs(
    feed: DataFrame, runner: StreamRunner, history: DataFrame
) -> StreamingQuery:
    """Track referral pairs absent from ``history``, and whether each closes a 2- or 3-cycle with historical edges."""
    known_edges = materialize(
        filter_referral_edges(aggregate_provider_pairs(history)).select(_EDGE_COLUMNS)
    )
    endpoints = known_edges.selectExpr(
        "stack(2, from_npi, 1, 0, to_npi, 0, 1) AS (npi, exits, entries)"
    )
    degrees = materialize(
        endpoints.groupBy("npi").agg(
            F.sum("exits").alias("exits"), F.sum("entries").alias("entries")
        )
    )
    referrals = feed.where(is_referral()).withColumnsRenamed(
        {BILLING: "from_npi", SERVICING: "to_npi"}
    )
    pairs = (
        deduplicate_stream(
            referrals.select("record_id", "published_at", *_EDGE_COLUMNS), ["record_id"]
        )
        .groupBy(_EDGE_COLUMNS)
        .agg(
            F.count("*").alias("records"),
            F.min("published_at").alias("first_published_at"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_edges = batch_df.join(known_edges, _EDGE_COLUMNS, "left_anti")
        append_change_log(
            runner.warehouse,
            NEW_PAIR_LOG,
            batch_id,
            _with_ring_length(new_edges, known_edges, degrees),
        )

    return runner.for_each_batch(pairs, NEW_PAIR_LOG, "update", write_batch)


def new_pairs(warehouse: Warehouse) -> DataFrame:
    return get_current_rows(warehouse.read(NEW_PAIR_LOG), _EDGE_COLUMNS)


def _with_ring_length(
    pairs: DataFrame, known_edges: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Add ``ring_length``, the length of the shortest cycle that each pair closes (2, 3 or null).

    The search for a two-hop path from ``to_npi`` back to ``from_npi`` starts at the endpoint with the lower degree.
    """
    pairs_with_degrees = pairs.join(
        degrees.selectExpr("npi AS to_npi", "exits"), "to_npi"
    ).join(degrees.selectExpr("npi AS from_npi", "entries"), "from_npi")
    first_hop = known_edges.toDF("to_npi", "via")
    second_hop = known_edges.toDF("via", "from_npi")
    forward_paths = (
        pairs_with_degrees.where("exits <= entries")
        .join(first_hop, "to_npi")
        .join(second_hop, second_hop.columns, "left_semi")
    )
    backward_paths = (
        pairs_with_degrees.where("exits > entries")
        .join(second_hop, "from_npi")
        .join(first_hop, first_hop.columns, "left_semi")
    )
    reciprocal_pairs = pairs.join(
        known_edges.toDF("to_npi", "from_npi"), _EDGE_COLUMNS, "left_semi"
    )
    cycles = (
        reciprocal_pairs.selectExpr(*_EDGE_COLUMNS, "2 AS ring_length")
        .union(forward_paths.selectExpr(*_EDGE_COLUMNS, "3"))
        .union(backward_paths.selectExpr(*_EDGE_COLUMNS, "3"))
    )
    return pairs.join(
        cycles.groupBy(_EDGE_COLUMNS).agg(F.min("ring_length").alias("ring_length")),
        _EDGE_COLUMNS,
        "left",
    )
