"""Streaming spending totals, updated incrementally as claims are restated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimgraph.functions.money import cent_sum_to_total, cents, sum_totals, sum_cents
from claimgraph.functions.months import quarter_of, extract_year
from claimgraph.operators.joins import null_safe_join
from claimgraph.operators.lookup import MAX_PUSHED_KEYS
from claimgraph.plans.feed_merge import VERSION_COLUMNS, get_latest_records
from claimgraph.schema import CLAIMS, CODE, KEY_COLUMNS, MONTH
from claimgraph.scratch import materialize, create_snapshot
from claimgraph.sources.warehouse import Partitioning, Table, Warehouse
from claimgraph.streaming.runtime import StreamRunner

# The latest record per key, with the id of the batch that wrote it and the deltas it applied to the totals.
LATEST_FEED_RECORDS = Table(
    "feed_winners",
    f"{' string, '.join(KEY_COLUMNS)} string, key_hash bigint, published_at timestamp_ntz, record_id bigint, "
    "claims bigint, cents bigint, added_rows bigint, added_claims bigint, added_cents bigint, batch_id bigint",
    Partitioning("quarter", "string", quarter_of),
    sort_by=("key_hash",),
    keys=("key_hash", *KEY_COLUMNS),
)
PROCEDURE_SPENDING = Table(
    "procedure_spending",
    f"{CODE} string, {MONTH} string, claim_rows bigint, claims bigint, paid decimal(28,2), batch_id bigint",
    Partitioning("claim_year", "int", lambda: F.coalesce(extract_year(), F.lit(-1))),
)


def start_procedure_spending(feed: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Maintain totals per procedure and month over the latest record for each claims key.

    Streaming aggregations do not support retractions, so each micro-batch looks up the stored records for its keys,
    upserts the records that supersede them, and adds the deltas to the stored totals.
    """
    warehouse = runner.warehouse
    warehouse.create_if_absent(LATEST_FEED_RECORDS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(_find_new_latest_records(batch_df, batch_id, warehouse))
        warehouse.upsert(LATEST_FEED_RECORDS, updates)
        differences = updates.groupBy(CODE, MONTH, "batch_id").agg(
            F.sum("added_rows").alias("claim_rows"),
            F.sum("added_claims").alias("claims"),
            cent_sum_to_total(sum_cents(F.col("added_cents"))).alias("paid"),
        )
        warehouse.merge(PROCEDURE_SPENDING, differences, _apply_deltas_idempotently)

    measures = F.coalesce(CLAIMS, F.lit(0)).alias("claims"), F.coalesce(
        cents(), F.lit(0)
    ).alias("cents")
    return runner.for_each_batch(
        feed.select(*KEY_COLUMNS, *VERSION_COLUMNS, *measures),
        PROCEDURE_SPENDING,
        "append",
        process_batch,
    )


def read_spending_totals(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(PROCEDURE_SPENDING).drop("batch_id")


def _find_new_latest_records(
    batch_df: DataFrame, batch_id: int, warehouse: Warehouse
) -> DataFrame:
    """Return the batch's new or superseding records, including any already stored by an earlier attempt."""
    warehouse.finish_merges(LATEST_FEED_RECORDS)
    latest = get_latest_records(batch_df).withColumn(
        "key_hash", F.xxhash64(*KEY_COLUMNS)
    )
    incoming = create_snapshot(
        latest, count=F.count("*"), quarters=F.collect_set(quarter_of())
    )
    stored = warehouse.read(LATEST_FEED_RECORDS, incoming["quarters"])
    if incoming["count"] <= MAX_PUSHED_KEYS:
        stored = stored.where(
            F.col("key_hash").isin(
                [row[0] for row in incoming.rows.select("key_hash").collect()]
            )
        )
    existing = stored.select(*KEY_COLUMNS, F.struct("*").alias("held"))
    joined = null_safe_join(incoming.rows, existing, KEY_COLUMNS, "left")
    is_newer = F.isnull("held") | (
        F.struct(*VERSION_COLUMNS)
        > F.struct(*(f"held.{name}" for name in VERSION_COLUMNS))
    )
    updates = joined.where(is_newer).selectExpr(
        *latest.columns,
        "if(held IS NULL, 1L, 0L) AS added_rows",
        "claims - coalesce(held.claims, 0) AS added_claims",
        "cents - coalesce(held.cents, 0) AS added_cents",
        f"{batch_id}L AS batch_id",
    )
    return updates.unionByName(stored.where(F.col("batch_id") == batch_id))


def _apply_deltas_idempotently(totals: DataFrame, differences: DataFrame) -> DataFrame:
    """Add the deltas to the totals. Each total records its last applied batch id, so a replayed batch is a no-op."""
    unapplied = null_safe_join(
        differences,
        totals.select(CODE, MONTH, "batch_id"),
        [CODE, MONTH, "batch_id"],
        "left_anti",
    )
    return (
        totals.unionByName(unapplied)
        .groupBy(CODE, MONTH)
        .agg(
            F.sum("claim_rows").alias("claim_rows"),
            F.sum("claims").alias("claims"),
            sum_totals("paid").alias("paid"),
            F.max("batch_id").alias("batch_id"),
        )
    )
