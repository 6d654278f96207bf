"""Upsert the feed of new and restated claim totals into the stored claims.

The merge key is the two NPIs, the code and the month, compared with null-safe equality. The latest record for a key
is the one with the most recent publication time, with ties broken by the highest record ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.money import TOTAL_TYPE, to_amount, cents, sum_amounts
from claimgraph.functions.months import quarter_of
from claimgraph.operators.joins import null_safe_join
from claimgraph.operators.ranking import latest_per_key
from claimgraph.operators.sifting import semi_join_keys, anti_join_keys
from claimgraph.plans.raw_load import RAW_CLAIMS
from claimgraph.schema import (
    BENEFICIARIES,
    CLAIM_COLUMNS,
    CLAIMS,
    CLAIMS_SCHEMA,
    CODE,
    KEY_COLUMNS,
)
from claimgraph.scratch import materialize, create_snapshot
from claimgraph.sources.warehouse import Partitioning, Table, Warehouse

VERSION_COLUMNS = ("published_at", "record_id")

CURRENT_CLAIMS = Table(
    "claims_current",
    f"{CLAIMS_SCHEMA}, record_id bigint, published_at timestamp_ntz",
    Partitioning("quarter", "string", quarter_of),
    sort_by=(CODE,),
    bloom_filters=RAW_CLAIMS.bloom_filters,
    keys=KEY_COLUMNS,
)


def get_latest_records(feed: DataFrame) -> DataFrame:
    return latest_per_key(feed, KEY_COLUMNS, VERSION_COLUMNS)


def with_null_version(claims: DataFrame) -> DataFrame:
    """Conform published claims to the current table's schema, with a null version that any feed record supersedes."""
    null_version_exprs = (
        "CAST(NULL AS BIGINT) AS record_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS published_at",
    )
    return claims.selectExpr(*CLAIM_COLUMNS, *null_version_exprs)


def apply_feed(claims: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the published claims with the entire feed applied, without writing to the warehouse."""
    latest_df = materialize(get_latest_records(feed).select(*CLAIM_COLUMNS))
    return anti_join_keys(claims, latest_df.select(*KEY_COLUMNS)).unionByName(latest_df)


def initialize_current_claims(claims: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the current claims table with the published claims."""
    warehouse.replace(CURRENT_CLAIMS, with_null_version(claims))


def merge_feed(feed: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch of feed records into the current claims table.

    Batches may be replayed or arrive out of order: a key's latest record is written only if it is newer than the
    stored version.
    """
    warehouse.finish_merges(CURRENT_CLAIMS)
    incoming = create_snapshot(
        get_latest_records(feed), quarters=F.collect_set(quarter_of())
    )
    versioned_df = warehouse.read(CURRENT_CLAIMS, incoming["quarters"]).where(
        "record_id IS NOT NULL"
    )
    stored_versions = versioned_df.select(
        *KEY_COLUMNS, F.struct(*VERSION_COLUMNS).alias("held")
    )
    is_newer = F.isnull("held") | (F.struct(*VERSION_COLUMNS) > F.col("held"))
    warehouse.upsert(
        CURRENT_CLAIMS,
        null_safe_join(incoming.rows, stored_versions, KEY_COLUMNS, "left").where(
            is_newer
        ),
    )
    incoming.folder.remove()


def classify_feed_changes(claims: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify each key's latest feed record as ``added``, ``restated`` or ``unchanged`` relative to ``claims``."""
    latest_df = materialize(
        latest_per_key(
            feed.distinct(),
            KEY_COLUMNS,
            VERSION_COLUMNS,
            F.count("*").alias("versions"),
        )
    )
    existing_df = (
        semi_join_keys(claims, latest_df.select(*KEY_COLUMNS))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("old_rows"),
            sum_amounts().alias("old_paid"),
            F.array(F.max(BENEFICIARIES), F.max(CLAIMS), F.max(cents())).alias(
                "old_measures"
            ),
        )
    )
    is_unchanged = (F.col("old_rows") == 1) & (
        F.col("old_measures") == F.array(BENEFICIARIES, CLAIMS, cents())
    )
    return null_safe_join(latest_df, existing_df, KEY_COLUMNS, "left").select(
        "record_id",
        *KEY_COLUMNS,
        "versions",
        F.coalesce("old_rows", F.lit(0)).alias("old_rows"),
        F.coalesce("old_paid", F.lit(0)).cast(TOTAL_TYPE).alias("old_paid"),
        to_amount().alias("new_paid"),
        F.when(F.col("old_rows").isNull(), "added")
        .when(is_unchanged, "unchanged")
        .otherwise("restated")
        .alias("change_kind"),
    )
