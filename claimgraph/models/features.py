"""Behavioural features for each biller, derived only from claims data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import is_referral, all_non_empty
from claimgraph.functions.money import (
    cent_sum_to_total,
    cents,
    merge_cent_sums,
    sum_cents,
)
from claimgraph.functions.months import to_month_index
from claimgraph.operators.joins import with_group_aggregates
from claimgraph.schema import (
    BENEFICIARIES,
    BILLING,
    CLAIMS,
    CODE,
    KEY_COLUMNS,
    MONTH,
    SERVICING,
)
from claimgraph.scratch import materialize
from claimgraph.session import run_concurrently

# Indicators of known fraud schemes; higher values mean higher risk.
RISK_INDICATORS = (
    "price_excess",  # log price relative to other billers of the same procedures
    "intensity_excess",  # log claims per beneficiary relative to the same peers
    "volume_surge",  # largest spike in log beneficiary count within one service
    "flat_share",  # fraction of rows in services with a constant payment amount
    "shared_share",  # fraction of services also billed by another biller
    "relay_rows",  # outbound referrals with an inbound referral for the same procedure and month
    "monthly_takings",  # log payments per month of activity
)
FEATURES = (
    *RISK_INDICATORS,
    "top_price_excess",
    "volume_excess",
    "referred_share",
    "claim_rows",
    "procedures",
)

# Log-scale metrics: payment per claim, claims per beneficiary, and beneficiaries per row.
_LEVEL_COLUMNS = ("price", "intensity", "volume")
# Store logarithms as integer thousandths. Integer sums do not depend on row order, so features are deterministic.
_LOG_SCALE = 1000
# A comparison against this many peers is shrunk by half, since small peer groups give an unreliable baseline.
_SHRINKAGE_PRIOR_PEERS = 3
_MIN_FLAT_ROWS = 4


def build_biller_features(claims_df: DataFrame) -> DataFrame:
    """Return one row per biller with all ``FEATURES`` (finite and non-null) and its first and last month index."""
    behaviour_df, overlap_df = run_concurrently(
        claims_df.sparkSession,
        lambda: _aggregate_by_biller(
            _aggregate_by_procedure(_aggregate_by_service(claims_df))
        ),
        lambda: _compute_overlap_features(claims_df),
    )
    return behaviour_df.join(overlap_df, "npi", "left").fillna(0, list(FEATURES))


def _log_ratio(numerator: Column, denominator: Column) -> Column:
    return F.when(
        (numerator > 0) & (denominator > 0),
        F.floor(F.log(numerator / denominator) * _LOG_SCALE),
    )


def _mean_level_aggregates() -> list[Column]:
    return [F.floor(F.avg(metric)).alias(metric) for metric in _LEVEL_COLUMNS]


def _rollup_aggregates() -> list[Column]:
    """Return the aggregates shared by the service-to-procedure and procedure-to-biller rollups."""
    return [
        *(
            F.sum(col_name).alias(col_name)
            for col_name in ("claim_rows", "flat_rows", "referred_rows")
        ),
        merge_cent_sums(F.col("takings")).alias("takings"),
        F.max("volume_surge").alias("volume_surge"),
        F.min("first_month_no").alias("first_month_no"),
        F.max("last_month_no").alias("last_month_no"),
    ]


def _aggregate_by_service(claims_df: DataFrame) -> DataFrame:
    """Aggregate claims across all months to one row per service: a biller, servicing provider and procedure."""
    metrics = {
        "price": _log_ratio(F.col("cents"), F.col(CLAIMS)),
        "intensity": _log_ratio(F.col(CLAIMS), F.col(BENEFICIARIES)),
        "volume": _log_ratio(F.col(BENEFICIARIES), F.lit(1)),
    }
    is_flat = (F.count("cents") >= _MIN_FLAT_ROWS) & (F.min("cents") == F.max("cents"))
    return (
        claims_df.where(all_non_empty(BILLING))
        .fillna("", [CODE])
        .withColumns(
            {"cents": F.when(cents() > 0, cents()), "month_no": to_month_index()}
        )
        .withColumns(metrics)
        .groupBy(BILLING, SERVICING, CODE)
        .agg(
            *_mean_level_aggregates(),
            F.count("*").alias("claim_rows"),
            F.when(is_flat, F.count("*")).alias("flat_rows"),
            F.when(is_referral(), F.count("*")).alias("referred_rows"),
            sum_cents(F.col("cents")).alias("takings"),
            ((F.max("volume") - F.avg("volume")) / _LOG_SCALE).alias("volume_surge"),
            F.min("month_no").alias("first_month_no"),
            F.max("month_no").alias("last_month_no"),
        )
    )


def _aggregate_by_procedure(services_df: DataFrame) -> DataFrame:
    """Compute metrics per biller and procedure, and their excess over the mean of the procedure's other billers."""
    procedures_df = materialize(
        services_df.groupBy(F.col(BILLING).alias("npi"), CODE).agg(
            *_mean_level_aggregates(), *_rollup_aggregates()
        )
    )
    peer_aggs = (
        F.expr(f"{func}({metric}) AS {func}_{metric}")
        for metric in _LEVEL_COLUMNS
        for func in ("sum", "count")
    )

    def compute_excess(metric: str) -> Column:
        num_billers = F.col(f"count_{metric}")
        peer_diff_sum = F.col(metric) * num_billers - F.col(f"sum_{metric}")
        return F.floor(
            peer_diff_sum / (num_billers - 1 + _SHRINKAGE_PRIOR_PEERS)
        ).alias(f"{metric}_excess")

    return with_group_aggregates(procedures_df, [CODE], *peer_aggs).select(
        "*", *map(compute_excess, _LEVEL_COLUMNS)
    )


def _aggregate_by_biller(procedures_df: DataFrame) -> DataFrame:
    row_count = F.col("claim_rows")

    def weighted_mean(col_name: str) -> Column:
        return (
            F.sum(F.col(col_name) * row_count) / F.sum(row_count) / _LOG_SCALE
        ).alias(col_name)

    billers_df = procedures_df.groupBy("npi").agg(
        *_rollup_aggregates(),
        *(weighted_mean(f"{metric}_excess") for metric in _LEVEL_COLUMNS),
        (F.max("price_excess") / _LOG_SCALE).alias("top_price_excess"),
        F.count("*").alias("procedures"),
    )
    num_months = F.col("last_month_no") - F.col("first_month_no") + 1
    ratios = {
        "flat_share": F.col("flat_rows") / row_count,
        "referred_share": F.col("referred_rows") / row_count,
        "monthly_takings": F.log1p(cent_sum_to_total(F.col("takings")) / num_months),
    }
    return billers_df.withColumns(ratios).drop("flat_rows", "referred_rows", "takings")


def _compute_overlap_features(claims_df: DataFrame) -> DataFrame:
    """Measure how each biller's services overlap with those of other billers.

    ``slot`` is a hash key of provider, procedure and month. Each claim row is unpivoted into a row for its servicing
    provider (``fills`` is true) and, if it is a referral, a second row for its biller (``fills`` is false).
    """
    unpivoted_df = (
        claims_df.where(all_non_empty(*KEY_COLUMNS))
        .withColumns({"is_referral": is_referral(), "biller": F.xxhash64(BILLING)})
        .selectExpr(
            "*", f"stack(2, {SERVICING}, true, {BILLING}, false) AS (provider, fills)"
        )
        .where("fills OR is_referral")
        .withColumn("slot", F.xxhash64("provider", CODE, MONTH))
    )
    slot_flags_df = unpivoted_df.groupBy("slot").agg(
        F.expr(
            "min(if(fills, biller, NULL)) != max(if(fills, biller, NULL)) AS is_shared"
        ),
        F.expr("bool_or(fills AND is_referral) AND bool_or(NOT fills) AS is_relay"),
    )
    return (
        unpivoted_df.join(
            materialize(slot_flags_df.where("is_shared OR is_relay")), "slot", "left"
        )
        .groupBy(F.col(BILLING).alias("npi"))
        .agg(
            F.expr("count_if(fills AND is_shared) / count_if(fills) AS shared_share"),
            F.expr("count_if(NOT fills AND is_relay) AS relay_rows"),
        )
    )
