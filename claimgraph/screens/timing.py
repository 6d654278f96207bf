"""Screens for sudden changes in a provider's billed amounts or procedure mix.

Window functions run over each biller's monthly or per-procedure totals, so partition size is bounded by the number of
months and codes, regardless of how many claim rows the biller has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.functions.keys import all_non_empty
from claimgraph.functions.money import sum_amounts, sum_totals
from claimgraph.functions.months import (
    is_valid_month,
    to_month_index,
    format_month_index,
    extract_year,
)
from claimgraph.operators.running import with_preceding_sums
from claimgraph.schema import BILLING, CLAIMS, CODE, MONTH
from claimgraph.scratch import materialize, create_snapshot


def aggregate_monthly_billing(claims: DataFrame) -> DataFrame:
    """Return the total ``paid`` per biller and valid ``month``, with the month index as ``month_no``."""
    return (
        claims.where(all_non_empty(BILLING) & is_valid_month())
        .groupBy(F.col(BILLING).alias("npi"), F.col(MONTH).alias("month"))
        .agg(sum_amounts().alias("paid"))
        .withColumn("month_no", to_month_index("month"))
    )


def spikes(
    claims: DataFrame,
    factor: int = 5,
    lookback_months: int = 6,
    min_baseline_months: int = 3,
) -> DataFrame:
    """Return months in which a biller is paid over ``factor`` times the mean of its recent active months."""
    lookback_window = (
        Window.partitionBy("npi").orderBy("month_no").rangeBetween(-lookback_months, -1)
    )
    baseline_months = F.col("baseline_months")
    recent_paid = F.col("recent_paid")
    baseline = recent_paid.cast("double") / baseline_months
    return (
        aggregate_monthly_billing(claims)
        .withColumns(
            {
                "baseline_months": F.count("*").over(lookback_window).cast("int"),
                "recent_paid": F.sum("paid").over(lookback_window),
            }
        )
        .where(
            (baseline_months >= min_baseline_months)
            & (recent_paid > 0)
            & (F.col("paid") * baseline_months > recent_paid * factor)
        )
        .select(
            "npi",
            "month",
            "paid",
            baseline_months,
            baseline.alias("baseline"),
            (F.col("paid") / baseline).alias("ratio"),
        )
    )


def find_new_billers(
    claims: DataFrame,
    burn_in_months: int = 12,
    initial_months: int = 6,
    inactive_months: int = 6,
) -> DataFrame:
    """Return billers first seen at least ``burn_in_months`` after the start of the data.

    Each has the percentile rank of its payments over its first ``initial_months``, and is flagged as ``vanished`` if
    it has no claims in the last ``inactive_months`` of the data.
    """
    first_month = F.min("month_no").over(Window.partitionBy("npi"))
    billers = create_snapshot(
        aggregate_monthly_billing(claims)
        .withColumn("is_opening", F.col("month_no") < first_month + initial_months)
        .groupBy("npi")
        .agg(
            F.min("month_no").alias("first_no"),
            F.max("month_no").alias("last_no"),
            sum_totals(F.when(F.col("is_opening"), F.col("paid"))).alias(
                "opening_paid"
            ),
        ),
        earliest=F.min("first_no"),
        latest=F.max("last_no"),
    )
    new_billers = billers.rows.where(
        F.col("first_no") >= (billers["earliest"] or 0) + burn_in_months
    )
    cumulative_counts = with_preceding_sums(
        new_billers.groupBy("opening_paid").count(),
        [],
        ["opening_paid"],
        below=F.col("count"),
    )
    return new_billers.join(materialize(cumulative_counts), "opening_paid").select(
        "npi",
        format_month_index(F.col("first_no")).alias("first_month"),
        format_month_index(F.col("last_no")).alias("last_month"),
        "opening_paid",
        (
            (F.col("below") + F.col("count")) / new_billers.agg(F.count("*")).scalar()
        ).alias("opening_percentile"),
        (F.col("last_no") <= (billers["latest"] or 0) - inactive_months).alias(
            "vanished"
        ),
    )


def compute_procedure_mix_shifts(claims: DataFrame) -> DataFrame:
    """Compute the total variation distance between each biller's procedure mix in consecutive years."""
    yearly_volumes = (
        claims.where(
            all_non_empty(BILLING, CODE) & is_valid_month() & (F.col(CLAIMS) > 0)
        )
        .groupBy(F.col(BILLING).alias("npi"), CODE, extract_year().alias("year"))
        .agg(F.sum(CLAIMS).alias("volume"))
    )
    year_over_year = (
        yearly_volumes.selectExpr(
            "npi",
            CODE,
            "stack(2, year, volume, 0L, year + 1, 0L, volume) AS (claim_year, now, prior)",
        )
        .groupBy("npi", "claim_year", CODE)
        .agg(F.sum("now").alias("now"), F.sum("prior").alias("prior"))
    )
    year_window = Window.partitionBy("npi", "claim_year")
    # Compare shares over a common denominator, so that identical mixes score exactly 0 and disjoint ones exactly 1.
    scaled_share_diff = F.expr(
        "abs(double(now) * prior_claims - double(prior) * claims)"
    )
    return (
        year_over_year.withColumns(
            {
                "claims": F.sum("now").over(year_window),
                "prior_claims": F.sum("prior").over(year_window),
            }
        )
        .where("claims > 0 AND prior_claims > 0")
        .groupBy("npi", "claim_year", "claims", "prior_claims")
        .agg(
            F.expr("count_if(prior = 0) AS new_codes"),
            (F.sum(scaled_share_diff) / F.expr("2D * claims * prior_claims")).alias(
                "mix_shift"
            ),
        )
    )
