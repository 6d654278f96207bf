"""Spending totals by provider, by procedure and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.functions.keys import null_if_empty, is_referral, all_non_empty
from claimgraph.functions.money import (
    TOTAL_TYPE,
    cent_sum_to_total,
    cents,
    sum_amounts,
    merge_cent_sums,
    sum_cents,
)
from claimgraph.functions.months import (
    is_valid_month,
    to_month_index,
    format_month_index,
)
from claimgraph.functions.numbers import sum_or_zero
from claimgraph.schema import BILLING, CLAIMS, CODE, MONTH, SERVICING


def aggregate_by_provider(claims: DataFrame) -> DataFrame:
    """Aggregate each biller's claim volume, total and referral payments, distinct procedures and active period."""
    biller_claims = claims.where(all_non_empty(BILLING)).select(
        F.col(BILLING).alias("npi"),
        CODE,
        MONTH,
        CLAIMS,
        cents().alias("cents"),
        is_referral().alias("is_referral"),
    )
    # Each row lands in both grouping sets (code and month), so sum over the code set only to avoid double counting.
    by_code = F.col("by_code")
    subtotals = biller_claims.groupingSets(
        [["npi", CODE], ["npi", MONTH]], "npi", CODE, MONTH
    ).agg(
        (F.grouping(CODE) == 0).alias("by_code"),
        F.count("*").alias("claim_rows"),
        F.sum(CLAIMS).alias("claims"),
        sum_cents(F.col("cents")).alias("paid"),
        sum_cents(F.when(F.col("is_referral"), F.col("cents"))).alias("referred_paid"),
    )
    return (
        subtotals.withColumn("month_no", to_month_index())
        .groupBy("npi")
        .agg(
            *(
                sum_or_zero(F.when(by_code, F.col(name))).alias(name)
                for name in ("claim_rows", "claims")
            ),
            *(
                cent_sum_to_total(merge_cent_sums(F.when(by_code, F.col(name)))).alias(
                    name
                )
                for name in ("paid", "referred_paid")
            ),
            F.count_if(all_non_empty(CODE)).alias("procedures"),
            F.count("month_no").alias("active_months"),
            format_month_index(F.min("month_no")).alias("first_month"),
            format_month_index(F.max("month_no")).alias("last_month"),
        )
    )


def aggregate_by_biller_and_procedure(claims: DataFrame) -> DataFrame:
    """Return total ``claims`` and ``paid`` per biller and procedure."""
    grouped = claims.where(all_non_empty(BILLING, CODE)).groupBy(
        CODE, F.col(BILLING).alias("npi")
    )
    return grouped.agg(sum_or_zero(CLAIMS).alias("claims"), sum_amounts().alias("paid"))


def compute_monthly_trend(claims: DataFrame) -> DataFrame:
    """Compute each procedure's monthly spending, trailing 12-month total and year-over-year ratio.

    The window runs over monthly totals, so each partition has at most one row per month regardless of claim volume.
    """
    monthly_totals = (
        claims.where(all_non_empty(CODE) & is_valid_month())
        .groupBy(CODE, F.col(MONTH).alias("month"))
        .agg(sum_or_zero(CLAIMS).alias("claims"), sum_amounts().alias("paid"))
    )
    window = Window.partitionBy(CODE).orderBy("month_no")
    prior_year_paid = F.max("paid").over(window.rangeBetween(-12, -12)).cast("double")
    return monthly_totals.withColumn("month_no", to_month_index("month")).select(
        *monthly_totals.columns,
        F.sum("paid")
        .over(window.rangeBetween(-11, 0))
        .cast(TOTAL_TYPE)
        .alias("trailing_paid"),
        F.when(prior_year_paid > 0, F.col("paid") / prior_year_paid).alias(
            "yearly_ratio"
        ),
    )


def cube(claims: DataFrame) -> DataFrame:
    """Build a spending cube by year, procedure and billing arrangement. Null marks a rolled-up dimension.

    Claims are pre-aggregated per biller, so the cube's eightfold row expansion applies to aggregates, not raw claims.
    """
    arrangement = (
        F.when(~all_non_empty(BILLING, SERVICING), "unknown")
        .when(is_referral(), "referred")
        .otherwise("self")
    )
    biller_totals = claims.groupBy(
        F.when(is_valid_month(), F.substring(MONTH, 1, 4))
        .otherwise("")
        .alias("claim_year"),
        F.coalesce(CODE, F.lit("")).alias("hcpcs_code"),
        arrangement.alias("arrangement"),
        null_if_empty(BILLING).alias("npi"),
    ).agg(
        F.count("*").alias("claim_rows"),
        F.sum(CLAIMS).alias("claims"),
        sum_cents(cents()).alias("paid"),
    )
    return biller_totals.cube("claim_year", "hcpcs_code", "arrangement").agg(
        F.sum("claim_rows").alias("claim_rows"),
        F.count_distinct("npi").alias("billers"),
        sum_or_zero("claims").alias("claims"),
        cent_sum_to_total(merge_cent_sums(F.col("paid"))).alias("paid"),
    )
