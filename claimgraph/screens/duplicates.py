"""Screens for services that were reported or paid more than once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.functions.keys import all_non_empty
from claimgraph.functions.money import (
    TOTAL_TYPE,
    cents_to_amount,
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
from claimgraph.operators.repeats import (
    find_duplicate_candidates,
    build_duplicate_key_filter,
)
from claimgraph.schema import (
    BILLING,
    CLAIM_COLUMNS,
    CLAIMS,
    CODE,
    KEY_COLUMNS,
    MONTH,
    SERVICING,
)
from claimgraph.scratch import materialize


def find_duplicate_keys(claims: DataFrame) -> DataFrame:
    """Return duplicate keys with their row count, distinct measure combinations, and total and largest payment."""
    return (
        find_duplicate_candidates(claims, KEY_COLUMNS)
        .groupBy(*CLAIM_COLUMNS)
        .agg(F.count("*").alias("copies"), sum_cents(cents()).alias("paid"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("copies").alias("claim_rows"),
            F.count("*").alias("variants"),
            cent_sum_to_total(merge_cent_sums(F.col("paid"))).alias("paid"),
            cents_to_amount(F.max(cents())).alias("largest_paid"),
        )
        .where("claim_rows > 1")
    )


def double_billing(claims: DataFrame) -> DataFrame:
    """Return (servicing provider, procedure, month) groups with multiple billers, and the highest-paid biller of each."""
    top_biller = F.min(
        F.struct((-cent_sum_to_total(F.col("paid"))).alias("negated"), BILLING)
    )
    return (
        find_duplicate_candidates(
            claims.where(all_non_empty(*KEY_COLUMNS)), [SERVICING, CODE, MONTH]
        )
        .groupBy(
            F.col(SERVICING).alias("npi"), CODE, F.col(MONTH).alias("month"), BILLING
        )
        .agg(F.sum(CLAIMS).alias("claims"), sum_cents(cents()).alias("paid"))
        .groupBy("npi", CODE, "month")
        .agg(
            F.count("*").alias("billers"),
            sum_or_zero("claims").alias("claims"),
            cent_sum_to_total(merge_cent_sums(F.col("paid"))).alias("paid"),
            top_biller[BILLING].alias("top_biller"),
            (-top_biller["negated"]).alias("top_paid"),
        )
        .where("billers > 1")
    )


def repeated_amounts(claims: DataFrame, min_months: int = 4) -> DataFrame:
    """Return runs of consecutive months in which a service was paid an identical amount."""
    series_keys = [BILLING, SERVICING, CODE]
    monthly_payments = _aggregate_monthly_payments(
        claims.where(all_non_empty(BILLING, CODE))
    )
    if min_months > 1:
        monthly_payments = find_duplicate_candidates(
            monthly_payments, [*series_keys, "cents"]
        )
    # Gaps and islands: month index minus row number is constant across consecutive months with the same amount.
    row_number = F.row_number().over(
        Window.partitionBy(*series_keys, "monthly_paid").orderBy("month_no")
    )
    return (
        monthly_payments.where(is_valid_month())
        .select(*series_keys, "monthly_paid", to_month_index().alias("month_no"))
        .withColumn("stretch", F.col("month_no") - row_number)
        .groupBy(*series_keys, "monthly_paid", "stretch")
        .agg(F.min("month_no").alias("first"), F.max("month_no").alias("last"))
        .withColumn("run_months", F.expr("last - first + 1"))
        .where(F.col("run_months") >= min_months)
        .withColumns(
            {
                f"{bound}_month": format_month_index(F.col(bound))
                for bound in ("first", "last")
            }
        )
        .select(*series_keys, "first_month", "last_month", "run_months", "monthly_paid")
    )


def _aggregate_monthly_payments(claims: DataFrame) -> DataFrame:
    """Return each key's positive total as ``monthly_paid`` and ``cents`` (null on overflow); only duplicates are summed."""
    duplicate_filter = build_duplicate_key_filter(claims, KEY_COLUMNS)
    unique_payments = (
        duplicate_filter.rejected(claims, KEY_COLUMNS)
        .select(*KEY_COLUMNS, cents().alias("cents"))
        .where("cents > 0")
    )
    aggregated_payments = materialize(
        duplicate_filter.passed(claims, KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(sum_amounts().alias("monthly_paid"))
        .where("monthly_paid > 0")
        .withColumn("cents", (F.col("monthly_paid") * 100).try_cast("bigint"))
    )
    return unique_payments.withColumn(
        "monthly_paid", cents_to_amount(F.col("cents")).cast(TOTAL_TYPE)
    ).unionByName(aggregated_payments)
