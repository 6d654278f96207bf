"""Screens that compare a biller with other billers of the same procedure, or with Benford's law."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import all_non_empty
from claimgraph.functions.money import cents, is_priced, price_per_claim
from claimgraph.functions.numbers import to_exact_decimal, ratio_or_zero
from claimgraph.operators.joins import with_group_aggregates
from claimgraph.operators.quantiles import exact_quantiles
from claimgraph.schema import BENEFICIARIES, BILLING, CLAIMS, CODE
from claimgraph.scratch import materialize
from claimgraph.spending.totals import aggregate_by_biller_and_procedure


def price_outliers(
    claims: DataFrame, min_peers: int = 10, fence_width: float = 3.0
) -> DataFrame:
    """Return billers whose payment per claim exceeds Tukey's upper outer fence among the billers of a procedure."""
    price = price_per_claim(F.col("paid") * 100, F.col("claims"))
    prices = materialize(
        aggregate_by_biller_and_procedure(claims.where(is_priced())).withColumn(
            "price", price
        )
    )
    quartiles = exact_quantiles(
        prices, [CODE], "price", {"q1": 0.25, "peer_median": 0.5, "q3": 0.75}, "peers"
    )
    fence = F.col("q3") + fence_width * (F.col("q3") - F.col("q1"))
    fences = materialize(
        quartiles.where(F.col("peers") >= min_peers).withColumn("fence", fence)
    )
    outliers = prices.join(fences, CODE).where("price > fence")
    return outliers.select(
        "npi", CODE, "claims", "paid", "price", "peers", "peer_median", "fence"
    )


def intensity_outliers(
    claims: DataFrame, min_other_billers: int = 5, factor: int = 2
) -> DataFrame:
    """Return billers with over ``factor`` times the claims per beneficiary of all other billers of a procedure."""
    volumes = materialize(
        claims.where(
            all_non_empty(BILLING, CODE)
            & (F.col(CLAIMS) > 0)
            & (F.col(BENEFICIARIES) > 0)
        )
        .groupBy(F.col(BILLING).alias("npi"), CODE)
        .agg(F.sum(CLAIMS).alias("claims"), F.sum(BENEFICIARIES).alias("beneficiaries"))
    )
    volumes_with_totals = with_group_aggregates(
        volumes,
        [CODE],
        (F.count("*") - 1).alias("other_billers"),
        F.sum("claims").alias("all_claims"),
        F.sum("beneficiaries").alias("all_beneficiaries"),
    )
    biller_claims = F.col("claims")
    biller_beneficiaries = F.col("beneficiaries")
    peer_claims = F.col("all_claims") - biller_claims
    peer_beneficiaries = F.col("all_beneficiaries") - biller_beneficiaries
    return (
        volumes_with_totals.where(F.col("other_billers") >= min_other_billers)
        .where(
            to_exact_decimal(biller_claims) * to_exact_decimal(peer_beneficiaries)
            > to_exact_decimal(peer_claims)
            * to_exact_decimal(biller_beneficiaries)
            * factor
        )
        .select(
            *volumes.columns,
            ratio_or_zero(biller_claims, biller_beneficiaries).alias("intensity"),
            "other_billers",
            ratio_or_zero(peer_claims, peer_beneficiaries).alias("peer_intensity"),
        )
    )


def first_digit_test(claims: DataFrame, min_amounts: int = 100) -> DataFrame:
    """Return each biller's chi-square statistic against Benford's law and its most overrepresented first digit."""
    digits = range(1, 10)
    digit_counts = (
        claims.where(all_non_empty(BILLING) & (cents() >= 100))
        .select(
            F.col(BILLING).alias("npi"),
            F.substring(cents().cast("string"), 1, 1).cast("int").alias("digit"),
        )
        .groupBy("npi")
        .agg(
            F.count("*").alias("amounts"),
            *(F.expr(f"count_if(digit = {digit}) AS seen_{digit}") for digit in digits),
        )
        .where(F.col("amounts") >= min_amounts)
    )
    expected_counts = [F.col("amounts") * math.log10(1 + 1 / digit) for digit in digits]
    residuals = [
        F.col(f"seen_{digit}") - expected
        for digit, expected in zip(digits, expected_counts)
    ]
    return digit_counts.select(
        "npi",
        "amounts",
        sum(
            residual * residual / expected
            for residual, expected in zip(residuals, expected_counts)
        ).alias("chi_square"),
        F.array_position(F.array(*residuals), F.greatest(*residuals))
        .cast("int")
        .alias("excess_digit"),
    )
