"""Price-per-claim benchmarks for each procedure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import all_non_empty
from claimgraph.functions.money import cents, is_priced, price_per_claim
from claimgraph.functions.months import extract_year
from claimgraph.operators.quantiles import exact_quantiles
from claimgraph.schema import CLAIMS, CODE


def get_priced_claims(claims: DataFrame) -> DataFrame:
    """Filter to rows with a procedure code and a valid payment per claim, and add that payment as ``price``."""
    return claims.where(all_non_empty(CODE) & is_priced()).withColumn(
        "price", price_per_claim(cents(), F.col(CLAIMS))
    )


def compute_yearly_benchmarks(claims: DataFrame) -> DataFrame:
    """Compute exact price percentiles per procedure and year."""
    prices = (
        get_priced_claims(claims)
        .withColumn("claim_year", extract_year())
        .where("claim_year IS NOT NULL")
    )
    percentiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return exact_quantiles(
        prices, [CODE, "claim_year"], "price", percentiles, count_as="priced_rows"
    )


def estimate_price_quantiles(claims: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each procedure's p50, p90 and p99 price in one pass, with a rank error of about ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("price", list(quantiles.values()), accuracy)
    columns = (estimates[i].alias(name) for i, name in enumerate(quantiles))
    return (
        get_priced_claims(claims)
        .groupBy(CODE)
        .agg(F.count("*").alias("priced_rows"), *columns)
    )
