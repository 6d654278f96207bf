"""Spending queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimgraph.sources.tables import read_claims
from claimgraph.spending import markets, prices, totals


def provider_spending_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of spending metrics per biller."""
    return totals.aggregate_by_provider(read_claims(spark, data_dir))


def procedure_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, trailing 12-month and year-over-year spending per procedure."""
    return totals.compute_monthly_trend(read_claims(spark, data_dir))


def spending_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending by year, procedure and billing arrangement with all subtotals, for dashboards."""
    return totals.cube(read_claims(spark, data_dir))


def top_billers_per_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten billers for each procedure by amount paid."""
    return markets.rank_top_billers(read_claims(spark, data_dir))


def procedure_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market concentration metrics for each procedure."""
    return markets.compute_market_concentration(read_claims(spark, data_dir))


def procedure_cobilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of procedures that are frequently billed by the same providers."""
    return markets.find_cobilled_procedures(read_claims(spark, data_dir))


def procedure_price_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact yearly percentiles of the payment per claim as a benchmark for each procedure."""
    return prices.compute_yearly_benchmarks(read_claims(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate all-time p50, p90 and p99 payment per claim for each procedure."""
    return prices.estimate_price_quantiles(read_claims(spark, data_dir))
