"""Query entry points that run fraud screens on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimgraph.screens import collusion, duplicates, peers, sampling, summary, timing
from claimgraph.sources.tables import read_claims, read_table


def duplicate_claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (biller, servicer, procedure, month) keys that occur more than once."""
    return duplicates.find_duplicate_keys(read_claims(spark, data_dir))


def double_billed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services charged by more than one biller."""
    return duplicates.double_billing(read_claims(spark, data_dir))


def repeated_amount_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services paid an identical amount for at least four consecutive months."""
    return duplicates.repeated_amounts(read_claims(spark, data_dir))


def peer_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billers whose price for a procedure is far above that of their peers."""
    return peers.price_outliers(read_claims(spark, data_dir))


def service_intensity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billers with more than twice their peers' claims per beneficiary."""
    return peers.intensity_outliers(read_claims(spark, data_dir))


def first_digit_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the first digits of each biller's amounts deviate from Benford's law."""
    return peers.first_digit_test(read_claims(spark, data_dir))


def billing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months in which payments to a biller exceed five times its recent baseline."""
    return timing.spikes(read_claims(spark, data_dir))


def new_biller_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank new billers by payments in their first six months, and flag those that have since become inactive."""
    return timing.find_new_billers(read_claims(spark, data_dir))


def procedure_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year change in each biller's procedure mix."""
    return timing.compute_procedure_mix_shifts(read_claims(spark, data_dir))


def shared_servicing_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of billers that share most of their servicers."""
    return collusion.shared_rosters(read_claims(spark, data_dir))


def dense_billing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of billers that bill unusual procedures in lockstep."""
    return collusion.find_lockstep_blocks(read_claims(spark, data_dir))


def provider_red_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the findings of seven screens per flagged provider, to highlight those flagged by several."""
    return summary.collect_red_flags(read_claims(spark, data_dir))


def screen_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each screen's precision and recall on past reviews, to help investigators prioritize screens."""
    return summary.compute_hit_rates(
        provider_red_flags(spark, data_dir),
        read_table(spark, data_dir, "review_outcomes"),
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to twenty rows per biller, with sampling weights."""
    return sampling.stratified_sample(read_claims(spark, data_dir))
