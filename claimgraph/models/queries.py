"""Model queries over a data directory. Each query trains its model and applies it."""

from pyspark.sql import DataFrame, SparkSession

from claimgraph.graph.network import ReferralNetwork, aggregate_provider_pairs
from claimgraph.models import payments, profiles, risk
from claimgraph.models.features import build_biller_features
from claimgraph.models.network_vectors import embed_network
from claimgraph.search.embeddings import build_procedure_embeddings
from claimgraph.sources.tables import read_claims, read_table


def provider_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-biller features used by the risk models, to help explain high scores."""
    return build_biller_features(read_claims(spark, data_dir)).drop(
        "first_month_no", "last_month_no"
    )


def fraud_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each biller's likelihood of fraud with a model trained on past review outcomes."""
    features_df = build_biller_features(read_claims(spark, data_dir))
    return risk.score_fraud_risk(
        features_df, read_table(spark, data_dir, "review_outcomes")
    )


def provider_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all billers by anomaly score, without using review labels."""
    return risk.rank_anomalies(build_biller_features(read_claims(spark, data_dir)))


def provider_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster billers into at most 16 peer groups by procedure mix."""
    return profiles.cluster_peer_groups(
        build_procedure_embeddings(read_claims(spark, data_dir))
    )


def out_of_profile_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three procedures least consistent with each biller's billing profile."""
    return profiles.find_atypical_procedures(read_claims(spark, data_dir))


def expected_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's actual payments alongside predictions from earlier years."""
    return payments.predict_expected_payments(read_claims(spark, data_dir))


def referral_graph_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding for each provider that reflects its position in the referral network."""
    return embed_network(
        ReferralNetwork(aggregate_provider_pairs(read_claims(spark, data_dir)))
    )
