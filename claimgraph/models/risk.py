"""Supervised and unsupervised fraud risk scoring for billing providers."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import first_md5_byte
from claimgraph.models.features import FEATURES, RISK_INDICATORS
from claimgraph.operators.running import with_preceding_sums
from claimgraph.scratch import materialize, create_snapshot

_TRAINING_ROWS_PER_TASK = 20_000
# Lower bound on a risk indicator's spread, so that an indicator that is nearly always 0 cannot dominate the score.
_MIN_SPREAD = 0.05


def build_fraud_labels(outcomes: DataFrame) -> DataFrame:
    """Return a ``fraud_label`` for each provider with a review outcome: 1 if any review found fraud, else 0."""
    return (
        outcomes.where("fraud_found IN (0, 1) AND npi != ''")
        .groupBy("npi")
        .agg(F.max("fraud_found").alias("fraud_label"))
    )


def score_fraud_risk(
    features: DataFrame, outcomes: DataFrame, seed: int = 0
) -> DataFrame:
    """Compute a ``risk_score`` for every biller using a random forest trained on reviewed billers.

    A deterministic 25% of billers is ``held_out`` from training, so that the scores can be evaluated on unseen
    labels. Unless the training set contains both classes, every biller gets the same score.
    """
    training_label = F.when(~F.col("held_out"), F.col("fraud_label"))
    billers = create_snapshot(
        features.join(build_fraud_labels(outcomes), "npi", "left").withColumn(
            "held_out", first_md5_byte("npi") % 4 == 0
        ),
        examples=F.count(training_label),
        fraud_rate=F.avg(training_label),
    )
    output_columns = ["npi", "fraud_label", "held_out"]
    if billers["fraud_rate"] in (None, 0, 1):
        return billers.rows.select(
            *output_columns, F.lit(billers["fraud_rate"] or 0.0).alias("risk_score")
        )

    vectorized_df = billers.rows.withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    # The forest samples rows by position, so reproducible training needs deterministic partitioning and ordering.
    num_partitions = billers["examples"] // _TRAINING_ROWS_PER_TASK + 4
    train_df = (
        vectorized_df.where(training_label.isNotNull())
        .repartition(num_partitions, "npi")
        .sortWithinPartitions("npi")
    )
    forest = RandomForestClassifier(
        labelCol="fraud_label",
        numTrees=60,
        maxDepth=6,
        minInstancesPerNode=3,
        seed=seed,
    )
    # Copying drops the training summary, which references the SparkSession and so cannot be serialized to executors.
    model = forest.fit(train_df).copy()
    return model.transform(vectorized_df).select(
        *output_columns, vector_to_array("probability")[1].alias("risk_score")
    )


def rank_anomalies(features: DataFrame) -> DataFrame:
    """Rank all billers by an unsupervised anomaly score based on how far their risk indicators exceed the median.

    Each indicator is centered on its median and scaled by the distance from the median to the 85th percentile. Both
    statistics are robust to outliers. A log transform keeps any single indicator from dominating the score.
    """
    features = materialize(features)
    quantiles = features.approxQuantile(list(RISK_INDICATORS), [0.5, 0.85], 1e-4)
    score = F.lit(0.0)
    for indicator, (median, p85) in zip(RISK_INDICATORS, filter(None, quantiles)):
        score += F.log1p(
            (
                F.greatest(F.col(indicator) - median, F.lit(0.0))
                / max(p85 - median, _MIN_SPREAD)
            )
            ** 2
        )
    scored_df = features.select("npi", "claim_rows", score.alias("anomaly_score"))
    ranked_df = with_preceding_sums(
        scored_df, [], [F.desc("anomaly_score"), "npi"], ahead=F.lit(1)
    )
    return ranked_df.select(*scored_df.columns, (F.col("ahead") + 1).alias("rank"))
