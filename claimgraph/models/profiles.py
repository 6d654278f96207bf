"""Practice profiles inferred from each biller's procedures, since the source data does not include specialties."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.vectors import cosine_similarity, euclidean_distance
from claimgraph.operators.joins import with_group_aggregates
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.operators.running import with_preceding_sums
from claimgraph.schema import CLAIMS, CODE
from claimgraph.scratch import materialize, create_snapshot
from claimgraph.session import run_concurrently
from claimgraph.spending.totals import aggregate_by_biller_and_procedure

_RATINGS_PER_BLOCK = 200_000


def cluster_peer_groups(
    embeddings_df: DataFrame, num_clusters: int = 16, seed: int = 0
) -> DataFrame:
    """Cluster billers with k-means and compute each biller's ``distance`` from the mean of its cluster's members."""
    snapshot = create_snapshot(
        embeddings_df.select("npi", "embedding"),
        differ=F.min("embedding") != F.max("embedding"),
    )
    features_df = snapshot.rows.withColumn("features", array_to_vector("embedding"))
    if not snapshot["differ"]:
        return features_df.selectExpr("npi", "0 AS cluster_id", "0D AS distance")
    model = KMeans(
        k=num_clusters, maxIter=30, tol=0.005, seed=seed, predictionCol="cluster_id"
    ).fit(features_df)
    clustered_df = model.transform(features_df)
    centroid = vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    distance = euclidean_distance("embedding", "mean").alias("distance")
    return with_group_aggregates(clustered_df, ["cluster_id"], centroid).select(
        "npi", "cluster_id", distance
    )


def find_atypical_procedures(
    claims_df: DataFrame, per_biller: int = 3, num_factors: int = 12, seed: int = 0
) -> DataFrame:
    """Return the ``per_biller`` most atypical procedures for each biller, ranked by ascending ``fit``.

    Biller and procedure latent factors are learned with implicit-feedback ALS (Hu et al., 2008). ``fit`` is their
    cosine similarity, from -1 to 1. Unlike the predicted rating, it does not penalise a procedure for being rare.
    """
    totals = create_snapshot(
        aggregate_by_biller_and_procedure(claims_df.where(F.col(CLAIMS) > 0)),
        count=F.count("*"),
    )
    atypical_df = top_k_per_group(
        _add_als_fit_scores(totals.rows, totals["count"], num_factors, seed),
        ["npi"],
        ["fit", CODE],
        per_biller,
    )
    return atypical_df.select("npi", "rank", CODE, "claims", "paid", "fit")


def _add_als_fit_scores(
    totals_df: DataFrame, row_count: int, num_factors: int, seed: int
) -> DataFrame:
    if not row_count:
        return totals_df.withColumn("fit", F.lit(0.0))

    def assign_ids(key_col: str, id_col: str) -> DataFrame:
        return materialize(
            with_preceding_sums(
                totals_df.select(key_col).distinct(),
                [],
                [key_col],
                **{id_col: F.lit(1)},
            )
        )

    users_df, items_df = run_concurrently(
        totals_df.sparkSession,
        lambda: assign_ids("npi", "user"),
        lambda: assign_ids(CODE, "item"),
    )
    ratings_df = (
        totals_df.join(users_df, "npi")
        .join(items_df, CODE)
        .withColumn("rating", F.log1p("claims"))
    )
    num_blocks = row_count // _RATINGS_PER_BLOCK + 4
    model = ALS(
        rank=num_factors,
        maxIter=6,
        regParam=0.1,
        implicitPrefs=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(ratings_df)
    return (
        ratings_df.join(
            materialize(model.userFactors.toDF("user", "user_factors")), "user"
        )
        .join(materialize(model.itemFactors.toDF("item", "item_factors")), "item")
        .withColumn("fit", cosine_similarity("user_factors", "item_factors"))
    )
