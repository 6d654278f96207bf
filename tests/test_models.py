"""Tests that evaluate models against held-out labels and injected patterns."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimgraph.definitions import get_sql_definition
from claimgraph.models import features, payments, profiles, queries, risk
from claimgraph.scratch import materialize
from claimgraph.search.queries import provider_embeddings
from claimgraph.sources.tables import read_claims, read_table
from tests.support import (
    assert_same_rows,
    make_claim,
    make_df,
    get_labels,
    run_duckdb_query,
    read_table_rows,
)


def compute_auc(positives, negatives):
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / (2 * len(negatives))


def compute_auc_from_labels(scores, labels):
    return compute_auc(
        *(
            [score for npi, score in scores.items() if labels.get(npi) == label]
            for label in (1, 0)
        )
    )


@pytest.fixture(scope="module")
def large_features(spark, large_dir):
    return materialize(features.build_biller_features(read_claims(spark, large_dir)))


def test_fraud_risk_generalizes_to_held_out_billers_without_label_leakage(
    spark, large_dir, large_features
):
    outcomes_df = read_table(spark, large_dir, "review_outcomes")
    labels = get_labels(large_dir)
    scored_rows = risk.score_fraud_risk(large_features, outcomes_df).collect()
    assert all(
        row.fraud_label == labels.get(row.npi) and 0 <= row.risk_score <= 1
        for row in scored_rows
    )
    assert all(
        row.held_out == (hashlib.md5(row.npi.encode()).digest()[0] % 4 == 0)
        for row in scored_rows
    )
    assert (
        compute_auc_from_labels(
            {row.npi: row.risk_score for row in scored_rows if row.held_out}, labels
        )
        >= 0.85
    )

    is_held_out = F.col("npi").isin([row.npi for row in scored_rows if row.held_out])
    flipped_df = outcomes_df.withColumn(
        "fraud_found",
        F.when(is_held_out, 1 - F.col("fraud_found")).otherwise(F.col("fraud_found")),
    )
    rescored_df = risk.score_fraud_risk(
        features.build_biller_features(read_claims(spark, large_dir).repartition(5)),
        flipped_df,
    )
    assert dict(rescored_df.select("npi", "risk_score").collect()) == {
        row.npi: row.risk_score for row in scored_rows
    }


def test_fraud_risk_is_constant_with_single_class_labels(
    spark, large_dir, large_features
):
    negatives_df = read_table(spark, large_dir, "review_outcomes").where(
        "fraud_found = 0"
    )
    assert risk.score_fraud_risk(large_features, negatives_df).select(
        "risk_score"
    ).distinct().collect() == [(0.0,)]


def test_anomaly_scores_detect_fraud_without_labels(large_dir, large_features):
    rows = sorted(
        risk.rank_anomalies(large_features).collect(),
        key=lambda row: (-row.anomaly_score, row.npi),
    )
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
    assert (
        compute_auc_from_labels(
            {row.npi: row.anomaly_score for row in rows}, get_labels(large_dir)
        )
        >= 0.8
    )


def test_scores_every_biller_despite_dirty_data(spark, awkward_dir):
    rows = [*read_table_rows(awkward_dir), ("blank", *[None] * 6)]
    row_counts = defaultdict(int)
    for npi, *_ in rows:
        row_counts[npi] += 1
    features_df = materialize(features.build_biller_features(make_df(spark, rows)))
    assert all(
        math.isfinite(row[name])
        for row in features_df.collect()
        for name in features.FEATURES
    )
    ranked_rows = risk.rank_anomalies(features_df).collect()
    assert {row.npi: row.claim_rows for row in ranked_rows} == {
        npi: count for npi, count in row_counts.items() if npi
    }
    assert all(math.isfinite(row.anomaly_score) for row in ranked_rows)
    scored_rows = risk.score_fraud_risk(
        features_df, read_table(spark, awkward_dir, "review_outcomes")
    ).collect()
    assert len(scored_rows) == len(ranked_rows) and all(
        0 <= row.risk_score <= 1 for row in scored_rows
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_peer_clusters_are_compact_and_converged(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = {
        npi: embedding
        for npi, _, embedding in run_duckdb_query(
            get_sql_definition(provider_embeddings), data_dir
        )[1]
    }
    rows = queries.provider_peer_clusters(spark, data_dir).collect()
    assert sorted(row.npi for row in rows) == sorted(vectors)
    points = np.array([vectors[row.npi] for row in rows])
    cluster_ids, assignments = np.unique(
        [row.cluster_id for row in rows], return_inverse=True
    )
    distances = np.stack(
        [
            np.linalg.norm(points - points[assignments == i].mean(axis=0), axis=1)
            for i in range(len(cluster_ids))
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert set(cluster_ids) <= set(range(16))
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.97
    assert (assigned_distances**2).sum() <= 0.7 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_distinct_vectors_than_clusters(spark):
    vectors_df = spark.createDataFrame(
        [("a", [1.0, 0.0]), ("b", [1.0, 0.0]), ("c", [0.0, 1.0])],
        "npi string, embedding array<double>",
    )
    a, b, c = profiles.cluster_peer_groups(vectors_df).orderBy("npi").collect()
    assert a.cluster_id == b.cluster_id != c.cluster_id
    assert a.distance == c.distance == 0
    assert_same_rows(
        profiles.cluster_peer_groups(vectors_df.where("npi != 'c'")),
        [("a", 0, 0.0), ("b", 0, 0.0)],
    )


def test_expected_payments_beat_mean_price_baseline_without_training_on_latest_year(
    spark, sample_dir
):
    claims_df = read_claims(spark, sample_dir)
    rows = payments.predict_expected_payments(claims_df).collect()
    history_df = claims_df.where(
        "claim_from_month < '2024' AND total_paid > 0 AND total_claims > 0"
    )
    mean_price = history_df.selectExpr("sum(total_paid) / sum(total_claims)").first()[0]
    median_log_error = np.median(
        [abs(math.log(row.expected_paid / float(row.paid))) for row in rows]
    )
    assert (
        median_log_error
        <= np.median(
            [abs(math.log(row.claims * mean_price / float(row.paid))) for row in rows]
        )
        / 6
    )
    assert {row.month[:4] for row in rows} == {"2024"}

    inflated_df = claims_df.withColumn(
        "total_paid", F.expr("total_paid * if(claim_from_month LIKE '2024%', 7, 1)")
    )
    assert_same_rows(
        payments.predict_expected_payments(inflated_df).drop("paid"),
        [row[:4] + row[5:] for row in rows],
    )


def test_expected_payments_handle_unseen_keys_and_missing_history(spark):
    latest_claims = [
        make_claim("new", code="unseen", claims=4),
        make_claim("new", month="2025-13"),
        make_claim("new", paid=math.nan),
        make_claim(None),
    ]
    assert [
        row.expected_paid
        for row in payments.predict_expected_payments(
            make_df(spark, latest_claims)
        ).collect()
    ] == [None]
    with_history_df = payments.predict_expected_payments(
        make_df(
            spark,
            [*latest_claims, make_claim("old", month="2022-03", claims=10, paid=50.0)],
        )
    )
    assert [row.expected_paid for row in with_history_df.collect()] == [
        pytest.approx(20.0)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_graph_embeddings_place_neighbors_closer_than_non_neighbors(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    edges = {
        frozenset(row[:2])
        for row in read_table_rows(data_dir)
        if row[0] and row[1] and row[0] != row[1]
    }
    vectors = {
        row.npi: np.array(row.embedding)
        for row in queries.referral_graph_embeddings(spark, data_dir).collect()
    }
    assert set(vectors) == set().union(*edges)
    assert all(
        len(vector) == 32 and vector @ vector == pytest.approx(1)
        for vector in vectors.values()
    )
    rng, npis = random.Random(0), sorted(vectors)
    non_edges = {frozenset(rng.sample(npis, 2)) for _ in range(20_000)} - edges
    assert (
        compute_auc(
            *(
                [vectors[a] @ vectors[b] for a, b in pairs]
                for pairs in (edges, non_edges)
            )
        )
        >= 0.95
    )


def test_procedure_from_another_specialty_is_most_atypical(spark):
    rng = random.Random(4)
    rows = [
        make_claim(f"{specialty}{i}", code=f"{specialty}-{code}")
        for specialty in "abcdefghijklmnop"
        for i in range(25)
        for code in rng.sample(range(10), 7)
    ]
    injected_codes = {"a0": "b-1", "c3": "h-4", "p9": "e-0"}
    rows += [make_claim(npi, code=code) for npi, code in injected_codes.items()] + [
        make_claim(None),
        make_claim("a0", code=""),
        make_claim("x", claims=None),
    ]
    atypical_codes = {
        row.npi: row.hcpcs_code
        for row in profiles.find_atypical_procedures(
            make_df(spark, rows), per_biller=1
        ).collect()
    }
    assert len(atypical_codes) == 400
    assert {npi: atypical_codes[npi] for npi in injected_codes} == injected_codes
