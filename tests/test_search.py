from collections import Counter, defaultdict

import numpy as np
import pytest

from claimgraph.definitions import get_sql_definition
from claimgraph.graph import queries as graph
from claimgraph.plans import review
from claimgraph.schema import TABLE_SCHEMAS
from claimgraph.screens import queries as screens
from claimgraph.search import nearest, queries
from claimgraph.search.text import FactSheetIndex
from claimgraph.sources.tables import claims_path, read_table
from claimgraph.spending.queries import provider_spending_summary
from tests.support import (
    assert_same_rows,
    make_claim,
    make_df,
    run_duckdb_query,
    read_table_rows,
)


def build_embeddings_df(spark, matrix):
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = {f"v{i:04d}": row for i, row in enumerate(matrix.tolist())}
    return vectors, spark.createDataFrame(
        list(vectors.items()), "npi string, embedding array<double>"
    )


def rank_by_cosine_similarity(vectors):
    """Map each NPI to all other (NPI, cosine similarity) pairs, sorted by descending similarity."""
    similarities = np.array(list(vectors.values())) @ np.array(list(vectors.values())).T
    return {
        npi: sorted(
            (
                (neighbor, score)
                for neighbor, score in zip(vectors, scores)
                if neighbor != npi
            ),
            key=lambda pair: (-round(pair[1], 9), pair[0]),
        )
        for npi, scores in zip(vectors, similarities.tolist())
    }


def recall(results, vectors, k):
    ground_truth = rank_by_cosine_similarity(vectors)
    ranks_by_npi = defaultdict(list)
    for npi, rank, neighbor, score in results:
        assert score == pytest.approx(dict(ground_truth[npi])[neighbor])
        ranks_by_npi[npi].append((rank, neighbor))
    assert all(
        sorted(dict(ranking)) == list(range(1, len(set(dict(ranking).values())) + 1))
        for ranking in ranks_by_npi.values()
    )
    return sum(
        score >= ground_truth[npi][k - 1][1] - 1e-9 for npi, _, _, score in results
    ) / (k * len(vectors))


def run_reference_sql(query, data_dir):
    return run_duckdb_query(get_sql_definition(query), data_dir)[1]


def test_exact_search_across_tiles_with_ties(spark):
    vectors, embeddings_df = build_embeddings_df(
        spark,
        np.random.default_rng(1).integers(0, 2, (120, 4))
        + np.eye(4)[np.arange(120) % 4],
    )
    expected = [
        (npi, rank, *pair)
        for npi, neighbors in rank_by_cosine_similarity(vectors).items()
        for rank, pair in enumerate(neighbors[:7], 1)
    ]
    assert_same_rows(
        nearest.find_exact_neighbors(embeddings_df, embeddings_df, k=7, tile_rows=25),
        expected,
    )


def test_approximate_search_recall_on_unclustered_vectors_with_many_duplicates(spark):
    matrix = np.random.default_rng(2).random((1200, 24)) ** 3
    matrix[:400] = matrix[0]
    vectors, embeddings_df = build_embeddings_df(spark, matrix)
    assert (
        recall(
            nearest.find_approximate_neighbors(
                embeddings_df, k=5, tile_rows=200
            ).collect(),
            vectors,
            5,
        )
        >= 0.93
    )


def test_similar_providers_recall_on_sample(spark, sample_dir):
    vectors = {
        npi: embedding
        for npi, _, embedding in run_reference_sql(
            queries.provider_embeddings, sample_dir
        )
    }
    assert (
        recall(
            queries.similar_providers_approx(spark, sample_dir).collect(), vectors, 5
        )
        >= 0.93
    )


def test_similar_providers_recall_on_large_sample(spark, large_dir):
    npis, _, embeddings = zip(
        *run_reference_sql(queries.provider_embeddings, large_dir)
    )
    sixth_best_scores = dict(
        zip(
            npis, np.partition(np.array(embeddings) @ np.array(embeddings).T, -6)[:, -6]
        )
    )
    results = queries.similar_providers_approx(spark, large_dir).collect()
    assert sum(
        row.score >= sixth_best_scores[row.npi] - 1e-9 for row in results
    ) >= 0.95 * 5 * len(npis)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_review_table_matches_individual_queries(request, warehouse, folder):
    data_dir = request.getfixturevalue(folder)
    review_rows = review.build_review_table(claims_path(data_dir), warehouse).collect()
    paid_by_npi = {
        row[0]: row[3] for row in run_reference_sql(provider_spending_summary, data_dir)
    }
    ring_counts = Counter(
        npi
        for ring, _, _ in run_reference_sql(graph.billing_rings, data_dir)
        for npi in ring.split(">")
    )
    communities = {
        npi: community
        for npi, community, _ in run_reference_sql(graph.provider_communities, data_dir)
    }
    assert sorted(row[:-1] for row in review_rows) == sorted(
        (
            npi,
            paid_by_npi.get(npi, 0),
            in_degree,
            out_degree,
            ring_counts[npi],
            communities[npi],
        )
        for npi, out_degree, in_degree, *_ in run_reference_sql(
            graph.provider_degrees, data_dir
        )
    )

    ground_truth = rank_by_cosine_similarity(
        {
            npi: embedding
            for npi, _, embedding in run_reference_sql(
                queries.provider_embeddings, data_dir
            )
        }
    )
    nearest_by_npi = {
        row.npi: row.nearest_npi for row in review_rows if row.nearest_npi is not None
    }
    assert set(nearest_by_npi) == set(ground_truth)
    assert (
        np.mean(
            [
                dict(ground_truth[npi])[neighbor] >= ground_truth[npi][0][1] - 1e-9
                for npi, neighbor in nearest_by_npi.items()
            ]
        )
        >= 0.93
    )


def test_text_search_ranks_matching_provider_first(spark):
    def make_monthly_claims(
        npi,
        code="C1",
        price=10.0,
        claims_per_patient=2,
        spike_factor=1,
        monthly_growth=1,
    ):
        patient_counts = [
            (10 + month * monthly_growth) * (spike_factor if month == 9 else 1)
            for month in range(1, 13)
        ]
        return [
            make_claim(
                npi,
                npi,
                code,
                f"2024-{month:02d}",
                count,
                count * claims_per_patient,
                count * claims_per_patient * price,
            )
            for month, count in enumerate(patient_counts, 1)
        ]

    claims = [row for i in range(20) for row in make_monthly_claims(f"usual{i}")]
    claims += (
        make_monthly_claims("dear", price=40.0)
        + make_monthly_claims("busy", claims_per_patient=9)
        + make_monthly_claims("burst", spike_factor=20)
    )
    claims += (
        make_monthly_claims("copy", monthly_growth=0)
        + make_monthly_claims("niche", code="Z9")
        + make_monthly_claims("split", "K1")
        + make_monthly_claims("split", "H2")
    )
    claims += make_monthly_claims("both", code="K2", price=1.0)
    catalog = [
        ("K1", None, "Knee repair"),
        ("H2", None, "Hip imaging. not knee"),
        ("K2", "bones", " KNEE \timaging, brief"),
    ]
    glossary_terms = ["Overcharges", "churning", "ballooned", "cloned"]
    screen_names = [
        "peer_price_outliers",
        "service_intensity_outliers",
        "billing_spikes",
        "repeated_amount_runs",
    ]
    expected_npi_by_question = {
        "Which providers overcharge?": "dear",
        "Who keeps churning patients on C1?": "busy",
        "Whose totals ballooned?": "burst",
        "Who sends cloned bills?": "copy",
        "Who does z9?": "niche",
        "I am looking into knee imaging": "both",
        "Tell me about usual7": "usual7",
    }
    index = FactSheetIndex(
        make_df(spark, claims),
        make_df(spark, catalog, TABLE_SCHEMAS["procedure_catalog"]),
        make_df(
            spark,
            list(zip(range(4), glossary_terms, screen_names)),
            TABLE_SCHEMAS["review_glossary"],
        ),
    )
    questions_df = make_df(
        spark,
        list(enumerate([*expected_npi_by_question, "unheard-of words", None])),
        TABLE_SCHEMAS["review_questions"],
    )
    assert_same_rows(
        index.search(questions_df, k=1).select("question_id", "npi"),
        enumerate(expected_npi_by_question.values()),
    )


def test_text_search_finds_all_providers_by_billed_code_or_screen(spark, sample_dir):
    expected_npis = defaultdict(set)
    for npi, _, code, *_ in read_table_rows(sample_dir):
        if npi and code and code.isascii() and code.strip(' \t"').isalnum():
            expected_npis[code.strip(' \t"').upper()].add(npi)
    expected_npis["Which providers are costly?"] = {
        row[0] for row in run_reference_sql(screens.peer_price_outliers, sample_dir)
    }
    expected_npis["Who saw their billing soar?"] = {
        row[0] for row in run_reference_sql(screens.billing_spikes, sample_dir)
    }
    index = FactSheetIndex(
        *(
            read_table(spark, sample_dir, name)
            for name in ("provider_claims", "procedure_catalog", "review_glossary")
        )
    )
    questions_df = make_df(
        spark, list(enumerate(expected_npis)), TABLE_SCHEMAS["review_questions"]
    )
    actual_npis = defaultdict(set)
    for question_id, npi in (
        index.search(questions_df, k=1000).select("question_id", "npi").collect()
    ):
        actual_npis[question_id].add(npi)
    assert all(
        actual_npis[question_id] >= providers
        for question_id, providers in enumerate(expected_npis.values())
    )
