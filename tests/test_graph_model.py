"""Tests for building graph nodes and edges from claims, including the physical plans."""

from decimal import Decimal

import pytest

from claimgraph.graph import model, queries
from claimgraph.session import settings_applied
from tests.support import assert_same_rows, make_claim, make_df, get_physical_plan

CLAIMS = [
    ("A", "B", "H1", "2024-01", 12, 20, 100.5),
    ("A", "B", "H1", "2024-01", 12, 20, 100.5),
    ("A", "A", "H2", "2024-02", 13, 15, 50.0),
    ("B", None, "H1", "2024-02", 12, 12, 0.0),
    ("B", "", "H3", None, None, None, None),
    (None, "C", "H4", "2023-12", 14, 14, 10.0),
    ("", "D", "H1", "2024-03", 15, 16, 20.0),
    ("B", "A", None, "2024-03", 16, 17, 30.0),
    ("C", "A", "", "2024-04", 17, 18, -25.25),
    (" ", "A", "h1", "2024-04", 18, 19, 5.0),
]


@pytest.fixture
def graph(spark):
    return model.PropertyGraph.from_claims(make_df(spark, CLAIMS))


def test_nodes_use_exact_keys_and_include_isolated_nodes(graph):
    assert_same_rows(graph.providers, zip([" ", "A", "B", "C", "D"]))
    assert_same_rows(graph.procedures, zip(["H1", "H2", "H3", "H4", "h1"]))


def test_referrals_keep_parallel_edges_and_allow_missing_codes(graph):
    assert_same_rows(
        graph.referred_to,
        [
            *[("A", "B", "2024-01", "H1", 20, Decimal("100.50"))] * 2,
            ("B", "A", "2024-03", None, 17, Decimal("30.00")),
            ("C", "A", "2024-04", "", 18, Decimal("-25.25")),
            (" ", "A", "2024-04", "h1", 19, Decimal("5.00")),
        ],
    )


def test_counts_nodes_and_edges(graph):
    assert_same_rows(model.count_graph(graph), [(5, 5, 6, 5, 10, 11, 21)])


def test_counts_constraint_violations(spark, graph):
    assert not any(dict(model.count_constraint_violations(graph).collect()).values())
    invalid_graph = graph._replace(
        providers=make_df(
            spark, list(zip(["A", "A", "A", "B", " ", None])), "npi string"
        ),
        procedures=graph.procedures.where("hcpcs_code != 'H1'"),
        referred_to=graph.referred_to.replace("B", "A", "to_npi"),
    )
    assert dict(
        model.count_constraint_violations(invalid_graph)
        .where("violations > 0")
        .collect()
    ) == {
        "blank_provider_node": 1,
        "repeated_provider_node": 2,
        "unknown_provider_endpoint": 1,
        "unknown_procedure_endpoint": 3,
        "self_referral": 2,
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("edges", [model.billing_edges, model.referral_edges])
def test_claim_count_overflowing_int32_raises(spark, edges, ansi):
    with settings_applied(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="does not fit 32 bits"
    ):
        edges(make_df(spark, [make_claim("A", "B", claims=3_000_000_000)])).collect()


@pytest.mark.parametrize("query", [queries.graph_billed_for, queries.graph_referred_to])
def test_edge_queries_push_down_filters_without_shuffling(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "Exchange" not in plan
    assert "Not(EqualTo(billing_provider_npi_num,))" in plan


def test_provider_nodes_scan_two_columns_once(spark, sample_dir):
    plan = get_physical_plan(queries.graph_providers(spark, sample_dir))
    assert plan.count("ReadSchema") == 1
    assert (
        "ReadSchema: struct<billing_provider_npi_num:string,servicing_provider_npi_num:string>"
        in plan
    )
