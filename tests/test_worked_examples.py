"""Test queries against hand-computed results, using inputs that exercise ties and threshold boundaries."""

import json
import math
from datetime import datetime
from decimal import Decimal

import pytest

from claimgraph.definitions import get_all_queries
from tests.support import assert_same_rows, make_claim, write_tables


@pytest.fixture
def result(spark, tmp_path):
    return lambda query_name, **tables: get_all_queries()[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def record(run_id, suite_id=1, stage_no=1, **fields):
    return run_id, suite_id, stage_no, json.dumps({"name": "n"} | fields)


# Two triangles connected by the bridge edge C-D, plus a provider that only bills for itself.
BRIDGED_GRAPH_CLAIMS = [
    make_claim(*pair, paid=1.0)
    for pair in ("AB", "BA", "BC", "CA", "CD", "DE", "EF", "FD", "GG")
]


def test_label_propagation_breaks_ties_by_smallest_label(result):
    # After one iteration the labels are A A A C D D. D then receives A, C, D and D, so the triangles do not merge.
    expected = [
        *((npi, "A", 3) for npi in "ABC"),
        *((npi, "D", 3) for npi in "DEF"),
        ("G", "G", 1),
    ]
    assert_same_rows(
        result("provider_communities", provider_claims=BRIDGED_GRAPH_CLAIMS), expected
    )


def test_cross_community_flows_include_only_bridge_edge(result):
    expected = [("A", 3, 4, 1, 0), ("D", 3, 3, 0, 1), ("G", 1, 0, 0, 0)]
    assert_same_rows(
        result("community_money_flows", provider_claims=BRIDGED_GRAPH_CLAIMS), expected
    )


def test_triangle_count_treats_reciprocal_edges_as_one_edge(result):
    expected = [
        *((npi, 2, 1, 1.0) for npi in "ABEF"),
        *((npi, 3, 1, 1 / 3) for npi in "CD"),
        ("G", 0, 0, 0.0),
    ]
    assert_same_rows(
        result("referral_triangles", provider_claims=BRIDGED_GRAPH_CLAIMS), expected
    )


def test_referral_chains_stop_after_three_hops_and_exclude_cycles(result):
    paid_by_edge = {"AB": 5.0, "BA": 9.0, "BC": -1.0, "CD": None, "DE": 7.0}
    claims = [make_claim(*pair, paid=paid) for pair, paid in paid_by_edge.items()] + [
        make_claim("A", "B", paid=0.005)
    ]
    expected = [
        ("A", "B", 1, "A>B", Decimal("5.01")),
        ("A", "C", 2, "A>B>C", -1),
        ("A", "D", 3, "A>B>C>D", -1),
    ]
    assert_same_rows(
        result(
            "referral_chains",
            provider_claims=claims,
            watchlist=[(1, 1, "A"), (2, 2, "A")],
        ),
        expected,
    )


def test_graph_neighbors_ignores_month_filter_and_counts_parallel_edges(result):
    claims = [
        make_claim("A", "B"),
        make_claim("A", "B"),
        make_claim("A", "A"),
        make_claim("A", "B", code=""),
    ]
    requests = [
        (1, "billing", "A", "2099", None),
        (2, "servicing", "A", None, None),
        (3, "procedure", "", None, None),
    ]
    expected = [(1, "procedures", "C1", 3, 300), (1, "referrals_out", "B", 3, 300)]
    assert_same_rows(
        result("graph_neighbors", provider_claims=claims, lookup_requests=requests),
        expected,
    )


def test_retrieve_context_breaks_top_code_ties_by_smallest_code(result):
    claims = [
        make_claim("W", "N", "X"),
        make_claim("N", "S", "Y", paid=5e6),
        make_claim("N", "N", "X", paid=5e6),
        make_claim("N", "W", None),
    ]
    expected_context = (
        "npi=N; paid=10000100.00; procedures=2; top_code=X; refers_to=2; referred_by=1"
    )
    assert_same_rows(
        result("retrieve_context", provider_claims=claims, watchlist=[(1, 1, "W")]),
        [("W", 1, "N", expected_context)],
    )


def test_feed_changes_compare_cents_and_break_ties_by_id(result):
    noon = datetime(2025, 1, 1, 12)
    feed = [
        (1, noon, *make_claim("A", paid=9.0)),
        *[(2, noon, *make_claim("A", paid=100.004))] * 2,
    ]
    feed += [(3, noon, *make_claim("A", "")), (4, noon, *make_claim("B"))]
    expected = [
        (2, "A", None, "C1", "2024-01", 2, 1, 100, 100, "unchanged"),
        (3, "A", "", "C1", "2024-01", 1, 0, 0, 100, "added"),
        (4, "B", None, "C1", "2024-01", 1, 2, 200, 100, "restated"),
    ]
    assert_same_rows(
        result(
            "claim_feed_changes",
            provider_claims=[make_claim("A"), make_claim("B"), make_claim("B")],
            claim_feed=feed,
        ),
        expected,
    )


SUITE_RECORDS = [
    record(9, stage_no=1, wall_time_seconds=1.5, disk_bytes=1 << 19, error=""),
    record(2, stage_no=2, wall_time_seconds=50, error=" "),
    record(4, stage_no=2, wall_time_seconds=2, disk_bytes=1 << 20),
    record(3, stage_no=2, wall_time_seconds="7"),
    record(5, suite_id=2, error="failed"),
]


def test_spending_cube_distinguishes_missing_values_from_subtotals(result):
    claims = [
        make_claim("A", "A", None, "2024-13"),
        make_claim("A", "B", "", None, claims=None),
    ]
    totals_by_arrangement = {
        "self": (1, 1, 20, 100),
        "referred": (1, 1, 0, 100),
        None: (2, 1, 20, 200),
    }
    expected = [
        (year, code, arrangement, *totals)
        for year in ("", None)
        for code in ("", None)
        for arrangement, totals in totals_by_arrangement.items()
    ]
    assert_same_rows(result("spending_cube", provider_claims=claims), expected)


def test_new_biller_surges_at_month_boundaries(result):
    months_by_npi = {
        "old": ["2020-01", "2022-01"],
        "early": ["2020-12"],
        "gone": ["2021-01", "2021-06", "2021-07"],
        "tied": ["2021-08", "2021-08"],
        "small": ["2022-01"],
    }
    claims = [
        make_claim(npi, month=month)
        for npi in months_by_npi
        for month in months_by_npi[npi]
    ]
    expected = [
        ("gone", "2021-01", "2021-07", 200, 1.0, True),
        ("tied", "2021-08", "2021-08", 200, 1.0, False),
        ("small", "2022-01", "2022-01", 100, 1 / 3, False),
    ]
    assert_same_rows(result("new_biller_surges", provider_claims=claims), expected)


def test_mix_shift_requires_consecutive_years(result):
    claim_counts = [
        ("X", 2020, 3),
        ("Y", 2020, 1),
        ("X", 2021, 1),
        ("Z", 2021, 1),
        ("X", 2022, 0),
        ("X", 2023, 5),
    ]
    claims = [
        make_claim("A", code=code, month=f"{year}-01", claims=count)
        for code, year, count in claim_counts
    ]
    assert_same_rows(
        result("procedure_mix_shift", provider_claims=claims),
        [("A", 2021, 2, 4, 1, 0.5)],
    )


def test_repeated_amount_runs_require_four_consecutive_months(result):
    months = ["2023-11", "2023-12", "2024-01"]
    claims = [
        make_claim("A", servicing_npi, month=month)
        for servicing_npi in (None, "")
        for month in months
    ]
    claims += [make_claim("A", month="2024-02", paid=50.0)] * 2 + [
        make_claim("A", "", month="2024-03")
    ]
    assert_same_rows(
        result("repeated_amount_runs", provider_claims=claims),
        [("A", None, "C1", "2023-11", "2024-02", 4, 100)],
    )


def test_first_digit_screen_requires_100_amounts_of_at_least_one_dollar(result):
    claims = [make_claim(npi, paid=9.995) for npi in "AB"] * 99 + [
        make_claim("A", paid=0.995),
        make_claim("B", paid=0.994),
    ]
    assert_same_rows(
        result("first_digit_screen", provider_claims=claims),
        [("A", 100, 100 / math.log10(2) - 100, 1)],
    )
