"""Tests that the duplicate-billing screens shuffle little more than a hash of each row."""

from decimal import Decimal

from claimgraph.screens import duplicates
from tests.support import (
    assert_same_rows,
    make_claim,
    make_df,
    generate_claims,
    stage_metrics,
)


def test_detects_repeated_monthly_totals_without_shuffling_unrelated_months(
    spark, as_if_huge
):
    payments = {
        "2024-01": [7.5],
        "2024-02": [10.0, -2.5],
        "2024-03": [3.75, 3.75],
        "2024-04": [7.5, None],
    }
    rows = [
        make_claim("A", month=month, paid=paid)
        for month in payments
        for paid in payments[month]
    ]
    rows += [make_claim("vast", month=month, paid=9e15) for month in payments] * 20
    totals = {"A": Decimal("7.5"), "vast": Decimal("18e16")}
    expected = [
        (npi, None, "C1", "2024-01", "2024-04", 4, paid) for npi, paid in totals.items()
    ]
    with stage_metrics(spark) as get_metric:
        assert_same_rows(
            duplicates.repeated_amounts(
                generate_claims(spark, 300).union(make_df(spark, rows))
            ),
            expected,
        )
        assert sum(get_metric("shuffleWriteRecords")) < 1800


def test_detects_double_billing_without_shuffling_unrelated_services(spark, as_if_huge):
    claims_df = generate_claims(spark, 300).union(
        make_df(spark, [make_claim("A", "S"), make_claim("B", "S", paid=101.0)])
    )
    with stage_metrics(spark) as get_metric:
        assert duplicates.double_billing(claims_df).select(
            "npi", "billers", "top_biller"
        ).collect() == [("S", 2, "B")]
        assert sum(get_metric("shuffleWriteRecords")) < 1800
