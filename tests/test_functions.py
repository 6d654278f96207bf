import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimgraph.functions import money, months
from claimgraph.functions.keys import get_rejection_reason
from tests.awkward import EDGE_CASE_MONTHS, EDGE_CASE_PAYMENTS
from tests.support import amount_of, make_claim, make_df

PAYMENT_STRATEGY = st.one_of(
    st.floats(),
    st.integers(-(10**15), 10**15).map(lambda n: n / 100),
    st.integers().map(lambda n: n / 1000),
)


def test_to_amount_rounds_to_nearest_cent_or_returns_null(spark):
    df = make_df(spark, list(zip(EDGE_CASE_PAYMENTS)), "total_paid double")
    assert [row[0] for row in df.select(money.to_amount()).collect()] == list(
        map(amount_of, EDGE_CASE_PAYMENTS)
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(PAYMENT_STRATEGY, min_size=50, max_size=200))
def test_integer_cents_match_decimal_arithmetic(spark, payments):
    df = make_df(spark, list(zip(payments)), "total_paid double")
    decimal_amount = F.col("total_paid").try_cast(money.AMOUNT_TYPE)
    mismatch_count, total, decimal_total = df.agg(
        F.count_if(~money.to_amount().eqNullSafe(decimal_amount)),
        money.sum_amounts(),
        money.sum_totals(decimal_amount),
    ).first()
    assert (mismatch_count, total) == (0, decimal_total)


def test_sum_amounts_does_not_overflow_beyond_int64_cents(spark):
    df = make_df(spark, [(9e15,)] * 2000 + [(0.01,), (math.nan,)], "total_paid double")
    assert df.agg(money.sum_amounts()).first()[0] == Decimal("18000000000000000000.01")


def test_month_conversions(spark):
    df = make_df(
        spark,
        list(zip(["2023-12", "2024-01", "0000-04", *EDGE_CASE_MONTHS])),
        "claim_from_month string",
    )
    actual = df.select(
        months.to_month_index(),
        months.format_month_index(months.to_month_index()),
        months.quarter_of(),
    ).collect()
    assert actual[:3] == [
        (24287, "2023-12", "2023Q4"),
        (24288, "2024-01", "2024Q1"),
        (3, "0000-04", "0000Q2"),
    ]
    assert set(actual[3:]) == {(None, None, "undated")}


def test_length_validation_counts_characters_including_whitespace(spark):
    df = make_df(
        spark,
        [
            make_claim("😀" * 10),
            make_claim("1234567890 "),
            make_claim(None, code="é" * 11),
        ],
    )
    reasons = [row[0] for row in df.select(get_rejection_reason()).collect()]
    assert reasons == [
        None,
        "too_long: billing_provider_npi_num",
        "too_long: hcpcs_code",
    ]
