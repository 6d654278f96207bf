"""Test that sketches and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from claimgraph.screens.queries import audit_sample
from claimgraph.screens.sampling import stratified_sample
from claimgraph.spending.queries import approx_price_quantiles
from tests.support import (
    amount_of,
    assert_same_rows,
    make_claim,
    make_df,
    read_table_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_price_quantiles(spark, data_dir):
    prices_by_code = defaultdict(list)
    for _, _, code, _, _, claims, paid in read_table_rows(data_dir):
        if code and (claims or 0) > 0 and (amount_of(paid) or 0) > 0:
            prices_by_code[code].append(float(amount_of(paid) / claims))
    results = approx_price_quantiles(spark, data_dir).collect()
    assert {row.hcpcs_code: row.priced_rows for row in results} == {
        code: len(prices) for code, prices in prices_by_code.items()
    }
    for code, count, *estimates in results:
        sorted_prices = sorted(prices_by_code[code])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(sorted_prices, estimate) + 1,
                bisect_right(sorted_prices, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_audit_sample_selects_up_to_twenty_input_rows_per_biller(spark, data_dir):
    rows = [row for row in read_table_rows(data_dir) if row[0]]
    stratum_sizes = Counter(row[0] for row in rows)
    sampled_rows = audit_sample(spark, data_dir).collect()
    assert Counter(row[0] for row in sampled_rows) == {
        npi: min(size, 20) for npi, size in stratum_sizes.items()
    }
    assert all(
        row[7:] == (stratum_sizes[row[0]], max(stratum_sizes[row[0]] / 20, 1))
        for row in sampled_rows
    )
    assert not Counter(repr(row[:7]) for row in sampled_rows) - Counter(map(repr, rows))

    expected = sum(
        min(20 / stratum_sizes[row[0]], 1) for row in rows if (row[3] or "") > "2023"
    )
    assert abs(
        sum((row[3] or "") > "2023" for row in sampled_rows) - expected
    ) <= 4 * math.sqrt(expected)


def test_duplicates_are_sampled_as_separate_rows_regardless_of_partitioning(spark):
    rows = [
        make_claim(f"B{biller}", paid=max(i - 49.0, 0.0))
        for biller in range(100)
        for i in range(100)
    ]
    sampled_rows = stratified_sample(make_df(spark, rows)).collect()
    duplicate_counts = Counter(row[0] for row in sampled_rows if row.total_paid == 0)
    assert 920 <= duplicate_counts.total() <= 1080
    assert len(duplicate_counts) == 100 and max(duplicate_counts.values()) < 20
    assert_same_rows(
        stratified_sample(make_df(spark, rows[::-1]).repartition(5)), sampled_rows
    )
    assert Counter(
        stratified_sample(make_df(spark, rows), seed=1).collect()
    ) != Counter(sampled_rows)
