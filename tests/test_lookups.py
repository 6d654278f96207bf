"""Tests for predicate pushdown and data skipping in claim lookups."""

import re

import pytest

from claimgraph.operators.lookup import MAX_PUSHED_KEYS, find_requested_claims
from claimgraph.schema import BILLING, MONTH, TABLE_SCHEMAS
from claimgraph.sources.tables import read_claims
from tests.support import assert_same_rows, make_df, get_physical_plan, read_table_rows

LOOKUP_REQUESTS_SCHEMA = TABLE_SCHEMAS["lookup_requests"]


def get_pushed_filters(df):
    return " ".join(re.findall(r"PushedFilters: .*", get_physical_plan(df)))


def test_many_requests_for_one_key_push_down_key_and_month_range(spark, sample_dir):
    requests = [
        (n, "billing", "B", f"2022-0{1 + n % 3}", f"2023-0{1 + n % 5}")
        for n in range(MAX_PUSHED_KEYS + 1)
    ]
    pushed_filters = get_pushed_filters(
        find_requested_claims(
            read_claims(spark, sample_dir),
            make_df(spark, requests, LOOKUP_REQUESTS_SCHEMA),
        )
    )
    for predicate in (
        f"EqualTo({BILLING},B)",
        f"GreaterThanOrEqual({MONTH},2022-01)",
        f"LessThanOrEqual({MONTH},2023-05)",
    ):
        assert predicate in pushed_filters


def test_lookup_above_key_pushdown_limit_still_prefilters_and_returns_all_matches(
    spark, sample_dir
):
    claims = read_table_rows(sample_dir)
    billers = sorted({row[0] for row in claims if row[0]})[::9]
    keys = [*billers, *(f"absent{i}" for i in range(MAX_PUSHED_KEYS))]
    requests_df = make_df(
        spark,
        [(n, "billing", key, "2023", None) for n, key in enumerate(keys)],
        LOOKUP_REQUESTS_SCHEMA,
    )
    result_df = find_requested_claims(read_claims(spark, sample_dir), requests_df)
    assert f"GreaterThanOrEqual({MONTH},2023)" in get_pushed_filters(result_df)
    assert_same_rows(
        result_df,
        [
            (keys.index(row[0]), *row)
            for row in claims
            if row[0] in billers and (row[3] or "") >= "2023"
        ],
    )
