"""Tests for matching lockstep billers in large candidate buckets."""

import random
from itertools import combinations

from claimgraph.screens.collusion import find_lockstep_blocks
from claimgraph.screens.lockstep import MatchRule, find_matching_buckets
from claimgraph.session import MAX_GROUP_ROWS_KEY, settings_applied
from tests.awkward import MONTHS
from tests.support import assert_same_rows, make_claim, make_df, stage_metrics


def test_avoids_pairwise_shuffle_of_unrelated_billers_sharing_two_procedures(spark):
    biller_codes = [
        (f"s{i}", code) for i in range(400) for code in ("X", "Y", f"own{i}")
    ]
    biller_codes += [(f"t{i}", f"own{i}") for i in range(400)]
    biller_codes += [(npi, code) for npi in "abc" for code in "XYZ"]
    rows = [
        make_claim(npi, code=code, month=month)
        for npi, code in biller_codes
        for month in MONTHS[:4]
    ]
    with stage_metrics(spark) as get_metric:
        blocks_df = find_lockstep_blocks(
            make_df(spark, [*rows, make_claim("late", month=MONTHS[-1])]),
            unusual_share=1.0,
        )
        assert_same_rows(
            blocks_df.select("npi", "block", "cells"), [(npi, "a", 12) for npi in "abc"]
        )
        assert sum(get_metric("shuffleWriteRecords")) < 4 * len(rows)


def test_flags_exactly_the_matching_billers_with_many_cells_and_long_month_range(spark):
    rng = random.Random(1)
    billers = {
        f"b{n}": {(f"C{code}", rng.randrange(3)) for code in rng.sample(range(12), 4)}
        for n in range(250)
    }
    rows = [
        (npi, code, list(range(50 * period, 50 * period + 40)))
        for npi, code_periods in billers.items()
        for code, period in code_periods
    ]
    expected_npis = {
        npi
        for a, b in combinations(billers, 2)
        if len(billers[a] & billers[b]) >= 3
        for npi in (a, b)
    }
    series_df = spark.createDataFrame(
        rows, "npi string, hcpcs_code string, months array<int>"
    )
    with settings_applied(spark, {MAX_GROUP_ROWS_KEY: "200"}):
        candidates = find_matching_buckets(
            series_df, MatchRule(150, 3, 0.6, 3)
        ).collect()
    assert (
        {row.npi for row in candidates if row.has_tie}
        == expected_npis
        < {row.npi for row in candidates}
    )
