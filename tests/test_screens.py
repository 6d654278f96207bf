"""Tests for fraud screen thresholds and the combined screen results."""

import random
from collections import Counter

from claimgraph.definitions import get_sql_definition
from claimgraph.graph.queries import same_month_rings
from claimgraph.scratch import materialize
from claimgraph.screens import collusion, peers, queries, summary, timing
from claimgraph.sources.tables import read_table
from tests.awkward import MONTHS
from tests.support import (
    assert_same_rows,
    make_claim,
    make_df,
    get_labels,
    run_duckdb_query,
)


def test_spike_must_strictly_exceed_five_times_baseline(spark):
    baseline = {"2023-07": 0.1, "2023-10": 0.1, "2023-12": 0.1}
    monthly_paid = {
        "at": baseline | {"2024-01": 0.5},
        "over": baseline | {"2024-01": 0.51},
        "late": baseline | {"2024-02": 9.0},
    }
    rows = [
        make_claim(npi, month=month, paid=paid)
        for npi in monthly_paid
        for month, paid in monthly_paid[npi].items()
    ]
    assert [row.npi for row in timing.spikes(make_df(spark, rows)).collect()] == [
        "over"
    ]


def test_equal_prices_are_never_outliers(spark):
    rows = [
        make_claim(f"B{count}", claims=count, paid=count * 7 / 100)
        for count in range(1, 200)
    ]
    assert peers.price_outliers(make_df(spark, rows)).isEmpty()


def test_intensity_baseline_excludes_the_scored_biller(spark):
    rows = [
        make_claim(f"peer{i}", code=code, people=3, claims=1)
        for i in range(5)
        for code in "XY"
    ]
    rows += [
        make_claim("at", code="X", people=3000, claims=2000),
        make_claim("over", code="Y", people=3000, claims=2001),
    ]
    assert [
        row.npi for row in peers.intensity_outliers(make_df(spark, rows)).collect()
    ] == ["over"]


def test_red_flags_and_hit_rates_match_individual_screens(spark, sample_dir):
    def count_findings_by_npi(query, get_npis):
        return Counter(
            npi
            for row in run_duckdb_query(get_sql_definition(query), sample_dir)[1]
            for npi in get_npis(row)
        )

    findings = {
        "price_outliers": count_findings_by_npi(
            queries.peer_price_outliers, lambda row: row[:1]
        ),
        "intensity_outliers": count_findings_by_npi(
            queries.service_intensity_outliers, lambda row: row[:1]
        ),
        "spikes": count_findings_by_npi(queries.billing_spikes, lambda row: row[:1]),
        "repeated_amounts": count_findings_by_npi(
            queries.repeated_amount_runs, lambda row: row[:1]
        ),
        "double_billing": count_findings_by_npi(
            queries.double_billed_services, lambda row: [row[-2]]
        ),
        "shared_rosters": count_findings_by_npi(
            queries.shared_servicing_rosters, lambda row: row[:2]
        ),
        "monthly_rings": count_findings_by_npi(
            same_month_rings, lambda row: row[2].split(">")
        ),
    }
    counts_by_npi = {
        npi: [flagged[npi] for flagged in findings.values()]
        for npi in set().union(*findings.values())
    }
    flags_df = materialize(queries.provider_red_flags(spark, sample_dir))
    assert_same_rows(
        flags_df,
        [
            (npi, sum(map(bool, counts)), *counts)
            for npi, counts in counts_by_npi.items()
        ],
    )

    labels, expected = get_labels(sample_dir), []
    for screen_name, flagged in findings.items():
        flagged_labels = [labels[npi] for npi in flagged if npi in labels]
        hits = sum(flagged_labels)
        expected.append(
            (
                screen_name,
                len(flagged),
                len(flagged_labels),
                hits,
                hits / len(flagged_labels),
                hits / sum(labels.values()),
            )
        )
    assert_same_rows(
        summary.compute_hit_rates(
            flags_df, read_table(spark, sample_dir, "review_outcomes")
        ),
        expected,
    )


def test_detects_lockstep_block_without_referrals(spark, any_size):
    rng = random.Random(6)
    rows = [
        make_claim(f"b{i}", code=code, month=month)
        for i in range(300)
        for code in ("C1", "C2")
        for month in MONTHS[:4]
    ]
    rows += [
        make_claim(
            f"b{rng.randrange(300)}", code=f"rare{code}", month=rng.choice(MONTHS)
        )
        for code in range(150)
        for _ in range(4)
    ]
    rows += [
        make_claim(f"b{i}", code=f"rare{code}", month=month)
        for i in (7, 80, 81, 200)
        for code in (1, 2, 3)
        for month in MONTHS[5:11]
    ]
    rows += [
        make_claim("b9", code=f"rare{code}", month=month)
        for code in (1, 2, 3)
        for month in MONTHS[20:26]
    ]
    rows += [
        make_claim(npi, code="rare1", month=month)
        for npi in (None, "")
        for month in (*MONTHS[5:11], None)
    ]
    # Add noise: two block members bill many unrelated rare codes, and two non-members bill the same codes every month.
    rows += [
        make_claim(npi, code=f"rare{rng.randrange(10, 40)}", month=rng.choice(MONTHS))
        for npi in ("b7", "b80")
        for _ in range(150)
    ]
    rows += [
        make_claim(npi, code=f"rare{code}", month=month)
        for npi in ("b1", "b2")
        for code in (4, 5, 6)
        for month in MONTHS
    ]
    blocks_df = collusion.find_lockstep_blocks(make_df(spark, rows)).drop("paid")
    assert_same_rows(
        blocks_df,
        [
            (npi, "b200", 4, 3, 18, "2021-06", "2021-11")
            for npi in ("b7", "b80", "b81", "b200")
        ],
    )


def test_detects_blocks_among_many_unrelated_billers_sharing_codes_and_months(spark):
    rows, expected_members = [], set()
    for block in range(10):
        codes, months = [f"rare{block}-{i}" for i in range(3)], MONTHS[
            block * 3 : block * 3 + 5
        ]
        biller_codes = [(f"m{block}-{i}", code) for i in range(4) for code in codes]
        expected_members |= {(npi, f"m{block}-0") for npi, _ in biller_codes}
        # Each unrelated biller shares one of the block's codes and bills two more, so it qualifies as a block candidate.
        biller_codes += [
            (f"s{code}-{n}", billed_code)
            for code in codes
            for n in range(350)
            for billed_code in (code, f"{code}x{n % 19}", f"{code}y{n // 19}")
        ]
        rows += [
            make_claim(npi, code=code, month=month)
            for npi, code in biller_codes
            for month in months
        ]
    assert_same_rows(
        collusion.find_lockstep_blocks(make_df(spark, rows), unusual_share=0.04).select(
            "npi", "block"
        ),
        expected_members,
    )
