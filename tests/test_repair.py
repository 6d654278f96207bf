from claimgraph.plans.repair import (
    QUARANTINED_CLAIMS,
    read_repair_results,
    repair_and_store_claims,
)
from tests.support import assert_same_rows, make_claim, make_df

NPI = "0123456789"

# Synthetic rows with deliberately malformed values: (raw fields, expected status, repaired fields).
CASES = [
    ((NPI, None, "A1234", "2024-01"), "clean", None),
    (
        (f' "{NPI}.0"\t', " \\n ", "ａ１２３４", "01/2024"),
        "repaired",
        (NPI, None, "A1234", "2024-01"),
    ),
    (
        ("ﬁ23456789\u3000", "", "a123⁴", "2024-01-99\nT0"),
        "repaired",
        ("FI23456789", None, "A1234", "2024-01"),
    ),
    ((f"{NPI}.0.0", "x", None, None), "bad_billing", None),
    (("ß12345678", NPI, "A1234", "2024-01"), "bad_billing", None),
    ((f"{NPI}\n", NPI, "A1234", "2024-01"), "bad_billing", None),
    ((f" {NPI}", ".0", None, None), "bad_servicing", None),
    ((NPI, NPI, "12345.0", None), "bad_code", None),
    ((NPI, NPI, "a1234", "13/2024"), "bad_month", None),
]


def test_repair_normalizes_only_formatting_and_is_idempotent(spark, warehouse):
    repair_and_store_claims(
        make_df(spark, [make_claim(*raw) for raw, _, _ in CASES] * 2), warehouse
    )
    expected = [
        (*make_claim(*(repaired or raw)), status) for raw, status, repaired in CASES
    ] * 2
    assert_same_rows(read_repair_results(warehouse), expected)
    assert_same_rows(
        warehouse.read(QUARANTINED_CLAIMS),
        [row for row in expected if row[-1].startswith("bad")],
    )

    repair_and_store_claims(make_df(spark, [row[:-1] for row in expected]), warehouse)
    assert_same_rows(
        read_repair_results(warehouse),
        [(*row[:-1], row[-1].replace("repaired", "clean")) for row in expected],
    )
