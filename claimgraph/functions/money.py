"""Exact money arithmetic using integer cents.

A row's *amount* is its payment rounded to the nearest cent, with halves rounded away from zero; it is null if it
overflows ``decimal(18,2)``. Casting doubles to decimals and summing those is about ten times slower than summing
integers, so amounts are processed as integer cents and converted to decimals only in results.

A *cent sum* is a partial aggregate stored as a struct of two integers, the millions and the remainder, to avoid
overflowing a single 64-bit sum. Cent sums can be re-aggregated at a coarser grain.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimgraph.schema import CLAIMS, PAID

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_MILLION = 1_000_000
# Below this magnitude, a double that round-trips through integer cents represents exactly those cents.
_EXACT_AMOUNT_LIMIT = "1e13"


def cents(paid_col: str = PAID) -> Column:
    """Convert a payment column to integer cents."""
    return F.expr(
        f"""CASE WHEN abs({paid_col}) < {_EXACT_AMOUNT_LIMIT} AND rint({paid_col} * 100) / 100 = {paid_col}
                 THEN CAST(rint({paid_col} * 100) AS BIGINT)
                 ELSE CAST(TRY_CAST({paid_col} AS {AMOUNT_TYPE}) * 100 AS BIGINT) END"""
    )


def cents_to_amount(amount_cents: Column) -> Column:
    """Convert a single amount from integer cents to ``decimal(18,2)``."""
    return (amount_cents.cast("decimal(18,0)") * F.expr("0.01BD")).cast(AMOUNT_TYPE)


def to_amount(paid_col: str = PAID) -> Column:
    """Convert a payment column to a ``decimal(18,2)`` amount."""
    return cents_to_amount(cents(paid_col))


def sum_cents(amount_cents: Column) -> Column:
    """Aggregate a column of cents into a cent sum."""
    millions = F.call_function("div", amount_cents, F.lit(_MILLION))
    return F.struct(
        F.sum(millions).alias("millions"),
        F.sum(amount_cents % _MILLION).alias("remainder"),
    )


def merge_cent_sums(cent_sums: Column) -> Column:
    """Aggregate a column of cent sums into a single cent sum."""
    return F.struct(
        *(F.sum(cent_sums[field]).alias(field) for field in ("millions", "remainder"))
    )


def cent_sum_to_total(cent_sum: Column) -> Column:
    """Convert a cent sum to ``decimal(28,2)``, returning 0 if no values were summed."""
    total = cent_sum["millions"] * F.expr("10000BD") + cent_sum["remainder"] * F.expr(
        "0.01BD"
    )
    return F.coalesce(total, F.lit(0)).cast(TOTAL_TYPE)


def sum_amounts(where: Column | None = None) -> Column:
    """Sum the amounts of claims rows, optionally only those matching ``where``."""
    return cent_sum_to_total(
        sum_cents(cents() if where is None else F.when(where, cents()))
    )


def sum_totals(totals: Column | str) -> Column:
    """Sum decimal amounts or totals, returning 0 if there are none."""
    return F.coalesce(F.sum(totals), F.lit(0)).cast(TOTAL_TYPE)


def is_priced() -> Column:
    """Return true if a claims row has a positive amount and a positive claim count."""
    return (cents() > 0) & (F.col(CLAIMS) > 0)


def price_per_claim(amount_cents: Column, claim_count: Column) -> Column:
    """Return the payment per claim, using a single division of whole numbers so equal prices give equal doubles."""
    return amount_cents.cast("double") / (claim_count.cast("double") * 100)
