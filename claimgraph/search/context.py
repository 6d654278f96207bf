"""Text summaries of providers, for use as LLM context or for human review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import is_referral, all_non_empty
from claimgraph.functions.money import sum_amounts, sum_totals
from claimgraph.schema import BILLING, CODE, PAID, SERVICING
from claimgraph.scratch import materialize

_CONTEXT_FORMAT = (
    "npi=%s; paid=%s; procedures=%d; top_code=%s; refers_to=%d; referred_by=%d"
)


def with_provider_context(results: DataFrame, claims: DataFrame) -> DataFrame:
    """Add a ``context`` column to search results, summarizing the spending and referrals of each ``npi``.

    A single scan selects the claims in which a result is the biller or servicer, and aggregates them both by code and
    by partner.
    """
    results = materialize(results)
    unpivot_roles_expr = f"stack(2, {BILLING}, {SERVICING}, true, {SERVICING}, {BILLING}, false) AS (npi, partner, bills)"
    subtotals = (
        claims.selectExpr(unpivot_roles_expr, CODE, PAID)
        .join(results, "npi", "left_semi")
        .groupingSets(
            [["npi", "bills", CODE], ["npi", "bills", "partner"]],
            "npi",
            "bills",
            CODE,
            "partner",
        )
        .agg((F.grouping(CODE) == 0).alias("by_code"), sum_amounts().alias("paid"))
    )
    is_biller = F.col("bills")
    is_partner = is_referral("npi", "partner")
    context = F.format_string(
        _CONTEXT_FORMAT,
        "npi",
        sum_totals(F.when(is_biller & F.col("by_code"), F.col("paid"))).cast("string"),
        F.count_if(is_biller & all_non_empty(CODE)),
        F.min(F.when(is_biller & all_non_empty(CODE), F.struct(-F.col("paid"), CODE)))[
            CODE
        ],
        F.count_if(is_biller & is_partner),
        F.count_if(~is_biller & is_partner),
    )
    return results.join(
        subtotals.groupBy("npi").agg(context.alias("context")), "npi"
    ).select(*results.columns, "context")
