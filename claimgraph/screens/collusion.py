"""Screens for collusion between seemingly independent billers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.functions.keys import all_non_empty
from claimgraph.functions.money import sum_amounts, sum_totals
from claimgraph.functions.months import (
    is_valid_month,
    to_month_index,
    format_month_index,
)
from claimgraph.graph.components import connected_components
from claimgraph.graph.network import (
    ReferralNetwork,
    filter_referral_edges,
    aggregate_provider_pairs,
)
from claimgraph.operators.joins import FanOutTable, with_group_aggregates
from claimgraph.operators.overlap import find_similar_sets
from claimgraph.schema import BILLING, CODE
from claimgraph.scratch import materialize, create_snapshot
from claimgraph.screens.lockstep import MatchRule, find_matching_buckets

_PAIR_COLUMNS = ["from_npi", "to_npi"]


def shared_rosters(
    claims: DataFrame, min_jaccard: float = 0.25, min_shared: int = 3
) -> DataFrame:
    """Return all pairs of billers with similar sets of servicing providers, which can indicate a shell company."""
    rosters = filter_referral_edges(aggregate_provider_pairs(claims)).selectExpr(
        "from_npi AS owner", "to_npi AS item"
    )
    pairs = find_similar_sets(rosters, min_jaccard, min_shared)
    return pairs.toDF(
        "npi_a", "npi_b", "roster_a", "roster_b", "shared_providers", "jaccard"
    )


def find_lockstep_blocks(
    claims: DataFrame,
    unusual_share: float = 0.02,
    block_allowance: int = 20,
    min_agreement: float = 0.6,
    min_procedures: int = 3,
    min_months: int = 3,
) -> DataFrame:
    """Find groups of billers that bill the same rare procedures in the same months, regardless of referrals.

    A procedure is rare if its biller count, minus ``block_allowance`` for a block's own members, is at most
    ``unusual_share`` of all billers. Two billers *match* on a procedure if the chance-corrected agreement of their
    billing months is at least ``min_agreement``; other procedures do not affect this score. Billers that match on at
    least ``min_procedures`` (minimum 2) share an edge. A block is a connected component, labeled by its smallest NPI.

    Returns one row per member with its number of matching ``procedures``, its number of matching procedure-months
    (``cells``), the first and last matching month, and the total it was ``paid`` for those procedures.
    """
    if min_procedures < 2:
        raise ValueError("a tie needs at least two procedures")
    series, calendar_months = _build_rare_procedure_series(
        claims, unusual_share, block_allowance, min_months
    )
    series_by_biller = FanOutTable(
        series.selectExpr("npi AS from_npi", CODE, "months"), "from_npi"
    )
    overlap = F.size("shared_months")
    left_size = F.size("months")
    right_size = F.size("their_months")
    expected_overlap = left_size / calendar_months * right_size

    def find_edges(candidate_pairs: DataFrame) -> DataFrame:
        matches = (
            series_by_biller.expand(
                candidate_pairs.select(_PAIR_COLUMNS)
                .where("from_npi != to_npi")
                .distinct()
            )
            .join(
                series.selectExpr("npi AS to_npi", CODE, "months AS their_months"),
                ["to_npi", CODE],
            )
            .withColumn("shared_months", F.array_intersect("months", "their_months"))
            .where(overlap >= min_months)
            .where(
                F.try_divide(
                    overlap - expected_overlap,
                    left_size + right_size - overlap - expected_overlap,
                )
                >= min_agreement
            )
            .select(
                *_PAIR_COLUMNS,
                CODE,
                "shared_months",
                F.count("*").over(Window.partitionBy(_PAIR_COLUMNS)).alias("edge_rows")
            )
        )
        return materialize(matches.where(F.col("edge_rows") >= min_procedures))

    # One pivot can connect a block of any size. Only billers with no edge to it are compared with the whole bucket.
    rule = MatchRule(calendar_months, min_months, min_agreement, min_procedures)
    buckets = materialize(find_matching_buckets(series, rule))
    bucket_members = FanOutTable(
        buckets.where("has_tie").selectExpr("npi AS to_npi", "bucket"), "bucket"
    )
    with_pivots = with_group_aggregates(
        buckets,
        ["bucket"],
        F.min_by("npi", F.xxhash64("bucket", "npi")).alias("to_npi"),
    )
    pivot_pairs = with_pivots.where("has_tie AND npi != to_npi").selectExpr(
        "npi AS from_npi", "bucket", "to_npi"
    )
    edges = find_edges(pivot_pairs)
    edges = edges.union(
        find_edges(
            bucket_members.expand(
                pivot_pairs.join(edges, _PAIR_COLUMNS, "left_anti").drop("to_npi")
            )
        )
    )
    blocks = connected_components(ReferralNetwork(edges)).toDF(
        "npi", "block", "block_size"
    )
    return blocks.join(_summarize_evidence(edges, series), "npi")


def _build_rare_procedure_series(
    claims: DataFrame, unusual_share: float, block_allowance: int, min_months: int
) -> tuple[DataFrame, int]:
    """Return ``months`` and total ``paid`` per biller and rare procedure, and the number of months the data spans."""
    valid_claims = claims.where(
        all_non_empty(BILLING, CODE) & is_valid_month()
    ).withColumn("month_no", to_month_index())
    biller_procedures = create_snapshot(
        valid_claims.groupBy(BILLING, CODE).agg(
            F.min("month_no").alias("first"), F.max("month_no").alias("last")
        ),
        calendar_months=F.max("last") - F.min("first") + 1,
    )
    max_billers = (
        biller_procedures.rows.agg(F.count_distinct(BILLING)).scalar() * unusual_share
        + block_allowance
    )
    rare_procedures = materialize(
        biller_procedures.rows.groupBy(CODE)
        .count()
        .where(F.col("count").between(2, max_billers))
    )
    series = (
        valid_claims.join(rare_procedures, CODE, "left_semi")
        .groupBy(F.col(BILLING).alias("npi"), CODE)
        .agg(F.collect_set("month_no").alias("months"), sum_amounts().alias("paid"))
    )
    return (
        materialize(series.where(F.size("months") >= min_months)),
        biller_procedures["calendar_months"] or 1,
    )


def _summarize_evidence(edges: DataFrame, series: DataFrame) -> DataFrame:
    member_matches = edges.select(
        F.explode(F.array(*_PAIR_COLUMNS)).alias("npi"), CODE, "shared_months"
    )
    return (
        member_matches.select("npi", CODE, F.explode("shared_months").alias("month_no"))
        .groupBy("npi", CODE)
        .agg(
            F.count_distinct("month_no").alias("cells"),
            F.min("month_no").alias("first"),
            F.max("month_no").alias("last"),
        )
        .join(series, ["npi", CODE])
        .groupBy("npi")
        .agg(
            F.count("*").alias("procedures"),
            F.sum("cells").alias("cells"),
            format_month_index(F.min("first")).alias("first_month"),
            format_month_index(F.max("last")).alias("last_month"),
            sum_totals("paid").alias("paid"),
        )
    )
