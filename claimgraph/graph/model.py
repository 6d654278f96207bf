"""Build a property graph of two node tables and two edge tables from the flat claims table.

Nodes are derived from the claims rather than the edges, so a node can be isolated. Edges are never deduplicated or
aggregated: each claims row produces its own.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import is_referral, all_non_empty
from claimgraph.functions.money import to_amount, sum_totals
from claimgraph.functions.numbers import checked_cast_int, sum_or_zero
from claimgraph.operators.lookup import Requests
from claimgraph.schema import BENEFICIARIES, BILLING, CLAIMS, CODE, MONTH, SERVICING


class PropertyGraph(NamedTuple):
    providers: DataFrame
    procedures: DataFrame
    billed_for: DataFrame
    referred_to: DataFrame

    @classmethod
    def from_claims(cls, claims: DataFrame) -> "PropertyGraph":
        return cls(
            provider_nodes(claims),
            procedure_nodes(claims),
            billing_edges(claims),
            referral_edges(claims),
        )


# Column names for the row counts of the four tables in reports and run records.
GRAPH_COUNT_COLUMNS = (
    "provider_nodes",
    "procedure_nodes",
    "billed_for_relationships",
    "referred_to_relationships",
)

# Maps each key kind to a hop's (source column, relation name, target column).
_BILLING_HOPS = {
    "billing": ("provider_npi", "procedures", "hcpcs_code"),
    "procedure": ("hcpcs_code", "providers", "provider_npi"),
}
_REFERRAL_HOPS = {
    "billing": ("from_npi", "referrals_out", "to_npi"),
    "servicing": ("to_npi", "referrals_in", "from_npi"),
}
RELATIONS = tuple(
    relation
    for hops in (_BILLING_HOPS, _REFERRAL_HOPS)
    for _, relation, _ in hops.values()
)


def select_distinct_keys(df: DataFrame, *columns: str, name: str) -> DataFrame:
    """Return the distinct non-empty values across several columns, in a single scan."""
    return (
        df.select(F.explode(F.array(*columns)).alias(name))
        .where(all_non_empty(name))
        .distinct()
    )


def provider_nodes(claims: DataFrame) -> DataFrame:
    """Return the distinct billing and servicing NPIs."""
    return select_distinct_keys(claims, BILLING, SERVICING, name="npi")


def procedure_nodes(claims: DataFrame) -> DataFrame:
    """Return the distinct procedure codes, including those on rows without a billing provider."""
    return (
        claims.where(all_non_empty(CODE))
        .select(F.col(CODE).alias("hcpcs_code"))
        .distinct()
    )


def select_edge_columns(claims: DataFrame) -> DataFrame:
    """Rename the claims columns and cast them to the narrower types of the edge schema."""
    return claims.select(
        F.col(BILLING).alias("from_npi"),
        F.col(SERVICING).alias("to_npi"),
        F.col(CODE).alias("hcpcs_code"),
        F.col(MONTH).cast("string").alias("month"),
        checked_cast_int(CLAIMS).alias("claims"),
        to_amount().alias("paid"),
        checked_cast_int(BENEFICIARIES).alias("beneficiaries"),
    )


def billing_edges(claims: DataFrame) -> DataFrame:
    """Return a provider-to-procedure edge for each row with both a billing NPI and a procedure code."""
    edges = select_edge_columns(claims.where(all_non_empty(BILLING, CODE)))
    return edges.withColumnRenamed("from_npi", "provider_npi").drop("to_npi")


def referral_edges(claims: DataFrame) -> DataFrame:
    """Return a billing-to-servicing edge for each row where the two NPIs differ. The procedure code is optional."""
    edges = select_edge_columns(claims.where(is_referral()))
    return edges.select("from_npi", "to_npi", "month", "hcpcs_code", "claims", "paid")


def count_graph(graph: PropertyGraph) -> DataFrame:
    """Return one row with each table's row count and the node, relationship and overall totals."""
    tagged_tables = [
        table.select(F.lit(index).alias("table_no"))
        for index, table in enumerate(graph)
    ]
    table_no = F.col("table_no")
    return reduce(DataFrame.union, tagged_tables).agg(
        *(
            F.count_if(table_no == index).alias(name)
            for index, name in enumerate(GRAPH_COUNT_COLUMNS)
        ),
        F.count_if(table_no < 2).alias("total_nodes"),
        F.count_if(table_no >= 2).alias("total_relationships"),
        F.count("*").alias("row_count"),
    )


def count_constraint_violations(graph: PropertyGraph) -> DataFrame:
    """Count the violations of each graph integrity rule, since Parquet does not enforce key constraints."""

    def count_key_violations(
        node_type: str, nodes: DataFrame, endpoints: DataFrame
    ) -> DataFrame:
        occurrences = (
            nodes.toDF("key")
            .selectExpr("key", "true AS is_node")
            .union(endpoints.selectExpr("*", "false"))
        )
        key_counts = occurrences.groupBy("key").agg(
            F.expr("count_if(is_node) AS nodes"),
            F.expr("count_if(NOT is_node) AS ends"),
        )
        violation_exprs = {
            f"blank_{node_type}_node": F.when(~all_non_empty("key"), F.col("nodes")),
            f"repeated_{node_type}_node": F.expr("greatest(nodes - 1, 0)"),
            f"unknown_{node_type}_endpoint": F.expr("if(nodes = 0, ends, 0)"),
        }
        totals = key_counts.agg(
            *(sum_or_zero(count).alias(rule) for rule, count in violation_exprs.items())
        )
        return totals.unpivot([], list(violation_exprs), "rule_name", "violations")

    referral_endpoints = graph.referred_to.selectExpr(
        "explode(array(from_npi, to_npi))"
    )
    return (
        count_key_violations(
            "provider",
            graph.providers,
            graph.billed_for.select("provider_npi").union(referral_endpoints),
        )
        .union(
            count_key_violations(
                "procedure", graph.procedures, graph.billed_for.select("hcpcs_code")
            )
        )
        .union(
            graph.referred_to.selectExpr(
                "'self_referral'", "count_if(from_npi = to_npi)"
            )
        )
    )


def get_one_hop_neighbors(graph: PropertyGraph, requests: Requests) -> DataFrame:
    """Return the neighbours of each requested node, with the edge count and total paid per neighbour."""
    matched_edges = _match_edges_to_requests(
        graph.billed_for, requests, _BILLING_HOPS
    ).union(_match_edges_to_requests(graph.referred_to, requests, _REFERRAL_HOPS))
    return matched_edges.groupBy("request_id", "relation", "neighbor").agg(
        F.count("*").alias("edge_count"), sum_totals("paid").alias("paid")
    )


def _match_edges_to_requests(
    edges: DataFrame, requests: Requests, hops: dict[str, tuple[str, str, str]]
) -> DataFrame:
    matches = requests.matches(
        edges, {kind: src_col for kind, (src_col, _, _) in hops.items()}, "month"
    )
    hop_exprs = (
        F.when(
            F.col("key_kind") == kind,
            F.struct(
                F.lit(relation).alias("relation"), F.col(dst_col).alias("neighbor")
            ),
        )
        for kind, (_, relation, dst_col) in hops.items()
    )
    return matches.withColumn("hop", F.coalesce(*hop_exprs)).select(
        "request_id", "hop.*", "paid"
    )
