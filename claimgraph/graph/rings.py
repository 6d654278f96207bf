"""Billing ring detection: directed cycles of providers that bill for each other's services."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import is_referral, all_non_empty
from claimgraph.functions.money import TOTAL_TYPE, sum_amounts
from claimgraph.graph.network import filter_referral_edges, aggregate_provider_pairs
from claimgraph.graph.paths import PATH_SEPARATOR
from claimgraph.operators.joins import FanOutTable, LookupTable
from claimgraph.operators.sifting import Sieve
from claimgraph.schema import BILLING, CODE, MONTH, SERVICING
from claimgraph.scratch import materialize
from claimgraph.session import run_concurrently, get_max_group_rows


def filter_cycle_candidate_edges(
    edges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep edges whose endpoints both have incoming and outgoing edges, a necessary condition for being on a cycle.

    Adds the total degree of each endpoint as ``from_degree`` and ``to_degree``. ``edges`` is read twice.
    """
    endpoints = edges.selectExpr(
        *group_cols, "stack(2, from_npi, true, to_npi, false) AS (npi, leaves)"
    )
    candidate_nodes = LookupTable(
        endpoints.groupBy(*group_cols, "npi")
        .agg(F.count("*").alias("degree"), F.count_if("leaves").alias("exits"))
        .where("exits BETWEEN 1 AND degree - 1")
        .drop("exits"),
        count=F.count("*"),
    )
    if candidate_nodes.stored["count"] > get_max_group_rows(edges.sparkSession):
        prefilter = Sieve.of(candidate_nodes.rows.select(*group_cols, "npi"))
        edges = prefilter.passed(
            prefilter.passed(edges, [*group_cols, "from_npi"]), [*group_cols, "to_npi"]
        )
    for side in ("from", "to"):
        columns = [*group_cols, f"npi AS {side}_npi", f"degree AS {side}_degree"]
        edges = candidate_nodes.join(edges, *group_cols, f"{side}_npi", columns=columns)
    return edges


def find_cycles(
    edges: DataFrame, max_length: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find every directed cycle of 2 to ``max_length`` providers whose edges share the same ``group_cols`` values.

    Returns the group columns, the ``members`` in edge order starting at the smallest NPI, and the total ``paid``.

    Each cycle is searched only from its highest-degree member, the anchor, through lower-ranked members (Chiba and
    Nishizeki, 1985), which avoids a cross product of a hub's incoming and outgoing edges. The search is
    bidirectional: half-paths are extended forward and backward from the anchor, and joined only where they are
    known to meet.
    """
    if max_length < 2:
        raise ValueError("a ring has at least two providers")
    spark = edges.sparkSession
    candidate_edges = materialize(
        filter_cycle_candidate_edges(
            materialize(edges.select(*group_cols, "from_npi", "to_npi", "paid")),
            group_cols,
        )
    )
    (out_edges, forward_by_depth), (_, backward_by_depth) = run_concurrently(
        spark,
        lambda: _build_half_paths(
            candidate_edges, group_cols, "from", "to", max_length // 2
        ),
        lambda: _build_half_paths(
            candidate_edges, group_cols, "to", "from", max_length // 2
        ),
    )
    join_keys = [*group_cols, "anchor", "npi"]

    def find_cycles_of_length(length: int) -> DataFrame:
        forward_paths = forward_by_depth[length // 2 - 1].selectExpr(
            *join_keys, "route", "paid"
        )
        backward_paths = backward_by_depth[length // 2 - 1].selectExpr(
            *join_keys, "reverse(route) AS way_back", "paid AS paid_back"
        )
        if length % 2:
            forward_paths = _extend_with_bridge_edge(
                forward_paths, out_edges, backward_paths, join_keys
            )
        return (
            forward_paths.join(backward_paths, join_keys)
            .selectExpr(
                *group_cols,
                "array_union(route, way_back) AS members",
                "paid + paid_back AS paid",
            )
            .where(F.size("members") == length)
        )

    cycles = reduce(
        DataFrame.union, map(find_cycles_of_length, range(2, max_length + 1))
    )
    rotated_members = "slice(concat(members, members), int(array_position(members, array_min(members))), size(members))"
    return cycles.select(
        *group_cols,
        F.expr(rotated_members).alias("members"),
        F.col("paid").cast(TOTAL_TYPE),
    )


def format_cycles(cycles: DataFrame) -> DataFrame:
    """Replace each cycle's ``members`` array with a delimited ``ring`` string and its ``ring_length``."""
    ring = F.array_join("members", PATH_SEPARATOR).alias("ring")
    return cycles.select(
        *cycles.drop("members", "paid").columns,
        ring,
        F.size("members").alias("ring_length"),
        "paid",
    )


def monthly_cycles(claims: DataFrame, max_length: int = 5) -> DataFrame:
    """Find the cycles in which every edge has the same procedure code and month.

    Any such cycle is also a cycle of the aggregated network, which is small. Edges that cannot be on a cycle there
    are filtered out of the claims before the shuffle.
    """
    edge_cols = ["from_npi", "to_npi"]
    candidate_edges = materialize(
        filter_cycle_candidate_edges(
            materialize(
                filter_referral_edges(aggregate_provider_pairs(claims)).select(
                    edge_cols
                )
            )
        )
    )
    group_cols = ["hcpcs_code", "month"]
    monthly_edges = (
        Sieve.of(candidate_edges.select(edge_cols))
        .passed(
            claims.where(is_referral() & all_non_empty(CODE, MONTH)),
            [BILLING, SERVICING],
        )
        .withColumnsRenamed({BILLING: "from_npi", SERVICING: "to_npi", MONTH: "month"})
        .groupBy(*group_cols, *edge_cols)
        .agg(sum_amounts().alias("paid"))
    )
    return find_cycles(monthly_edges, max_length, group_cols)


def _build_half_paths(
    edges: DataFrame,
    group_cols: Sequence[str],
    src_side: str,
    dst_side: str,
    max_depth: int,
) -> tuple[FanOutTable, list[DataFrame]]:
    """Return the edges keyed by their ``src_side`` endpoint and the paths of 1 to ``max_depth`` edges from an anchor."""
    endpoint_exprs = [
        f"{src_side}_npi AS npi",
        f"{src_side}_degree AS degree",
        f"{dst_side}_npi AS next_npi",
        f"{dst_side}_degree AS next_degree",
    ]
    adjacency = FanOutTable(
        edges.selectExpr(*group_cols, *endpoint_exprs, "paid AS next_paid"),
        *group_cols,
        "npi",
    )
    initial_exprs = [
        "npi AS anchor",
        "degree AS anchor_degree",
        "array(npi) AS route",
        "0 AS paid",
    ]
    paths_by_depth: list[DataFrame] = []
    for _ in range(max_depth):
        extensions = (
            adjacency.expand(paths_by_depth[-1])
            if paths_by_depth
            else adjacency.rows.selectExpr("*", *initial_exprs)
        )
        valid_extensions = extensions.where(
            "(next_degree < anchor_degree OR (next_degree = anchor_degree AND next_npi < anchor)) "
            "AND NOT array_contains(route, next_npi)"
        )
        update_exprs = [
            "next_npi AS npi",
            "array_append(route, next_npi) AS route",
            "paid + next_paid AS paid",
        ]
        paths_by_depth.append(
            materialize(
                valid_extensions.selectExpr(
                    *group_cols, "anchor", "anchor_degree", *update_exprs
                )
            )
        )
    return adjacency, paths_by_depth


def _extend_with_bridge_edge(
    forward_paths: DataFrame,
    out_edges: FanOutTable,
    backward_paths: DataFrame,
    join_keys: list[str],
) -> DataFrame:
    """Extend forward half-paths by the middle edge that connects the two halves of an odd-length cycle."""
    bridge_edges = (
        out_edges.expand(forward_paths.select(join_keys).distinct())
        .withColumnsRenamed({"npi": "last_npi"})
        .withColumnsRenamed({"next_npi": "npi"})
        .join(backward_paths, join_keys, "left_semi")
    )
    extended_paths = forward_paths.withColumnRenamed("npi", "last_npi").join(
        bridge_edges, [*join_keys[:-1], "last_npi"]
    )
    return extended_paths.selectExpr(
        *join_keys, "array_append(route, npi) AS route", "paid + next_paid AS paid"
    )
