"""Provider hierarchies in which each provider's parent is its dominant biller.

Both traversals use pointer jumping: ``above`` holds the ancestor 1, 2, 4, ... levels up, and is null past the root.
The number of joins is logarithmic in the maximum tree depth.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import is_referral, all_non_empty
from claimgraph.functions.money import sum_totals
from claimgraph.operators.joins import LookupTable


def find_dominant_billers(pairs_df: DataFrame) -> DataFrame:
    """Return each provider's billed total and its parent: another provider that bills over half of its service rows."""
    roles_df = pairs_df.selectExpr(
        "stack(2, to_npi, from_npi, edge_rows, NULL, from_npi, NULL, 0L, paid) AS (npi, biller, serviced, paid)"
    )
    top_biller = F.max(
        F.when(is_referral("biller", "npi"), F.struct("serviced", "biller"))
    )
    parent = F.when(
        top_biller["serviced"] * 2 > F.sum("serviced"), top_biller["biller"]
    )
    return (
        roles_df.where(all_non_empty("npi"))
        .groupBy("npi")
        .agg(parent.alias("parent_npi"), sum_totals("paid").alias("own_paid"))
    )


def build_hierarchy_paths(parents_df: DataFrame) -> DataFrame:
    """Return each provider's root, depth and dotted path from the root. ``in_tree`` is false in or below a cycle."""

    def extend_paths(ancestors: LookupTable) -> DataFrame:
        state_df = ancestors.rows
        ancestor_cols = [
            "npi AS above",
            "above AS further",
            "root_npi",
            "depth AS upper_depth",
            "label_path AS upper_path",
        ]
        extended_df = ancestors.join(
            state_df.where("above IS NOT NULL").drop("root_npi"),
            "above",
            columns=ancestor_cols,
        ).selectExpr(
            "npi",
            "parent_npi",
            "further AS above",
            "root_npi",
            "depth + upper_depth + 1 AS depth",
            "concat(upper_path, '.', label_path) AS label_path",
        )
        return state_df.where("above IS NULL").unionByName(extended_df)

    initial_cols = [
        "parent_npi AS above",
        "npi AS root_npi",
        "0 AS depth",
        "npi AS label_path",
    ]
    paths_df = _run_pointer_jumping(
        parents_df.selectExpr("npi", "parent_npi", *initial_cols), extend_paths
    )
    in_tree = F.col("above").isNull()
    tree_cols = (
        F.when(in_tree, F.col(name)).alias(name)
        for name in ("root_npi", "depth", "label_path")
    )
    return paths_df.select("npi", "parent_npi", in_tree.alias("in_tree"), *tree_cols)


def aggregate_subtree_spending(parents_df: DataFrame) -> DataFrame:
    """For each provider in a tree, return its descendant count and the total billed by it and its descendants."""

    def roll_up_totals(ancestors: LookupTable) -> DataFrame:
        current_totals_df = ancestors.rows.withColumn(
            "above", F.lit(None).cast("string")
        )
        active_df = ancestors.rows.where("above IS NOT NULL")
        pointers_df = ancestors.join(
            active_df, "above", columns=["npi AS above", "above AS further"]
        )
        pointers_df = pointers_df.selectExpr("npi", "further AS above")
        contributions_df = active_df.selectExpr(
            "above AS npi", "members", "subtree_paid"
        )
        combined_df = current_totals_df.unionByName(
            pointers_df, allowMissingColumns=True
        ).unionByName(contributions_df, allowMissingColumns=True)
        return combined_df.groupBy("npi").agg(
            F.max("above").alias("above"),
            F.max("own_paid").alias("own_paid"),
            F.sum("members").alias("members"),
            sum_totals("subtree_paid").alias("subtree_paid"),
        )

    initial_df = parents_df.selectExpr(
        "npi",
        "parent_npi AS above",
        "own_paid",
        "1L AS members",
        "own_paid AS subtree_paid",
    )
    tree_nodes_df = _run_pointer_jumping(initial_df, roll_up_totals).where(
        "above IS NULL"
    )
    return tree_nodes_df.selectExpr(
        "npi", "members - 1 AS descendants", "own_paid", "subtree_paid"
    )


def _run_pointer_jumping(
    initial_df: DataFrame, step_fn: Callable[[LookupTable], DataFrame]
) -> DataFrame:
    """Apply ``step_fn`` until no more nodes reach a root. Any node still unresolved is in or below a cycle."""
    state = LookupTable(initial_df, climbing=F.count("above"))
    while state.stored["climbing"]:
        previous = state.stored
        state = LookupTable(step_fn(state), climbing=F.count("above"))
        previous.folder.remove()
        if state.stored["climbing"] == previous["climbing"]:
            break
    return state.rows
