"""Set similarity join that uses prefix filtering to avoid an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.operators.joins import FanOutTable, with_group_aggregates
from claimgraph.operators.running import with_preceding_sums
from claimgraph.scratch import materialize

# Tolerance for floating-point error, which could otherwise push an integer-valued bound just above its exact value.
_EPSILON = 1e-9


def find_similar_sets(
    members: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Return exactly the set pairs with at least ``min_shared`` common items and ``min_jaccard`` similarity.

    ``members`` must contain distinct (``owner``, ``item``) rows. The result has ``owner_a`` < ``owner_b``, the set
    sizes ``size_a`` and ``size_b``, the intersection size ``shared``, and the ``jaccard`` similarity.

    Uses prefix and positional filtering (Xiao et al., 2008): items are ordered by ascending frequency, and two sets
    become a candidate pair only if they share an item early enough in both for the remaining items to reach the
    threshold. The most frequent items sort last, so they generate no candidates.
    """
    members = materialize(members)
    set_sizes = materialize(
        members.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= min_shared)
    )
    frequency_df = with_group_aggregates(
        members.join(set_sizes, "owner"), ["item"], F.count("*").alias("holders")
    )
    # An item that occurs in only one set is never in an intersection, so it only counts towards the set size.
    shared_items = materialize(frequency_df.where("holders > 1"))
    ranked_df = with_preceding_sums(
        shared_items, ["owner"], [F.desc("holders"), F.desc("item")], later=F.lit(1)
    )
    prefix_table = FanOutTable(
        ranked_df.selectExpr("item", "owner", "size", "later + 1 AS remaining").where(
            f"remaining >= greatest({min_shared}, {min_jaccard} * size - {_EPSILON})"
        ),
        "item",
    )

    min_overlap_ratio = min_jaccard / (1 + min_jaccard)
    probe_df = prefix_table.rows.where(
        f"remaining >= {min_overlap_ratio} * 2 * size - {_EPSILON}"
    )
    candidate_pairs = (
        prefix_table.expand(
            probe_df.toDF("item", "smaller", "smaller_size", "smaller_remaining")
        )
        .where("smaller_size < size OR (smaller_size = size AND smaller < owner)")
        .where(
            f"least(remaining, smaller_remaining) >= {min_overlap_ratio} * (size + smaller_size) - {_EPSILON}"
        )
        .select("smaller", "smaller_size", "owner", "size")
        .distinct()
    )
    verified_pairs = (
        candidate_pairs.join(
            shared_items.selectExpr("owner AS smaller", "item"), "smaller"
        )
        .join(shared_items, ["owner", "item"], "left_semi")
        .groupBy(candidate_pairs.columns)
        .agg(F.count("*").alias("shared"))
        .withColumn("jaccard", F.expr("shared / (size + smaller_size - shared)"))
        .where((F.col("shared") >= min_shared) & (F.col("jaccard") >= min_jaccard))
    )
    return verified_pairs.selectExpr(
        "least(owner, smaller) AS owner_a",
        "greatest(owner, smaller) AS owner_b",
        "if(owner < smaller, size, smaller_size) AS size_a",
        "if(owner < smaller, smaller_size, size) AS size_b",
        "shared",
        "jaccard",
    )
