"""The referral network: claims aggregated by provider pair.

Parallel edges multiply paths without adding information, so every analysis starts from ``aggregate_provider_pairs``.
That is the only step that reads the claims, and it pre-aggregates before the shuffle, so later steps scale with the
size of the network.

A *link* is a directed edge between two different providers, and a *tie* is an undirected edge. Two providers are
*neighbours* if a link connects them in either direction.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import is_referral
from claimgraph.functions.money import sum_amounts
from claimgraph.functions.numbers import sum_or_zero
from claimgraph.graph.model import select_distinct_keys
from claimgraph.operators.joins import FanOutTable, LookupTable
from claimgraph.schema import BILLING, CLAIMS, SERVICING
from claimgraph.scratch import materialize


def aggregate_provider_pairs(claims: DataFrame) -> DataFrame:
    """Total the rows, claims and paid amount per billing and servicing NPI, including equal or missing NPIs."""
    return claims.groupBy(
        F.col(BILLING).alias("from_npi"), F.col(SERVICING).alias("to_npi")
    ).agg(
        F.count("*").alias("edge_rows"),
        sum_or_zero(CLAIMS).alias("claims"),
        sum_amounts().alias("paid"),
    )


def filter_referral_edges(pairs: DataFrame) -> DataFrame:
    return pairs.where(is_referral("from_npi", "to_npi"))


def get_distinct_providers(pairs: DataFrame) -> DataFrame:
    return select_distinct_keys(pairs, "from_npi", "to_npi", name="npi")


class AdjacencyGraph:
    """An undirected graph with numeric node IDs, stored for message passing.

    Every node has a self-loop, so an iteration retains isolated nodes and can read a node's own state without a
    second join.
    """

    def __init__(self, ties: DataFrame):
        """``ties`` has ``src`` and ``dst`` columns. Duplicates are allowed; a null in either adds only the other node."""
        adjacency = ties.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, neighbor)"
        )
        self._closed = FanOutTable(
            adjacency.dropna().distinct(), "neighbor", resident=True
        )
        self.is_empty = self._closed.count == 0

    @property
    def closed(self) -> DataFrame:
        """Closed neighbourhoods as ``node`` and ``neighbor``: each edge in both directions, plus self-loops."""
        return self._closed.rows

    @property
    def ties(self) -> DataFrame:
        """Each edge in both directions as ``node`` and ``neighbor``, excluding self-loops."""
        return self.closed.where("node != neighbor")

    @property
    def nodes(self) -> DataFrame:
        return self.closed.where("node = neighbor").select("node")

    @property
    def degrees(self) -> DataFrame:
        """Each node with its degree in the ``neighbors`` column."""
        return self.closed.groupBy("node").agg((F.count("*") - 1).alias("neighbors"))

    def send(self, state: DataFrame, colocate: bool = False) -> DataFrame:
        """Send each node's state to its neighbours and itself; ``node`` is the receiver and ``neighbor`` the sender.

        ``colocate`` repartitions by receiver, which saves a shuffle when two aggregations by receiver follow. It is
        ignored if the graph has a hub too large for one task, whose messages need map-side aggregation.
        """
        messages = self._closed.expand(state.withColumnRenamed("node", "neighbor"))
        return (
            messages.repartition("node")
            if colocate and not self._closed.is_sharded
            else messages
        )


class ReferralNetwork:
    """The referral network with numeric node IDs for its providers, for iterative algorithms.

    Joins, grouping and min aggregations are several times faster on integers than on strings. IDs are assigned in
    NPI order, so the smallest ID in any group corresponds to its smallest NPI.
    """

    def __init__(self, pairs: DataFrame):
        self._pairs = materialize(pairs.select("from_npi", "to_npi", "edge_rows"))
        sorted_providers = get_distinct_providers(self._pairs).orderBy("npi")
        self._numbers = LookupTable(
            sorted_providers.withColumn("node", F.monotonically_increasing_id())
        )
        self.providers = self._numbers.rows

    @property
    def links(self) -> DataFrame:
        """Directed edges as ``src`` and ``dst``, with each edge's claims row count in ``edge_rows``."""
        return self._numbered_pairs().where("src != dst")

    @cached_property
    def undirected(self) -> AdjacencyGraph:
        return AdjacencyGraph(self._numbered_pairs())

    def named(self, df: DataFrame, **columns: str) -> DataFrame:
        """Map node IDs back to NPIs: ``npi="node"`` replaces the ``node`` column with an ``npi`` column."""
        column_order = df.columns
        for column in columns.values():
            df = (
                df.join(self.providers.toDF("_npi", column), column)
                .withColumn(column, F.col("_npi"))
                .drop("_npi")
            )
        return df.select(column_order).withColumnsRenamed(
            {column: name for name, column in columns.items()}
        )

    def _numbered_pairs(self) -> DataFrame:
        pairs = self._pairs
        for npi_col, node_col in (("from_npi", "src"), ("to_npi", "dst")):
            pairs = self._numbers.join(
                pairs,
                npi_col,
                how="left",
                columns=[f"npi AS {npi_col}", f"node AS {node_col}"],
            )
        return pairs.select("src", "dst", "edge_rows")
