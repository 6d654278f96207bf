"""End-to-end job that builds the fraud review table from a raw claims source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.money import sum_totals
from claimgraph.graph.communities import detect_label_communities
from claimgraph.graph.network import (
    ReferralNetwork,
    filter_referral_edges,
    aggregate_provider_pairs,
)
from claimgraph.graph.rings import find_cycles
from claimgraph.graph.structure import degrees
from claimgraph.plans.graph_build import build_graph
from claimgraph.plans.raw_load import RAW_CLAIMS, load_raw
from claimgraph.runs.recording import RunLog
from claimgraph.scratch import materialize, scratch_scope
from claimgraph.search.embeddings import store_embeddings
from claimgraph.search.nearest import find_approximate_neighbors
from claimgraph.session import run_concurrently
from claimgraph.sources.tables import select_claim_columns
from claimgraph.sources.warehouse import Table, Warehouse

REVIEW_TABLE = Table(
    "provider_review",
    "npi string, paid decimal(28,2), in_degree bigint, out_degree bigint, rings bigint, community string, "
    "nearest_npi string",
)


def build_review_table(source: str, warehouse: Warehouse) -> DataFrame:
    """Load ``source``, write its graph and provider embeddings, then write and return one review row per provider.

    Every step overwrites its table, so an interrupted job can safely be rerun.
    """
    log = RunLog(warehouse)
    load_raw(source, warehouse, log=log)
    claims = select_claim_columns(warehouse.read(RAW_CLAIMS))
    build_graph(claims, warehouse, log)

    with log.record("Review table", table=REVIEW_TABLE.name) as run, scratch_scope(
        warehouse.spark
    ):
        pairs = materialize(aggregate_provider_pairs(claims))
        cycles, communities, nearest_neighbors = run_concurrently(
            warehouse.spark,
            lambda: find_cycles(filter_referral_edges(pairs), max_length=3),
            lambda: detect_label_communities(ReferralNetwork(pairs)),
            lambda: find_approximate_neighbors(
                store_embeddings(claims, warehouse), k=1
            ),
        )
        paid_totals = pairs.groupBy(F.col("from_npi").alias("npi")).agg(
            sum_totals("paid").alias("paid")
        )
        cycle_counts = (
            cycles.selectExpr("explode(members) AS npi")
            .groupBy("npi")
            .agg(F.count("*").alias("rings"))
        )
        provider_metrics = (
            degrees(pairs)
            .join(paid_totals, "npi", "left")
            .join(cycle_counts, "npi", "left")
            .join(
                nearest_neighbors.selectExpr("query_npi AS npi", "npi AS nearest_npi"),
                "npi",
                "left",
            )
            .join(communities, "npi")
            .fillna(0, ["paid", "rings"])
        )
        columns = [
            "npi",
            "paid",
            "in_degree",
            "out_degree",
            "rings",
            "community",
            "nearest_npi",
        ]
        warehouse.replace(REVIEW_TABLE, provider_metrics.select(columns))
        run.row_count, run.disk_bytes = warehouse.analyze(REVIEW_TABLE)
    return warehouse.read(REVIEW_TABLE)
