"""Build the claims and graph serving tables once, then serve investigators' lookups from those tables only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.money import sum_amounts
from claimgraph.graph.model import RELATIONS, get_one_hop_neighbors
from claimgraph.operators.lookup import Requests
from claimgraph.plans.graph_build import build_graph, stored_graph
from claimgraph.plans.typed_load import TYPED_CLAIMS, TypedClaimsStore, load_in_batches
from claimgraph.runs.recording import Run, RunLog
from claimgraph.schema import KEY_COLUMN_BY_KIND, MONTH
from claimgraph.sources.warehouse import Warehouse


def build_serving_tables(source: str, warehouse: Warehouse) -> list[Run]:
    """Load the typed table from ``source`` and build the graph from the accepted rows."""
    log = RunLog(warehouse)
    return [
        load_in_batches(source, warehouse, log=log),
        build_graph(TYPED_CLAIMS, warehouse, log),
    ]


def serve_lookup_requests(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each request's claim row count, total paid and distinct neighbors per relation within its month range."""
    lookups = Requests(requests)
    claim_totals = (
        lookups.matches(TypedClaimsStore(warehouse).rows(), KEY_COLUMN_BY_KIND, MONTH)
        .groupBy("request_id")
        .agg(F.count("*").alias("claim_rows"), sum_amounts().alias("paid"))
    )
    neighbor_counts = (
        get_one_hop_neighbors(stored_graph(warehouse), lookups)
        .groupBy("request_id")
        .agg(
            *(
                F.count_if(F.col("relation") == relation).alias(relation)
                for relation in RELATIONS
            )
        )
    )
    results = (
        requests.select("request_id")
        .join(claim_totals, "request_id", "left")
        .join(neighbor_counts, "request_id", "left")
    )
    return results.fillna(0)
