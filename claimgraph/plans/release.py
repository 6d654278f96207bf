"""End-to-end job that loads a release's landing files into the warehouse."""

from pyspark.sql import DataFrame

from claimgraph.graph.model import GRAPH_COUNT_COLUMNS
from claimgraph.plans.file_loads import load_valid_files
from claimgraph.plans.graph_build import GRAPH_TABLES, build_graph
from claimgraph.plans.raw_load import RAW_CLAIMS
from claimgraph.plans.typed_load import TYPED_CLAIMS, TypedClaimsStore
from claimgraph.runs.recording import RunLog
from claimgraph.schema import CLAIM_COLUMNS
from claimgraph.sources.warehouse import Warehouse


def ingest_release(
    files: DataFrame, manifest: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Validate the landing files, load the raw and typed tables, build the graph, and return file and row counts.

    Each stage writes a run record, and the job stops at the first failure. Every stage overwrites its tables, so
    an interrupted job can safely be rerun.
    """
    log = RunLog(warehouse)
    with log.record("File check") as validation_run:
        valid_files, claims = load_valid_files(files, manifest, warehouse)
        validation_run.metadata["usable_files"] = valid_files.count()

    with log.record("Raw load", table=RAW_CLAIMS.name) as raw_run:
        warehouse.replace(RAW_CLAIMS, claims.select(*CLAIM_COLUMNS))
        raw_run.row_count, raw_run.disk_bytes = warehouse.analyze(RAW_CLAIMS)

    with log.record("Typed load", table=TYPED_CLAIMS.name) as typed_run:
        store = TypedClaimsStore(warehouse)
        typed_run.metadata["refused_rows"] = store.reload(warehouse.read(RAW_CLAIMS))
        typed_run.row_count, typed_run.disk_bytes = store.analyze()

    graph_counts = build_graph(TYPED_CLAIMS, warehouse, log).metadata["counts"]
    return {
        "usable_files": validation_run.metadata["usable_files"],
        "raw_rows": raw_run.row_count,
        "typed_rows": typed_run.row_count,
        "refused_rows": typed_run.metadata["refused_rows"],
        **{
            table.name: graph_counts[count_column]
            for table, count_column in zip(GRAPH_TABLES, GRAPH_COUNT_COLUMNS)
        },
    }
