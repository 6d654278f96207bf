"""Load claims into a typed table, either in a single pass or in resumable batches.

Rows that violate the schema are never truncated. They are written to a rejects table with the rejection reason, so
the two tables together always contain exactly the source rows.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import get_rejection_reason
from claimgraph.plans.batches import (
    DEFAULT_BATCH_ROWS,
    BatchedSource,
    BatchLedger,
    LoadPlan,
)
from claimgraph.plans.raw_load import open_source
from claimgraph.runs.recording import Run, RunLog
from claimgraph.schema import (
    BILLING,
    CLAIM_COLUMNS,
    CLAIMS_SCHEMA,
    CODE,
    MAX_TEXT_LENGTH,
    MONTH,
    SERVICING,
)
from claimgraph.scratch import ManagedFolder, scratch_scope
from claimgraph.session import run_concurrently
from claimgraph.sources.tables import select_claim_columns
from claimgraph.sources.warehouse import Partitioning, Table, TableSize, Warehouse

BATCH_PARTITIONING = Partitioning("batch_no", "bigint")
# A servicing provider works for few billers, so clustering by billing NPI speeds up lookups on either NPI.
TYPED_CLAIMS = Table(
    "claims_typed",
    CLAIMS_SCHEMA,
    BATCH_PARTITIONING,
    cluster_by=(BILLING,),
    sort_by=(MONTH,),
    bloom_filters=(BILLING, SERVICING, CODE),
)
REJECTED_CLAIMS = Table(
    "claims_refused", f"{CLAIMS_SCHEMA}, reason string", BATCH_PARTITIONING
)
DECLARED_COLUMNS = CLAIMS_SCHEMA.replace("string", f"varchar({MAX_TEXT_LENGTH})")

# Stored inside the typed table's folder, so truncating the table also prevents resuming an earlier load.
_LOAD_PLANS_DIR = "_load_plans"


class TypedClaimsStore:
    """The typed claims table and its rejects table. Both are partitioned by batch, so commits are idempotent."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def empty(self) -> None:
        """Truncate both tables. The typed table is created if missing and otherwise keeps its definition."""
        for table in (TYPED_CLAIMS, REJECTED_CLAIMS):
            self._warehouse.truncate(table)
        self._warehouse.register(TYPED_CLAIMS, DECLARED_COLUMNS)

    @contextmanager
    def staged(
        self, validated_claims: DataFrame
    ) -> Iterator[tuple[list[ManagedFolder], dict[int, int]]]:
        """Stage claims that have ``batch_no`` and ``reason`` columns; yield the folders and reject counts per batch."""

        def stage_rejected_rows() -> tuple[ManagedFolder, dict[int, int]]:
            folder = self._warehouse.stage(
                REJECTED_CLAIMS, validated_claims.where("reason IS NOT NULL")
            )
            rejected_rows = self._warehouse.spark.read.schema(
                REJECTED_CLAIMS.stored_schema
            ).parquet(str(folder))
            return folder, dict(rejected_rows.groupBy("batch_no").count().collect())

        valid_folder, (rejected_folder, rejected_counts) = run_concurrently(
            self._warehouse.spark,
            lambda: self._warehouse.stage(
                TYPED_CLAIMS, validated_claims.where("reason IS NULL").drop("reason")
            ),
            stage_rejected_rows,
        )
        try:
            yield [rejected_folder, valid_folder], rejected_counts
        finally:
            rejected_folder.remove()
            valid_folder.remove()

    def commit(self, batch_no: int, staging_folders: list[ManagedFolder]) -> None:
        for table, folder in zip((REJECTED_CLAIMS, TYPED_CLAIMS), staging_folders):
            self._warehouse.publish(table, folder, batch_no)

    def reload(self, claims: DataFrame) -> int:
        """Truncate both tables, load ``claims`` as a single batch, and return the number of rejected rows."""
        self.empty()
        validated_claims = select_claim_columns(claims).withColumns(
            {"reason": get_rejection_reason(), "batch_no": F.lit(1)}
        )
        with self.staged(validated_claims) as (staging_folders, rejected_counts):
            self.commit(1, staging_folders)
        return rejected_counts.get(1, 0)

    def analyze(self) -> TableSize:
        return self._warehouse.analyze(TYPED_CLAIMS, DECLARED_COLUMNS)

    def rows(self) -> DataFrame:
        return self._warehouse.read(TYPED_CLAIMS).select(*CLAIM_COLUMNS)

    def refused(self) -> DataFrame:
        return self._warehouse.read(REJECTED_CLAIMS).select(*CLAIM_COLUMNS, "reason")


def load_in_batches(
    source: str,
    warehouse: Warehouse,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    resume: bool = False,
    on_progress: Callable[[dict], None] | None = None,
    log: RunLog | None = None,
) -> Run:
    """Reload the typed table from ``source``, committing ``batch_rows`` source rows at a time.

    Each group of batches is staged in parallel in the table's final layout, and each batch is then committed by moving
    its partition into the table. Committed batches survive a failure. With ``resume``, the latest load continues after
    its last committed batch with its original batch size, provided neither the source nor the table has been replaced.
    """
    store = TypedClaimsStore(warehouse)
    run_metadata = {"table": TYPED_CLAIMS.name, "source": source}
    with (log or RunLog(warehouse)).record(
        "Batched load", **run_metadata
    ) as run, scratch_scope(warehouse.spark):
        batches = BatchedSource(
            open_source(warehouse, source, TYPED_CLAIMS, REJECTED_CLAIMS)
        )
        ledger = _open_ledger(warehouse, batches, run, batch_rows, resume)
        run.metadata["batch_size"], run.row_count = (
            ledger.plan.batch_rows,
            ledger.progress["rows_loaded"],
        )
        with ledger.noting_failure():
            for batch_numbers, claims in batches.waves(
                ledger.plan.batch_rows, ledger.progress["batch_no"]
            ):
                with store.staged(claims) as (staging_folders, rejected_counts):
                    for batch_no in batch_numbers:
                        store.commit(batch_no, staging_folders)
                        ledger.note_committed(rejected_counts.get(batch_no, 0))
                        run.row_count = ledger.progress["rows_loaded"]
                        if on_progress:
                            on_progress(ledger.progress)
        run.metadata["refused_rows"] = batches.refused_rows
        run.row_count, run.disk_bytes = store.analyze()
    return run


def _open_ledger(
    warehouse: Warehouse,
    batches: BatchedSource,
    run: Run,
    batch_rows: int,
    resume: bool,
) -> BatchLedger:
    plans_dir = warehouse.location(TYPED_CLAIMS) / _LOAD_PLANS_DIR
    plan_files = (
        [path for path in plans_dir.children() if str(path).endswith(".json")]
        if resume
        else []
    )
    if plan_files:
        previous_plan = LoadPlan(**json.loads(plan_files[-1].read_text()))
        if previous_plan.fingerprint != batches.fingerprint:
            raise ValueError(
                "cannot resume: the source has changed since the load began"
            )
        ledger = BatchLedger(
            warehouse, batches.plan(run.run_id, previous_plan.batch_rows)
        )
        ledger.take_over(BatchLedger(warehouse, previous_plan))
        run.metadata["resumed_run_id"] = previous_plan.run_id
    else:
        ledger = BatchLedger(warehouse, batches.plan(run.run_id, batch_rows))
        TypedClaimsStore(warehouse).empty()
    (plans_dir / f"run-{run.run_id}.json").create_text(json.dumps(asdict(ledger.plan)))
    return ledger
