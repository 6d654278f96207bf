"""Reports on the batch ledger, which logs every batch of a load. Entries may be duplicated, late or missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.numbers import ratio_or_zero
from claimgraph.operators.quantiles import exact_quantiles
from claimgraph.operators.running import with_preceding_sums
from claimgraph.runs.documents import parse_runs
from claimgraph.scratch import materialize

ENTRY_KEY_COLUMNS = ["run_id", "batch_no"]


def with_batch_metrics(entries: DataFrame) -> DataFrame:
    """Add ``committed_rows`` and ``seconds`` columns to the ledger entries.

    Seconds are cast to decimal so that their sum does not depend on row order.
    """
    metric_columns = {
        "committed_rows": F.when(F.col("failed"), 0).otherwise(F.col("batch_rows")),
        "seconds": F.coalesce(
            F.col("batch_seconds").try_cast("decimal(27,15)"), F.lit(0)
        ),
    }
    return entries.withColumns(metric_columns)


def percent_complete() -> Column:
    return F.bround(
        ratio_or_zero(F.col("rows_loaded") * 100.0, F.col("total_rows")), 2
    ).alias("pct_complete")


def load_status() -> Column:
    is_complete = F.col("rows_loaded") >= F.col("total_rows")
    return (
        F.when(F.col("failed"), "error")
        .when(is_complete, "complete")
        .otherwise("running")
        .alias("status")
    )


def progress(ledger: DataFrame) -> DataFrame:
    """Return the cumulative progress of each load after each batch."""
    sum_columns = {
        "rows_before": F.col("committed_rows"),
        "time_before": F.col("seconds"),
    }
    running_totals = with_preceding_sums(
        with_batch_metrics(ledger.dropDuplicates(ENTRY_KEY_COLUMNS)),
        ["run_id"],
        ["batch_no"],
        **sum_columns
    )
    elapsed = F.col("time_before") + F.col("seconds")
    return running_totals.withColumn(
        "rows_loaded", F.col("rows_before") + F.col("committed_rows")
    ).select(
        "run_id",
        "batch_no",
        "rows_loaded",
        "total_rows",
        F.bround(elapsed, 1).cast("double").alias("elapsed_seconds"),
        F.bround(ratio_or_zero(F.col("rows_loaded"), elapsed))
        .try_cast("bigint")
        .alias("rows_per_second"),
        percent_complete(),
        load_status(),
    )


def find_stalled_batches(
    ledger: DataFrame, factor: int = 10, min_batches: int = 5
) -> DataFrame:
    """Return batches that took more than ``factor`` times their load's median duration, with the excess time."""
    durations = materialize(
        ledger.dropDuplicates(ENTRY_KEY_COLUMNS)
        .where("batch_seconds > 0")
        .select("run_id", "batch_no", "batch_seconds")
    )
    medians = exact_quantiles(
        durations, ["run_id"], "batch_seconds", {"median_seconds": 0.5}, "timed_batches"
    )
    return (
        durations.join(
            materialize(medians.where(F.col("timed_batches") >= min_batches)), "run_id"
        )
        .where(F.col("batch_seconds") > F.col("median_seconds") * factor)
        .selectExpr(
            *durations.columns,
            "median_seconds",
            "batch_seconds - median_seconds AS lost_seconds"
        )
    )


def reconcile_loads(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile each load's committed row count with its source and run record, and find the batch to resume from."""
    # Each entry also emits the next batch number and batch 1 as candidates. Resume from the first uncommitted one.
    candidates = ledger.selectExpr(
        "*",
        "stack(3, batch_no, true, batch_no + 1, false, 1L, false) AS (number, is_entry)",
    )
    batch_states = candidates.groupBy("run_id", "number").agg(
        F.expr("max(if(is_entry, total_rows, NULL)) AS total_rows"),
        F.expr("max(if(is_entry AND NOT failed, batch_rows, NULL)) AS committed_rows"),
        F.expr("bool_or(is_entry AND failed) AS failed"),
        F.expr("bool_or(is_entry) AS is_entry"),
    )
    loads = batch_states.groupBy("run_id").agg(
        F.expr("max_by(total_rows, if(is_entry, number, NULL)) AS total_rows"),
        F.expr("coalesce(sum(committed_rows), 0) AS rows_loaded"),
        F.expr("bool_or(failed) AS failed"),
        F.expr(
            "min(if(number >= 1 AND (failed OR NOT is_entry), number, NULL)) AS first_open"
        ),
    )
    status = (
        F.when(F.col("failed"), "error")
        .when(F.expr("rows_loaded = total_rows"), "complete")
        .otherwise("incomplete")
    )
    recorded_counts = parse_runs(records).selectExpr(
        "run_id", "row_count AS recorded_rows"
    )
    return loads.join(recorded_counts, "run_id", "left").select(
        "run_id",
        "total_rows",
        "rows_loaded",
        status.alias("status"),
        F.when(status != "complete", F.col("first_open")).alias("resume_batch"),
        "recorded_rows",
        F.expr("recorded_rows = rows_loaded AS record_agrees"),
    )
