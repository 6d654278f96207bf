"""Tests for loads, exports and merges, covering reruns, failures and recovery."""

import json

import pyarrow.parquet as pq
import pytest

from claimgraph.graph.model import PropertyGraph
from claimgraph.plans import feed_merge, queries, typed_load
from claimgraph.schema import CLAIM_COLUMNS
from claimgraph.sources import tsv
from claimgraph.sources.database import DatabaseTable, embedded_database
from claimgraph.sources.tables import read_claims, read_table
from claimgraph.sources.warehouse import Partitioning, Table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_claim,
    make_df,
    get_local_table_path,
    rows_scanned,
)

VALID_CLAIMS = [
    make_claim(f"B{i % 7}", [None, "", "😀" * 10][i % 3], claims=i % 20)
    for i in range(45)
]
OVERLENGTH_CLAIMS = [
    make_claim("12345678901"),
    make_claim("B", month="2024-01-01 00:00:00"),
]


class SimulatedJobFailure(Exception):
    pass


@pytest.fixture
def source(tmp_path):
    """Write three Parquet files (one empty) with uppercase column names in reverse order."""
    table = make_arrow_table(
        [*VALID_CLAIMS[:12], *OVERLENGTH_CLAIMS, *VALID_CLAIMS[12:]]
    ).select(CLAIM_COLUMNS[::-1])
    table = table.rename_columns([name.upper() for name in table.column_names])
    (tmp_path / "the source").mkdir()
    for name, part in (("a 1", table[:30]), ("b", table[:0]), ("c", table[30:])):
        pq.write_table(
            part, tmp_path / "the source" / f"{name}.parquet", row_group_size=8
        )
    return str(tmp_path / "the source")


@pytest.fixture
def database(spark):
    with embedded_database(spark) as connection:
        yield DatabaseTable(spark, connection, "claims")


def inject_failure_after_calls(monkeypatch, target, method_name, num_calls):
    """Patch ``method_name`` to run normally, then raise ``SimulatedJobFailure`` after call number ``num_calls``."""
    original = getattr(target, method_name)
    results = []

    def wrapper(*args):
        result = original(*args)
        results.append(result)
        if len(results) == num_calls:
            raise SimulatedJobFailure
        return result

    monkeypatch.setattr(target, method_name, wrapper)


def test_more_batches_do_not_scan_more_rows(spark, sample_dir, warehouse):
    scan_counts = []
    for batch_rows in (50_000, 2000):
        with rows_scanned(spark) as get_scan_count:
            typed_load.load_in_batches(
                f"{sample_dir}/provider_claims.parquet", warehouse, batch_rows
            )
            scan_counts.append(get_scan_count())
    assert 50_000 <= scan_counts[1] <= scan_counts[0]


def test_resume_fails_when_source_has_changed(source, warehouse):
    typed_load.load_in_batches(source, warehouse)
    pq.write_table(pq.read_table(f"{source}/c.parquet"), f"{source}/d.parquet")
    with pytest.raises(ValueError, match="source has changed"):
        typed_load.load_in_batches(source, warehouse, resume=True)


def test_tsv_export_writes_one_line_per_row_and_overwrites_output(spark, tmp_path):
    rows = [
        ("007", None, "", "a\tb\\n", 3, None, 0.1),
        ("\\\\N", "\\134", "\\", "\r\n", -1, 0, 1e-7),
    ]
    tsv.write_tsv(make_df(spark, VALID_CLAIMS), str(tmp_path / "out"))
    tsv.write_tsv(make_df(spark, rows), str(tmp_path / "out"))
    lines = [
        line
        for path in (tmp_path / "out").glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert len(lines) == 2
    assert "\t".join(["007", r"\N", "", r"a\tb\\n", "3", r"\N", "0.1"]) in lines
    assert_same_rows(tsv.read_tsv(spark, str(tmp_path / "out")), rows)


def test_merge_writes_only_latest_records_and_compaction_rewrites_only_their_partition(
    spark, awkward_dir, warehouse
):
    feed_merge.initialize_current_claims(read_claims(spark, awkward_dir), warehouse)
    table_path = get_local_table_path(warehouse, feed_merge.CURRENT_CLAIMS)
    initial_files = set(table_path.rglob("part-*"))
    feed_df = read_table(spark, awkward_dir, "claim_feed").where(
        "claim_from_month = '2023-05'"
    )
    feed_merge.merge_feed(feed_df, warehouse)
    merged_files = set(table_path.rglob("part-*"))
    rows = warehouse.read(feed_merge.CURRENT_CLAIMS).collect()
    assert merged_files > initial_files
    assert (
        sum(pq.read_metadata(path).num_rows for path in merged_files - initial_files)
        == feed_merge.get_latest_records(feed_df).count()
    )

    warehouse.compact(feed_merge.CURRENT_CLAIMS)
    assert {
        path.parent.name for path in merged_files ^ set(table_path.rglob("part-*"))
    } == {"quarter=2023Q2"}
    assert_same_rows(spark.read.parquet(str(table_path)).drop("quarter"), rows)


def test_upserts_replace_all_rows_per_key_and_compact_when_deltas_exceed_base_table(
    spark, warehouse
):
    table, expected = (
        Table(
            "notes",
            "key string, value bigint",
            Partitioning.by_hash("key", 2),
            keys=("key",),
        ),
        [],
    )
    warehouse.create_if_absent(table)
    for changes in (
        [("a", 1), ("a", 1), (None, 2)],
        [(None, 3), ("b", 4)],
        [],
        [("a", 5)],
        [("b", 6), ("b", 7)],
    ):
        warehouse.upsert(table, make_df(spark, changes, table.columns))
        expected = [row for row in expected if row[0] not in dict(changes)] + changes
        assert_same_rows(warehouse.read(table), expected)
    assert_same_rows(
        spark.read.parquet(str(warehouse.location(table))).drop("bucket"),
        [("a", 5), (None, 3), ("b", 4)],
    )


def test_next_merge_recovers_from_compaction_failure_during_partition_overwrite(
    spark, awkward_dir, warehouse, monkeypatch
):
    feed_df = read_table(spark, awkward_dir, "claim_feed")
    feed_merge.initialize_current_claims(read_claims(spark, awkward_dir), warehouse)
    original_overwrite = warehouse.overwrite_partitions

    def overwrite_partially_and_fail(table, df):
        original_overwrite(table, df.limit(5))
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(warehouse, "overwrite_partitions", overwrite_partially_and_fail)
        feed_merge.merge_feed(feed_df, warehouse)
        warehouse.compact(feed_merge.CURRENT_CLAIMS)
    feed_merge.merge_feed(feed_df, warehouse)
    expected_df = queries.upsert_claim_feed(spark, awkward_dir)
    assert_same_rows(
        warehouse.read(feed_merge.CURRENT_CLAIMS).select(expected_df.columns),
        expected_df,
    )
