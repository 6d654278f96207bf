import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimgraph.cli import main
from claimgraph.definitions import get_all_queries
from claimgraph.schema import TABLE_SCHEMAS
from tests.support import (
    make_arrow_table,
    make_claim,
    to_parquet_bytes,
    sha256,
    read_table_rows,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_command


def test_load_build_lookup_merge_and_report_commands(run, awkward_dir, tmp_path):
    source = f"{awkward_dir}/provider_claims.parquet"
    warehouse_dir = tmp_path / "store"
    assert "total_paid: double" in run("profile", source)
    assert json.loads(run("load", source, warehouse_dir))["row_count"] == len(
        read_table_rows(awkward_dir)
    )
    assert (
        json.loads(run("load-batched", source, warehouse_dir, "--batch-rows", 2000))[
            "metadata"
        ]["batch_size"]
        == 2000
    )
    assert "provider_nodes" in run("build-graph", warehouse_dir)
    assert run("lookup", warehouse_dir, "billing", "rich").count("|rich") == 26
    assert "|procedures|" in run(
        "neighbors", warehouse_dir, "billing", "rich", "--from-month", "2021"
    )
    assert "referrals_in" in run(
        "answer", f"{awkward_dir}/lookup_requests.parquet", warehouse_dir
    )
    run("merge-feed", f"{awkward_dir}/claim_feed.parquet", warehouse_dir)
    run("compact", warehouse_dir)
    assert (
        "C-new"
        in pq.read_table(warehouse_dir / "graph_procedures")["hcpcs_code"].to_pylist()
    )
    assert "self_referral" in run("check-graph", warehouse_dir)
    assert "complete" in run("progress", warehouse_dir)
    assert "Graph build" in run("runs", warehouse_dir)
    assert "graph_referred_to" in run("disk-usage", warehouse_dir)


def test_verify_and_ingest_landing_directory(run, tmp_path):
    content = to_parquet_bytes(make_arrow_table([make_claim("A", "B")]))
    (landing_dir := tmp_path / "landing").mkdir()
    (landing_dir / "one.parquet").write_bytes(content)
    manifest = tmp_path / "manifest.parquet"
    pq.write_table(
        make_arrow_table(
            [("one.parquet", sha256(content))], TABLE_SCHEMAS["file_manifest"]
        ),
        manifest,
    )
    assert "one.parquet" in run("describe-files", landing_dir)
    run("verify", landing_dir, manifest, tmp_path / "verified", tmp_path / "store")
    assert "one.parquet" in run(
        "load-files", tmp_path / "verified", manifest, tmp_path / "store"
    )
    assert (
        json.loads(run("release", landing_dir, manifest, tmp_path / "store"))[
            "graph_referred_to"
        ]
        == 1
    )


def test_text_stream_and_query_commands(run, awkward_dir, tmp_path):
    source = f"{awkward_dir}/provider_claims.parquet"
    run("export-tsv", source, tmp_path / "export")
    assert "bad_number" in run(
        "import-tsv", f"{awkward_dir}/copy_lines.parquet", tmp_path / "store"
    )
    assert "Provider rich." in run("search", awkward_dir, "rich")
    assert "bad_billing" in run("repair", source, tmp_path / "store")
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        pq.read_table(f"{awkward_dir}/claim_feed.parquet"),
        tmp_path / "inbox/feed.parquet",
    )
    run(
        "stream",
        tmp_path / "inbox",
        tmp_path / "store",
        "watchlist-alerts",
        "--against",
        f"{awkward_dir}/watchlist.parquet",
    )
    assert pq.read_table(tmp_path / "store/watchlist_alerts").num_rows
    run("query", awkward_dir, "top_referral_pairs", "--output", tmp_path / "top")
    assert pq.read_table(tmp_path / "top").num_rows == 20


def test_failures_exit_with_status_1(run, tmp_path):
    run("load", tmp_path / "absent", tmp_path / "store", status=1)
    run("load-batched", tmp_path / "absent", tmp_path / "store", status=1)
    run("load-database", tmp_path / "absent", tmp_path / "store", status=1)
    run("build-graph", tmp_path / "store", status=1)
    run(
        "release",
        tmp_path / "absent",
        tmp_path / "absent",
        tmp_path / "store",
        status=1,
    )
    assert [path.name for path in (tmp_path / "store").iterdir()] == ["run_documents"]


def test_catalog_documents_every_query():
    catalog = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert all(
        f"| `{name}` | {query.__doc__} |" in catalog
        for name, query in get_all_queries().items()
    )
