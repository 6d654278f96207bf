"""Tests for verifying, publishing, describing and loading landing files from an archive table or a directory."""

import io

import pytest
from pyspark import TaskContext

from claimgraph.plans import file_loads
from claimgraph.runs.documents import parse_runs
from claimgraph.schema import TABLE_SCHEMAS
from claimgraph.scratch import materialize
from claimgraph.sources import landing, parquet_files
from tests.awkward import EDGE_CASE_PAYMENTS, EDGE_CASE_TEXTS, make_landing_area
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_claim,
    make_df,
    to_parquet_bytes,
    sha256,
)

CLAIMS = [make_claim(text, "S") for text in EDGE_CASE_TEXTS] + [
    make_claim("B", "B", paid=paid) for paid in EDGE_CASE_PAYMENTS[:11]
]
FILES, MANIFEST = make_landing_area(CLAIMS)
EXPECTED_CLAIMS_BY_FILE = {
    path: [] if "no-rows" in path else CLAIMS[20:] if "extra" in path else CLAIMS
    for path in FILES
    if "good" in path
}


def build_archive_df(spark, files):
    return landing.list_archived_files(
        make_df(spark, list(files.items()), TABLE_SCHEMAS["landing_files"])
    )


def build_manifest_df(spark, files):
    return make_df(
        spark,
        [(path, sha256(content)) for path, content in files.items()],
        TABLE_SCHEMAS["file_manifest"],
    )


def read_directory_files(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def folder(tmp_path):
    for path, content in FILES.items():
        target = tmp_path / "landing area" / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    return tmp_path / "landing area"


@pytest.fixture(params=["archive", "folder"])
def files(request, spark, folder):
    return (
        landing.list_folder_files(spark, folder)
        if request.param == "folder"
        else build_archive_df(spark, FILES)
    )


@pytest.fixture
def manifest(spark):
    return make_df(spark, MANIFEST, TABLE_SCHEMAS["file_manifest"])


def test_only_verified_files_are_published(files, manifest, warehouse, tmp_path):
    verification_df = file_loads.verify_and_publish(
        files, manifest, tmp_path / "verified", warehouse
    )
    rejected = {
        "r3/changed.parquet": "mismatch",
        "r3/unlisted.parquet.partial": "unlisted",
        "r3/missing.parquet": "missing",
    }
    expected = [
        (path, len(content), sha256(content), rejected.get(path, "ok"))
        for path, content in FILES.items()
    ]
    assert_same_rows(
        verification_df, [*expected, ("r3/missing.parquet", None, None, "missing")]
    )
    assert read_directory_files(tmp_path / "verified") == {
        path: content for path, content in FILES.items() if path not in rejected
    }
    assert_same_rows(warehouse.read(file_loads.REJECTED_FILES), rejected.items())


def test_republishing_rewrites_only_corrupted_files(files, manifest, tmp_path):
    verification_df = landing.verify_files(files, manifest)
    landing.publish_files(files, verification_df, tmp_path / "verified")
    (tmp_path / "verified/r2/note.txt").write_bytes(b"tampered")
    outcomes_df = landing.publish_files(files, verification_df, tmp_path / "verified")
    assert_same_rows(
        outcomes_df.where("outcome != 'already_published'"),
        [("r2/note.txt", "published")],
    )
    assert (tmp_path / "verified/r2/note.txt").read_bytes() == FILES["r2/note.txt"]


def test_file_modified_after_verification_is_not_published(
    spark, folder, manifest, tmp_path
):
    files_df = landing.list_folder_files(spark, folder)
    verification_df = materialize(landing.verify_files(files_df, manifest))
    (folder / "r2/note.txt").write_bytes(b"swapped")
    assert (
        dict(
            landing.publish_files(
                files_df, verification_df, tmp_path / "verified"
            ).collect()
        )["r2/note.txt"]
        == "changed"
    )
    assert b"swapped" not in read_directory_files(tmp_path / "verified").values()


def test_rejects_path_traversal(spark, warehouse, tmp_path):
    files = {"../escaped": b"x"}
    file_loads.verify_and_publish(
        build_archive_df(spark, files),
        build_manifest_df(spark, files),
        tmp_path / "verified",
        warehouse,
    )
    assert not (tmp_path / "escaped").exists()
    assert_same_rows(
        warehouse.read(file_loads.REJECTED_FILES), [("../escaped", "unsafe_path")]
    )


def test_describe_files_reads_footer_metadata(files):
    metadata = {
        row.file_path: row for row in parquet_files.describe_files(files).collect()
    }
    assert {path: row.size_bytes for path, row in metadata.items()} == {
        path: len(FILES[path]) for path in FILES
    }
    assert {path for path, row in metadata.items() if not row.readable} == {
        "r2/cut.parquet",
        "r2/empty.parquet",
        "r2/note.txt",
    }
    assert metadata["r2/empty.parquet"][3:] == (None, None, None, None)
    assert metadata["r2/damaged.parquet"][3:6] == (25, 7, 7)
    assert metadata["good-no-rows.parquet"].row_count == 0
    assert metadata["r1/deep/_good-upper.bin"].schema_text.startswith(
        "TOTAL_PAID:double,TOTAL_CLAIMS:bigint,"
    )
    assert "total_claims:int," in metadata["r2/mistyped.parquet"].schema_text
    assert metadata["r2/good-extra.parquet"].column_count == 8


def test_storage_error_is_not_treated_as_file_corruption(spark, monkeypatch):
    class FailingStream(io.BytesIO):
        def read(self, size):
            raise OSError("connection reset")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="could not read from storage"
    ):
        patch.setattr(parquet_files, "open_content", FailingStream)
        parquet_files.describe_files(build_archive_df(spark, FILES)).collect()


def test_loads_valid_files_and_records_skipped_files(files, manifest, warehouse):
    loaded_df = file_loads.load_files(files, manifest, warehouse)
    assert_same_rows(
        loaded_df,
        [
            (path, row_no, *row)
            for path, rows in EXPECTED_CLAIMS_BY_FILE.items()
            for row_no, row in enumerate(rows)
        ],
    )
    assert dict(warehouse.read(file_loads.SKIPPED_FILES).collect()) == {
        "r2/lacking.parquet": "missing_column: hcpcs_code",
        "r2/mistyped.parquet": "wrong_type: total_claims",
        "r2/twice.parquet": "ambiguous_column: hcpcs_code",
        **dict.fromkeys(
            ["r2/damaged.parquet", "r2/cut.parquet", "r2/empty.parquet", "r2/note.txt"],
            "unreadable",
        ),
        "r3/changed.parquet": "mismatch",
        "r3/unlisted.parquet.partial": "unlisted",
        "r3/missing.parquet": "missing",
    }


def test_preview_spans_row_groups(files, manifest):
    preview_df = parquet_files.read_claim_files(
        files, parquet_files.validate_files(files, manifest), first_rows=10
    )
    assert_same_rows(
        preview_df,
        [
            (path, row_no, *row)
            for path, rows in EXPECTED_CLAIMS_BY_FILE.items()
            for row_no, row in enumerate(rows[:10])
        ],
    )


def test_large_file_is_validated_by_multiple_tasks(spark, tmp_path, monkeypatch):
    files = {
        "large.parquet": to_parquet_bytes(make_arrow_table(CLAIMS), row_group_size=2)
    }
    (tmp_path / "large.parquet").write_bytes(files["large.parquet"])
    marker_dir = tmp_path.with_name(f"{tmp_path.name}-notes")
    marker_dir.mkdir()

    def record_task(content, groups):
        (marker_dir / f"{TaskContext.get().partitionId()}-{groups}").touch()
        return {}

    monkeypatch.setattr(parquet_files, "_vet_groups", record_task)
    assert (
        parquet_files.validate_files(
            landing.list_folder_files(spark, tmp_path), build_manifest_df(spark, files)
        )
        .first()
        .row_groups
        == 13
    )
    partition_ids, row_groups = zip(
        *(path.name.split("-") for path in marker_dir.iterdir())
    )
    assert len(set(partition_ids)) > 1 and sorted(row_groups) == sorted(
        f"[{group}]" for group in range(13)
    )
