"""Ingestion jobs for landing area files and text lines, as opposed to a single clean Parquet source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.files import AnyPath
from claimgraph.schema import CLAIM_COLUMNS, CLAIMS_SCHEMA
from claimgraph.session import run_concurrently
from claimgraph.sources.landing import publish_files, verify_files
from claimgraph.sources.parquet_files import (
    FILE_CLAIMS_SCHEMA,
    read_claim_files,
    validate_files,
)
from claimgraph.sources.tsv import parse_lines
from claimgraph.sources.warehouse import Table, Warehouse

FILE_VERIFICATION_RESULTS = Table(
    "file_verdicts", "file_path string, size_bytes bigint, sha256 string, status string"
)
REJECTED_FILES = Table("files_refused", "file_path string, reason string")
SKIPPED_FILES = Table("files_skipped", "file_path string, reason string")
FILE_CLAIMS = Table("file_claims", FILE_CLAIMS_SCHEMA)
IMPORTED_CLAIMS = Table("imported_claims", f"line_id bigint, {CLAIMS_SCHEMA}")
QUARANTINED_LINES = Table(
    "lines_quarantined", "line_id bigint, line_text string, status string"
)


def verify_and_publish(
    files: DataFrame,
    manifest: DataFrame,
    verified_folder: AnyPath,
    warehouse: Warehouse,
) -> DataFrame:
    """Verify landing area files, copy the valid ones to ``verified_folder``, and return each file's status.

    Files that were not published are also recorded in ``REJECTED_FILES``, with the reason.
    """
    warehouse.replace(FILE_VERIFICATION_RESULTS, verify_files(files, manifest))
    verification_results = warehouse.read(FILE_VERIFICATION_RESULTS)
    publish_results = publish_files(files, verification_results, verified_folder)
    publish_failures = publish_results.where(
        "outcome NOT IN ('published', 'already_published')"
    )
    verification_failures = verification_results.where("status != 'ok'").selectExpr(
        "file_path", "status AS reason"
    )
    warehouse.replace(REJECTED_FILES, verification_failures.union(publish_failures))
    return verification_results


def load_valid_files(
    files: DataFrame, manifest: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Validate landing area files, record the skipped ones, and return the valid files and their claims."""
    validated_df = validate_files(files, manifest)
    skipped_df = validated_df.where("skip_reason IS NOT NULL").selectExpr(
        "file_path", "skip_reason AS reason"
    )
    warehouse.replace(SKIPPED_FILES, skipped_df)
    return validated_df.where("skip_reason IS NULL"), read_claim_files(
        files, validated_df
    )


def load_files(
    files: DataFrame, manifest: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load the claims from all valid files into one table that records each row's source."""
    _, claims = load_valid_files(files, manifest, warehouse)
    warehouse.replace(FILE_CLAIMS, claims)
    return warehouse.read(FILE_CLAIMS)


def import_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load valid lines as claims, quarantine invalid lines unchanged, and return each line's status."""
    parsed_df = parse_lines(lines)
    valid_df = parsed_df.where("status = 'ok'")
    invalid_df = parsed_df.where("status != 'ok'")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            IMPORTED_CLAIMS, valid_df.select("line_id", *CLAIM_COLUMNS)
        ),
        lambda: warehouse.replace(
            QUARANTINED_LINES, invalid_df.select("line_id", "line_text", "status")
        ),
    )
    imported_df = warehouse.read(IMPORTED_CLAIMS).withColumn("status", F.lit("ok"))
    return (
        warehouse.read(QUARANTINED_LINES)
        .drop("line_text")
        .unionByName(imported_df, allowMissingColumns=True)
    )
