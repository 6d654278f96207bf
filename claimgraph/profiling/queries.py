"""Profiling queries over a data folder."""

import sys

from pyspark.sql import DataFrame, SparkSession
from claimgraph.sources.parquet_files import (
    describe_files,
    read_claim_files,
    validate_files,
)
from claimgraph.sources.tables import (
    claims_path,
    read_claims,
    read_landed_files,
    read_landing_area,
    scan_source,
)

PREVIEW_ROWS = 10


def parquet_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's size, row count, row groups and schema, to detect corruption and schema drift."""
    return describe_files(read_landed_files(spark, data_dir))


def preview_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten claims of each landing file that passes validation."""
    files, manifest = read_landing_area(spark, data_dir)
    return read_claim_files(files, validate_files(files, manifest), PREVIEW_ROWS)
