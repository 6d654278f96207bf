"""Readers for claims sources and the tables in a data directory."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgraph.files import Location
from claimgraph.functions.keys import all_non_empty
from claimgraph.schema import CLAIM_TYPES, TABLE_SCHEMAS
from claimgraph.sources.landing import list_archived_files

_MIN_TASK_BYTES = 128 * 1024
_SPLIT_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_documents(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table whose rows are expensive to decode, repartitioning it if too small to split across all cores."""
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = Location(spark, table_path(data_dir, table_name)).size()
    num_partitions = min(size_bytes // _MIN_TASK_BYTES, parallelism)
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions > 1 and size_bytes < parallelism * _SPLIT_BYTES
        else df
    )


def claims_path(data_dir: str) -> str:
    return table_path(data_dir, "provider_claims")


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provider_claims")


def read_watchlist_npis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct NPIs on the watchlist."""
    return (
        read_table(spark, data_dir, "watchlist")
        .where(all_non_empty("npi"))
        .select("npi")
        .distinct()
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_archived_files(read_documents(spark, data_dir, "landing_files"))


def read_landing_area(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the archived landing area and its manifest."""
    return read_landed_files(spark, data_dir), read_table(
        spark, data_dir, "file_manifest"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python tasks that ``createDataFrame`` would launch."""
    return spark.tvf.inline(
        F.array(*(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows))
    )


def scan_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with its original column names and types."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"claims source not found: {path}")
    return spark.read.parquet(path)


def select_claim_columns(source_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the seven claims columns case-insensitively, normalizing their order, case and types."""
    claim_cols = []
    for name, sql_type in CLAIM_TYPES.items():
        matches = [column for column in source_df.columns if column.lower() == name]
        if len(matches) != 1:
            raise ValueError(
                f"a claims source needs exactly one column named {name}, found {len(matches)}"
            )
        claim_cols.append(F.col(matches[0]).cast(sql_type).alias(name))
    return source_df.select(*claim_cols, *extra_cols)
