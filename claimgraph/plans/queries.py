"""Query entry points that run the load jobs against a data directory.

Each query runs its job in a temporary warehouse and reads the result back from there. To persist the tables, run the
job directly or through the CLI against your own warehouse. Database loads are the exception: if the session is
configured with a database, they reload their tables in it.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgraph.graph.model import GRAPH_COUNT_COLUMNS
from claimgraph.operators.lookup import find_requested_claims
from claimgraph.plans import (
    feed_merge,
    file_loads,
    release,
    repair,
    review,
    serving,
    typed_load,
)
from claimgraph.schema import CLAIM_COLUMNS
from claimgraph.scratch import materialize, create_scratch_folder
from claimgraph.sources import tsv
from claimgraph.sources.database import DatabaseTable, open_database
from claimgraph.sources.tables import (
    select_claim_columns,
    claims_path,
    create_literal_df,
    read_claims,
    read_documents,
    read_landing_area,
    read_table,
    scan_source,
)
from claimgraph.sources.warehouse import Warehouse


def scan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claims source as published, raising an error if it is missing."""
    return scan_source(spark, claims_path(data_dir))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claims source with the seven standard column names, regardless of their case and order in the file."""
    return select_claim_columns(scan_claims(spark, data_dir))


def verify_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each landing file against its expected SHA-256 checksum, and publish those that match."""
    warehouse = Warehouse.temporary(spark)
    return file_loads.verify_and_publish(
        *read_landing_area(spark, data_dir), warehouse.root / "verified", warehouse
    )


def load_verified_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the claims from all intact, well-formed landing files into one table."""
    return file_loads.load_files(
        *read_landing_area(spark, data_dir), Warehouse.temporary(spark)
    )


def lookup_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims that match each lookup request."""
    return find_requested_claims(
        read_claims(spark, data_dir), read_table(spark, data_dir, "lookup_requests")
    )


def load_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the typed table in one pass, quarantining rows that do not fit its schema."""
    store = typed_load.TypedClaimsStore(Warehouse.temporary(spark))
    store.reload(scan_claims(spark, data_dir))
    return store.rows()


def ingest_claims_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the typed table in resumable batches."""
    warehouse = Warehouse.temporary(spark)
    typed_load.load_in_batches(claims_path(data_dir), warehouse)
    return typed_load.TypedClaimsStore(warehouse).rows()


def repair_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize malformed NPIs, codes and months, and quarantine the claims that cannot be repaired."""
    warehouse = Warehouse.temporary(spark)
    repair.repair_and_store_claims(read_claims(spark, data_dir), warehouse)
    return repair.read_repair_results(warehouse)


def export_claims_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the claims as TSV, and read the export back."""
    export_dir = str(create_scratch_folder(spark, "export"))
    tsv.write_tsv(read_claims(spark, data_dir), export_dir)
    return tsv.read_tsv(spark, export_dir)


def import_claims_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import TSV lines, quarantining those that a bulk loader would reject."""
    return file_loads.import_lines(
        read_documents(spark, data_dir, "copy_lines"), Warehouse.temporary(spark)
    )


def serve_stored_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed claims and graph tables, then serve each lookup request from them."""
    warehouse = Warehouse.temporary(spark)
    serving.build_serving_tables(claims_path(data_dir), warehouse)
    return serving.serve_lookup_requests(
        read_table(spark, data_dir, "lookup_requests"), warehouse
    )


def ingest_release_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify and load an entire landing area, and return the load counts for each table."""
    counts = release.ingest_release(
        *read_landing_area(spark, data_dir), Warehouse.temporary(spark)
    )
    return spark.tvf.explode(_build_count_map(counts)).toDF("item", "item_count")


def claim_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which claims merging the feed would add or restate."""
    return feed_merge.classify_feed_changes(
        read_claims(spark, data_dir), read_table(spark, data_dir, "claim_feed")
    )


def upsert_claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published claims and upsert the feed into them."""
    warehouse = Warehouse.temporary(spark)
    feed_merge.initialize_current_claims(read_claims(spark, data_dir), warehouse)
    feed_merge.merge_feed(read_table(spark, data_dir, "claim_feed"), warehouse)
    return warehouse.read(feed_merge.CURRENT_CLAIMS).select(*CLAIM_COLUMNS, "record_id")


def provider_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's spending, degrees, rings, community and most similar provider from the raw source."""
    return review.build_review_table(claims_path(data_dir), Warehouse.temporary(spark))


def _build_count_map(counts: dict[str, int]) -> Column:
    return F.create_map(*map(F.lit, chain(*counts.items()))).cast("map<string, bigint>")
