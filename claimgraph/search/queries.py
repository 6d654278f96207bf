"""Query entry points that run searches on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimgraph.scratch import materialize
from claimgraph.search.context import with_provider_context
from claimgraph.search.embeddings import build_procedure_embeddings, store_embeddings
from claimgraph.search.nearest import find_approximate_neighbors, find_exact_neighbors
from claimgraph.search.text import FactSheetIndex
from claimgraph.sources.tables import read_claims, read_table, read_watchlist_npis
from claimgraph.sources.warehouse import Warehouse


def provider_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each biller's procedure mix as a unit vector and return the stored table."""
    return store_embeddings(read_claims(spark, data_dir), Warehouse.temporary(spark))


def vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten billers with the most similar procedure mix to each watchlist provider."""
    return _find_watchlist_neighbors(spark, data_dir, k=10)


def similar_providers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbors for every biller."""
    vectors = materialize(build_procedure_embeddings(read_claims(spark, data_dir)))
    return find_approximate_neighbors(vectors, k=5).toDF(
        "npi", "rank", "similar_npi", "score"
    )


def retrieve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of each watchlist provider, each with a one-line summary for LLM context."""
    return with_provider_context(
        _find_watchlist_neighbors(spark, data_dir, k=5).drop("score"),
        read_claims(spark, data_dir),
    )


def provider_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant provider fact sheets for each investigator question."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("provider_claims", "procedure_catalog", "review_glossary")
    )
    return FactSheetIndex(*tables).search(
        read_table(spark, data_dir, "review_questions")
    )


def _find_watchlist_neighbors(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    vectors = materialize(build_procedure_embeddings(read_claims(spark, data_dir)))
    return find_exact_neighbors(
        vectors.join(read_watchlist_npis(spark, data_dir), "npi", "left_semi"),
        vectors,
        k,
    )
