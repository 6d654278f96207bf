"""Embeddings of each biller's procedure mix, built with feature hashing (Weinberger et al., 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import first_md5_byte, all_non_empty
from claimgraph.schema import BILLING, CLAIMS, CODE
from claimgraph.sources.warehouse import Table, Warehouse

EMBEDDING_DIMENSIONS = 64

PROVIDER_VECTORS = Table(
    "provider_vectors", "npi string, claims bigint, embedding array<double>"
)


def build_procedure_embeddings(
    claims: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Return each biller's total ``claims`` and an L2-normalized ``embedding`` of its claim counts by hashed code."""
    if not 1 <= dimensions <= 256:
        raise ValueError(
            "codes are hashed to one byte, which allows 1 to 256 dimensions"
        )
    # Aggregate by code first, so that each code is hashed once per biller rather than once per row.
    by_biller_and_code = claims.where(
        all_non_empty(BILLING, CODE) & (F.col(CLAIMS) > 0)
    ).groupBy(F.col(BILLING).alias("npi"), CODE)
    sparse_vectors = (
        by_biller_and_code.agg(F.sum(CLAIMS).alias("volume"))
        .groupBy("npi", (first_md5_byte(CODE) % dimensions).alias("position"))
        .agg(F.sum("volume").alias("volume"))
        .groupBy("npi")
        .agg(
            F.expr("sum(volume) AS claims"),
            F.expr("sqrt(sum(double(volume) * volume)) AS norm"),
            F.expr(
                "map_from_entries(collect_list(struct(position, volume))) AS volumes"
            ),
        )
    )
    element_exprs = ", ".join(
        f"coalesce(volumes[{position}], 0) / norm" for position in range(dimensions)
    )
    return sparse_vectors.selectExpr(
        "npi", "claims", f"array({element_exprs}) AS embedding"
    )


def store_embeddings(claims: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the provider vectors table in the warehouse and return the stored table."""
    warehouse.replace(PROVIDER_VECTORS, build_procedure_embeddings(claims))
    return warehouse.read(PROVIDER_VECTORS)
