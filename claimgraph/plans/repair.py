"""Normalize malformed NPIs, codes and months to a canonical format. Only formatting is fixed; no value is imputed."""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.months import is_valid_month
from claimgraph.functions.parsing import with_pushdown_barrier
from claimgraph.schema import (
    BILLING,
    CLAIMS_SCHEMA,
    CODE,
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    MONTH,
    SERVICING,
)
from claimgraph.scratch import materialize, scratch_scope
from claimgraph.sources.warehouse import Table, Warehouse

REPAIRED_CLAIMS = Table("claims_repaired", f"{CLAIMS_SCHEMA}, status string")
QUARANTINED_CLAIMS = Table("claims_quarantined", f"{CLAIMS_SCHEMA}, status string")

_NPI = r"\A[0-9A-Z]{10}\z"
_CODE = r"\A[0-9A-Z]{5}\z"


def repair_and_store_claims(claims: DataFrame, warehouse: Warehouse) -> None:
    """Write ``clean`` and ``repaired`` claims, and quarantine the rest unchanged with their first validation error.

    Nearly all rows are already valid; these skip the repair step and are written directly.
    """
    with scratch_scope(warehouse.spark):
        repair_results = materialize(
            _repair_invalid_rows(claims.where(_first_validation_error().isNotNull()))
        )
        clean_claims = claims.where(_first_validation_error().isNull()).withColumn(
            "status", F.lit("clean")
        )
        warehouse.replace(
            REPAIRED_CLAIMS,
            clean_claims.unionByName(repair_results.where("status = 'repaired'")),
        )
        warehouse.replace(
            QUARANTINED_CLAIMS, repair_results.where("status != 'repaired'")
        )


def read_repair_results(warehouse: Warehouse) -> DataFrame:
    """Return the union of the repaired and quarantined tables, with one row per source row."""
    return warehouse.read(REPAIRED_CLAIMS).union(warehouse.read(QUARANTINED_CLAIMS))


def _first_validation_error(prefix: str = "") -> Column:
    """Return the error status of the first invalid key column under ``prefix``, or null if all are valid."""

    def is_invalid(column: str, pattern: str) -> Column:
        return F.isnull(prefix + column) | ~F.col(prefix + column).rlike(pattern)

    return (
        F.when(is_invalid(BILLING, _NPI), "bad_billing")
        .when(
            F.isnotnull(prefix + SERVICING) & is_invalid(SERVICING, _NPI),
            "bad_servicing",
        )
        .when(is_invalid(CODE, _CODE), "bad_code")
        .when(~is_valid_month(prefix + MONTH), "bad_month")
    )


def _repair_invalid_rows(invalid_rows: DataFrame) -> DataFrame:
    key_exprs = {column: _normalize_text(column) for column in KEY_COLUMNS}
    for npi_column in (BILLING, SERVICING):
        key_exprs[npi_column] = F.regexp_replace(key_exprs[npi_column], r"\.0\z", "")
    year_first = F.regexp_replace(
        key_exprs[MONTH], r"\A([0-9]{2})/([0-9]{4})\z", "$2-$1"
    )
    key_exprs[MONTH] = F.regexp_replace(
        year_first, r"(?s)\A([0-9]{4}-[0-9]{2})-[0-9]{2}.*", "$1"
    )

    normalized = invalid_rows.withColumn(
        "new",
        with_pushdown_barrier(
            F.struct(*(expr.alias(name) for name, expr in key_exprs.items()))
        ),
    )
    validated = normalized.withColumn(
        "status", F.coalesce(_first_validation_error("new."), F.lit("repaired"))
    )
    output_exprs = (
        f"if(status = 'repaired', new.{name}, {name}) AS {name}" for name in KEY_COLUMNS
    )
    return validated.selectExpr(*output_exprs, *MEASURE_COLUMNS, "status")


def _normalize_text(column: str) -> Column:
    """Apply NFKC, trim spaces, tabs and quotes, and uppercase ASCII; empty strings and null markers become null."""
    trimmed = F.btrim(F.arrow_udf(_normalize_nfkc, "string")(column), F.lit(' \t"'))
    upper = F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(~upper.isin("", r"\N"), upper)


def _normalize_nfkc(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unicodedata.normalize("NFKC", text) for text in texts.to_pylist()],
        pa.string(),
    )
