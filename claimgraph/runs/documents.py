"""Parse stored JSON run documents into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.parsing import with_pushdown_barrier
from claimgraph.scratch import materialize
from claimgraph.sources.warehouse import Table, Warehouse

NUMERIC_FIELDS = {
    "wall_time_seconds": "double",
    "cpu_user_seconds": "double",
    "cpu_system_seconds": "double",
    "peak_memory_mb": "double",
    "disk_bytes": "bigint",
    "row_count": "bigint",
}

_ID_COLUMNS_DDL = "run_id bigint, suite_id bigint, stage_no int"
RUN_LOG = Table(
    "run_log",
    f"{_ID_COLUMNS_DDL}, name string, {', '.join(map(' '.join, NUMERIC_FIELDS.items()))}, error string, "
    "successful boolean, recorded_at timestamp, metadata_json string, target_table string",
)
INVALID_DOCUMENTS = Table(
    "run_documents_invalid", f"{_ID_COLUMNS_DDL}, record_json string"
)

# Read fields as variants to preserve their JSON types: "12" must not be coerced to a number, nor 12 to a string.
_VARIANT_FIELDS_DDL = ", ".join(
    f"{name} variant" for name in ("name", *NUMERIC_FIELDS, "error", "timestamp")
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_TYPE_PATTERNS = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def cast_variant(variant_expr: str, sql_type: str) -> Column:
    """Cast a variant expression to ``sql_type``, returning null if its JSON type does not match."""
    has_type = (
        f"schema_of_variant({variant_expr}) RLIKE '{_JSON_TYPE_PATTERNS[sql_type]}'"
    )
    return F.expr(f"if({has_type}, try_cast({variant_expr} AS {sql_type}), NULL)")


def parse_runs(records: DataFrame) -> DataFrame:
    """Return one typed row per valid record, i.e. a single well-formed JSON object with a string ``name``.

    Missing or mistyped numeric fields default to 0, and unknown fields are ignored. Failed runs are included; a run is
    ``successful`` only if its error is missing, null or empty. ``metadata_json`` is the serialized metadata object.
    """
    error = F.col("error").try_cast("string")
    # Parse as a map because variants cannot hold objects with duplicate keys.
    has_metadata = F.from_json("record_json", "metadata map<string, string>")[
        "metadata"
    ].isNotNull()
    metadata_json = F.get_json_object(
        F.from_json("record_json", "metadata string")["metadata"], "$"
    )
    return (
        _parse_json_objects(records)
        .where(cast_variant("name", "string").isNotNull())
        .select(
            "run_id",
            "suite_id",
            "stage_no",
            F.col("name").cast("string").alias("name"),
            *(
                F.coalesce(cast_variant(name, sql_type), F.lit(0)).alias(name)
                for name, sql_type in NUMERIC_FIELDS.items()
            ),
            error.alias("error"),
            (F.coalesce(error, F.lit("")) == "").alias("successful"),
            _parse_iso_timestamp(cast_variant("timestamp", "string")).alias(
                "recorded_at"
            ),
            F.when(has_metadata, metadata_json).otherwise("{}").alias("metadata_json"),
        )
    )


def metadata_field_sql(name: str, sql_type: str) -> str:
    """Return SQL that extracts one field from ``metadata_json``. For duplicate keys, the last value is used."""
    return f"from_json(metadata_json, '`{name}` {sql_type}').`{name}`"


def get_successful_runs(records: DataFrame) -> DataFrame:
    return (
        parse_runs(records)
        .where("successful")
        .drop("error", "successful", "recorded_at", "metadata_json")
    )


def ingest_run_log(records: DataFrame, warehouse: Warehouse) -> None:
    """Append runs that have not been ingested yet to the run log, and quarantine invalid documents."""
    for table in (RUN_LOG, INVALID_DOCUMENTS):
        warehouse.create_if_absent(table)
        records = records.join(warehouse.read(table), "run_id", "left_anti")
    target_table = cast_variant(metadata_field_sql("table", "variant"), "string")
    runs = materialize(parse_runs(records).withColumn("target_table", target_table))
    warehouse.append(INVALID_DOCUMENTS, records.join(runs, "run_id", "left_anti"))
    warehouse.append(RUN_LOG, runs)


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return all ingested runs. Invalid runs have only ``run_id`` and ``valid`` populated."""
    runs = warehouse.read(RUN_LOG).drop("suite_id", "stage_no")
    invalid_runs = warehouse.read(INVALID_DOCUMENTS).select(
        "run_id", F.lit(False).alias("valid")
    )
    return invalid_runs.unionByName(
        runs.withColumn("valid", F.lit(True)), allowMissingColumns=True
    )


def _parse_json_objects(records: DataFrame) -> DataFrame:
    """Parse the fields of documents that consist of exactly one JSON object, and drop all other documents.

    Spark's parser stops after the first value and ignores trailing content. To detect it, each document is wrapped in
    an array followed by a sentinel holding its hash. The sentinel is the second element only if nothing trails the object.
    """
    sentinel_hash = F.xxhash64("record_json")
    wrapped_json = F.concat(
        F.lit("["),
        "record_json",
        F.lit(', {"seal": '),
        sentinel_hash.cast("string"),
        F.lit("}]"),
    )
    items = F.from_json(
        wrapped_json,
        f"array<struct<{_VARIANT_FIELDS_DDL}, seal variant>>",
        _STRICT_JSON_OPTIONS,
    )
    parsed = records.withColumn("items", with_pushdown_barrier(items))
    is_single_object = (F.size("items") == 2) & (
        F.get("items", 1)["seal"].try_cast("bigint") == sentinel_hash
    )
    return (
        parsed.where(is_single_object)
        .withColumn("fields", F.get("items", 0))
        .select(*records.columns, "fields.*")
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other format."""
    date, hour_minute, second, offset = (
        F.nullif(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), F.lit(""))
        for group in range(1, 5)
    )
    time_parts = (
        F.nvl(hour_minute, F.lit("00:00")),
        F.nvl(second, F.lit(":00")),
        F.nvl(offset, F.lit("Z")),
    )
    return F.concat(date, F.lit("T"), *time_parts).try_cast("timestamp_ltz")
