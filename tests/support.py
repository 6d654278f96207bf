"""Test helpers for building small tables and comparing results."""

import hashlib
import math
import uuid
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from claimgraph.schema import CLAIM_COLUMNS, CLAIMS_SCHEMA, TABLE_SCHEMAS
from claimgraph.session import MAX_GROUP_ROWS_KEY

# Force small tables through the large-scale code paths: disable broadcast joins and treat most groups as hot keys.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    MAX_GROUP_ROWS_KEY: "4",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_claim(
    billing_npi,
    servicing_npi=None,
    code="C1",
    month="2024-01",
    people=10,
    claims=20,
    paid=100.0,
):
    return (billing_npi, servicing_npi, code, month, people, claims, paid)


def make_arrow_table(rows, ddl=CLAIMS_SCHEMA):
    schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, ddl.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, rows, ddl=CLAIMS_SCHEMA):
    return (
        spark.createDataFrame(make_arrow_table(rows, ddl), ddl)
        if rows
        else spark.createDataFrame([], ddl)
    )


def generate_claims(spark, num_billers):
    """Generate synthetic claims with distinct keys and amounts, one per billing provider per month for 60 months."""
    month_expr = "format_string('%d-%02d', 2020 + id % 60 DIV 12, id % 12 + 1)"
    column_exprs = (
        "concat('B', id DIV 60)",
        "concat('S', id DIV 60)",
        "'C1'",
        month_expr,
        "10L",
        "20L",
        "double(id + 1)",
    )
    return (
        spark.range(60 * num_billers, numPartitions=2)
        .selectExpr(*column_exprs)
        .toDF(*CLAIM_COLUMNS)
    )


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_table_rows(data_dir, name="provider_claims"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def get_labels(data_dir):
    labels = {}
    for _, npi, _, label in read_table_rows(data_dir, "review_outcomes"):
        if npi and label is not None:
            labels[npi] = max(label, labels.get(npi, 0))
    return labels


def to_parquet_bytes(table, **options):
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, **options)
    return sink.getvalue().to_pybytes()


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def amount_of(paid):
    if paid is None or not abs(paid) < 1e16:
        return None
    return Decimal(repr(paid)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def run_duckdb_query(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def get_physical_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def stage_metrics(spark):
    """Yield a function that returns a metric, such as ``shuffleWriteBytes``, for each stage run in the block so far."""
    context = spark.sparkContext._jsc.sc()
    spark.sparkContext.setJobGroup(job_group := uuid.uuid4().hex, "measuring stages")

    def get_metric_values(metric):
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return [
            getattr(context.statusStore().lastStageAttempt(stage_id), metric)()
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]

    try:
        yield get_metric_values
    finally:
        context.clearJobGroup()


@contextmanager
def rows_scanned(spark):
    """Yield a function that returns the number of rows Spark has scanned in the block so far."""
    with stage_metrics(spark) as get_metric_values:
        yield lambda: sum(get_metric_values("inputRecords"))


def get_local_table_path(warehouse, table):
    return Path(str(warehouse.location(table)).removeprefix("file:"))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a tolerance for floating-point values only."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sorted_rows(rows):
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_row_sort_key,
    )


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return (
        exact_values,
        [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ],
        repr(row),
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right
