"""Describe, validate and read claims from landed Parquet files.

Files are opened with Arrow inside tasks. On a corrupt file, Spark's built-in reader would either fail the whole
load or keep only some of the file's rows. It would also silently fill missing columns with nulls.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from claimgraph.schema import CLAIM_TYPES, CLAIMS_SCHEMA
from claimgraph.scratch import materialize
from claimgraph.sources.landing import (
    is_archived,
    open_content,
    repartition_by_file_size,
    verify_files,
)

FILE_CLAIMS_SCHEMA = f"file_path string, row_no bigint, {CLAIMS_SCHEMA}"

_BATCH_ROWS = 65_536
_CORRUPT_FILE_ERRORS = (
    OSError,
    UnicodeDecodeError,
    pa.ArrowInvalid,
    pa.ArrowTypeError,
    pa.ArrowNotImplementedError,
)


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return the size, row count, row group count and schema of each file, reading only its footer."""
    columns = "readable boolean, row_count bigint, row_groups int, column_count int, schema_text string"
    return _inspect_files(files_df, _describe, columns)


def validate_files(files_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return one row per file in the landing area or manifest, with a ``skip_reason`` that is null if it is valid.

    A valid file matches its manifest checksum, has the seven claims columns (case-insensitive) with the expected
    types, and can be fully decoded. For files in a folder, row groups are decoded in parallel across tasks.
    """
    verification_df = materialize(verify_files(files_df, manifest))
    verified_df = files_df.join(
        verification_df.where("status = 'ok'"), "file_path", "left_semi"
    )
    rejected_df = verification_df.where("status != 'ok'").selectExpr(
        "file_path", "size_bytes", "status AS skip_reason"
    )
    results_df = _inspect_files(
        verified_df,
        _validate_file if is_archived(files_df) else _validate_footer,
        "skip_reason string, row_groups int",
    )
    if not is_archived(files_df):
        results_df = materialize(results_df)
        group_results_df = _inspect_files(
            _plan_file_splits(files_df, results_df, by_group=True),
            _vet_groups,
            "skip_reason string",
            "groups",
        )
        results_df = results_df.unionByName(
            group_results_df.drop("size_bytes"), allowMissingColumns=True
        ).groupBy("file_path")
        results_df = results_df.agg(
            *(
                F.max(name).alias(name)
                for name in ("size_bytes", "skip_reason", "row_groups")
            )
        )
    return materialize(results_df.unionByName(rejected_df, allowMissingColumns=True))


def read_claim_files(
    files_df: DataFrame, validation_df: DataFrame, first_rows: int | None = None
) -> DataFrame:
    """Read claims from all valid files, adding each row's ``file_path`` and zero-based ``row_no``.

    Files in a folder are split by row group, so a large file is read in parallel. If ``first_rows`` is set,
    at most that many rows are read from each file.
    """
    splits_df = _plan_file_splits(
        files_df,
        validation_df,
        by_group=not is_archived(files_df) and first_rows is None,
    )
    schema = to_arrow_schema(StructType.fromDDL(FILE_CLAIMS_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _rows(batches):
            yield from _read_file_split(**split, first_rows=first_rows, schema=schema)

    return (
        repartition_by_file_size(splits_df, "groups")
        .select("file_path", "content", "groups")
        .mapInArrow(read_splits, FILE_CLAIMS_SCHEMA)
    )


def _plan_file_splits(
    files_df: DataFrame, validation_df: DataFrame, by_group: bool
) -> DataFrame:
    """Return one split per valid file, or per row group if ``by_group``, with the row ``groups`` to read."""
    valid_df = files_df.join(
        validation_df.where("skip_reason IS NULL AND row_groups > 0").drop(
            "size_bytes"
        ),
        "file_path",
    )
    splits_df = valid_df.withColumn(
        "groups", F.sequence(F.lit(0), F.col("row_groups") - 1)
    )
    if not by_group:
        return splits_df
    return splits_df.withColumn("group", F.explode("groups")).withColumns(
        {"groups": F.array("group"), "size_bytes": F.expr("size_bytes DIV row_groups")}
    )


def _inspect_files(
    files_df: DataFrame, inspect_fn: Callable[..., dict], columns: str, *arg_cols: str
) -> DataFrame:
    """Apply ``inspect_fn`` to each row's ``content`` and ``arg_cols``. It must return a subset of ``columns``."""
    ddl = f"file_path string, size_bytes bigint, {columns}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                inspect_fn(*map(row.pop, ("content", *arg_cols))) | row
                for row in _rows([batch])
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    partitioned_df = repartition_by_file_size(files_df, *arg_cols).select(
        "file_path", "size_bytes", "content", *arg_cols
    )
    return partitioned_df.mapInArrow(inspect_batches, ddl)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows individually, so that only one archived file is copied out of Arrow memory at a time."""
    for batch in batches:
        for offset in range(batch.num_rows):
            yield batch.slice(offset, 1).to_pylist()[0]


class _StorageErrorWrapper:
    """File wrapper that distinguishes storage read errors from corruption, which Arrow also reports as ``OSError``.

    A corrupt file is skipped, but a storage error must fail the task so that Spark retries it.
    """

    def __init__(self, source: pa.NativeFile):
        self._source = source

    def __getattr__(self, name: str) -> object:
        return self.read if name == "read_buffer" else getattr(self._source, name)

    def read(self, size: int) -> bytes:
        try:
            return self._source.read(size)
        except OSError as exc:
            raise RuntimeError("could not read from storage") from exc


def _to_sql_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_string_view(arrow_type):
        return "string"
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except TypeError:
        return str(arrow_type)


def _describe(content: bytes | str) -> dict:
    with open_content(content) as source, suppress(*_CORRUPT_FILE_ERRORS):
        parquet = pq.ParquetFile(_StorageErrorWrapper(source))
        return {
            "readable": True,
            "row_count": parquet.metadata.num_rows,
            "row_groups": parquet.num_row_groups,
            "column_count": len(parquet.schema_arrow),
            "schema_text": ",".join(
                f"{field.name}:{_to_sql_type(field.type)}"
                for field in parquet.schema_arrow
            ),
        }
    return {"readable": False}


def _find_schema_error(schema: pa.Schema) -> str | None:
    for name, sql_type in CLAIM_TYPES.items():
        actual_types = [
            _to_sql_type(field.type) for field in schema if field.name.lower() == name
        ]
        if len(actual_types) != 1:
            return f"{'ambiguous' if actual_types else 'missing'}_column: {name}"
        if actual_types != [sql_type]:
            return f"wrong_type: {name}"
    return None


def _iter_claim_batches(
    parquet: pq.ParquetFile, groups: list[int], batch_rows: int
) -> Iterator[pa.RecordBatch]:
    stored_names = {name.lower(): name for name in parquet.schema_arrow.names}
    columns = [stored_names[name] for name in CLAIM_TYPES]
    for batch in parquet.iter_batches(batch_rows, groups, columns, use_threads=False):
        yield batch.select(columns)


def _validate_file(content: bytes) -> dict:
    result = _validate_footer(content)
    return result | (
        _vet_groups(content, list(range(result["row_groups"])))
        if "row_groups" in result
        else {}
    )


def _validate_footer(content: bytes | str) -> dict:
    with open_content(content) as source, suppress(*_CORRUPT_FILE_ERRORS):
        parquet = pq.ParquetFile(_StorageErrorWrapper(source))
        if schema_error := _find_schema_error(parquet.schema_arrow):
            return {"skip_reason": schema_error}
        if (
            _metadata_row_count(parquet, range(parquet.num_row_groups))
            == parquet.metadata.num_rows
        ):
            return {"row_groups": parquet.num_row_groups}
    return {"skip_reason": "unreadable"}


def _vet_groups(content: bytes | str, groups: list[int]) -> dict:
    with open_content(content) as source, suppress(*_CORRUPT_FILE_ERRORS):
        parquet = pq.ParquetFile(_StorageErrorWrapper(source))
        decoded_rows = sum(
            batch.num_rows
            for batch in _iter_claim_batches(parquet, groups, _BATCH_ROWS)
        )
        if decoded_rows == _metadata_row_count(parquet, groups):
            return {}
    return {"skip_reason": "unreadable"}


def _metadata_row_count(parquet: pq.ParquetFile, groups: Iterable[int]) -> int:
    return sum(parquet.metadata.row_group(group).num_rows for group in groups)


def _read_file_split(
    file_path: str,
    content: bytes | str,
    groups: list[int],
    first_rows: int | None,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    with open_content(content) as source:
        parquet = pq.ParquetFile(source)
        row_no = _metadata_row_count(parquet, range(groups[0]))
        for batch in _iter_claim_batches(parquet, groups, first_rows or _BATCH_ROWS):
            if first_rows is not None:
                batch = batch.slice(0, first_rows - row_no)
            lineage_cols = [
                pa.repeat(file_path, batch.num_rows),
                pa.arange(row_no, row_no + batch.num_rows),
            ]
            yield pa.record_batch(
                lineage_cols + batch.columns, names=schema.names
            ).cast(schema)
            row_no += batch.num_rows
            if row_no == first_rows:
                return
