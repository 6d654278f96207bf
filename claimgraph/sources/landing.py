"""List the files in a landing area, verify them against a manifest and publish the valid ones.

A landing area is a DataFrame of ``file_path``, ``size_bytes`` and ``content``. For an archive table, ``content`` is
the file's bytes. For a folder, it is the file's URI and tasks stream the file from storage, so a file may be
far larger than executor memory or Spark's 2 GB limit on a single value.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgraph.files import AnyPath, Location
from claimgraph.scratch import materialize, create_snapshot

_CHUNK_BYTES = 8 * 1024 * 1024
_BYTES_PER_TASK = 256 * 1024 * 1024


def list_archived_files(archive_df: DataFrame) -> DataFrame:
    """Build a landing area from an archive table of ``file_path`` and ``file_bytes``."""
    size = F.octet_length("file_bytes").cast("bigint")
    return archive_df.select(
        "file_path", size.alias("size_bytes"), F.col("file_bytes").alias("content")
    )


def list_folder_files(spark: SparkSession, folder: AnyPath) -> DataFrame:
    """Build a landing area by listing a folder breadth-first, distributing each level's subfolders across tasks.

    Spark's built-in file listing is not used because it skips empty files and dotfiles.
    """
    location = Location(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"landing folder not found: {folder}")
    root = str(location)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(root)
        for subfolder in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            entries = filesystem.get_file_info(
                fs.FileSelector(posixpath.join(base_path, subfolder))
            )
            yield pa.record_batch(
                {
                    "file_path": pa.array(
                        [posixpath.relpath(info.path, base_path) for info in entries],
                        pa.string(),
                    ),
                    "size_bytes": pa.array([info.size for info in entries], pa.int64()),
                    "kind": pa.array([info.type.name for info in entries], pa.string()),
                }
            )

    schema = "file_path string, size_bytes bigint, kind string"
    folders_df = spark.sql("SELECT '' AS file_path")
    levels = []
    parallelism = spark.sparkContext.defaultParallelism
    while not levels or levels[-1]["folders"]:
        levels.append(
            create_snapshot(
                folders_df.mapInArrow(list_entries, schema),
                folders=F.expr("count_if(kind = 'Directory')"),
            )
        )
        folders_df = (
            levels[-1]
            .rows.where("kind = 'Directory'")
            .repartition(parallelism, "file_path")
        )
    files_df = (
        reduce(DataFrame.union, (level.rows for level in levels))
        .where("kind = 'File'")
        .drop("kind")
    )
    return materialize(
        files_df.withColumn("content", F.concat(F.lit(f"{root}/"), "file_path"))
    )


def is_archived(files_df: DataFrame) -> bool:
    return dict(files_df.dtypes)["content"] == "binary"


def open_content(content: bytes | str) -> pa.NativeFile:
    """Open a landed file from its bytes or URI, for use inside a task."""
    if isinstance(content, bytes):
        return pa.BufferReader(content)
    filesystem, path = _resolve_filesystem(content)
    return filesystem.open_input_file(path)


def repartition_by_file_size(files_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a folder listing based on total file size, which Spark cannot infer from the small listing rows."""
    if is_archived(files_df):
        return files_df
    total_bytes = files_df.agg(F.sum("size_bytes")).first()[0] or 0
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        int(total_bytes // _BYTES_PER_TASK),
    )
    return files_df.repartition(num_partitions, "file_path", *keys)


def verify_files(files_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the size, SHA-256 checksum and verification status of each file in the landing area or manifest.

    ``status`` is ``ok``, ``mismatch``, ``missing`` (manifest only) or ``unlisted`` (landing area only).
    """
    checksum = (
        F.sha2("content", 256)
        if is_archived(files_df)
        else F.udf(_sha256, "string", useArrow=True)("content")
    )
    landed_df = repartition_by_file_size(files_df).select(
        "file_path", "size_bytes", checksum.alias("sha256")
    )
    status = (
        F.when(F.col("sha256").isNull(), "missing")
        .when(F.col("pinned_sha256").isNull(), "unlisted")
        .when(F.col("sha256") == F.col("pinned_sha256"), "ok")
        .otherwise("mismatch")
    )
    return landed_df.join(manifest, "file_path", "full").select(
        *landed_df.columns, status.alias("status")
    )


def publish_files(
    files_df: DataFrame, verification_df: DataFrame, folder: AnyPath
) -> DataFrame:
    """Copy the files with verification status ``ok`` into ``folder`` and return the ``outcome`` for each.

    The outcome is ``published``, ``already_published``, ``unsafe_path`` (possible path traversal) or ``changed``
    (the checksum changed after verification). Each copy is written to a temporary file and renamed once complete,
    so a task can safely fail or be retried at any point.
    """
    root = str(Location(files_df.sparkSession, folder))

    def publish(file_path: str, content: bytes | str, sha256: str) -> str:
        if "\0" in file_path or {"", ".", ".."} & set(file_path.split("/")):
            return "unsafe_path"
        return _copy_with_checksum(content, f"{root}/{file_path}", sha256)

    valid_df = repartition_by_file_size(
        files_df.join(
            verification_df.where("status = 'ok'").select("file_path", "sha256"),
            "file_path",
        )
    )
    outcome = F.udf(publish, "string", useArrow=True).asNondeterministic()(
        "file_path", "content", "sha256"
    )
    return materialize(valid_df.select("file_path", outcome.alias("outcome")))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. The URI's path is plain text, not URL-encoded."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, posixpath.join(base_path, path)


def _read_chunks(content: bytes | str) -> Iterator[bytes]:
    with open_content(content) as source:
        while chunk := source.read(_CHUNK_BYTES):
            yield chunk


def _sha256(content: bytes | str) -> str:
    digest = hashlib.sha256()
    for chunk in _read_chunks(content):
        digest.update(chunk)
    return digest.hexdigest()


def _copy_with_checksum(
    content: bytes | str, target_uri: str, expected_sha256: str
) -> str:
    filesystem, path = _resolve_filesystem(target_uri)
    if (
        filesystem.get_file_info(path).is_file
        and _sha256(target_uri) == expected_sha256
    ):
        return "already_published"
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    digest = hashlib.sha256()
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        for chunk in _read_chunks(content):
            digest.update(chunk)
            sink.write(chunk)
    if digest.hexdigest() != expected_sha256:
        filesystem.delete_file(temp_path)
        return "changed"
    filesystem.move(temp_path, path)
    return "published"
