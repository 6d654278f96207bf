"""Shared helpers for corpus operators, whose input has ``doc_id`` and ``text`` columns and may have others."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.operators.joins import lookup_join

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"
_COPIES_PER_RUN = 1024


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only the columns an operator reads, to avoid name collisions with its internal columns."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_cols
    )


def pack_other_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns except ``text`` into the ``others`` struct to avoid name collisions."""
    other_cols = [
        F.col(_quote_identifier(name)) for name in docs.columns if name != "text"
    ]
    return docs.select(F.struct(*other_cols).alias("others"), "text", *extra_cols)


def unpack_other_columns(packed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse ``pack_other_columns``, restoring the original ``columns``."""
    return packed.select(
        *(
            name if name == "text" else f"others.{_quote_identifier(name)}"
            for name in columns
        )
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, including a small per-row overhead so that empty rows count."""
    return docs.agg(_sum_text_bytes()).first()[0] or 0


def max_rows_per_id(docs: DataFrame) -> int:
    """Return the row count of the most frequent id, including null. Does not read ``text``."""
    return (
        docs.groupBy(F.col("doc_id").cast("bigint"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )


def compute_partition_count(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return a partition count that limits partitions to about ``partition_size`` and keeps all cores busy."""
    return max(
        math.ceil(total_size / partition_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


class PartitionedRows(NamedTuple):
    rows: DataFrame
    count: int


def assign_partition_keys(
    docs: DataFrame, partition_bytes: int, *, one_per_id: bool = False
) -> PartitionedRows:
    """Add a ``key`` column for distributing rows over ``count`` partitions of about ``partition_bytes`` of text.

    The key is the id, or a hash of the text if the id is null. An id is *skewed* if its rows exceed the partition size.
    Each of those rows gets its own key or, with ``one_per_id``, they are deduplicated to the row with the minimum text.
    Keys are deterministic, so a retried task rebuilds the same partitions.
    """
    keyed_docs = docs.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    key_sizes = keyed_docs.groupBy("key").agg(
        _sum_text_bytes().alias("bytes"), F.count("*").alias("rows")
    )
    is_skewed = (F.col("rows") > 1) & (F.col("bytes") > partition_bytes)
    total_bytes, num_skewed_keys = key_sizes.agg(
        F.sum("bytes"), F.count_if(is_skewed)
    ).first()
    num_partitions = compute_partition_count(docs, total_bytes or 0, partition_bytes)
    if not num_skewed_keys:
        return PartitionedRows(keyed_docs, num_partitions)
    flagged_docs = lookup_join(
        keyed_docs, key_sizes.where(is_skewed).select("key", "rows"), "key", how="left"
    )
    skewed_docs = flagged_docs.where("rows IS NOT NULL").select(docs.columns)
    rekeyed_docs = _assign_unique_keys(
        deduplicate_by_min_text(skewed_docs) if one_per_id else skewed_docs,
        num_partitions,
    )
    return PartitionedRows(
        flagged_docs.where("rows IS NULL").drop("rows").unionByName(rekeyed_docs),
        num_partitions,
    )


def assign_hash_blocks(
    docs: DataFrame, block_bytes: int, *, one_per_id: bool = False
) -> PartitionedRows:
    """Assign each row to a ``block`` by hashing its key from ``assign_partition_keys``.

    Duplicate texts, documents from the same source and rows of a skewed id are spread across all blocks.
    """
    keyed_docs, num_blocks = assign_partition_keys(
        docs, block_bytes, one_per_id=one_per_id
    )
    return PartitionedRows(
        keyed_docs.withColumn(
            "block", F.pmod(F.xxhash64("key"), num_blocks).cast("int")
        ).drop("key"),
        num_blocks,
    )


def deduplicate_by_min_text(docs: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``text``, keeping the minimum. Aggregates map-side before the shuffle."""
    return docs.groupBy(docs.drop("text").columns).agg(F.min("text").alias("text"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership deterministically, using the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced repeatedly or inside a lambda."""
    return F.transform(F.array(value), func)[0]


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the sorted, non-overlapping ``spans`` of ``text``, given as ``start`` and ``end`` code point offsets.

    The text is sliced as UTF-32, which allows constant-time indexing, so the cost is linear for any number of spans.
    """

    def rebuild_text(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")
            )
            return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            return F.concat(
                slice_text(
                    F.coalesce(F.get(spans, index - 1).end, F.lit(0)), span.start
                ),
                replacement(span),
            )

        suffix = slice_text(F.element_at(spans, -1).end, F.length(utf32) / 4)
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    return F.when(
        F.size(spans) > 0, evaluate_once(F.encode(text, "UTF-32"), rebuild_text)
    ).otherwise(text)


def _sum_text_bytes() -> Column:
    return F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(8).cast("bigint"))


def _assign_unique_keys(df: DataFrame, num_partitions: int) -> DataFrame:
    """Give every row its own key. Duplicates are counted, then regenerated in numbered runs spread across partitions."""
    row_counts = df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    runs = row_counts.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_RUN}L)) AS first"
    )
    copies = runs.repartition(num_partitions, *runs.columns).selectExpr(
        *df.columns,
        f"explode(sequence(first, least(first + {_COPIES_PER_RUN}, copies) - 1)) AS copy",
    )
    return copies.select(*df.columns, F.xxhash64(*copies.columns).alias("key"))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
