"""Detect and remove benchmark passages in a training corpus.

Each task splits its documents into shards and builds an FM-index per shard, so the corpus is never shuffled. A *window*
is an n-gram of ``window`` words from a benchmark item, or the whole item if it is shorter. Words are runs of letters
and digits, compared after lowercasing A-Z.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    rebatch_by_size,
    to_list_array,
)
from claimgraph.llm.corpus import (
    pack_other_columns,
    replace_spans,
    total_text_bytes,
    unpack_other_columns,
)
from claimgraph.llm.fm_index import FmIndex
from claimgraph.llm.tasks import broadcast
from claimgraph.llm.words import ALPHANUMERIC, TokenisedTexts, split_words
from claimgraph.scratch import create_snapshot

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BYTES = 16 << 20

_DOCUMENT_END, _FIRST_WORD = 1, 2
_SPAN_FIELDS = ["start", "end", "first_word", "end_word"]
_EMPTY_OVERLAP_EXPRS = (
    "0L AS n_words",
    "0L AS n_hit",
    "CAST(array() AS array<string>) AS item_ids",
    f"CAST(array() AS array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>) AS spans",
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Find the words in each row of ``docs`` that are covered by a matching window from ``benchmark`` (item_id, text).

    Returns ``doc_id``, ``n_words``, ``n_hit``, the distinct ``item_ids`` as sorted strings, and the merged removal
    ``spans``: code points ``start`` to ``end`` and words ``first_word`` to ``end_word``, ends exclusive. Documents and
    items whose text is null or has no words never match. Items with a null id still match but are omitted from
    ``item_ids``. Rows with null or duplicate document ids are reported separately.

    About ``benchmark_bytes`` of the benchmark are broadcast at a time, so larger benchmarks take multiple passes.
    """
    df = docs.select(F.col("doc_id").cast("bigint").alias("others"), "text")
    overlap = _add_overlap_columns(
        df, benchmark, window, shard_bytes, benchmark_bytes, keep_text=False
    )
    return overlap.withColumnRenamed("others", "doc_id")


def remove_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    marker: str = "[REMOVED]",
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Replace every span that ``find_benchmark_overlap`` detects in ``docs`` with ``marker``.

    The marker prevents the words around a removed span from forming a new match. Documents in which every word
    matches are dropped. Uncontaminated rows, including those with null text, and all other columns are unchanged.
    """
    overlap = _add_overlap_columns(
        pack_other_columns(docs),
        benchmark,
        window,
        shard_bytes,
        benchmark_bytes,
        keep_text=True,
    )
    cleaned_text = replace_spans(
        F.col("text"), F.col("spans"), lambda span: F.lit(marker)
    )
    return unpack_other_columns(
        overlap.where("n_hit = 0 OR n_hit < n_words").withColumn("text", cleaned_text),
        docs.columns,
    )


class _BenchmarkWindowIndex:
    """Index of all windows in a set of benchmark items, stored as word ranges."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"], ALPHANUMERIC)
        word_counts = np.diff(words.offsets)
        window_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        self.vocabulary = words.vocabulary
        self.codes = words.codes
        self.item_ids = items["item_id"].combine_chunks()
        self.items = offsets_to_row_indices(lengths_to_offsets(window_counts))
        self.starts = concat_ranges(words.offsets[:-1], window_counts)
        self.lengths = np.minimum(word_counts, window)[self.items]

    def occurrences(
        self, shard: TokenisedTexts
    ) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """Return the start and end word offsets of every match in a shard, and the matching (row, item_id) pairs."""
        index = FmIndex(
            np.insert(shard.codes + _FIRST_WORD, shard.offsets[1:], _DOCUMENT_END)
        )
        codes = np.asarray(
            pc.index_in(self.vocabulary, shard.vocabulary).fill_null(-1)
        )[self.codes]
        cumulative_missing = lengths_to_offsets(codes < 0)
        candidates = np.flatnonzero(
            cumulative_missing[self.starts]
            == cumulative_missing[self.starts + self.lengths]
        )
        first_rows, counts = index.find(
            codes + _FIRST_WORD, self.starts[candidates], self.lengths[candidates]
        )

        # Identical windows share an FM-index row range and length; deduplicate them to locate each phrase only once.
        matches = np.array([first_rows, counts, self.lengths[candidates]])[
            :, counts > 0
        ]
        (first_rows, phrase_counts, lengths), window_to_phrase = np.unique(
            matches, axis=1, return_inverse=True
        )
        positions = index.locate(first_rows, phrase_counts)
        phrases = offsets_to_row_indices(lengths_to_offsets(phrase_counts))
        rows = (
            np.searchsorted(
                shard.offsets + np.arange(len(shard.offsets)), positions, side="right"
            )
            - 1
        )

        doc_phrases = pa.table({"phrase": phrases, "row": rows}).group_by(
            ["phrase", "row"], use_threads=False
        )
        item_ids = self.item_ids.take(self.items[candidates[counts > 0]])
        item_phrases = pa.table(
            {"phrase": window_to_phrase.ravel(), "item_id": item_ids}
        )
        pairs = doc_phrases.aggregate([]).join(
            item_phrases, "phrase", join_type="inner", use_threads=False
        )
        return (
            positions - rows,
            positions - rows + lengths[phrases],
            pairs.select(["row", "item_id"]),
        )


def _add_overlap_columns(
    df: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    benchmark_bytes: int,
    keep_text: bool,
) -> DataFrame:
    """Add the overlap columns to a DataFrame of ``others`` and ``text``, making one pass per benchmark block."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    num_blocks = max(math.ceil(total_text_bytes(items) / benchmark_bytes), 1)
    df = df.selectExpr("others", "CAST(text AS string) AS text", *_EMPTY_OVERLAP_EXPRS)
    snapshot = None
    for block in range(num_blocks):
        block_items = (
            items.where(F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block)
            .distinct()
            .toArrow()
        )
        windows = broadcast(df, _BenchmarkWindowIndex(block_items, window))
        is_last = block == num_blocks - 1
        schema = (df.drop("text") if is_last and not keep_text else df).schema
        df = df.mapInArrow(
            partial(_search_shards, windows, shard_bytes, schema.names), schema
        )
        if not is_last:
            prev_snapshot = snapshot
            snapshot = create_snapshot(df)
            df = snapshot.rows
            windows.destroy()
            if prev_snapshot:
                prev_snapshot.folder.remove()
    return df


def _search_shards(
    windows: Broadcast,
    shard_bytes: int,
    columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_size(batches, "text", shard_bytes):
        words = split_words(shard["text"], ALPHANUMERIC)
        starts, ends, pairs = windows.value.occurrences(words)
        prev_spans = shard["spans"].flatten()
        doc_starts = words.offsets[np.asarray(pc.list_parent_indices(shard["spans"]))]
        coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
        np.add.at(
            coverage_deltas,
            np.append(starts, doc_starts + prev_spans.field("first_word")),
            1,
        )
        np.add.at(
            coverage_deltas,
            np.append(ends, doc_starts + prev_spans.field("end_word")),
            -1,
        )
        is_hit = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
        results = {
            "others": shard["others"],
            "text": shard["text"],
            "n_words": np.diff(words.offsets),
            "n_hit": row_sums(is_hit, words.offsets),
            "item_ids": _merge_item_ids(shard["item_ids"], pairs),
            "spans": _merge_hit_spans(shard["text"], words, is_hit),
        }
        yield pa.record_batch(results).select(columns)


def _merge_item_ids(prev_ids: pa.ListArray, pairs: pa.Table) -> pa.ListArray:
    prev_pairs = pa.table(
        {"row": pc.list_parent_indices(prev_ids), "item_id": prev_ids.flatten()}
    )
    merged = pa.concat_tables([prev_pairs, pairs.cast(prev_pairs.schema)]).drop_null()
    merged = merged.group_by(["row", "item_id"], use_threads=False).aggregate([])
    merged = merged.sort_by([("row", "ascending"), ("item_id", "ascending")])
    return to_list_array(
        merged["item_id"].combine_chunks(),
        np.searchsorted(merged["row"], np.arange(len(prev_ids) + 1)),
    )


def _merge_hit_spans(
    texts: pa.Array, words: TokenisedTexts, is_hit: np.ndarray
) -> pa.ListArray:
    """Merge consecutive matched words in each text into maximal spans."""
    continues_span = np.append(is_hit, False) & np.append(False, is_hit)
    continues_span[words.offsets] = False
    first_words = np.flatnonzero(is_hit & ~continues_span[:-1])
    last_words = np.flatnonzero(is_hit & ~continues_span[1:])
    offsets = np.searchsorted(first_words, words.offsets)
    rows = offsets_to_row_indices(offsets)

    data, text_offsets = from_binary_array(texts, np.uint8)
    continuation_bytes = np.flatnonzero((data & 0xC0) == 0x80)
    byte_offsets = np.array(
        [words.starts[first_words], words.ends[last_words], text_offsets[rows]]
    )
    start, end, doc_start = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    fields = [
        start - doc_start,
        end - doc_start,
        first_words - words.offsets[rows],
        last_words + 1 - words.offsets[rows],
    ]
    return to_list_array(pa.StructArray.from_arrays(fields, _SPAN_FIELDS), offsets)
