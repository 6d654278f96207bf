"""Exact Jaccard self-join on word shingle sets. Returns connected components and link counts, never the pairs.

1. Compute corpus-wide shingle frequencies. Each block of documents emits its distinct shingles once.
2. Sort each set by ascending frequency and apply prefix filtering: a set whose prefix contains only shingles unique to
   it cannot match any other set and is excluded from the join. Identical sets are deduplicated.
3. Partition the remaining sets into size-bounded *cells*, co-locating likely matches and splitting large groups across
   cells. A *tile* is one cell, or two cells that share a prefix shingle. Each tile is joined in a single task using
   set-relation skipping.
4. Each tile returns a spanning forest, and the forests are merged into the final connected components.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.graph.components import find_component_representatives
from claimgraph.graph.network import AdjacencyGraph
from claimgraph.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    to_binary_array,
    to_list_array,
)
from claimgraph.llm.corpus import (
    assign_hash_blocks,
    select_id_and_text,
    max_rows_per_id,
    pack_other_columns,
    compute_partition_count,
    unpack_other_columns,
)
from claimgraph.llm.set_relations import SetSimilarityJoin, compute_prefix_lengths
from claimgraph.llm.tasks import bind_group_function
from claimgraph.llm.words import NON_WHITESPACE, extend_hash, split_words
from claimgraph.operators.joins import LookupTable, lookup_join, with_group_aggregates
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.scratch import run_with_cleanup, materialize, create_snapshot
from claimgraph.session import get_max_group_rows

CELL_SHINGLES = 1 << 19

_BLOCK_BYTES = 6 << 20
_SET_OVERHEAD_SHINGLES = 128
_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, fingerprint binary, prefix array<bigint>, shared binary"


def similarity_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``n_links`` per document.

    Text is split on whitespace, with A-Z lowercased. A document's shingle set contains its distinct n-grams of
    ``shingle_words`` words; a shorter document forms a single shingle. Two documents are linked if their exact Jaccard
    similarity is at least ``threshold``. Null texts and texts without words have an empty set and no links. Rows with
    a null id are ignored. Duplicate ids are resolved by keeping the minimum text.
    """
    exact_threshold = Fraction(str(threshold)).limit_denominator(1_000_000)
    if shingle_words < 1 or not 0 < exact_threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie above 0 and not above 1"
        )
    docs_with_id = select_id_and_text(docs).where("doc_id IS NOT NULL")
    return run_with_cleanup(
        docs.sparkSession,
        partial(_join, docs_with_id, shingle_words, exact_threshold, cell_shingles),
    ).rows


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each component, preserving all columns. Rows with a null id are all kept.

    Duplicate ids are reduced to the row with the minimum text before the join to avoid hot keys. If ids are unique and
    the ids to drop can be broadcast, the retained texts are not shuffled again.
    """
    components = similarity_components(
        docs, shingle_words=shingle_words, threshold=threshold
    )
    duplicate_ids = LookupTable(
        components.where("doc_id != component_id").select("doc_id")
    )
    packed_docs = pack_other_columns(docs, F.col("doc_id").cast("bigint"))
    docs_with_id = packed_docs.where("doc_id IS NOT NULL")
    if max_rows_per_id(docs_with_id) > 1:
        docs_with_id = top_k_per_group(
            docs_with_id, ["doc_id"], [F.asc_nulls_last("text")], 1
        ).drop("rank")
    deduplicated = duplicate_ids.join(
        docs_with_id, "doc_id", how="left_anti", largest_group=1
    )
    return unpack_other_columns(
        deduplicated.unionByName(packed_docs.where("doc_id IS NULL")), docs.columns
    )


def _join(
    docs: DataFrame, shingle_words: int, threshold: Fraction, cell_shingles: int
) -> DataFrame:
    shingle_sets = materialize(
        _build_ordered_shingle_sets(docs, shingle_words, threshold)
    )
    candidates = shingle_sets.where("fingerprint IS NOT NULL")
    set_aggs = (
        F.any_value(name).alias(name) for name in ("n_shingles", "prefix", "shared")
    )
    distinct_sets = create_snapshot(
        candidates.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies"), *set_aggs
        ),
        largest=F.max("copies"),
    )
    forests = (
        _assign_tiles(distinct_sets.rows, cell_shingles)
        .groupBy("low_cell", "high_cell")
        .applyInArrow(
            bind_group_function(_join_tile, threshold=threshold),
            "node bigint, root bigint, links bigint",
        )
    )
    set_components = distinct_sets.rows.join(
        _merge_tile_components(forests), "node", "left"
    ).selectExpr(
        "fingerprint",
        "coalesce(first, node) AS component_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    candidate_docs = candidates.select("fingerprint", "doc_id", "n_shingles")
    doc_components = (
        LookupTable(set_components)
        .join(
            candidate_docs, "fingerprint", largest_group=distinct_sets["largest"] or 0
        )
        .drop("fingerprint")
    )
    return doc_components.union(
        shingle_sets.where("fingerprint IS NULL").selectExpr(
            "doc_id", "n_shingles", "doc_id", "0L"
        )
    )


class _BlockShingles:
    """Shingle index for one block of documents.

    ``shingles`` holds the distinct hashes in ascending order. Each distinct (document, shingle) pair is stored in the
    parallel arrays ``owners`` (indices into ``doc_ids``) and ``places`` (indices into ``shingles``).
    """

    def __init__(self, block: pa.Table, shingle_words: int):
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        block = block.filter(run_start_mask(np.asarray(block["doc_id"])))
        words = split_words(block["text"], NON_WHITESPACE)
        word_counts = np.diff(words.offsets)

        # Pad each text so that short texts still yield one shingle and no shingle crosses a document boundary.
        padded = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], shingle_words), 0
        )
        hashes = padded[:-shingle_words]
        for shift in range(1, shingle_words):
            hashes = extend_hash(hashes, padded[shift : shift - shingle_words])
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        hashes = hashes.take(
            concat_ranges(
                words.offsets[:-1] + shingle_words * np.arange(len(word_counts)),
                shingle_counts,
            )
        )

        sort_order = np.argsort(hashes)
        hashes = hashes.take(sort_order)
        is_run_start = run_start_mask(hashes)
        pairs = np.sort(
            offsets_to_row_indices(lengths_to_offsets(shingle_counts)).take(sort_order)
            << 32
            | np.cumsum(is_run_start) - 1
        )
        pairs = pairs.compress(run_start_mask(pairs))
        self.doc_ids = block["doc_id"]
        self.shingles = hashes.compress(is_run_start)
        self.owners = pairs >> 32
        self.places = pairs & 0xFFFFFFFF


def _build_ordered_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's set size and, for join candidates, its ``shared`` shingles by ascending frequency."""
    blocked_docs, buckets = assign_hash_blocks(docs, _BLOCK_BYTES, one_per_id=True)
    blocks = blocked_docs.groupBy("block")
    frequencies = (
        blocks.applyInArrow(
            bind_group_function(
                _count_shingles, shingle_words=shingle_words, buckets=buckets
            ),
            "bucket bigint, sender int, keys binary, counts binary",
        )
        .groupBy("bucket")
        .applyInArrow(_sum_shingle_counts, "bucket bigint, sender int, rarity binary")
        .groupBy("sender")
    )
    order_shingles = partial(
        _order_shingles_by_frequency, shingle_words=shingle_words, threshold=threshold
    )
    return blocks.cogroup(frequencies).applyInArrow(order_shingles, _SETS_SCHEMA)


def _count_shingles(block: pa.Table, *, shingle_words: int, buckets: int) -> pa.Table:
    """Return one row per hash bucket with the block's 32-bit shingle keys and their document frequencies.

    A bucket holds about as many keys as a block. Key collisions only overestimate frequencies, which affects the
    shingle order but never the result.
    """
    block_shingles = _BlockShingles(block, shingle_words)
    bucket_ids = (
        (block_shingles.shingles >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).view(np.int64)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(bucket_starts, len(bucket_ids))
    return pa.table(
        {
            "bucket": bucket_ids[bucket_starts],
            "sender": pa.repeat(block["block"][0], len(bucket_starts)),
            "keys": to_binary_array(block_shingles.shingles.astype(np.uint32), offsets),
            "counts": to_binary_array(
                np.bincount(block_shingles.places).astype(np.uint32), offsets
            ),
        }
    )


def _sum_shingle_counts(bucket: pa.Table) -> pa.Table:
    """Return the corpus-wide count of each block's keys, log-scaled to fit in a byte; 0 means a count of one."""
    keys, offsets = from_binary_array(bucket["keys"], np.uint32)
    key_indices = np.asarray(pa.array(keys).dictionary_encode().indices)
    totals = np.bincount(key_indices, from_binary_array(bucket["counts"], np.uint32)[0])
    log_counts = to_binary_array(
        (6 * np.log2(totals)).astype(np.uint8).take(key_indices), offsets
    )
    return bucket.select(["bucket", "sender"]).append_column("rarity", log_counts)


def _order_shingles_by_frequency(
    block: pa.Table, answers: pa.Table, *, shingle_words: int, threshold: Fraction
) -> pa.Table:
    block_shingles = _BlockShingles(block, shingle_words)
    log_counts = from_binary_array(answers.sort_by("bucket")["rarity"], np.uint8)[
        0
    ].take(block_shingles.places)
    set_sizes = np.bincount(
        block_shingles.owners, minlength=len(block_shingles.doc_ids)
    )
    shared_counts = np.bincount(
        block_shingles.owners.compress(log_counts), minlength=len(set_sizes)
    )
    prefix_lengths = np.clip(
        compute_prefix_lengths(set_sizes, threshold) - (set_sizes - shared_counts),
        0,
        shared_counts,
    )

    shared_indices = np.flatnonzero(
        (log_counts > 0) & (prefix_lengths > 0).take(block_shingles.owners)
    )
    sort_keys = np.sort(
        (
            block_shingles.owners.take(shared_indices) << 8
            | log_counts.take(shared_indices)
        )
        << 32
        | block_shingles.places.take(shared_indices)
    )
    shared_shingles = block_shingles.shingles.take(sort_keys & 0xFFFFFFFF).view(
        np.int64
    )
    offsets = lengths_to_offsets(shared_counts * (prefix_lengths > 0))

    # A set with a unique shingle cannot equal any other set, so salt its fingerprint with the document id.
    salts = np.column_stack(
        [set_sizes, np.asarray(block_shingles.doc_ids) * (shared_counts < set_sizes)]
    )
    fingerprints = [
        (
            xxhash.xxh3_128_digest(
                salt.tobytes() + shared_shingles[start:end].tobytes()
            )
            if end > start
            else None
        )
        for salt, (start, end) in zip(salts, pairwise(offsets.tolist()))
    ]
    return pa.table(
        {
            "doc_id": block_shingles.doc_ids,
            "n_shingles": set_sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "prefix": to_list_array(
                shared_shingles[concat_ranges(offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
            "shared": to_binary_array(shared_shingles, offsets),
        }
    )


def _assign_tiles(shingle_sets: DataFrame, cell_shingles: int) -> DataFrame:
    """Replicate each set once per cell, including its own, that contains one of its shared prefix shingles."""
    weight = (F.col("n_shingles") + _SET_OVERHEAD_SHINGLES).alias("weight")
    postings = shingle_sets.select("node", weight, F.explode("prefix").alias("shingle"))
    posting_stats = with_group_aggregates(
        postings,
        ["shingle"],
        F.min("node").alias("first"),
        F.count("*").alias("length"),
    )

    # Near duplicates usually have the same minimum node across their posting lists, so this anchor co-locates them.
    anchors = (
        posting_stats.where("length > 1")
        .groupBy("node", "weight")
        .agg(F.min("first").alias("anchor"), F.collect_list("shingle").alias("lists"))
    )
    anchor_snapshot = create_snapshot(anchors, total=F.sum("weight"))
    num_splits = F.ceil(F.sum("weight") * 2 / cell_shingles).alias("shares")
    num_cells = compute_partition_count(
        shingle_sets, 2 * (anchor_snapshot["total"] or 0), cell_shingles
    )
    cell = F.pmod(
        F.xxhash64("anchor", F.pmod(F.xxhash64("node"), "shares")), num_cells
    ).alias("cell")
    anchors_with_splits = with_group_aggregates(
        anchor_snapshot.rows, ["anchor"], num_splits
    )
    cell_postings = anchors_with_splits.select(
        "node", cell, F.explode("lists").alias("shingle")
    )

    candidate_cells = (
        with_group_aggregates(
            cell_postings,
            ["shingle"],
            F.sort_array(F.collect_set("cell")).alias("visited"),
        )
        .groupBy("node")
        .agg(
            F.min("cell").alias("cell"),
            F.array_distinct(F.flatten(F.collect_set("visited"))).alias("visited"),
        )
    )
    low_cell = F.least("cell", "other").alias("low_cell")
    high_cell = F.greatest("cell", "other").alias("high_cell")
    replicated_sets = shingle_sets.join(candidate_cells, "node").withColumn(
        "other", F.explode("visited")
    )
    return replicated_sets.select(
        low_cell, high_cell, "cell", "node", "n_shingles", "copies", "shared"
    )


def _join_tile(tile: pa.Table, *, threshold: Fraction) -> pa.Table:
    """Return, for each linked set, the minimum node of its component within the tile and its linked document count."""
    tile = tile.sort_by("node")
    nodes, set_sizes, doc_counts, cells = (
        np.asarray(tile[name]) for name in ("node", "n_shingles", "copies", "cell")
    )
    join_sides = nodes if tile["low_cell"][0] == tile["high_cell"][0] else cells
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for row, matches in SetSimilarityJoin(
        *from_binary_array(tile["shared"], np.int64), set_sizes, join_sides, threshold
    ).answers():
        link_counts[row] += doc_counts[matches].sum()
        link_counts[matches] += doc_counts[row]
        if (roots[matches] != roots[row]).any():
            is_merged = np.zeros(len(nodes), bool)
            is_merged[roots[matches]] = is_merged[roots[row]] = True
            roots[is_merged[roots]] = is_merged.argmax()
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _merge_tile_components(forests: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its total ``links`` and the minimum node of its component as ``first``.

    Only the roots of trees that share a node still need to be connected, which is a much smaller graph.
    """
    per_node = forests.groupBy("node").agg(
        F.sum("links").alias("links"), F.collect_set("root").alias("roots")
    )
    nodes = create_snapshot(
        per_node.withColumn("root", F.array_min("roots")),
        ties=F.sum(F.size("roots") - 1),
    )
    root_edges = nodes.rows.selectExpr("root AS src", "explode(roots) AS dst").where(
        "src != dst"
    )
    if (nodes["ties"] or 0) <= get_max_group_rows(forests.sparkSession):
        component_ids = root_edges.repartition(1).mapInArrow(
            _find_component_roots, "root bigint, first bigint"
        )
    else:
        representatives = find_component_representatives(
            AdjacencyGraph(root_edges)
        ).toDF("root", "leader")
        component_ids = with_group_aggregates(
            representatives, ["leader"], F.min("root").alias("first")
        ).drop("leader")
    joined = lookup_join(nodes.rows.drop("roots"), component_ids, "root", how="left")
    return joined.selectExpr("node", "links", "coalesce(first, root) AS first")


def _find_component_roots(ties: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on the edges in ``ties``, which must fit in a single task."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = node = parents[parents[node]]
        return node

    for batch in ties:
        for edge in batch.to_pylist():
            min_root, max_root = sorted(map(find, edge.values()))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"root": list(parents), "first": list(map(find, parents))}
        )
