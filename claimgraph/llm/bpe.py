"""Byte-level BPE as a tree reduction over a monoid of token sequences.

Two tokens are *compatible* if their concatenated bytes encode to those same two tokens. A sequence is the encoding
of its bytes if and only if all adjacent tokens are compatible (Berglund and van der Merwe, 2023). Two encoded halves
can therefore be joined by re-encoding a window around their boundary: once the window is compatible with the token
on each side, no token outside it can change.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.llm.arrays import from_binary_array, rebatch_by_size, to_binary_array
from claimgraph.llm.chunks import SPLIT_PATTERN, TOKEN_ID, ChunkEncoder
from claimgraph.llm.corpus import select_id_and_text
from claimgraph.llm.tasks import broadcast

Ranks = dict[bytes, int]
Tokens = tuple[int, ...]

_ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary"
_BATCH_BYTES = 1 << 20
_SHORT_CHUNK_BYTES = 16
_REMEMBERED_RESULTS = 1 << 16
_REMEMBERED_LONG_RESULTS = 16
_DECODED_LEAF_IDS = 2048


def read_ranks(path: str | PathLike) -> Ranks:
    """Read a ``.tiktoken`` file. Each line holds a Base64-encoded token and its rank, which is also its id."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class TreeEncoder:
    """Divide-and-conquer BPE encoder that recursively splits the input in half and joins the encoded halves."""

    def __init__(self, ranks: Ranks):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._short_tree = lru_cache(_REMEMBERED_RESULTS)(self._tree)
        # A small cache is enough: a long repeating pattern has only a few distinct halves at each recursion level.
        self._long_tree = lru_cache(_REMEMBERED_LONG_RESULTS)(self._tree)
        self._pair = lru_cache(_REMEMBERED_RESULTS)(self._reencode)

    def encode(self, piece: bytes) -> Tokens:
        """Encode one match of the split pattern. A match that is in the vocabulary encodes to that single token."""
        rank = self._ranks.get(piece)
        return self._tree(piece) if rank is None else (rank,)

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Encode the concatenated bytes of two encoded sequences. Associative, with the empty sequence as identity."""
        if not left or not right:
            return left + right
        encode_pair = self._pair
        left_start = len(left) - 1
        right_end = 1
        window = encode_pair(left[left_start], right[0])
        while True:
            left_compatible = (
                not left_start
                or encode_pair(*(pair := (left[left_start - 1], window[0]))) == pair
            )
            right_compatible = (
                right_end >= len(right)
                or encode_pair(*(pair := (window[-1], right[right_end]))) == pair
            )
            if left_compatible and right_compatible:
                return left[:left_start] + window + right[right_end:]
            if not left_compatible:
                left_start = max(2 * left_start - len(left), 0)
            if not right_compatible:
                right_end *= 2
            window = self._reencode(*left[left_start:], *right[:right_end])

    def _tree(self, data: bytes) -> Tokens:
        if len(data) <= 1:
            return (self._ranks[data],) if data else ()
        middle = len(data) // 2
        encode_half = (
            self._short_tree if middle <= _SHORT_CHUNK_BYTES else self._long_tree
        )
        return self.join(encode_half(data[:middle]), encode_half(data[middle:]))

    def _reencode(self, *window: int) -> Tokens:
        """Re-encode a window's bytes, merging the lowest-ranked pair first and the leftmost pair on ties."""
        data = b"".join([self._bytes[token] for token in window])
        get_rank = self._ranks.get
        size = len(data)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        merges = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(merges)
        while merges:
            _, start, end = heapq.heappop(merges)
            boundary = ends[start]
            if not 0 < boundary < size or ends[boundary] != end:
                continue
            ends[start], ends[boundary], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(merges, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(merges, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        )


class TreeDecoder:
    """Divide-and-conquer decoder that looks up short slices of token ids and concatenates their bytes."""

    def __init__(self, ranks: Ranks):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) > _DECODED_LEAF_IDS:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()


def encode_texts(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenise each row into ``doc_id``, ``n_tokens`` and ``ids`` (little-endian uint32), without a shuffle.

    Each match of ``pattern`` in the full text is encoded independently, with no special tokens. Null or empty text
    produces no token ids. Rows with a null ``doc_id`` and duplicate rows are encoded like any other.
    """
    ranks_bc = broadcast(docs, _validate_ranks(ranks))
    return select_id_and_text(docs).mapInArrow(
        lambda batches: _encode_batches(batches, ranks_bc.value, pattern),
        _ENCODED_SCHEMA,
    )


def decode_texts(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes. Null ``ids`` decode as empty; unknown ids raise an error."""
    ranks_bc = broadcast(encoded, ranks)
    df = encoded.select(F.col("doc_id").cast("bigint"), "ids")
    return df.mapInArrow(
        lambda batches: _decode_batches(batches, ranks_bc.value),
        "doc_id bigint, ids binary, decoded binary",
    )


def encode_and_decode(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``encode_texts`` output plus ``decoded`` bytes. Chaining both steps would need two Python workers per task."""
    ranks_bc = broadcast(docs, _validate_ranks(ranks))

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_batches(
            _encode_batches(batches, ranks_bc.value, pattern), ranks_bc.value
        )

    return select_id_and_text(docs).mapInArrow(
        round_trip, f"{_ENCODED_SCHEMA}, decoded binary"
    )


def _validate_ranks(ranks: Ranks) -> Ranks:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def _encode_batches(
    batches: Iterator[pa.RecordBatch], ranks: Ranks, pattern: str
) -> Iterator[pa.RecordBatch]:
    tree_encoder = TreeEncoder(ranks)
    find_matches = regex.compile(pattern).finditer

    def encode_chunk(chunk: bytes) -> bytes:
        ids = array("I")
        for match in find_matches(chunk.decode(errors="replace")):
            ids.extend(tree_encoder.encode(match[0].encode()))
        return ids.tobytes()

    chunk_encoder = ChunkEncoder(
        lambda chunks: list(map(encode_chunk, chunks)), pattern == SPLIT_PATTERN
    )
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        ids, offsets = chunk_encoder(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], ranks: Ranks
) -> Iterator[pa.RecordBatch]:
    decoder = TreeDecoder(ranks)
    for batch in batches:
        ids, offsets = from_binary_array(batch["ids"], TOKEN_ID)
        texts = [
            decoder.decode(ids[start:end]) for start, end in pairwise(offsets.tolist())
        ]
        yield batch.append_column("decoded", pa.array(texts, pa.binary()))
