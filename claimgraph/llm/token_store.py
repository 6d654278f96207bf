"""Read and write a tokenised corpus as range-coded, checksummed blocks.

A store is a Parquet directory with one row per block, sorted by ascending ``doc_id``, so Spark commits it atomically
on any file system. Each block contains whole documents and resets the model, so it can be decoded independently:

    "CGT1" | document count, vocabulary size, CRC-32 of the token ids | per document: id, validity flag, token count |
    range-coded token ids | CRC-32 of all preceding bytes

Integers are little-endian.
"""

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimgraph.files import AnyPath
from claimgraph.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    rebatch_by_size,
    to_binary_array,
)
from claimgraph.llm.chunks import TOKEN_ID, ChunkEncoder
from claimgraph.llm.corpus import assign_partition_keys, select_id_and_text
from claimgraph.llm.range_coder import compress, decompress
from claimgraph.llm.tasks import broadcast
from claimgraph.operators.running import with_preceding_sums
from claimgraph.scratch import materialize

_STORE_SCHEMA = "part int, block_no int, first_doc_id bigint, last_doc_id bigint, n_ids bigint, block binary"
_MAGIC = b"CGT1"
_HEADER, _HEADER_BYTES = "<4sIII", 16
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<u4")])
_BATCH_BYTES, _PART_BYTES = 4 << 20, 72 << 20
_CHUNKS_PER_CALL = 1024


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def write_token_store(
    docs_df: DataFrame,
    tokenizer_path: str | os.PathLike,
    folder: AnyPath,
    *,
    end_id: int = 0,
    block_ids: int = 1 << 21
) -> None:
    """Tokenise each document in full, append ``end_id``, and write blocks of about ``block_ids`` ids to a new folder.

    ``tokenizer_path`` points to a JSON file in the tokenizers library's format. No special tokens are added, and
    special token strings in the input are encoded as ordinary text. A null or empty text produces only ``end_id``.
    Every row is stored: null document ids sort first, and duplicate document ids are ordered by a hash of the text.
    An empty input produces a store with no blocks.
    """
    tokenizer_json_bc = broadcast(
        docs_df, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_batches = _tokenise_batches(batches, tokenizer_json_bc.value, end_id)
        for block_no, block in enumerate(
            rebatch_by_size(token_batches, "ids", block_ids * TOKEN_ID.itemsize)
        ):
            ids, offsets = from_binary_array(block["ids"], TOKEN_ID)
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "block_no": pa.array([block_no], pa.int32()),
                    "first_doc_id": block["doc_id"][:1],
                    "last_doc_id": block["doc_id"][-1:],
                    "n_ids": [len(ids)],
                    "block": [pack_block(block["doc_id"], ids, offsets)],
                }
            )

    keyed_df, num_partitions = assign_partition_keys(
        select_id_and_text(docs_df), _PART_BYTES
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned_df = keyed_df.repartitionByRange(
        num_partitions, *sort_keys, "key"
    ).drop("key")
    blocks_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_blocks, _STORE_SCHEMA
    )
    write_options = {
        "compression": "none",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(8 << 20),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "1",
    }
    blocks_df.write.options(**write_options).parquet(str(folder))


def read_token_store(spark: SparkSession, folder: AnyPath) -> DataFrame:
    """Return one row per stored document, with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Reading a corrupt block raises ``CorruptBlockError``.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in zip(*batch.columns):
                doc_ids, ids, offsets = unpack_block(block.as_py())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets),
                    }
                )

    blocks_df = spark.read.schema(_STORE_SCHEMA).parquet(str(folder))
    block_keys = ["part", "block_no"]
    offsets_df = with_preceding_sums(
        blocks_df.select(*block_keys, "n_ids"), [], block_keys, start=F.col("n_ids")
    )
    joined_df = blocks_df.join(
        materialize(offsets_df.drop("n_ids")), block_keys
    ).select("start", "block")
    return joined_df.mapInArrow(
        decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def pack_block(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> bytes:
    """Serialise a block from its document ids, concatenated token ids and per-document offsets."""
    doc_index = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    doc_index["doc_id"], doc_index["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
    doc_index["n_ids"] = np.diff(offsets)
    vocab_size = int(ids.max(initial=0)) + 1
    header = struct.pack(
        _HEADER, _MAGIC, len(doc_index), vocab_size, zlib.crc32(ids.astype(TOKEN_ID))
    )
    body = header + doc_index.tobytes() + compress(ids, vocab_size)
    return body + zlib.crc32(body).to_bytes(4, "little")


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Validate and deserialise a block into the ``(doc_ids, ids, offsets)`` passed to ``pack_block``."""
    body, trailer = block[:-4], block[-4:]
    if not body.startswith(_MAGIC) or trailer != zlib.crc32(body).to_bytes(4, "little"):
        raise CorruptBlockError("a block's bytes do not match their checksum")
    _, num_docs, vocab_size, ids_checksum = struct.unpack_from(_HEADER, body)
    doc_index = np.frombuffer(body, _DOCUMENT_DTYPE, num_docs, _HEADER_BYTES)
    offsets = lengths_to_offsets(doc_index["n_ids"])
    ids = decompress(
        body[_HEADER_BYTES + doc_index.nbytes :], int(offsets[-1]), vocab_size
    ).astype(TOKEN_ID)
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("a block's decoded ids do not match their checksum")
    return pa.array(doc_index["doc_id"].copy(), mask=~doc_index["has_id"]), ids, offsets


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threading by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: list[bytes]) -> list[bytes]:
        groups = (
            [chunk.decode(errors="replace") for chunk in group]
            for group in batched(chunks, _CHUNKS_PER_CALL)
        )
        encodings = (
            tokenizer.encode_batch_fast(group, add_special_tokens=False)
            for group in groups
        )
        return [
            array("I", encoding.ids).tobytes()
            for encoding in chain.from_iterable(encodings)
        ]

    encoder = ChunkEncoder(encode_chunks, _splits_by_pattern(tokenizer))
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        ids, offsets = encoder(batch["text"])
        terminated_ids = to_binary_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})


def _splits_by_pattern(tokenizer: Tokenizer) -> bool:
    """Return whether standard byte-level pre-tokenisation is the only step before the tokenizer's model."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
