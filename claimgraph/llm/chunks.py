"""Cached tokenisation that avoids re-encoding repeated chunks of text.

Byte-level BPE first splits text on ``SPLIT_PATTERN`` and encodes each match independently. Some match boundaries can be
detected from two adjacent bytes. The *chunks* between them can be encoded independently, and most are duplicates.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from claimgraph.llm.arrays import from_binary_array
from claimgraph.llm.words import build_byte_class_table, dictionary_encode_slices

# The pre-tokenisation pattern that the public byte-level BPE vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_ID = np.dtype("<u4")

# Class 3 holds UTF-8 lead bytes that never start a whitespace character. Class 0 holds bytes that cannot be classified alone.
_BYTE_CLASSES = build_byte_class_table(
    rb"[0-9A-Za-z]", rb"[!-~]", rb"[\xc3-\xe0\xe4-\xf4]", rb" ", rb"\s"
)
_ALPHANUMERIC, _MARK, _VISIBLE_LEAD, _SPACE, _OTHER_BLANK = range(1, 6)
_CACHE_BYTES, _CACHE_ENTRY_BYTES = 128 << 20, 130


class ChunkEncoder:
    """Batch text encoder with a bounded chunk cache. Only cache misses are passed to ``encode_fn``.

    ``encode_fn`` takes UTF-8 chunks and returns the token ids of each as ``TOKEN_ID`` bytes. If ``splits_by_pattern``
    is false, each text is treated as a single chunk.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[bytes]], list[bytes]],
        splits_by_pattern: bool = True,
    ):
        self._encode = encode_fn
        self._splits_by_pattern = splits_by_pattern
        self._known: dict[bytes, bytes] = {}
        self._held_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset. Null text is treated as empty."""
        data, text_offsets = from_binary_array(texts, np.uint8)
        boundaries = (
            _find_safe_boundaries(data, text_offsets)
            if self._splits_by_pattern
            else np.unique(text_offsets)
        )
        chunks, codes = dictionary_encode_slices(data, boundaries)
        encoded = pa.array(
            self._look_up(chunks.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids, chunk_offsets = from_binary_array(encoded.take(codes), TOKEN_ID)
        return ids, chunk_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        if self._held_bytes > _CACHE_BYTES:
            self._known, self._held_bytes = {}, 0
        encoded = list(map(self._known.get, chunks))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        new_chunks = [chunks[i] for i in miss_indices]
        new_ids = self._encode(new_chunks)
        for i, chunk, ids in zip(miss_indices, new_chunks, new_ids, strict=True):
            encoded[i] = self._known[chunk] = ids
        self._held_bytes += (
            sum(map(len, new_chunks))
            + sum(map(len, new_ids))
            + _CACHE_ENTRY_BYTES * len(miss_indices)
        )
        return encoded


def _find_safe_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that are match boundaries of the split pattern regardless of the wider context.

    These occur before the last whitespace character preceding a visible one; after that whitespace too, unless it is
    a space, which attaches to the next word; and between an ASCII letter or digit and ASCII punctuation.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_visible = np.append(
        (byte_classes >= _ALPHANUMERIC) & (byte_classes <= _VISIBLE_LEAD), False
    )
    is_visible[text_offsets] = False
    is_boundary = np.append((byte_classes >= _SPACE) & is_visible[1:], True)
    is_boundary[1:] |= (byte_classes == _OTHER_BLANK) & is_visible[1:]
    is_boundary[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
        byte_classes[1:] == _MARK
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
