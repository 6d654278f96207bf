"""Vectorised splitting of text batches into dictionary-encoded words, with no per-word Python loop."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimgraph.llm.arrays import from_binary_array, run_start_mask


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.fullmatch(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# A word is a run of bytes with the same non-zero class. All non-ASCII characters are treated as letters.
NON_WHITESPACE = build_byte_class_table(rb"\S")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")
WORDS_AND_PUNCTUATION = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"\S")

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenisedTexts:
    """The dictionary-encoded words of a batch of texts, with ASCII letters lowercased.

    Text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]``. Word ``j`` is ``vocabulary[codes[j]]`` and spans
    bytes ``starts[j]`` to ``ends[j]`` of the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        ).take(self.codes)


def split_words(
    texts: pa.Array | pa.ChunkedArray, class_table: bytes
) -> TokenisedTexts:
    """Split whole texts into words using a byte class table. Null texts produce no words."""
    data, text_offsets = from_binary_array(pc.ascii_lower(texts), np.uint8)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.append(run_start_mask(byte_classes), True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes.take(boundaries[:-1]) != 0
    vocabulary, codes = dictionary_encode_slices(data, boundaries, is_word)
    word_indices = np.flatnonzero(is_word)
    starts = boundaries.take(word_indices)
    return TokenisedTexts(
        vocabulary,
        codes.take(word_indices),
        np.searchsorted(starts, text_offsets),
        starts,
        boundaries[1:].take(word_indices),
    )


def dictionary_encode_slices(
    data: np.ndarray, offsets: np.ndarray, valid_mask: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the byte slices between consecutive offsets, returning the dictionary and each slice's index.

    If ``valid_mask`` is given, only the slices it selects are added to the dictionary.
    """
    validity = (
        None
        if valid_mask is None
        else pa.py_buffer(np.packbits(valid_mask, bitorder="little"))
    )
    slices = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [validity, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    encoded = slices.dictionary_encode()
    return encoded.dictionary, np.frombuffer(
        encoded.indices.buffers()[1], np.int32, len(slices)
    )


def extend_hash(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Combine each word-sequence hash with the hash of the next word."""
    mixed = hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _ODD_MULTIPLIER
    mixed += next_word_hashes
    return mixed
