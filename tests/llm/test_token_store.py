import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimgraph.llm import queries
from claimgraph.llm.range_coder import MAX_VOCABULARY, compress, decompress
from claimgraph.llm.tables import get_tokenizer_path
from claimgraph.llm.token_store import (
    CorruptBlockError,
    pack_block,
    read_token_store,
    unpack_block,
    write_token_store,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_text,
    read_stored_rows,
)


@settings(deadline=None, max_examples=25)
@given(
    st.integers(0, 6000),
    st.sampled_from([1, 2, 300, MAX_VOCABULARY]),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_compression_round_trip(count, vocab_size, noise_rate, seed):
    rng = np.random.default_rng(seed)
    ids = np.where(
        rng.random(count) < noise_rate,
        rng.integers(vocab_size, size=count),
        np.arange(count) % 7 % vocab_size,
    )
    assert (decompress(compress(ids, vocab_size), count, vocab_size) == ids).all()


@pytest.mark.parametrize(
    "period",
    [
        range(256),
        [
            token
            for first in range(16)
            for second in range(16, 32)
            for token in (first, second, 32 + (first + second) % 16)
        ],
    ],
    ids=["order 1", "order 2"],
)
def test_context_model_compresses_periodic_ids_better_than_shuffled_ids(period):
    ids = np.resize(period, 300_000)
    assert (
        len(compress(ids, 256))
        < len(compress(np.random.default_rng(0).permutation(ids), 256)) / 4
    )


def test_detects_corruption_and_truncation_at_every_byte():
    block = pack_block(pa.array([4, None]), np.array([5, 6, 0, 0]), np.array([0, 3, 4]))
    assert unpack_block(block)[0].to_pylist() == [4, None]
    for offset in range(len(block)):
        for corrupted in (
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupted)


def reference_token_ids(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    start = 0
    tokenizer.encode_special_tokens = True
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@pytest.mark.parametrize("name", [queries.STORE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order_across_blocks(spark, tmp_path, name):
    rows = (
        [(90 - n, make_text(n, 40)) for n in range(60)]
        + make_edge_case_rows()
        + [(-5, "negative")]
    )
    write_token_store(
        documents(spark, rows),
        get_tokenizer_path(name),
        tmp_path / "store",
        block_ids=200,
    )
    assert read_token_store(spark, tmp_path / "store").orderBy(
        "start"
    ).collect() == list(reference_token_ids(rows, name))


def test_sample_corpus_matches_reference_tokenizer(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in reference_token_ids(
            read_stored_rows(data_dir), queries.STORE_TOKENIZER
        )
    ]
    assert sorted(queries.stored_token_ids(spark, data_dir).collect()) == expected


def test_empty_table_produces_empty_store(spark, tmp_path):
    write_token_store(
        documents(spark, []),
        get_tokenizer_path(queries.STORE_TOKENIZER),
        tmp_path / "store",
    )
    assert read_token_store(spark, tmp_path / "store").collect() == []
