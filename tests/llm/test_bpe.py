import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from claimgraph.llm import queries
from claimgraph.llm.bpe import (
    TreeDecoder,
    TreeEncoder,
    decode_texts,
    encode_and_decode,
    encode_texts,
    read_ranks,
)
from claimgraph.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from claimgraph.llm.tables import get_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, read_stored_rows
from tests.support import sha256

EDGE_CASE_CHARS = " \n\t\r'stA1!.é漢🙂\xa0\x85\x1c\u2003\u3000²\u0301"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=30), min_size=3, max_size=3),
)
def test_join_is_associative_and_matches_sequential_merging(merges, parts):
    ranks = {
        token: rank for rank, token in enumerate([b"a", b"b", *map(str.encode, merges)])
    }

    def merge_sequentially(text):
        tokens = [letter.encode() for letter in text]
        while pairs := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(zip(tokens, tokens[1:]))
            if a + b in ranks
        ]:
            pos = min(pairs)[1]
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        return tuple(ranks[token] for token in tokens)

    join, (first, second, third) = TreeEncoder(ranks).join, map(
        merge_sequentially, parts
    )
    assert (
        join(join(first, second), third)
        == join(first, join(second, third))
        == merge_sequentially("".join(parts))
    )


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(st.text(EDGE_CASE_CHARS, max_size=12), max_size=4))
def test_chunking_never_splits_a_regex_match(library_ids, texts):
    ids, offsets = ChunkEncoder(
        lambda chunks: [library_ids(chunk.decode()) for chunk in chunks]
    )(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks, library_ids):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (20, "".join(rng.choices(EDGE_CASE_CHARS, k=20_000))),
        (21, "".join(rng.choices("ethan", k=9000))),
    ]
    expected = [
        (doc_id, len(ids := library_ids(text)) // 4, ids, (text or "").encode())
        for doc_id, text in rows
    ]
    assert encode_and_decode(documents(spark, rows), ranks).collect() == expected
    assert (
        decode_texts(encode_texts(documents(spark, []), ranks), ranks).collect() == []
    )
    encoded_df = spark.createDataFrame(
        [(1, None), (None, library_ids("é!"))], "doc_id bigint, ids binary"
    )
    assert [row.decoded for row in decode_texts(encoded_df, ranks).collect()] == [
        b"",
        "é!".encode(),
    ]


def test_sample_corpus(spark, sample_dir, library_ids):
    expected = [
        (doc_id, len(ids := library_ids(text)) // 4, sha256(ids), sha256(text.encode()))
        for doc_id, text in read_stored_rows(sample_dir)
    ]
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_rejects_incomplete_vocabularies_and_unknown_ids(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        encode_texts(documents(spark, []), {b"a": 0})
    with pytest.raises(IndexError):
        TreeDecoder({b"a": 0, b"b": 2}).decode(np.array([0, 1]))
