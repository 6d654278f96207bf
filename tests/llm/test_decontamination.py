import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimgraph.llm.decontamination import (
    find_benchmark_overlap,
    remove_benchmark_overlap,
)
from claimgraph.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.corpora import documents, make_edge_case_rows, make_text, split_words

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=200),
    st.integers(1, 9),
    st.data(),
)
def test_fm_index_locates_every_occurrence(symbols, sample_rate, data):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    phrase = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FmIndex(np.array(symbols), sample_rate)
    positions = index.locate(
        *index.find(np.array(phrase), np.array([0]), np.array([len(phrase)]))
    )
    assert sorted(positions) == [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


def brute_force_contamination(text, items, window):
    words = split_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item, WORD_PATTERN)
        width = min(window, len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        words,
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 600, "benchmark_bytes": 150}],
    ids=["one pass", "several"],
)
def test_overlap_matches_brute_force(spark, sizes):
    items = [(n, make_text(n, 9, vocabulary=4)) for n in (2, 10, 11)]
    items += [
        (20, "ONE"),
        (21, None),
        (22, "?!"),
        (None, "漢字 🙂🙂"),
        (23, "ab, cd: ab"),
        (23, "no id"),
        (24, "one one"),
    ]
    rows = make_edge_case_rows() + [
        (50 + n, "é… " + make_text(100 + n, 60, vocabulary=4).title())
        for n in range(30)
    ]
    actual = find_benchmark_overlap(
        documents(spark, rows),
        spark.createDataFrame(items * 2, ITEMS_SCHEMA),
        window=4,
        **sizes,
    )
    for (doc_id, text), row in zip(
        sorted(rows, key=repr),
        sorted(actual.collect(), key=lambda row: f"{row.doc_id},"),
        strict=True,
    ):
        words, hit_positions, item_ids = brute_force_contamination(text, items, 4)
        assert row[:4] == (doc_id, len(words), len(hit_positions), item_ids)
        assert [
            pos for span in row.spans for pos in range(span.first_word, span.end_word)
        ] == sorted(hit_positions)
        assert all(span.end_word not in hit_positions for span in row.spans)
        assert all(
            split_words(text[span.start : span.end], WORD_PATTERN)
            == words[span.first_word : span.end_word]
            for span in row.spans
        )


def test_removes_contaminated_passages_and_preserves_clean_rows(spark):
    passage = make_text(1, 12)
    rows = [
        (1, f"Ä🙂 {passage.upper()}.\ufeff Kept; {passage}"),
        (2, passage),
        (3, make_text(2, 50)),
        (4, None),
        (None, ""),
    ]
    docs = documents(spark, rows)
    cleaned = remove_benchmark_overlap(
        docs, spark.createDataFrame([(7, passage)], ITEMS_SCHEMA)
    )
    assert cleaned.dtypes == docs.dtypes
    assert [row[:2] for row in cleaned.collect()] == [
        (1, "Ä🙂 [REMOVED].\ufeff Kept; [REMOVED]"),
        *rows[2:],
    ]


def test_empty_tables(spark):
    empty_benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    assert find_benchmark_overlap(
        documents(spark, [(1, "a b")]), empty_benchmark
    ).collect() == [(1, 2, 0, [], [])]
    assert (
        remove_benchmark_overlap(
            documents(spark, []), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
