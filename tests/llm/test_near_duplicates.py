import random
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from claimgraph.llm.arrays import lengths_to_offsets
from claimgraph.llm.near_duplicates import drop_near_duplicates, similarity_components
from claimgraph.llm.set_relations import SetSimilarityJoin
from tests.llm.corpora import documents, make_edge_case_rows, make_text, split_words


def find_similar_pairs(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def brute_force_clusters(rows, shingle_size, threshold):
    words_by_doc = {
        doc_id: split_words(text) for doc_id, text in rows if doc_id is not None
    }
    shingles = {
        key: {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for key, words in words_by_doc.items()
    }
    pairs, component = find_similar_pairs(shingles, threshold), {
        key: key for key in shingles
    }
    for a, b in pairs:
        merged = {component[a], component[b]}
        component = {
            key: min(merged) if label in merged else label
            for key, label in component.items()
        }
    return sorted(
        (key, len(shingles[key]), component[key], sum(key in pair for pair in pairs))
        for key in shingles
    )


def run_similarity_join(sets, threshold):
    sizes = np.array([len(elements) for elements in sets])
    join = SetSimilarityJoin(
        np.concatenate([sorted(elements) for elements in sets]),
        lengths_to_offsets(sizes),
        sizes,
        np.arange(len(sets)),
        threshold,
    )
    return join, sorted(
        (min(row, other), max(row, other))
        for row, matches in join.answers()
        for other in matches
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 24), max_size=7), min_size=1, max_size=25),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_similarity_join_reports_each_pair_once(deltas, threshold):
    sets = [set(range(4, 20)) ^ delta for delta in deltas] + [
        delta for delta in deltas if delta
    ]
    assert run_similarity_join(sets, threshold)[1] == find_similar_pairs(
        dict(enumerate(sets)), threshold
    )


def test_near_duplicates_derive_matches_from_one_set():
    join, pairs = run_similarity_join(
        [set(range(100)) - {missing} for missing in range(50)], Fraction(9, 10)
    )
    assert len(pairs) == 50 * 49 // 2
    assert join.derived_sets == 48


def make_near_duplicates(seed, count):
    rng = random.Random(seed)
    words = make_text(seed, 70).split()
    for _ in range(count):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = make_text(
            rng.random(), rng.randrange(3)
        ).split()
        yield " ".join(words)


def test_matches_brute_force_when_clusters_span_many_cells(spark, any_size):
    texts = [
        *make_near_duplicates(1, 90),
        *make_near_duplicates(2, 20),
        *[make_text(1, 70).upper()] * 40,
        "a b",
        "A  b",
        "b a",
        "a b c",
    ]
    texts += [f"{make_text(3, 100)} {make_text(n, n % 12)}" for n in range(10, 40)] + [
        make_text(5, 11),
        make_text(5, 12),
        make_text(5, 10),
    ]
    rows = make_edge_case_rows() + list(
        zip(random.Random(0).sample(range(20, 999), len(texts)), texts)
    )
    components_df = similarity_components(
        documents(spark, rows), shingle_words=3, threshold=0.9, cell_shingles=4000
    )
    assert sorted(components_df.collect()) == brute_force_clusters(
        rows, 3, Fraction(9, 10)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (5, make_text(1, 100)),
        (2, make_text(1, 99)),
        (2, make_text(1, 99)),
        (3, make_text(1, 60)),
        (3, "zz"),
        (4, None),
        (6, ""),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == [
        rows[1],
        rows[3],
        *rows[5:],
    ]


def test_empty_table(spark):
    assert similarity_components(documents(spark, [])).collect() == []
