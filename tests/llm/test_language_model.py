import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimgraph.llm import queries
from claimgraph.llm.arrays import lengths_to_offsets
from claimgraph.llm.hmm import HiddenMarkovModel
from claimgraph.llm.language_model import score_with_hmm
from tests.llm.corpora import documents, make_edge_case_rows, make_text, split_words
from tests.support import assert_same_rows


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    sequences = [[0, 3], [1, 1, 2, 0, 3], [2], [3, 0, 0]]
    start = rng.dirichlet(np.ones(3))
    transition = rng.dirichlet(np.ones(3), 3)
    model = HiddenMarkovModel(start, transition, rng.dirichlet(np.ones(4), 3).T.copy())
    likelihoods, counts = [], np.zeros((8, 3))
    for symbols in sequences:
        path_probabilities = {
            path: start[path[0]]
            * transition[path[:-1], path[1:]].prod()
            * model.emission[symbols, path].prod()
            for path in itertools.product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (row_indices, path + path), probability / likelihoods[-1])
    batch = np.concatenate(sequences), lengths_to_offsets(
        [len(symbols) for symbols in sequences]
    )
    assert model.log10_likelihoods(*batch) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(*batch) == pytest.approx(counts)


def test_counts_are_exact_and_single_state_hmm_matches_unigram_model(spark):
    rows = make_edge_case_rows() + [
        (20 + n, make_text(n, 30, vocabulary=900)) for n in range(20)
    ]
    tokenized_docs = [
        (doc_id, doc_id is not None and doc_id % 4 == 1, [*split_words(text), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    expected = []
    for doc_id, held_out, tokens in tokenized_docs:
        unigram_score = math.fsum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
                unigram_score,
                unigram_score,
            )
        )
    scored = score_with_hmm(
        documents(spark, rows),
        F.col("doc_id") % 4 == 1,
        states=1,
        iterations=1,
        frequent_symbols=20_000,
    )
    assert_same_rows(scored, expected)


def test_hmm_outperforms_unigram_model_on_held_out_text(spark, sample_dir):
    held_out = queries.language_model_scores(spark, sample_dir).where("held_out")
    gain_per_token = held_out.selectExpr(
        "sum(score - base_score) / sum(n_tokens)"
    ).first()[0]
    assert gain_per_token > 0.1


def test_empty_training_set(spark):
    assert (
        score_with_hmm(documents(spark, []), F.lit(False), iterations=1).collect() == []
    )
    assert_same_rows(
        score_with_hmm(documents(spark, [(1, "a b")]), F.lit(True), iterations=1),
        [(1, True, 3, 0, 0, 0.0, 0.0)],
    )
