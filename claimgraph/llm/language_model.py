"""Score texts with a hidden Markov language model that is trained on the corpus itself.

Texts are split on whitespace, A-Z is lowercased, and an end token is appended. A state emits a *symbol* (a token
class), and the symbol emits a token. Each frequent token has its own symbol. Rare tokens are bucketed into symbols by
their last byte and split the symbol's probability in proportion to their add-one counts; all out-of-vocabulary tokens
count as a single token. This bounds the size of the matrices broadcast to tasks. The vocabulary keeps the exact count
of every word and grows with the corpus, so it is only ever stored as a distributed table.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.llm.arrays import (
    from_binary_array,
    row_sums,
    rebatch_by_size,
    to_binary_array,
)
from claimgraph.llm.corpus import assign_hash_blocks, select_id_and_text
from claimgraph.llm.hmm import HiddenMarkovModel
from claimgraph.llm.tasks import broadcast
from claimgraph.llm.words import NON_WHITESPACE, split_words
from claimgraph.operators.joins import LookupTable
from claimgraph.scratch import run_with_cleanup, materialize

_BLOCK_BYTES, _BATCH_BYTES = 12 << 20, 1 << 20
_SYMBOL = np.dtype("<u2")
_UNSEEN, _FIRST_FREQUENT = 256, 257
# Words never contain a space, so a space is safe to use as the end-of-text token.
_END_TOKEN = b" "
_SELF_TRANSITION_PROBABILITY = 0.98
_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, n_known bigint, log_weight double, symbols binary"
)


def score_with_hmm(
    docs: DataFrame,
    held_out: Column,
    *,
    states: int = 8,
    iterations: int = 5,
    frequent_symbols: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Train on the full text of rows where ``held_out`` is false or null, and score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities: ``base_score`` under an add-one smoothed unigram model, and ``score`` under the HMM. With one
    state they are equal. A token is frequent if it makes up at least ``1 / frequent_symbols`` of the training tokens.

    A null or empty text consists of only the end token. Rows with null ids and duplicate rows are counted and scored
    like any other. Without training rows every token is out of vocabulary, and both scores are 0.
    """
    if frequent_symbols + _FIRST_FREQUENT > np.iinfo(_SYMBOL).max:
        raise ValueError("too many frequent symbols to number them in 16 bits")
    input_df = select_id_and_text(docs, held_out.eqNullSafe(True).alias("held_out"))
    job = partial(
        _train_and_score, input_df, states, iterations, frequent_symbols, seed
    )
    return run_with_cleanup(docs.sparkSession, job).rows


def _train_and_score(
    docs: DataFrame, states: int, iterations: int, frequent_symbols: int, seed: int
) -> DataFrame:
    blocked_df, block_count = assign_hash_blocks(docs, _BLOCK_BYTES)
    blocks = blocked_df.groupBy("block")
    block_words = materialize(
        blocks.applyInArrow(_count_words, "block int, word binary, count bigint")
    )
    vocabulary = LookupTable(
        block_words.where("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
    )
    train_tokens = vocabulary.stored["tokens"] or 0
    frequent, smoothed_counts, type_counts = _build_symbol_table(
        vocabulary.rows, train_tokens / frequent_symbols
    )

    # Each word has at most one row per block, so frequent words cannot skew this join.
    counts = vocabulary.join(
        block_words.drop("count"), "word", largest_group=block_count
    ).groupBy("block")
    encode = partial(_encode_as_symbols, frequent=broadcast(docs, frequent))
    encoded_df = materialize(
        blocks.cogroup(counts).applyInArrow(encode, _ENCODED_SCHEMA)
    )

    model = _init_random_model(smoothed_counts, states, seed)
    for _ in range(iterations):
        model = _reestimate_model(
            _compute_expected_counts(encoded_df.where("NOT held_out"), model),
            type_counts,
        )
    scored_df = _score_documents(encoded_df, model, smoothed_counts).withColumn(
        "train_tokens", F.lit(train_tokens).cast("bigint")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def _tokens(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise a block and return its vocabulary, each token's vocabulary index, and the offsets of the texts."""
    words = split_words(texts, NON_WHITESPACE)
    vocabulary = pa.concat_arrays(
        [words.vocabulary.cast(pa.binary()), pa.array([_END_TOKEN])]
    )
    token_ids = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return vocabulary, token_ids, words.offsets + np.arange(len(words.offsets))


def _count_words(block: pa.Table) -> pa.Table:
    vocabulary, token_ids, offsets = _tokens(block["text"])
    is_training = np.repeat(~np.asarray(block["held_out"]), np.diff(offsets))
    counts = np.bincount(token_ids[is_training], minlength=len(vocabulary))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(counts)),
            "word": vocabulary,
            "count": counts,
        }
    )


def _build_symbol_table(
    vocabulary: DataFrame, min_count: float
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the frequent words and, per symbol, the sum of add-one counts and the number of distinct words."""
    frequent_word = F.when(F.col("count") >= min_count, F.col("word")).alias("own_word")
    last_byte = (
        F.conv(F.hex(F.substring("word", -1, 1)), 16, 10).cast("int").alias("ending")
    )
    totals = vocabulary.groupBy(frequent_word, last_byte).agg(
        F.sum("count").alias("count"), F.count("*").alias("types")
    )
    totals = totals.toArrow().sort_by("own_word")
    symbols = np.where(
        totals["own_word"].is_valid(),
        _FIRST_FREQUENT + np.arange(len(totals)),
        totals["ending"],
    )
    type_counts = np.bincount(
        np.append(symbols, _UNSEEN), np.append(totals["types"], 1)
    )
    smoothed_counts = type_counts + np.bincount(
        symbols, totals["count"], len(type_counts)
    )
    return totals["own_word"].drop_null().combine_chunks(), smoothed_counts, type_counts


def _encode_as_symbols(
    block: pa.Table, known: pa.Table, *, frequent: Broadcast
) -> pa.Table:
    """Encode each text as symbols and sum its tokens' log add-one counts. Sorts by length to batch similar lengths."""
    vocabulary, token_ids, offsets = _tokens(block["text"])
    counts = np.asarray(
        known["count"].take(pc.index_in(vocabulary, known["word"])).fill_null(0)
    )
    word_bytes, word_offsets = from_binary_array(vocabulary, np.uint8)
    frequent_ids = np.asarray(pc.index_in(vocabulary, frequent.value).fill_null(-1))
    symbols = np.select(
        [frequent_ids >= 0, counts > 0],
        [_FIRST_FREQUENT + frequent_ids, word_bytes[word_offsets[1:] - 1]],
        _UNSEEN,
    )
    columns = {
        "doc_id": block["doc_id"],
        "held_out": block["held_out"],
        "n_known": row_sums((counts > 0).take(token_ids), offsets),
        "log_weight": row_sums(np.log10(counts + 1).take(token_ids), offsets),
        "symbols": to_binary_array(symbols.astype(_SYMBOL).take(token_ids), offsets),
    }
    return pa.table(columns).take(np.argsort(np.diff(offsets)))


def _init_random_model(
    smoothed_counts: np.ndarray, states: int, seed: int
) -> HiddenMarkovModel:
    """Initialise with perturbed unigram emissions and sticky transitions, so states separate in a few iterations."""
    emission = smoothed_counts[:, None] * np.random.default_rng(seed).lognormal(
        sigma=1.0, size=(len(smoothed_counts), states)
    )
    transition = (
        _SELF_TRANSITION_PROBABILITY * np.eye(states)
        + (1 - _SELF_TRANSITION_PROBABILITY) / states
    )
    return HiddenMarkovModel(
        np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
    )


def _compute_expected_counts(
    encoded_df: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    """Run the E-step: sum the expected counts within each partition, then aggregate them in Spark by matrix row."""
    broadcast_model = broadcast(encoded_df, model)
    shape = (1 + len(model.start) + len(model.emission), len(model.start))
    columns = [f"state_{state}" for state in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in rebatch_by_size(batches, "symbols", _BATCH_BYTES):
            counts += broadcast_model.value.expected_counts(
                *from_binary_array(batch["symbols"], _SYMBOL)
            )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row", *columns]
        )

    schema = ", ".join(["row bigint", *(f"{name} double" for name in columns)])
    totals = (
        encoded_df.select("symbols")
        .mapInArrow(sum_partition, schema)
        .groupBy("row")
        .sum(*columns)
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros(shape)
    counts[np.asarray(totals["row"])] = np.column_stack(totals.columns[1:])
    return counts


def _reestimate_model(counts: np.ndarray, type_counts: np.ndarray) -> HiddenMarkovModel:
    """Run the M-step: normalise expected counts, splitting each token's pseudocount across states by occupancy."""
    states = counts.shape[1]
    start = counts[0] + 1
    transition = counts[1 : 1 + states] + 1
    emission = counts[1 + states :]
    occupancy = emission.sum(axis=0) + 1
    emission = emission + np.outer(type_counts, occupancy / occupancy.sum())
    return HiddenMarkovModel(
        start / start.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def _score_documents(
    encoded_df: DataFrame, model: HiddenMarkovModel, smoothed_counts: np.ndarray
) -> DataFrame:
    broadcast_params = broadcast(
        encoded_df, (model, np.log10(np.maximum(smoothed_counts, 1)))
    )
    log_total = np.log10(smoothed_counts.sum())

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hmm, log_smoothed_counts = broadcast_params.value
        for batch in rebatch_by_size(batches, "symbols", _BATCH_BYTES):
            symbols, offsets = from_binary_array(batch["symbols"], _SYMBOL)
            lengths = np.diff(offsets)
            log_weights = np.asarray(batch["log_weight"])
            log_prob_given_symbols = log_weights - row_sums(
                log_smoothed_counts.take(symbols), offsets
            )
            scores = {
                "n_tokens": lengths,
                "base_score": log_weights - lengths * log_total,
                "score": hmm.log10_likelihoods(symbols, offsets)
                + log_prob_given_symbols,
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "held_out", "n_known")}
                | scores
            )

    schema = "doc_id bigint, held_out boolean, n_known bigint, n_tokens bigint, base_score double, score double"
    return encoded_df.mapInArrow(score_partition, schema)
