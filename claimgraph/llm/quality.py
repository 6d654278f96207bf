"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Shards train in parallel from the same state, and their updates are
averaged after each epoch (iterative parameter mixing, McDonald et al., 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    rebatch_by_size,
)
from claimgraph.llm.corpus import select_id_and_text, deduplicate_by_min_text
from claimgraph.llm.tasks import broadcast
from claimgraph.llm.words import WORDS_AND_PUNCTUATION, extend_hash, split_words
from claimgraph.scratch import run_with_cleanup, create_snapshot

_BATCH_BYTES = 2 << 20
_BIAS = 0
_REPEATED_WORD = 1
_RESERVED_FEATURES = 2


@dataclass(frozen=True)
class NgramFeatures:
    """Hashes the 1- to ``order``-grams of a text into ``2 ** bits`` features, with counts normalised by word count.

    Runs of punctuation count as words. N-grams that end in a consecutively repeated word map to one reserved feature,
    so repetition is detected regardless of the word.
    """

    bits: int = 20
    order: int = 2

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram feature indices, one row per word for the n-grams ending there, and each text's offset."""
        words = split_words(texts, WORDS_AND_PUNCTUATION)
        hashes = words.hashes()
        text_starts = words.offsets[:-1][np.diff(words.offsets) > 0]
        is_repeated = hashes == np.roll(hashes, 1)
        is_repeated[text_starts] = False
        features = np.empty((len(hashes), self.order), np.int64)
        ngram_hashes = hashes
        for prefix_length in range(self.order):
            if prefix_length:
                prefix_hashes = np.roll(ngram_hashes, 1)
                prefix_hashes[text_starts] = prefix_length
                ngram_hashes = extend_hash(prefix_hashes, hashes)
            features[:, prefix_length] = np.maximum(
                ngram_hashes >> np.uint64(64 - self.bits), _RESERVED_FEATURES
            )
        features[is_repeated, 1:] = _REPEATED_WORD
        return features, words.offsets

    def sparse_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct features, including the bias, in CSR form: (features, values, offsets)."""
        features, offsets = self.of(texts)
        flat_indices = (
            offsets_to_row_indices(offsets)[:, None] << self.bits | features
        ).ravel()
        flat_indices, counts = np.unique(
            np.append(flat_indices, np.arange(len(texts)) << self.bits | _BIAS),
            return_counts=True,
        )
        rows = flat_indices >> self.bits
        columns = flat_indices & ((1 << self.bits) - 1)
        values = np.where(
            columns == _BIAS, 1.0, counts / np.maximum(np.diff(offsets), 1)[rows]
        )
        return (
            columns,
            values,
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer with per-feature learning rates ``alpha / (beta + sqrt(n))`` and L1 and L2 penalties.

    The defaults suit feature values that are normalised by word count and therefore usually far below one.
    """

    alpha: float = 20.0
    beta: float = 0.03
    l1: float = 0.0001
    l2: float = 0.0001
    examples_per_step: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self,
        state: np.ndarray,
        rows: tuple[np.ndarray, np.ndarray, np.ndarray],
        labels: np.ndarray,
    ) -> None:
        """Run one mini-batch training pass over the sparse ``rows``, updating ``state`` (z and n) in place."""
        (z, n), (features, values, offsets) = state, rows
        for start in range(0, len(labels), self.examples_per_step):
            batch_offsets = offsets[start : start + self.examples_per_step + 1]
            active_features, inverse_indices = np.unique(
                features[batch_offsets[0] : batch_offsets[-1]], return_inverse=True
            )
            batch_values = values[batch_offsets[0] : batch_offsets[-1]]
            old_n = n[active_features]
            weights = self.weights(z[active_features], old_n)
            predictions = _sigmoid(
                row_sums(
                    weights[inverse_indices] * batch_values,
                    batch_offsets - batch_offsets[0],
                )
            )
            errors = predictions - labels[start : start + self.examples_per_step]
            gradient = np.bincount(
                inverse_indices,
                np.repeat(errors, np.diff(batch_offsets)) * batch_values,
            )
            n[active_features] = new_n = old_n + gradient**2
            z[active_features] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )


@dataclass(frozen=True)
class QualityModel:
    """Trained model with one weight per feature. Its size depends on ``features.bits``, not on the corpus."""

    features: NgramFeatures
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features, offsets = self.features.of(texts)
        weight_sums = row_sums(
            self.weights.take(features.ravel()), offsets * self.features.order
        )
        return _sigmoid(
            self.weights[_BIAS] + weight_sums / np.maximum(np.diff(offsets), 1)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    features: NgramFeatures = NgramFeatures(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    max_examples: int = 40_000,
    shards: int = 6,
    epochs: int = 3,
) -> QualityModel:
    """Train a model to predict the 0/1 column ``label`` of ``labels`` from the full texts, joined on ``doc_id``.

    At most ``max_examples`` labelled ids are sampled by hash. This limit allows them to be broadcast, which avoids
    shuffling the corpus. Each id yields one example, using its mean label and minimum text. Null ids and labels are
    ignored. With no examples, all weights are zero and every text scores 0.5. The model is independent of input
    partitioning and of how often the input rows are duplicated.
    """
    targets = create_snapshot(
        labels.select(
            F.col("doc_id").cast("bigint"), F.col(label).cast("double").alias("target")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("target").alias("target"))
        .join(
            select_id_and_text(docs).groupBy("doc_id").agg(F.count("*").alias("texts")),
            "doc_id",
        )
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples),
        repeated_ids=F.count_if(F.col("texts") > 1),
    )
    labelled_docs = select_id_and_text(docs).join(
        F.broadcast(targets.rows.drop("texts")), "doc_id"
    )
    if targets["repeated_ids"]:
        labelled_docs = deduplicate_by_min_text(labelled_docs)
    examples = create_snapshot(labelled_docs.withColumn("digest", F.xxhash64("text")))
    targets.folder.remove()
    sharded_examples = examples.rows.repartitionById(
        shards, F.pmod(F.hash("doc_id"), shards)
    )
    state = np.zeros((2, 1 << features.bits))
    for epoch in range(epochs):
        epoch_examples = sharded_examples.sortWithinPartitions(
            F.xxhash64(F.lit(epoch), "doc_id", "digest")
        )
        state = _train_averaged_epoch(
            epoch_examples, state, features, optimizer, shards
        )
    examples.folder.remove()
    return QualityModel(features, optimizer.weights(*state).astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of label 1) for each input row, without a shuffle.

    Null texts and texts without words are scored by the bias alone. Rows with null ids and duplicate rows are scored
    normally.
    """
    broadcast_model = broadcast(docs, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": broadcast_model.value.probabilities(batch["text"]),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows of ``docs`` whose ``score_quality`` score is at least ``threshold``, preserving all columns."""
    broadcast_model = broadcast(docs, model)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            yield batch.filter(
                broadcast_model.value.probabilities(batch["text"]) >= threshold
            )

    return docs.mapInArrow(filter_batches, docs.schema)


def _train_averaged_epoch(
    examples: DataFrame,
    state: np.ndarray,
    features: NgramFeatures,
    optimizer: FtrlOptimizer,
    shards: int,
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state``, and return ``state`` plus the mean of their updates.

    Shuffle files are deleted at the end of each epoch, so disk usage does not grow with the number of epochs.
    """
    broadcast_state = broadcast(examples, state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            optimizer.learn(
                local_state,
                features.sparse_rows(batch["text"]),
                np.asarray(batch["target"]),
            )
        local_state -= broadcast_state.value
        updated_features = np.flatnonzero(local_state[1])
        yield pa.record_batch(
            {
                "feature": updated_features,
                "z": local_state[0, updated_features],
                "n": local_state[1, updated_features],
            }
        )

    deltas = examples.mapInArrow(train_shard, "feature bigint, z double, n double")
    sum_aggs = F.sum("z").alias("z"), F.sum("n").alias("n")
    delta_snapshot = run_with_cleanup(
        examples.sparkSession, lambda: deltas.groupBy("feature").agg(*sum_aggs)
    )
    delta_sums = delta_snapshot.rows.toArrow()
    delta_snapshot.folder.remove()
    broadcast_state.destroy()
    new_state = state.copy()
    new_state[:, np.asarray(delta_sums["feature"])] += (
        np.array([delta_sums["z"], delta_sums["n"]]) / shards
    )
    return new_state


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
