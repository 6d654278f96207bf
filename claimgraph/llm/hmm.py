"""The forward-backward algorithm for hidden Markov models, vectorised over a batch of sequences (Rabiner, 1989)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from claimgraph.llm.arrays import lengths_to_offsets, offsets_to_row_indices


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities, indexed ``start[state]``, ``transition[state, next_state]``, ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        symbols, sequence_ids, step_offsets = _to_time_major(symbols, offsets)
        _, scales = self._forward(symbols, step_offsets)
        return np.bincount(sequence_ids, np.log10(scales[:, 0]), len(offsets) - 1)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Baum-Welch expected start, transition and emission counts, stacked in that order."""
        symbols, _, step_offsets = _to_time_major(symbols, offsets)
        alpha, scales = self._forward(symbols, step_offsets)
        weighted_beta = self.emission.take(symbols, axis=0)
        weighted_beta /= scales
        transition_sums = np.zeros_like(self.transition)
        transition_t = self.transition.T.copy()
        for prev_start, start, end in reversed(
            list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))
        ):
            prev_step = slice(prev_start, prev_start + end - start)
            next_weighted_beta = weighted_beta[start:end]
            transition_sums += alpha[prev_step].T @ next_weighted_beta
            beta = next_weighted_beta @ transition_t
            alpha[prev_step] *= beta
            weighted_beta[prev_step] *= beta
        emission_counts = [
            np.bincount(symbols, posterior, len(self.emission)) for posterior in alpha.T
        ]
        start_counts = alpha[: np.count_nonzero(np.diff(offsets))].sum(axis=0)
        return np.vstack(
            [
                start_counts,
                transition_sums * self.transition,
                np.column_stack(emission_counts),
            ]
        )

    def _forward(
        self, symbols: np.ndarray, step_offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state distribution after each symbol, and the symbol's probability given the preceding ones."""
        alpha = self.emission.take(symbols, axis=0)
        scales = np.empty((len(symbols), 1))
        ones = np.ones((len(self.start), 1))
        previous = None
        for start, end in pairwise(step_offsets):
            current = alpha[start:end]
            current *= (
                self.start
                if previous is None
                else previous[: end - start] @ self.transition
            )
            current /= np.dot(current, ones, out=scales[start:end])
            previous = current
        return alpha, scales


def _to_time_major(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Reorder symbols by time step, longest sequence first, so that each step is a contiguous slice.

    Returns the reordered symbols, the sequence index of each, and the offsets of the time steps.
    """
    lengths = np.diff(offsets)
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    time_steps = offsets_to_row_indices(step_offsets)
    sequence_ids = np.argsort(-lengths, kind="stable").take(
        np.arange(len(symbols)) - step_offsets.take(time_steps)
    )
    return (
        symbols.take(offsets.take(sequence_ids) + time_steps).astype(np.int64),
        sequence_ids,
        step_offsets.tolist(),
    )
