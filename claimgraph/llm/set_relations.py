"""An exact Jaccard similarity join over the sets in one tile, using set relations (Wang et al., 2017).

Two optimisations avoid redundant work. Index-level skipping splits posting lists into blocks of equal set size, sorted
by position, so a probe scans only the head of each block. Answer-level skipping computes a set's overlaps
incrementally from those of a highly similar, already processed set, using the few elements in which the two differ.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from claimgraph.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
)

_RELATED_SHARE = 0.75


def compute_prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix-filter length for each set size.

    Under any global element order, two similar sets share at least one element within their prefixes.
    """
    return sizes + (-sizes * threshold.numerator) // threshold.denominator + 1


class SetSimilarityJoin:
    """A similarity join over sets whose elements are sorted in one global order.

    ``sizes`` includes leading elements that were pruned because they occur in no other set. Only sets with different
    ``sides`` are paired.
    """

    def __init__(
        self,
        elements: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        sides: np.ndarray,
        threshold: Fraction,
    ):
        self._offsets = offsets
        self._sizes = sizes
        self._sides = sides
        self._threshold = threshold
        self._lengths = np.diff(offsets)
        set_ids = offsets_to_row_indices(offsets)
        sort_order = np.argsort(elements)
        is_run_start = run_start_mask(elements[sort_order])
        self._elements = np.empty(len(elements), np.int64)
        self._elements[sort_order] = np.cumsum(is_run_start) - 1
        self._holders = set_ids[sort_order]
        self._holder_offsets = np.append(np.flatnonzero(is_run_start), len(elements))
        self._is_marked = np.zeros(len(self._holder_offsets), bool)
        self._is_open = np.ones(len(sizes), bool)
        self._left_out = sizes - self._lengths
        self._prefixes = np.clip(
            compute_prefix_lengths(sizes, threshold) - self._left_out, 0, self._lengths
        )
        self._build_index()
        self.derived_sets = 0

    def answers(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set with its matches among the unprocessed sets, so every pair is reported exactly once."""
        for pivot_id in np.argsort(self._sizes, kind="stable").tolist():
            if not self._is_open[pivot_id] or not len(
                candidates := self._probe(pivot_id)
            ):
                continue
            pivot_elements = self._elements_of(pivot_id)
            self._is_marked[pivot_elements] = True
            pivot_overlaps = np.full(len(self._sizes), -1)
            pivot_overlaps[candidates] = overlaps = self._marked_counts(candidates)
            yield pivot_id, self._partners(pivot_id, candidates, overlaps)

            related_ids = candidates[
                overlaps >= _RELATED_SHARE * self._sizes[candidates]
            ]
            for related_id in related_ids.tolist():
                if len(candidates := self._probe(related_id)):
                    uncached_ids = candidates[pivot_overlaps[candidates] < 0]
                    pivot_overlaps[uncached_ids] = self._marked_counts(uncached_ids)
                    overlaps = (
                        pivot_overlaps[candidates]
                        + self._overlap_changes(pivot_elements, related_id)[candidates]
                    )
                    self.derived_sets += 1
                    yield related_id, self._partners(related_id, candidates, overlaps)
            self._is_marked[pivot_elements] = False

    def _build_index(self) -> None:
        """Build an inverted index of prefix entries, sorted by element, set size and position.

        Entries with the same element and set size form a block.
        """
        entries = concat_ranges(self._offsets[:-1], self._prefixes)
        set_ids = offsets_to_row_indices(lengths_to_offsets(self._prefixes))
        positions = entries - self._offsets[set_ids] + self._left_out[set_ids]
        self._span = int(self._sizes.max(initial=0)) + 1
        keys = self._elements[entries] * self._span + self._sizes[set_ids]
        sort_order = np.lexsort((positions, keys))
        is_block_start = run_start_mask(keys[sort_order])
        self._block_keys, self._block_starts = keys[sort_order][
            is_block_start
        ], np.flatnonzero(is_block_start)
        self._entry_keys = (np.cumsum(is_block_start) - 1) * self._span + positions[
            sort_order
        ]
        self._entry_sets = set_ids[sort_order]

    def _probe(self, probe_id: int) -> np.ndarray:
        """Mark a set as processed and return the unprocessed sets that pass the prefix, length and position filters."""
        self._is_open[probe_id] = False
        size, (numerator, denominator) = (
            int(self._sizes[probe_id]),
            self._threshold.as_integer_ratio(),
        )
        prefix_keys = (
            self._elements_of(probe_id)[: self._prefixes[probe_id]] * self._span
        )
        first_blocks = self._block_keys.searchsorted(
            prefix_keys - (-size * numerator) // denominator
        )
        counts = (
            self._block_keys.searchsorted(
                prefix_keys + min(size * denominator // numerator + 1, self._span)
            )
            - first_blocks
        )
        blocks = concat_ranges(first_blocks, counts)
        set_sizes = self._block_keys[blocks] % self._span
        min_overlap = self._least_overlap(size + set_sizes)
        can_match = (
            self._lengths[probe_id] - np.arange(len(prefix_keys)).repeat(counts)
            >= min_overlap
        )
        blocks = blocks[can_match]
        max_position = (set_sizes - min_overlap)[can_match]
        starts = self._block_starts[blocks]
        scan_lengths = (
            self._entry_keys.searchsorted(
                blocks * self._span + max_position, side="right"
            )
            - starts
        )
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[self._entry_sets[concat_ranges(starts, scan_lengths)]] = True
        return np.flatnonzero(
            is_candidate & self._is_open & (self._sides != self._sides[probe_id])
        )

    def _partners(
        self, probe_id: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps
            >= self._least_overlap(self._sizes[probe_id] + self._sizes[candidates])
        ]

    def _least_overlap(self, size_sums: np.ndarray) -> np.ndarray:
        numerator, denominator = self._threshold.as_integer_ratio()
        return -(-size_sums * numerator // (numerator + denominator))

    def _elements_of(self, set_id: int) -> np.ndarray:
        return self._elements[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _marked_counts(self, set_ids: np.ndarray) -> np.ndarray:
        lengths = self._lengths[set_ids]
        return row_sums(
            self._is_marked[
                self._elements[concat_ranges(self._offsets[set_ids], lengths)]
            ],
            lengths_to_offsets(lengths),
        )

    def _overlap_changes(
        self, pivot_elements: np.ndarray, related_id: int
    ) -> np.ndarray:
        """Return each set's overlap with the related set minus its overlap with the currently marked pivot."""
        elements = self._elements_of(related_id)
        is_common = self._is_marked[elements]
        self._is_marked[elements] = False
        pivot_only = pivot_elements[self._is_marked[pivot_elements]]
        self._is_marked[elements] = is_common
        return self._holder_counts(elements[~is_common]) - self._holder_counts(
            pivot_only
        )

    def _holder_counts(self, elements: np.ndarray) -> np.ndarray:
        starts = self._holder_offsets[elements]
        set_ids = self._holders[
            concat_ranges(starts, self._holder_offsets[elements + 1] - starts)
        ]
        return np.bincount(set_ids, minlength=len(self._sizes))
