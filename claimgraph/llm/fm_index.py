"""An FM-index over one shard's word IDs (Ferragina and Manzini, 2000). Queries are vectorised across phrases."""

import numpy as np

from claimgraph.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

_ONE = np.uint64(1)


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words.take(positions >> 6) >> (positions & 63).view(np.uint64) & _ONE
        ) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return self._ones_before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & low_mask
        )

    def child_position(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to their indices after a stable partition that puts the zeros before the ones."""
        ones_before = self.rank(positions)
        return np.where(bits, self.zeros + ones_before, positions - ones_before)


class WaveletTree:
    """Rank queries over a symbol sequence. The nodes of each level share one bit vector (Claude et al., 2015)."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append((1 << bit, RankBitVector(is_set)))
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must occur in the sequence."""
        for mask, level in self._levels:
            positions = level.child_position(positions, (symbols & mask) != 0)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and the number of its earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for mask, level in self._levels:
            bits = level.at(positions)
            symbols += bits * mask
            positions = level.child_position(positions, bits)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """Phrase index over a sequence of positive symbols. Stores the position of every ``sample_rate``-th suffix only."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        symbol_counts = np.bincount(text)
        suffix_array = build_suffix_array(text)
        self._size = len(text)
        self._smaller = lengths_to_offsets(symbol_counts)
        self._preceding = WaveletTree(text.take(suffix_array - 1), len(symbol_counts))
        is_sampled = suffix_array // sample_rate * sample_rate == suffix_array
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[start : start + length]``.

        All symbols must occur in the text. Returns each phrase's first matching suffix array row and its match count.
        """
        bounds = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (bounds[0, active] < bounds[1, active])
            ]
            if not len(active):
                break
            symbol = symbols[starts[active] + lengths[active] - 1 - n_matched]
            bounds[:, active] = self._smaller[symbol] + self._preceding.rank(
                symbol, bounds.take(active, axis=1)
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, first_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the text position of every row in the given ranges, by LF-mapping to the nearest sampled suffix."""
        rows = concat_ranges(first_rows, counts)
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied groups. The text must end in a unique 0 sentinel."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    tied = rows = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied = tied.take(order)
        is_group_start = run_start_mask(keys.take(order))
        suffix_array[rows] = tied
        rank[tied] = np.maximum.accumulate(rows * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied.take(still_tied)
        rows = rows.take(still_tied)
        keys = rank.take(tied) * size + rank.take(tied + prefix_length)
        prefix_length *= 2
    return suffix_array
