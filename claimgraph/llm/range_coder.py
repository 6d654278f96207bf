"""An adaptive context-mixing range coder for one block of token ids.

The block is split into equal-length *lanes*. Each lane has its own range coder, and all lanes advance one id at a
time while updating a shared model, so each step takes only a few vectorised operations. All arithmetic is on
integers, so the encoder and decoder produce identical results on every platform.
"""

import numpy as np

MAX_VOCABULARY = 1 << 19

# Use a prime so that periodic input does not align across lanes, which would stop them learning from each other.
_IDS_PER_LANE = 509
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_CONTEXT_BITS = 20
_TOTAL_BITS = np.uint64(_FREQUENCY_BITS + _WEIGHT_BITS)
_DIGIT_BITS = np.uint64(32)
_DIGIT_MASK = np.uint64(0xFFFFFFFF)
_FULL_RANGE = np.iinfo(np.uint64).max
_MAX_CONFIDENCE = 3
_MIXER_STATES = 2 * (_MAX_CONFIDENCE + 1) ** 2


class _SuccessorTable:
    """Predicts the next id per context by streaming majority vote, with confidence capped at ``_MAX_CONFIDENCE``."""

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, self._table.take(contexts)
        self.ids, self.confidence = self._entries >> 2, self._entries & _MAX_CONFIDENCE

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update the table with the observed ids and return a mask of the correct predictions."""
        is_correct = self.ids == ids
        updated = (
            self._entries
            + (is_correct & (self.confidence < _MAX_CONFIDENCE))
            - ~is_correct
        )
        should_replace = ~is_correct & (self.confidence == 0)
        self._table[self._contexts] = updated + should_replace * ((ids << 2) - updated)
        return is_correct


class _MixingModel:
    """A weighted mixture of three next-id predictors, evaluated for every lane.

    Order 0 is the frequency distribution of all ids seen so far, refreshed whenever the number of ids doubles.
    Orders 1 and 2 each predict the most likely successor of the previous one or two ids. The weights are each order's
    historical hit rate in the current confidence state.
    """

    def __init__(self, vocabulary: int, num_lanes: int):
        self._order1 = _SuccessorTable(vocabulary)
        self._order2 = _SuccessorTable(1 << _CONTEXT_BITS)
        self._last = self._before_last = np.zeros(num_lanes, np.int64)
        self._wins = np.tile([4, 1, 1], (_MIXER_STATES, 1))
        self._counts = np.ones(vocabulary, np.int64)
        self._uncounted = []
        self._steps = 0
        self._refresh_order0()

    def predict(self) -> None:
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(
            (self._before_last * 0x9E3779B1 >> 11) + self._last
            & (1 << _CONTEXT_BITS) - 1
        )
        self._state = (
            order1.confidence << 3 | order2.confidence << 1 | (order1.ids == order2.ids)
        ).astype(np.int64)
        weights = self._wins.T * ((1 << _WEIGHT_BITS) - 1) // self._wins.sum(axis=1)
        masses = (weights << _FREQUENCY_BITS).astype(np.int32)
        self._mass1, self._mass2 = masses[1].take(self._state), masses[2].take(
            self._state
        )
        self._weight0 = (1 << _WEIGHT_BITS) - (
            self._mass1 + self._mass2 >> _FREQUENCY_BITS
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval in the mixed cumulative distribution."""
        pred1 = self._order1.ids
        pred2 = self._order2.ids
        indices = ids.astype(np.int64)
        start = (
            self._weight0 * self._starts.take(indices)
            + self._mass1 * (pred1 < ids)
            + self._mass2 * (pred2 < ids)
        )
        size = (
            self._weight0 * self._sizes.take(indices)
            + self._mass1 * (pred1 == ids)
            + self._mass2 * (pred2 == ids)
        )
        return start.astype(np.uint64), size.astype(np.uint64)

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``.

        Subtracting the probability mass of orders 1 and 2 reduces the search to an order-0 table lookup.
        """
        pred1, pred2 = self._order1.ids, self._order2.ids
        start1 = self._weight0 * self._starts.take(pred1) + self._mass2 * (
            pred2 < pred1
        )
        start2 = self._weight0 * self._starts.take(pred2) + self._mass1 * (
            pred1 <= pred2
        )
        mass1_below = np.minimum(np.maximum(points, start1) - start1, self._mass1)
        mass2_below = np.minimum(np.maximum(points, start2) - start2, self._mass2)
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        return self._owners.take((points - mass1_below - mass2_below) // self._weight0)

    def learn(self, ids: np.ndarray) -> None:
        best_orders = np.maximum(
            self._order1.learn(ids), self._order2.learn(ids) * np.uint8(2)
        )
        self._wins += np.bincount(
            self._state * 3 + best_orders, minlength=self._wins.size
        ).reshape(-1, 3)
        self._before_last, self._last = self._last, ids.astype(np.int64)
        self._uncounted.append(self._last)
        self._steps += 1
        if self._steps.bit_count() == 1 and self._steps < _IDS_PER_LANE:
            self._counts += 32 * np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted = []
            self._refresh_order0()

    def _refresh_order0(self) -> None:
        remaining_mass = (1 << _FREQUENCY_BITS) - len(self._counts)
        self._sizes = (1 + self._counts * remaining_mass // self._counts.sum()).astype(
            np.int32
        )
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._owners = None


def compress(ids: np.ndarray, vocabulary: int) -> bytes:
    """Range-encode token ids.

    The payload holds a 16-bit digit count per lane, followed by each lane's 32-bit digits, all little-endian.
    """
    if vocabulary > MAX_VOCABULARY or ids.max(initial=0) >= vocabulary:
        raise ValueError(
            f"ids must lie below a vocabulary size of at most {MAX_VOCABULARY}"
        )
    num_lanes, num_steps = _compute_lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids.astype(np.int32), (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    model = _MixingModel(vocabulary, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, _FULL_RANGE, np.uint64)
    digits = np.zeros((num_steps + 2) * num_lanes, np.uint64)
    write_pos = np.arange(num_lanes)
    for step_ids in ids_by_step:
        model.predict()
        start, size = model.interval(step_ids)
        scale = width >> _TOTAL_BITS
        new_low = low + scale * start
        digits[write_pos.compress(new_low < low) - num_lanes] += np.uint64(1)
        low, width = new_low, scale * size
        digits[write_pos] = low >> _DIGIT_BITS
        needs_renorm = width <= _DIGIT_MASK
        shift = needs_renorm * _DIGIT_BITS
        low <<= shift
        width <<= shift
        write_pos += needs_renorm * num_lanes
        model.learn(step_ids)
    digits[write_pos], digits[write_pos + num_lanes] = (
        low >> _DIGIT_BITS,
        low & _DIGIT_MASK,
    )

    digit_counts = write_pos // num_lanes + 2
    digits = digits.reshape(-1, num_lanes)[: digit_counts.max()]
    for i in range(len(digits) - 1, 0, -1):
        digits[i - 1] += digits[i] >> _DIGIT_BITS
    is_used = np.arange(len(digits)) < digit_counts[:, None]
    return (
        digit_counts.astype("<u2").tobytes() + digits.astype("<u4").T[is_used].tobytes()
    )


def decompress(payload: bytes, num_ids: int, vocabulary: int) -> np.ndarray:
    """Decode ``num_ids`` token ids from a payload produced by ``compress``."""
    num_lanes, num_steps = _compute_lane_shape(num_ids)
    digit_counts = np.frombuffer(payload, "<u2", num_lanes).astype(np.int64)
    digits = np.append(
        np.frombuffer(payload, "<u4", offset=2 * num_lanes), np.uint32(0)
    )
    read_pos = np.cumsum(digit_counts) - digit_counts + 2
    code_offset = (
        digits[read_pos - 2].astype(np.uint64) << _DIGIT_BITS | digits[read_pos - 1]
    )
    model = _MixingModel(vocabulary, num_lanes)
    width = np.full(num_lanes, _FULL_RANGE, np.uint64)
    ids_by_step = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in ids_by_step:
        model.predict()
        scale = width >> _TOTAL_BITS
        step_ids[:] = model.ids_at((code_offset // scale).astype(np.int32))
        start, size = model.interval(step_ids)
        code_offset -= scale * start
        width = scale * size
        needs_renorm = width <= _DIGIT_MASK
        shift = needs_renorm * _DIGIT_BITS
        code_offset = code_offset << shift | digits.take(read_pos) * needs_renorm
        width <<= shift
        read_pos += needs_renorm
        model.learn(step_ids)
    return ids_by_step.T.ravel()[:num_ids].view(np.uint32)


def _compute_lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps needed for ``num_ids`` ids. The last lane is padded."""
    return max(-(-num_ids // _IDS_PER_LANE), 1), min(num_ids, _IDS_PER_LANE)
