"""Candidate filtering for lockstep billing detection: find the MinHash LSH buckets that contain a matching pair.

A bucket represents two procedures billed in similar months. The number of codes and months is limited, so buckets
accumulate false positives as billers are added. Candidate pairs are therefore verified locally, using month bitmasks,
and are never shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.schema import CODE
from claimgraph.session import get_max_group_rows

# Two billers whose months have a Jaccard similarity of 0.7 on three procedures share a bucket with 99% probability.
_NUM_BANDS = 8
_HASHES_PER_BAND = 2

_BATCH_ITEMS = 250_000
# Tolerance so that floating-point error does not reject a pair that is exactly on the threshold.
_EPSILON = 1e-9

_BUCKET_MEMBER_SCHEMA = pa.schema(
    {
        "npi": pa.string(),
        "first": pa.int64(),
        "second": pa.int64(),
        "has_tie": pa.bool_(),
    }
)


class MatchRule(NamedTuple):
    calendar_months: int
    min_months: int
    min_agreement: float
    min_procedures: int


def find_matching_buckets(series: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each ``npi`` of every ``bucket`` with a matching pair, with ``has_tie`` set if it has a match there.

    ``series`` holds the ``months`` for each ``npi`` and procedure. Procedures are hash-partitioned into cells, each
    biller's series are replicated to the cells of its procedures, and a bucket is searched in the cell of its first
    procedure.
    """
    procedure_counts = (
        series.groupBy("npi").count().where(F.col("count") >= rule.min_procedures)
    )
    estimated_cost = (
        procedure_counts.agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    )
    num_cells = estimated_cost // (4 * get_max_group_rows(series.sparkSession)) + 1

    def search_cell(cell_rows: pa.Table) -> pa.Table:
        billers = _BillerSeries(cell_rows["series"].combine_chunks(), rule)
        npis = cell_rows["npi"].combine_chunks().cast(pa.string())
        batches = [
            pa.record_batch([npis.take(members), *columns], _BUCKET_MEMBER_SCHEMA)
            for hashes in billers.bands
            for members, *columns in billers.search_band(
                hashes, billers.codes % num_cells == cell_rows["cell"][0].as_py()
            )
        ]
        return pa.Table.from_batches(batches, _BUCKET_MEMBER_SCHEMA).cast(
            _BUCKET_MEMBER_SCHEMA.set(0, cell_rows.schema.field("npi"))
        )

    min_hashes = [
        f"array_min(transform(months, m -> xxhash64({seed}, m)))"
        for seed in range(_NUM_BANDS * _HASHES_PER_BAND)
    ]
    band_hashes = ", ".join(
        f"xxhash64({CODE}, {', '.join(min_hashes[band::_NUM_BANDS])})"
        for band in range(_NUM_BANDS)
    )
    bucket = F.xxhash64(F.least("first", "second"), F.greatest("first", "second"))
    return (
        series.selectExpr(
            "npi",
            f"struct(xxhash64({CODE}) AS code, months, array({band_hashes}) AS bands) AS own",
        )
        .groupBy("npi")
        .agg(F.sort_array(F.collect_list("own")).alias("series"))
        .where(F.size("series") >= rule.min_procedures)
        .withColumn(
            "cell",
            F.explode(
                F.array_distinct(
                    F.transform("series.code", lambda code: F.pmod(code, num_cells))
                )
            ),
        )
        .groupBy("cell")
        .applyInArrow(
            search_cell, "npi string, first bigint, second bigint, has_tie boolean"
        )
        .select("npi", bucket.alias("bucket"), "has_tie")
    )


class _BillerSeries:
    """The series of all billers in one cell, flattened into arrays ordered by biller and code."""

    def __init__(self, series: pa.ListArray, rule: MatchRule):
        codes, months, bands = series.flatten().flatten()
        self.codes = np.asarray(codes)
        self.bands = np.asarray(bands.flatten()).reshape(-1, _NUM_BANDS).T
        self._rule = rule
        self._widths = np.asarray(series.value_lengths(), np.int64)
        self._starts = np.cumsum(self._widths) - self._widths
        self._owners = np.repeat(np.arange(len(series)), self._widths)
        self._ranks = np.unique(self.codes, return_inverse=True)[1]
        self._keys = self._owners << 32 | self._ranks
        self._sizes = np.asarray(months.value_lengths(), np.int64)
        word_idx, bit_idx = np.divmod(
            np.asarray(months.flatten().dictionary_encode().indices), 64
        )
        self._masks = np.zeros((len(codes), word_idx.max() + 1), np.uint64)
        flat_idx = (
            np.repeat(np.arange(len(codes)) * self._masks.shape[1], self._sizes)
            + word_idx
        )
        np.add.at(
            self._masks.ravel(), flat_idx, np.uint64(1) << bit_idx.astype(np.uint64)
        )

    def search_band(
        self, hashes: np.ndarray, in_cell: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the members, both hashes and match flags of buckets with a match whose first series is ``in_cell``."""
        _, hash_ids, hash_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = hash_counts[hash_ids] > 1
        hashes, hash_ids, biller_ids, in_cell = (
            values[is_shared] for values in (hashes, hash_ids, self._owners, in_cell)
        )
        anchors = np.flatnonzero(in_cell)[np.argsort(hash_ids[in_cell])]
        pair_counts = (
            np.searchsorted(biller_ids, biller_ids[anchors], "right") - anchors - 1
        )
        # Split only where the first hash changes, so that no bucket spans two batches.
        for batch in _split_batches_by_cost(
            np.cumsum(pair_counts)[
                np.searchsorted(hash_ids[anchors], hash_ids[anchors])
            ]
        ):
            anchor_idx, second = _expand_ranges(anchors[batch] + 1, pair_counts[batch])
            first = anchors[batch][anchor_idx]
            order = np.argsort(bucket_keys := hash_ids[first] << 32 | hash_ids[second])
            first, second = first[order], second[order]
            bucket_ids = np.cumsum(np.diff(bucket_keys[order], prepend=-1) > 0) - 1
            has_match = self._has_tie(biller_ids[first], bucket_ids)
            in_matching_bucket = np.bincount(bucket_ids, has_match)[bucket_ids] > 0
            yield biller_ids[first[in_matching_bucket]], hashes[
                first[in_matching_bucket]
            ], hashes[second[in_matching_bucket]], has_match[in_matching_bucket]

    def _has_tie(self, members: np.ndarray, bucket_ids: np.ndarray) -> np.ndarray:
        """Return whether each member matches another member of its bucket.

        Each member scans its bucket cyclically and stops once it finds a match, so a lockstep block needs only one
        comparison per member.
        """
        bucket_sizes = np.bincount(bucket_ids)
        start = (np.cumsum(bucket_sizes) - bucket_sizes)[bucket_ids]
        size = bucket_sizes[bucket_ids]
        has_match = np.zeros(len(members), bool)
        pending = np.arange(len(members))
        step = 1
        while len(pending := pending[~has_match[pending] & (size[pending] > step)]):
            num_offsets = max(1, min(step, _BATCH_ITEMS // len(pending)))
            pending_idx, offset = _expand_ranges(
                step, np.minimum(num_offsets, size[pending] - step)
            )
            left = pending[pending_idx]
            right = start[left] + (left - start[left] + offset) % size[left]
            # Beyond half the bucket size, an unmatched member on the right has already tested the reverse pair.
            is_untested = (2 * offset <= size[left]) | has_match[right]
            left = left[is_untested]
            right = right[is_untested]
            is_match = self._are_tied(members[left], members[right])
            has_match[left[is_match]] = has_match[right[is_match]] = True
            step += num_offsets
        return has_match

    def _are_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each biller pair matches, testing distinct pairs once from the side with fewer procedures."""
        smaller = np.where(self._widths[left] <= self._widths[right], left, right)
        pairs, inverse_idx = np.unique(
            smaller << 32 | (left + right - smaller), return_inverse=True
        )
        smaller, larger = np.divmod(pairs, 1 << 32)
        match_counts = np.zeros(len(pairs), np.int64)
        for batch in _split_batches_by_cost(np.cumsum(self._widths[smaller])):
            pair_idx, probe_idx = _expand_ranges(
                self._starts[smaller[batch]], self._widths[smaller[batch]]
            )
            lookup_keys = larger[batch][pair_idx] << 32 | self._ranks[probe_idx]
            lookup_idx = np.searchsorted(self._keys[:-1], lookup_keys)
            is_common = self._keys[lookup_idx] == lookup_keys
            np.add.at(
                match_counts[batch],
                pair_idx[is_common][
                    self._in_step(probe_idx[is_common], lookup_idx[is_common])
                ],
                1,
            )
        return match_counts[inverse_idx] >= self._rule.min_procedures

    def _in_step(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(self._masks[left] & self._masks[right]).sum(
            axis=1, dtype=np.int64
        )
        expected_overlap = (
            self._sizes[left] / self._rule.calendar_months * self._sizes[right]
        )
        adjusted_union = (
            self._sizes[left] + self._sizes[right] - overlap - expected_overlap
        )
        meets_threshold = (
            overlap - expected_overlap
            >= (self._rule.min_agreement - _EPSILON) * adjusted_union
        )
        return (
            (overlap >= self._rule.min_months) & (adjusted_union > 0) & meets_threshold
        )


def _expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges, returning the range index and the value of each element."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )


def _split_batches_by_cost(cumulative_cost: np.ndarray) -> list[slice]:
    split_points = np.flatnonzero(np.diff(cumulative_cost // _BATCH_ITEMS)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points, len(cumulative_cost)])
    ]
