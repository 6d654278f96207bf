"""Detection of rare duplicate keys in a large table, shuffling only an 8-byte hash per row."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.operators.sifting import Sieve
from claimgraph.scratch import materialize

_BATCHES_PER_SORT = 50


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus a few false positives. ``df`` is read twice."""
    return build_duplicate_key_filter(df, keys).passed(df, keys)


def build_duplicate_key_filter(df: DataFrame, keys: Sequence[str]) -> Sieve:
    """Build a Bloom filter that matches every duplicate key.

    Each task sorts hashes in bounded chunks, regardless of its input size, and emits at most two copies of each
    hash per chunk. A hot key therefore cannot overload any task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_SORT):
            hashes, counts = np.unique(
                np.concatenate([batch["hash"] for batch in chunk]), return_counts=True
            )
            hashes = np.repeat(hashes, np.minimum(counts, 2))
            partition_ids, offsets = np.unique(
                (hashes >> 32) * num_partitions >> 32, return_index=True
            )
            hash_lists = pa.ListArray.from_arrays(
                np.append(offsets, len(hashes)).astype(np.int32), hashes
            )
            yield pa.record_batch({"slice": partition_ids, "hashes": hash_lists})

    def find_duplicate_hashes(group: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            group["hashes"].combine_chunks().flatten(), return_counts=True
        )
        return pa.table({"hash": hashes[counts > 1]})

    hashes_df = df.select(F.xxhash64(*keys).alias("hash")).mapInArrow(
        partition_hashes, "slice bigint, hashes array<bigint>"
    )
    return Sieve(
        materialize(
            hashes_df.groupBy("slice").applyInArrow(
                find_duplicate_hashes, "hash bigint"
            )
        )
    )
