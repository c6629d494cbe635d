"""Detect candidate duplicate hashes in a table with a pair of Bloom filters.

The ``once`` filter tracks bits set at least once, and the ``twice`` filter tracks bits set at least twice. Each task
builds its own pair, and pairs are merged with ``twice = twice_a | twice_b | (once_a & once_b)``. A duplicate hash
therefore has all its bits set in ``twice``, even if its occurrences are in different partitions.

The filters scale with the table and are split into shards, which are merged on the executors. Tasks shuffle only the
positions of set bits. The full ``once`` filter is never materialized; ``twice`` is sparse, so it can be folded (its
shards ORed together) to fit a size limit. Folding adds false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from covercast.llm.ragged import to_list_array, run_starts

# With two probes, the false positive rate for unique hashes is about 0.4%.
BITS_PER_HASH = 32
MAX_FILTER_BYTES = 64 * 1024 * 1024
HASHES_PER_FILTER_PAIR = 1_000_000
_ADDRESS_BITS = 18
_SHARD_BITS = 2**_ADDRESS_BITS


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """Bloom filter of hashes seen at least twice. Shard ``s`` is folded into bit-packed row ``s % len(rows)``."""

    shards: int
    rows: np.ndarray

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is true for every duplicate hash, plus a few false positives."""
        shard, bit = np.divmod(_bit_positions(hashes, self.shards), _SHARD_BITS)
        return (self.rows[shard % len(self.rows), bit >> 3] & (0x80 >> (bit & 7))).all(
            axis=0
        )


def twice_seen(
    df: DataFrame,
    hash_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    expected_hashes: int,
    max_bytes: int = MAX_FILTER_BYTES,
) -> DuplicateBloomFilter:
    """Build a duplicate filter, capped at ``max_bytes``, from the uint64 hashes ``hash_fn`` yields for ``df``."""
    num_shards = expected_hashes * BITS_PER_HASH // _SHARD_BITS + 1
    num_folds = max(1, min(num_shards, max_bytes * 8 // _SHARD_BITS))

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for hashes in hash_fn(batches):
            buffer.append(hashes)
            if sum(map(len, buffer)) >= HASHES_PER_FILTER_PAIR:
                yield _build_filter_pair(np.concatenate(buffer), num_shards)
                buffer = []
        if buffer:
            yield _build_filter_pair(np.concatenate(buffer), num_shards)

    pairs_df = df.mapInArrow(
        build_partial_filters, "shard long, once array<int>, twice array<int>"
    )
    sorted_df = (
        pairs_df.withColumn("fold", col("shard") % num_folds)
        .repartition("fold")
        .sortWithinPartitions("fold", "shard")
    )
    packed_bits = np.zeros((num_folds, _SHARD_BITS // 8), np.uint8)
    for fold, bits in sorted_df.mapInArrow(
        _merge_filter_pairs, "fold long, bits binary"
    ).collect():
        packed_bits[fold] = np.frombuffer(bits, np.uint8)
    return DuplicateBloomFilter(num_shards, packed_bits)


def _bit_positions(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return two bit positions per hash, both in the same shard."""
    shard_start = (hashes >> 2 * _ADDRESS_BITS) % num_shards * _SHARD_BITS
    return np.stack(
        [shard_start + (hashes >> shift) % _SHARD_BITS for shift in (0, _ADDRESS_BITS)]
    ).astype(np.int64)


def _build_filter_pair(hashes: np.ndarray, num_shards: int) -> pa.RecordBatch:
    """Build the ``once`` and ``twice`` filters as lists of set bit positions, one row per non-empty shard."""
    once, counts = np.unique(_bit_positions(hashes, num_shards), return_counts=True)
    shard_ids = np.unique(once // _SHARD_BITS)

    def group_by_shard(bits: np.ndarray) -> pa.ListArray:
        offsets = np.append(np.searchsorted(bits, shard_ids * _SHARD_BITS), len(bits))
        return to_list_array((bits % _SHARD_BITS).astype(np.int32), offsets)

    return pa.record_batch(
        {
            "shard": shard_ids,
            "once": group_by_shard(once),
            "twice": group_by_shard(once[counts > 1]),
        }
    )


def _merge_filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_shard_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = run_starts(batch["shard"].to_numpy())
            yield from map(batch.slice, starts, np.diff(starts, append=len(batch)))

    for fold, fold_slices in groupby(
        iter_shard_slices(), lambda pairs: pairs["fold"][0].as_py()
    ):
        twice = np.zeros(_SHARD_BITS, bool)
        for _, shard_slices in groupby(
            fold_slices, lambda pairs: pairs["shard"][0].as_py()
        ):
            once = np.zeros(_SHARD_BITS, bool)
            for pairs in shard_slices:
                bits, counts = np.unique(
                    pairs["once"].flatten().to_numpy(), return_counts=True
                )
                twice[bits[once[bits] | (counts > 1)]] = True
                twice[pairs["twice"].flatten().to_numpy()] = True
                once[bits] = True
        yield pa.record_batch({"fold": [fold], "bits": [np.packbits(twice).tobytes()]})
