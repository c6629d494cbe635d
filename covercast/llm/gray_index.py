"""A hierarchical Gray-order index for finding all 64-bit fingerprints within a small Hamming distance of each other.

Neighbours in Gray order share many bits. Each node stores the masked bit pattern common to its fingerprints,
excluding bits already covered by its ancestors. A search accumulates the distance as it descends and prunes a subtree
once the threshold is exceeded (Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce", 2015). From the top, the levels are:

* **Roots.** The bits are split into more blocks than the maximum distance, so near-duplicates match exactly on some
  blocks. Each combination of blocks is a blocking mask, and each masked value is a root. Searches never cross roots.
* **Groups of runs.** A root's fingerprints are range-partitioned, sorted by Gray rank and split into runs, which
  spreads a skewed root across tasks. Joins descend through the groups to find the candidate run pairs.
* **Trees.** Within a run, the remaining levels are built and searched with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    explode,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
)

from covercast.llm.components import EDGE_SCHEMA, build_spanning_edges
from covercast.llm.ragged import to_list_array, list_sizes, concat_ranges, run_starts
from covercast.sources.storage import stage

FINGERPRINT = "fingerprint"
RUN_LENGTH = 1024
GROUP_BITS = 4
TREE_FAN_OUT = 4
SEARCHED_AT_ONCE = 100_000

_ROOT = ("mask", "pattern")
# ``every`` is the bitwise AND of a node's fingerprints, and ``some`` is their bitwise OR.
_RUNS = "mask long, pattern long, rank long, every long, some long, has_siblings boolean, fingerprints array<long>"


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, run_length: int = RUN_LENGTH
) -> DataFrame:
    """Return edges with the same connected components as the near-duplicate graph of the distinct fingerprints.

    The input is scanned several times, so it should be materialized. Each task contracts its edges before output.
    """
    runs_df = stage(
        _build_sorted_runs(
            fingerprints,
            build_blocking_masks(fingerprints.count(), max_distance),
            run_length,
        )
    )
    self_pairs_df = runs_df.select(
        "fingerprints", lit(None).cast("array<long>").alias("probes")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return build_spanning_edges(
            pair for batch in batches for pair in _find_near_pairs(batch, max_distance)
        )

    # A retried task may emit different but equivalent edges. Materialize them so a shuffle cannot mix both attempts.
    return stage(
        self_pairs_df.unionByName(
            _candidate_run_pairs(runs_df.filter("has_siblings"), max_distance)
        ).mapInArrow(search_partition, EDGE_SCHEMA)
    )


def build_blocking_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed 64-bit masks such that fingerprints within ``max_distance`` match under at least one mask.

    Larger inputs get more and wider masks, so an average root still fits in one run. This does not affect the matches.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    key_blocks = 1
    while (
        num_fingerprints
        > RUN_LENGTH * 2 ** (64 * key_blocks / (key_blocks + max_distance))
        and key_blocks + max_distance < 64
    ):
        key_blocks += 1
    blocks = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(range(64), key_blocks + max_distance)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add ``rank``, the fingerprint's position in reflected Gray code order, starting at the minimum signed long."""
    ranked_df = fingerprints.withColumn("rank", col(FINGERPRINT))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "rank", shiftrightunsigned("rank", shift).bitwiseXOR(col("rank"))
        )
    return ranked_df.withColumn("rank", col("rank").bitwiseXOR(-(2**63)))


class _TreeLevel(NamedTuple):
    """``starts`` and ``sizes`` give each parent's child range. ``first`` is the index of a node's first fingerprint."""

    starts: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray


class GrayForest:
    """Search trees over concatenated runs of fingerprints, one tree per run."""

    def __init__(self, fingerprints: np.ndarray, run_sizes: np.ndarray):
        offset_in_run = concat_ranges(np.zeros_like(run_sizes), run_sizes)
        first_idx = np.arange(len(fingerprints))
        and_bits = fingerprints
        or_bits = fingerprints
        self._levels, span = [], 1
        while span < run_sizes.max(initial=0):
            span *= TREE_FAN_OUT
            starts = np.flatnonzero(offset_in_run[first_idx] % span == 0)
            child_counts = np.diff(starts, append=len(first_idx))
            parent_and = np.bitwise_and.reduceat(and_bits, starts)
            parent_or = np.bitwise_or.reduceat(or_bits, starts)
            residual_mask = ~(and_bits ^ or_bits) & np.repeat(
                parent_and ^ parent_or, child_counts
            )
            self._levels.append(
                _TreeLevel(starts, child_counts, first_idx, residual_mask, and_bits)
            )
            first_idx = first_idx[starts]
            and_bits = parent_and
            or_bits = parent_or
        self._levels.append(
            _TreeLevel(
                np.arange(len(first_idx)),
                np.ones_like(first_idx),
                first_idx,
                ~(and_bits ^ or_bits),
                and_bits,
            )
        )

    def search(
        self,
        probes: np.ndarray,
        tree_ids: np.ndarray,
        stop_idx: np.ndarray,
        max_distance: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe indices, fingerprint indices) for matches within ``max_distance``.

        Each probe searches only its own tree, and only the fingerprints whose index is below its ``stop_idx``.
        """
        stack = [
            (
                len(self._levels),
                np.arange(len(probes)),
                tree_ids,
                np.zeros(len(probes), np.uint8),
            )
        ]
        while stack:
            height, probe_idx, node_idx, distance = stack.pop()
            if height == 0:
                yield probe_idx, node_idx
            elif len(probe_idx) > SEARCHED_AT_ONCE:
                halves = (
                    np.array_split(values, 2)
                    for values in (probe_idx, node_idx, distance)
                )
                stack += [(height, *half) for half in zip(*halves)]
            else:
                level = self._levels[height - 1]
                child_counts = level.sizes[node_idx]
                probe_idx, node_idx = np.repeat(probe_idx, child_counts), concat_ranges(
                    level.starts[node_idx], child_counts
                )
                diff_bits = (probes[probe_idx] ^ level.pattern[node_idx]) & level.mask[
                    node_idx
                ]
                distance = np.repeat(distance, child_counts) + np.bitwise_count(
                    diff_bits.view(np.uint64)
                )
                is_candidate = (distance <= max_distance) & (
                    level.first[node_idx] < stop_idx[probe_idx]
                )
                stack.append(
                    (
                        height - 1,
                        probe_idx[is_candidate],
                        node_idx[is_candidate],
                        distance[is_candidate],
                    )
                )


def _build_sorted_runs(
    fingerprints: DataFrame, masks: list[int], run_length: int
) -> DataFrame:
    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            mask, pattern, rank, values = (
                column.to_numpy() for column in batch.columns
            )
            root_sizes = np.diff(run_starts(mask, pattern), append=len(batch))
            # The first and last roots may span batch boundaries.
            is_split = root_sizes > run_length
            is_split[[0, -1]] = True
            starts = np.flatnonzero(
                concat_ranges(np.zeros_like(root_sizes), root_sizes) % run_length == 0
            )
            offsets = np.append(starts, len(batch))
            has_siblings = np.repeat(is_split, root_sizes)[starts]
            runs = {
                "mask": mask[starts],
                "pattern": pattern[starts],
                "rank": rank[starts],
                "every": np.bitwise_and.reduceat(values, starts),
                "some": np.bitwise_or.reduceat(values, starts),
                "has_siblings": has_siblings,
                "fingerprints": to_list_array(values, offsets),
            }
            yield pa.record_batch(runs).filter(has_siblings | (np.diff(offsets) > 1))

    masked_df = with_gray_rank(fingerprints).withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    )
    entries_df = masked_df.select(
        "mask",
        col("mask").bitwiseAND(col(FINGERPRINT)).alias("pattern"),
        "rank",
        FINGERPRINT,
    )
    return (
        entries_df.repartitionByRange(*_ROOT, "rank")
        .sortWithinPartitions(*_ROOT, "rank")
        .mapInArrow(split_into_runs, _RUNS)
    )


def _candidate_run_pairs(runs_df: DataFrame, max_distance: int) -> DataFrame:
    """Pair runs under the same root as ``fingerprints`` and ``probes``, pruning by the Hamming lower bound."""
    run_idx = row_number().over(Window.partitionBy(*_ROOT).orderBy("rank")) - 1
    run_stats_df = stage(
        runs_df.select(*_ROOT, "rank", "every", "some", run_idx.alias("place"))
    )
    max_run_idx = run_stats_df.agg(F.max("place")).first()[0] or 1

    pairs_df = run_stats_df.filter("place = 1").select(
        *_ROOT, *[struct(lit(0).alias("place")).alias(side) for side in "ab"]
    )
    for shift in reversed(range(0, max_run_idx.bit_length(), GROUP_BITS)):
        nodes_df = run_stats_df.groupBy(
            *_ROOT, shiftright("place", shift).alias("place")
        ).agg(
            F.min("rank").alias("rank"),
            bit_and("every").alias("every"),
            bit_or("some").alias("some"),
        )
        parent = shiftright("place", GROUP_BITS)
        child = struct("place", "rank", "every", "some")
        for side in "ab":
            children_df = nodes_df.select(
                *_ROOT, parent.alias("parent"), child.alias(side)
            )
            pairs_df = (
                pairs_df.withColumn("parent", col(side)["place"])
                .drop(side)
                .join(children_df, [*_ROOT, "parent"])
            )
        pairs_df = pairs_df.filter("a.place <= b.place").filter(
            _hamming_lower_bound(col("a"), col("b")) <= max_distance
        )

    pairs_df = pairs_df.filter("a.place < b.place").select(
        "mask", *[col(side)["rank"].alias(side) for side in "ab"]
    )
    for side, col_name in zip("ab", ("fingerprints", "probes")):
        pairs_df = pairs_df.join(
            runs_df.select("mask", "rank", "fingerprints").toDF("mask", side, col_name),
            ["mask", side],
        )
    return pairs_df.select("fingerprints", "probes")


def _hamming_lower_bound(a: Column, b: Column) -> Column:
    """Count the bit positions where every fingerprint in group ``a`` differs from every fingerprint in group ``b``."""
    return sum(
        bit_count(left["every"].bitwiseAND(bitwise_not(right["some"])))
        for left, right in ((a, b), (b, a))
    )


def _find_near_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield near-duplicate pairs between each row's run and its probes, or within the run if ``probes`` is null."""
    values = batch["fingerprints"].flatten().to_numpy()
    run_sizes = list_sizes(batch["fingerprints"])
    cross_probes = batch["probes"].flatten().to_numpy()
    probe_counts = list_sizes(batch["probes"])
    row_idx = np.arange(len(batch))
    self_probe_idx = np.flatnonzero(np.repeat(probe_counts == 0, run_sizes))
    probes = np.concatenate([values[self_probe_idx], cross_probes])
    tree_ids = np.concatenate(
        [
            np.repeat(row_idx, run_sizes)[self_probe_idx],
            np.repeat(row_idx, probe_counts),
        ]
    )
    stop_idx = np.concatenate([self_probe_idx, np.full(len(cross_probes), len(values))])
    for probe_idx, match_idx in GrayForest(values, run_sizes).search(
        probes, tree_ids, stop_idx, max_distance
    ):
        yield probes[probe_idx], values[match_idx]
