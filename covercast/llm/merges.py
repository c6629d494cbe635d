"""Vectorized application of BPE merges to batches of independent fragments."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from covercast.llm.ragged import to_list_array, sizes_to_offsets, concat_ranges

# Fragments up to this length use the vectorized NumPy path. It is quadratic, so longer ones use a heap.
MAX_VECTORIZED_SYMBOLS = 48
_SLOT_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """BPE merge rules as ``(left, right, result)`` token ids. The earliest rule applies first, leftmost on a tie."""

    def __init__(self, merges: Sequence[tuple[int, int, int]] | np.ndarray):
        left, right, self._results = np.asarray(merges, np.int32).reshape(-1, 3).T
        self._never = len(self._results)
        # Store ranks in an open-addressing hash table: in NumPy, probing is several times faster than binary search.
        self._pairs = np.append(self._pair(left, right), np.iinfo(np.uint64).max)
        self._slots = np.full(2**_SLOT_BITS + self._never, self._never, np.int32)
        home_slots = self._home(self._pairs[:-1])
        order = np.argsort(home_slots, kind="stable")
        indices = np.arange(self._never)
        self._slots[np.maximum.accumulate(home_slots[order] - indices) + indices] = (
            order
        )
        self._rank_of = dict(
            zip(zip(left.tolist(), right.tolist()), range(self._never))
        )

    def encode(self, symbols: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """Return each fragment's token ids. ``symbols`` holds the concatenated fragments, which must be non-empty."""
        symbols, sizes, starts = (
            symbols.astype(np.int32),
            sizes.copy(),
            sizes_to_offsets(sizes)[:-1],
        )
        long_fragments = np.flatnonzero(sizes > MAX_VECTORIZED_SYMBOLS)
        self._merge_in_lockstep(symbols, starts, sizes)
        for fragment in long_fragments:
            start = starts[fragment]
            tokens = self._merge_by_heap(
                symbols[start : start + sizes[fragment]].tolist()
            )
            symbols[start : start + len(tokens)], sizes[fragment] = tokens, len(tokens)
        return to_list_array(
            symbols[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def _merge_in_lockstep(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge short fragments in place, writing tokens at each fragment's start and token counts to ``sizes``.

        Fragments of equal length form a matrix. Each iteration merges one pair per row, then batches the shortened
        rows with the fragments that were one symbol shorter.
        """
        max_width = min(sizes.max(initial=1), MAX_VECTORIZED_SYMBOLS)
        fragment_ids = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_ids = np.flatnonzero(sizes == width)
            new_rows = symbols[starts[new_ids, np.newaxis] + np.arange(width)]
            fragment_ids = np.concatenate([fragment_ids, new_ids])
            rows = np.concatenate([rows, new_rows])
            ranks = np.concatenate(
                [ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(pos)), pos]
            done = best_ranks == self._never
            symbols[starts[fragment_ids[done], np.newaxis] + np.arange(width)] = rows[
                done
            ]
            sizes[fragment_ids[done]] = width

            keep = (np.arange(width) != pos[:, np.newaxis]) & ~done[:, np.newaxis]
            fragment_ids = fragment_ids[~done]
            pos = pos[~done]
            best_ranks = best_ranks[~done]
            rows = rows[keep].reshape(len(pos), width - 1)
            ranks = ranks[keep[:, :-1]].reshape(len(pos), width - 2)
            rows[np.arange(len(pos)), pos] = self._results[best_ranks]
            for pair_pos in (pos - 1, pos):
                row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                ranks[row, pair_pos[row]] = self._ranks(
                    rows[row, pair_pos[row]], rows[row, pair_pos[row] + 1]
                )
        symbols[starts[fragment_ids]], sizes[fragment_ids] = rows[:, 0], 1

    def _merge_by_heap(self, symbols: list[int | None]) -> list[int]:
        end = len(symbols)
        symbols.append(None)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))

        def rank_at(pos: int) -> int:
            return self._rank_of.get(
                (symbols[pos], symbols[next_pos[pos]]), self._never
            )

        heap = sorted((rank_at(pos), pos) for pos in range(end))
        while heap and heap[0][0] != self._never:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = int(self._results[rank]), None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in {max(prev_pos[pos], 0), pos}:
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        return [symbol for symbol in symbols if symbol is not None]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = self._pair(left, right).ravel()
        slots = self._home(pairs)
        ranks = self._slots[slots]
        collisions = np.flatnonzero(
            (self._pairs[ranks] != pairs) & (ranks != self._never)
        )
        while len(collisions):
            slots[collisions] += 1
            ranks[collisions] = probed_ranks = self._slots[slots[collisions]]
            collisions = collisions[
                (self._pairs[probed_ranks] != pairs[collisions])
                & (probed_ranks != self._never)
            ]
        return ranks.reshape(left.shape)

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left.astype(np.int64) << 32) | right).view(np.uint64)

    @staticmethod
    def _home(pairs: np.ndarray) -> np.ndarray:
        return ((pairs * _HASH_MULTIPLIER) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
