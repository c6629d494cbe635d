"""Rank rows by many scores at once, without exploding them to one Spark row per score.

Each task sorts its rows by each score and splits the sorted runs at shared range boundaries. The segments are shuffled
in binary form, and each score range (a slice) is merged independently, so no ranking is funneled through one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, rand

from covercast.functions.columns import column
from covercast.functions.hashing import SEED
from covercast.functions.numbers import is_finite
from covercast.operators.confusion import SCORE, has_label
from covercast.operators.ordering import SLICE
from covercast.spec import TRUE_LABEL

PLACE = "place"

# Approximate number of scores a task buffers before sorting them.
SCORES_PER_SORT = 2_000_000
# One in ROWS_PER_MARK rows is sampled as a candidate boundary, and each slice spans MARKS_PER_SLICE samples.
# The boundaries only affect load balancing.
ROWS_PER_MARK = 2_000
MARKS_PER_SLICE = 125

SliceAggregator = Callable[[np.ndarray, np.ndarray, Mapping], Mapping[str, ArrayLike]]


def build_sorted_runs(
    scored_df: DataFrame, scores_col: str, weight: str | None = None
) -> DataFrame:
    """Sort the finite scores at each array index (``place``) and serialize them as binary segments.

    The array must have the same length in all rows. Each segment holds distinct scores from one ``_slice`` with their
    row counts per label, which sum to its ``positives`` and ``negatives``. Slices are numbered in descending score
    order, and equal scores always fall in the same slice.
    """
    row_weight = coalesce(column(weight), lit(0)) if weight else lit(1)
    label = col(TRUE_LABEL).cast("int")
    weighted_df = scored_df.filter(has_label()).select(
        column(scores_col).cast("array<double>").alias(SCORE),
        (row_weight * label).alias("positives"),
        (row_weight * (1 - label)).alias("negatives"),
    )
    boundaries = _cuts(weighted_df)
    buffer_limit = SCORES_PER_SORT

    def build_segments(table: pa.Table) -> Iterator[pa.RecordBatch]:
        scores = (
            table[SCORE]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(table), -1)
        )
        counts = table["positives"].to_numpy(), table["negatives"].to_numpy()
        for score_idx, negated_scores in enumerate(-scores.T):
            finite_idx = np.flatnonzero(np.isfinite(negated_scores))
            distinct_scores, ranks = np.unique(
                negated_scores[finite_idx], return_inverse=True
            )
            run = np.column_stack(
                [
                    distinct_scores,
                    *(np.bincount(ranks, count[finite_idx]) for count in counts),
                ]
            )
            segments = np.split(
                run, np.searchsorted(distinct_scores, boundaries.get(score_idx, []))
            )
            if non_empty := {
                slice_id: segment
                for slice_id, segment in enumerate(segments)
                if len(segment)
            }:
                yield pa.record_batch(
                    {
                        PLACE: pa.array([score_idx] * len(non_empty), pa.int32()),
                        SLICE: pa.array(list(non_empty), pa.int32()),
                        "positives": [
                            int(segment[:, 1].sum()) for segment in non_empty.values()
                        ],
                        "negatives": [
                            int(segment[:, 2].sum()) for segment in non_empty.values()
                        ],
                        "piece": [segment.tobytes() for segment in non_empty.values()],
                    }
                )

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_scores = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            num_scores += len(batch[SCORE].flatten())
            if num_scores >= buffer_limit:
                yield from build_segments(pa.Table.from_batches(buffer))
                buffer, num_scores = [], 0
        if num_scores:
            yield from build_segments(pa.Table.from_batches(buffer))

    schema = (
        f"{PLACE} int, {SLICE} int, positives bigint, negatives bigint, piece binary"
    )
    return weighted_df.mapInArrow(sort_partition, schema)


def summarise_slices(
    segments_df: DataFrame, summary: SliceAggregator, schema: str
) -> DataFrame:
    """Aggregate each slice with ``summary``, returning ``place``, ``_slice`` and the columns in ``schema``.

    ``summary`` receives the positive and negative counts of each distinct score in descending score order, plus the
    metadata columns of one of the slice's segments.
    """

    def merge_segments(table: pa.Table) -> pa.Table:
        negated_scores, *counts = (
            np.frombuffer(b"".join(table["piece"].to_pylist())).reshape(-1, 3).T
        )
        _, ranks = np.unique(negated_scores, return_inverse=True)
        [metadata] = table.drop_columns("piece").slice(0, 1).to_pylist()
        result = pa.table(
            summary(
                *(np.bincount(ranks, count).astype(np.int64) for count in counts),
                metadata,
            )
        )
        for name in (SLICE, PLACE):
            result = result.add_column(0, name, pa.repeat(table[name][0], len(result)))
        return result

    return segments_df.groupBy(PLACE, SLICE).applyInArrow(
        merge_segments, f"{PLACE} int, {SLICE} int, {schema}"
    )


def _cuts(rows: DataFrame) -> dict[int, list[float]]:
    """Sample the slice boundaries for each array index, as negated scores in ascending order."""
    sample_df = rows.filter(rand(SEED) * ROWS_PER_MARK < 1).select(
        posexplode(SCORE).alias(PLACE, SCORE)
    )
    row_number = F.row_number().over(Window.partitionBy(PLACE).orderBy(SCORE))
    ranked_df = sample_df.filter(is_finite(col(SCORE))).withColumn("number", row_number)
    boundaries = defaultdict(set)
    for score_idx, score, _ in ranked_df.filter(
        col("number") % MARKS_PER_SLICE == 0
    ).collect():
        boundaries[score_idx].add(-score)
    return {score_idx: sorted(values) for score_idx, values in boundaries.items()}
