"""Isotonic calibration: fit the non-decreasing mapping from scores to probabilities that minimizes squared error.

Uses the pool adjacent violators algorithm (PAVA), which merges adjacent scores until their positive rates strictly
increase. Pooling is order-independent, so each range partition is pooled locally, and only the few remaining steps
are shuffled and merged, in two stages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, row_number, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from covercast.functions.columns import column, columns
from covercast.functions.numbers import is_finite
from covercast.operators.confusion import SCORE, has_label
from covercast.spec import TRUE_LABEL

SLICES_PER_MERGE = 256
_STEPS_PER_BATCH = 10_000


def calibration_steps(
    scored_df: DataFrame, group_cols: Sequence[str] = (), score_col: str = SCORE
) -> DataFrame:
    """Fit isotonic calibration per group, returning ``step_no, score_from, score_to, row_count, positives, probability``.

    Only rows with a 0/1 label and a finite score are used. Steps are numbered from 1. Positive rates are compared as
    exact fractions and are strictly increasing.
    """
    valid_df = scored_df.where(has_label() & is_finite(column(score_col)))
    score_counts_df = valid_df.groupBy(
        *columns(group_cols), column(score_col).alias("score_from")
    ).agg(
        F.max(column(score_col)).alias("score_to"),
        F.count("*").alias("row_count"),
        F.sum(TRUE_LABEL).alias("positives"),
    )
    local_steps_df = _pool_adjacent_violators(
        score_counts_df.repartitionByRange(*columns(group_cols), "score_from"),
        group_cols,
    )
    merge_groups_df = local_steps_df.select(
        floor(spark_partition_id() / SLICES_PER_MERGE).alias("_stretch"), "*"
    )
    merged_df = _pool_adjacent_violators(
        merge_groups_df.repartition("_stretch", *columns(group_cols)),
        ["_stretch", *group_cols],
    ).drop("_stretch")
    steps_df = _pool_adjacent_violators(
        merged_df.repartition(*columns(group_cols), lit(0)), group_cols
    )
    step_no = (
        row_number()
        .over(Window.partitionBy(*columns(group_cols)).orderBy("score_from"))
        .alias("step_no")
    )
    probability = (col("positives") / col("row_count")).alias("probability")
    return steps_df.select(
        *columns(group_cols), step_no, *score_counts_df.columns[-4:], probability
    )


def _pool_adjacent_violators(
    steps_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Run PAVA per partition. A partition's steps must be contiguous within each group; group columns must come first."""
    arrow_schema = to_arrow_schema(steps_df.schema)

    def pool_steps(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, group_rows in groupby(rows, lambda row: row[:-4]):
            stack = []
            for *_, score_from, score_to, count, positives in group_rows:
                while stack and stack[-1][3] * count >= positives * stack[-1][2]:
                    score_from, _, prev_count, prev_positives = stack.pop()
                    count = count + prev_count
                    positives = positives + prev_positives
                stack.append((score_from, score_to, count, positives))
            yield from (group_key + step for step in stack)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for pooled in batched(pool_steps(rows), _STEPS_PER_BATCH):
            yield pa.record_batch(list(zip(*pooled)), arrow_schema)

    return steps_df.sortWithinPartitions(*columns(group_cols), "score_from").mapInArrow(
        process_partition, steps_df.schema
    )
