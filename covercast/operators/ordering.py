"""Row numbers and running totals over groups of any size.

A window over a whole group would run in a single task. Instead, rows are range-partitioned into slices of roughly
equal size, each slice is summed independently, and only the per-slice totals are combined.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from covercast.functions.columns import columns
from covercast.operators.projection import null_safe_join
from covercast.sources.storage import materialize, stage

SLICE = "_slice"


def assign_range_slices(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_slice``, splitting large groups across slices.

    Within a group, ``_slice`` is non-decreasing along ``order_by``. Range boundaries are sampled and vary between
    executions, so a plan may read the result only once unless it is materialized. Tied rows share a slice, so
    aggregate them first.
    """
    return df.repartitionByRange(*columns(by), *order_by).withColumn(
        SLICE, spark_partition_id()
    )


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based row number per group ordered by ``order_by``. Rows are shuffled once.

    Intended for a small, fixed set of groups, such as column names: one offset per group and partition is broadcast.
    """
    sorted_df = assign_range_slices(df, by, order_by).sortWithinPartitions(
        *columns(by), *order_by
    )
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    keys = [*by, SLICE]
    stats_df = indexed_df.groupBy(*columns(keys)).agg(
        F.min(output_col).alias("_first"), count("*").alias("_rows")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*columns(by)).orderBy(SLICE)
    ) - col("_rows")
    offsets_df = stats_df.select(
        *columns(keys), (preceding_count - col("_first")).alias("_offset")
    )
    numbered_df = null_safe_join(indexed_df, broadcast(offsets_df), keys).withColumn(
        output_col, col(output_col) + col("_offset")
    )
    return numbered_df.drop(SLICE, "_offset")


def slice_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Apply ``assign_range_slices`` and add an inclusive running total of each measure per group and slice.

    Totals are computed within the already sorted partitions, since a window would trigger another shuffle.
    """
    group_cols = list(by)
    measure_cols = list(measures)

    def detect_changes(values: pa.Array) -> np.ndarray:
        if pa.types.is_struct(values.type):
            return np.any(
                [
                    detect_changes(field)
                    for field in (values.is_null(), *values.flatten())
                ],
                axis=0,
            )
        return (
            np.diff(values.dictionary_encode(null_encoding="encode").indices.to_numpy())
            != 0
        )

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prepend the previous batch's last row, which holds the running totals, to carry them across batches.
        carry_row = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*carry_row, batch])
            is_group_start = np.zeros(len(rows), bool)
            for key in group_cols:
                is_group_start[1:] |= detect_changes(rows[key])
            group_start_idx = np.maximum.accumulate(
                np.arange(len(rows)) * is_group_start
            )
            for name in measure_cols:
                values = rows[name].to_numpy()
                field_idx = rows.schema.get_field_index(name)
                sums = values.cumsum()
                sums -= (sums - values)[group_start_idx]
                rows = rows.set_column(
                    field_idx, rows.field(field_idx), pa.array(sums, rows[name].type)
                )
            yield rows.slice(len(carry_row))
            carry_row = [rows.slice(len(rows) - 1)]

    widened = {
        name: coalesce(expr, lit(0).cast("long")) for name, expr in measures.items()
    }
    sorted_df = (
        assign_range_slices(df, by, order_by)
        .sortWithinPartitions(*columns(by), *order_by)
        .withColumns(widened)
    )
    return sorted_df.mapInArrow(accumulate, sorted_df.schema)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total of each measure per group. Rows are shuffled once.

    ``order_by`` must be unique within each group.
    """
    sliced_df = stage(slice_running_totals(df, by, order_by, measures))
    keys = [*by, SLICE]
    preceding_window = (
        Window.partitionBy(*columns(by))
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_sums_df = sliced_df.groupBy(*columns(keys)).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    offsets_df = slice_sums_df.select(
        *columns(keys),
        count("*").over(preceding_window).alias("_earlier"),
        struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in measures]
        ).alias("_before"),
    )
    # Only a slice's first group can start in an earlier slice, so at most one row per partition is broadcast.
    offsets_df = broadcast(offsets_df.filter(col("_earlier") > 0).drop("_earlier"))
    totals = {
        name: col(name) + coalesce(col("_before")[name], lit(0)) for name in measures
    }
    return (
        null_safe_join(sliced_df, offsets_df, keys, "left")
        .withColumns(totals)
        .drop(SLICE, "_before")
    )
