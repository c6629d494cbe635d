"""Approximate aggregations with fixed-size sketches, for when an exact result would shuffle every distinct value.

A large scan has hundreds of thousands of tasks, producing too many sketches for a single task to merge. They are
therefore merged in two stages: first within a fixed number of buckets, then across buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from covercast.functions.columns import (
    explode_records,
    column,
    columns,
    quote_identifier,
    nan_to_null,
)
from covercast.functions.numbers import is_finite
from covercast.operators.profiling import aggregate_per_column

SKETCH_BUCKETS = 512
# 2**14 registers give a standard error of 0.8% in 8 KB.
DISTINCT_SKETCH_BITS = 14
# Keeps the rank error within about 0.1% in 100 KB, and is exact up to this many values.
QUANTILE_SKETCH_SIZE = 4000


def estimate_distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return each column's exact ``value_count`` and HyperLogLog ``distinct_estimate``, ignoring null and NaN."""

    def hash_column(col: str) -> Column:
        # Hash values first, since the HLL sketch rejects fractional types and skips empty strings.
        value = nan_to_null(df, col)
        return when(isnotnull(value), xxhash64(value)).alias(col)

    def build_sketch(col: str) -> Column:
        name = quote_identifier(col)
        return expr(
            f"struct(count({name}) AS size, hll_sketch_agg({name}, {DISTINCT_SKETCH_BITS}) AS hll) AS {name}"
        )

    def merge_sketches(col: str) -> dict[str, Column]:
        return {
            "value_count": expr(f"coalesce(sum({quote_identifier(col)}.size), 0)"),
            "distinct_estimate": expr(
                f"hll_sketch_estimate(hll_union_agg({quote_identifier(col)}.hll))"
            ),
        }

    return aggregate_per_column(
        _group_by_sketch_bucket(df.select(*map(hash_column, cols))).agg(
            *map(build_sketch, cols)
        ),
        cols,
        merge_sketches,
    )


def frequent_values(df: DataFrame, col: str, one_in: int) -> DataFrame:
    """Find the heavy hitters that make up at least ``1 / one_in`` of a column's non-null values.

    Returns the column, ``count_estimate`` and the exact ``total_values``. Counts are overestimated by less than a
    quarter of the threshold and never underestimated, so no frequent value is missed and fewer than ``2 * one_in``
    rows are returned.
    """
    sketches_df = _group_by_sketch_bucket(df.filter(column(col).isNotNull())).agg(
        expr(
            f"approx_top_k_accumulate({quote_identifier(col)}, {16 * one_in}) AS sketch"
        ),
        count("*").alias("size"),
    )
    # Spark cannot combine zero sketches, so group by an always-true key instead of aggregating globally.
    merged_df = sketches_df.groupBy(F.col("_pool") < SKETCH_BUCKETS).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch), {2 * one_in}) AS top"
        ),
        F.sum("size").alias("size"),
    )
    frequent_df = merged_df.select(inline("top"), "size").filter(
        F.col("count") * one_in >= F.col("size")
    )
    return frequent_df.toDF(col, "count_estimate", "total_values")


def quantile_arrays(
    df: DataFrame, col: str, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and approximate ``quantiles`` of the finite values in each group that has any.

    Quantiles are observed values, without interpolation.
    """
    sketches_df = _group_by_sketch_bucket(df.filter(is_finite(column(col))), by).agg(
        kll_sketch_agg_double(column(col).cast("double"), QUANTILE_SKETCH_SIZE).alias(
            "sketch"
        ),
        count("*").alias("size"),
    )
    ranks = expr(
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )
    estimates = when(
        F.sum("size") > 0,
        kll_sketch_get_quantile_double(kll_merge_agg_double("sketch"), ranks),
    )
    return sketches_df.groupBy(*columns(by)).agg(
        F.sum("size").alias("row_count"), estimates.alias("quantiles")
    )


def quantiles(
    df: DataFrame, col: str, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Explode the result of ``quantile_arrays`` to one row per group and ``percentile``."""
    records = explode_records(
        {
            "percentile": lit(percent),
            "row_count": column("row_count"),
            col: expr(f"quantiles[{idx}]"),
        }
        for idx, percent in enumerate(percentiles)
    )
    return quantile_arrays(
        df, col, [percent / 100 for percent in percentiles], by
    ).select(*columns(by), records)


def _group_by_sketch_bucket(df: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    return df.withColumn("_pool", spark_partition_id() % SKETCH_BUCKETS).groupBy(
        *columns(by), "_pool"
    )
