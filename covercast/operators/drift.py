"""Distribution drift between new data and a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from covercast.functions.columns import column
from covercast.operators.lookup import lookup, estimate_size_bytes
from covercast.operators.profiling import value_counts
from covercast.sources.storage import materialize


def value_drift(
    df: DataFrame, baseline_df: DataFrame, cols: Sequence[str], period: str
) -> DataFrame:
    """Compute ``row_count`` and total variation ``distance`` per ``period`` (including null) and ``column_name``.

    All values are treated as categorical, and ``cols`` must not contain nulls. The distance is 0 if the distribution
    matches ``baseline_df``, 1 if they share no values, and null if ``baseline_df`` is empty. Increases and decreases
    in relative frequency sum to the same amount, so only the values present in a period need to be compared.
    """
    baseline_counts = materialize(
        value_counts(baseline_df, cols).withColumnRenamed("row_count", "_before")
    )
    baseline_size = (baseline_counts.agg(F.sum("_before")).first()[0] or 0) // len(cols)
    counts = materialize(
        value_counts(df, cols, [period]).withColumn(
            "_period", to_json(struct(column(period)))
        )
    )
    sizes = (
        counts.filter(col("column_name") == cols[0])
        .groupBy("_period")
        .agg(F.sum("row_count").alias("_size"))
    )

    joined_df = lookup(counts, sizes, "_period", estimate_size_bytes(sizes)).join(
        baseline_counts, ["column_name", "value"], "left"
    )
    delta = col("row_count") / col("_size") - try_divide(
        coalesce("_before", lit(0)), lit(baseline_size)
    )
    total_increase = least(F.sum(greatest(delta, lit(0.0))), lit(1.0))
    distance = when(lit(baseline_size > 0), total_increase).alias("distance")
    return joined_df.groupBy(column(period), "column_name").agg(
        F.sum("row_count").alias("row_count"), distance
    )
