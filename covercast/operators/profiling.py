"""Column profiling statistics. Each operator covers all its columns in one scan and aggregates before shuffling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    stddev_samp,
)
from pyspark.sql.types import NumericType

from covercast.functions.columns import (
    explode_records,
    column,
    columns,
    quote_identifier,
    nan_to_null,
)
from covercast.functions.numbers import finite_or_null, parse_plain_decimal
from covercast.operators.projection import melt, union_all


def aggregate_per_column(
    df: DataFrame,
    cols: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with ``column_name`` and the aggregates from ``build_aggs``, even for empty input."""
    return df.agg(
        explode_records({"column_name": lit(col), **build_aggs(col)} for col in cols)
    )


def null_count(df: DataFrame, col: str) -> DataFrame:
    """Return a single row with the column's ``null_count``."""
    return null_profile(df, [col]).toDF("null_count")


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return a single row of null counts, keeping the input column names. NaN and blank strings are not null."""
    return df.agg(*null_counters(cols or df.columns))


def null_counters(cols: Sequence[str]) -> list[Column]:
    """Build the ``null_profile`` aggregates, which ``DataFrame.observe`` can collect without an extra scan."""
    return [count_if(isnull(column(col))).alias(col) for col in cols]


def column_max(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return a single row with each column's maximum, ignoring null and NaN. Strings compare by UTF-8 bytes."""
    return df.agg(*[F.max(nan_to_null(df, col)).alias(col) for col in cols])


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each column.

    Null, NaN and infinite values are ignored. Numeric columns report ``min_number`` and ``max_number``; all others
    report ``min_text`` and ``max_text``. The mean of a string column uses the values that parse as plain decimals.
    """
    cols = cols or df.columns
    numeric_cols = {
        col for col in cols if isinstance(df.schema[col].dataType, NumericType)
    }
    numeric_aliases = {col: f"_number_{i}" for i, col in enumerate(cols)}
    null_double = expr("double(NULL)")
    null_string = expr("string(NULL)")

    def to_string(col: str) -> Column:
        return expr(f"string({quote_identifier(col)})")

    def build_aggs(col: str) -> dict[str, Column]:
        numeric_value = column(numeric_aliases[col])
        value = numeric_value if col in numeric_cols else to_string(col)
        return {
            "value_count": count(value),
            "mean": avg(numeric_value),
            "stddev": stddev_samp(numeric_value),
            "min_number": F.min(value) if col in numeric_cols else null_double,
            "max_number": F.max(value) if col in numeric_cols else null_double,
            "min_text": null_string if col in numeric_cols else F.min(value),
            "max_text": null_string if col in numeric_cols else F.max(value),
        }

    numeric_exprs = {
        name: (
            finite_or_null(column(col).cast("double"))
            if col in numeric_cols
            else parse_plain_decimal(to_string(col))
        )
        for col, name in numeric_aliases.items()
    }
    return aggregate_per_column(df.withColumns(numeric_exprs), cols, build_aggs)


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the exact ``distinct_count`` of each column's non-null values."""
    return aggregate_per_column(
        df, cols, lambda col: {"distinct_count": count_distinct(column(col))}
    )


def row_counts(named_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each DataFrame, with its name in the ``subset`` column."""
    return union_all(
        df.agg(lit(name).alias("subset"), count("*").alias("row_count"))
        for name, df in named_dfs.items()
    )


def value_counts(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``row_count`` per ``column_name`` and ``value`` (including null) within each ``by`` group."""
    return (
        melt(df, cols, keep=by)
        .groupBy(*columns(by), "column_name", "value")
        .agg(count("*").alias("row_count"))
    )
