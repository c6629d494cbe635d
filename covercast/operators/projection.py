"""Operators for selecting, renaming and reshaping columns and filtering rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, row_number

from covercast.functions.columns import all_of, column, columns, is_float_column


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select the given columns in order. Names are treated literally, including any dots."""
    return df.select(*columns(cols))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one step, so names can be swapped. Raises ``ValueError`` if a column is missing."""
    missing_cols = [name for name in mapping if name not in df.columns]
    if missing_cols:
        raise ValueError(f"cannot rename absent columns: {missing_cols}")
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Filter rows by a predicate, given as a SQL string or a Column."""
    return df.filter(predicate)


def preview(
    df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return ``n`` arbitrary rows or, if ``order_by`` is set, the first ``n`` with a one-based ``position``.

    Each task emits only its local top ``n`` rows, which avoids a full sort.
    """
    if not order_by:
        return df.limit(n)
    order = columns(order_by)
    return (
        df.orderBy(*order)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order)).alias("position"), "*")
    )


def melt(
    df: DataFrame,
    cols: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "column_name",
) -> DataFrame:
    """Unpivot ``cols`` into rows of the ``keep`` columns, the source column in ``name`` and a string ``value``."""
    value_cols = [_as_text(df, col).alias(col) for col in cols]
    return df.select(*columns(keep), *value_cols).unpivot(
        columns(keep), columns(cols), name, "value"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    join_condition = all_of(
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    joined_df = left.join(rename_columns(right, aliases), join_condition, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(column(key), alias) for key, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())


def _as_text(df: DataFrame, name: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0; otherwise they would cast to different strings.
    value = (
        column(name).cast("double") + 0.0 if is_float_column(df, name) else column(name)
    )
    return value.cast("string")
