"""Operators that drop or impute missing values and binarize the target. None of them shuffle rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnan, lit, when

from covercast.functions.columns import (
    all_of,
    column,
    is_float_column,
    is_string_column,
    nan_to_null,
)
from covercast.operators.profiling import column_max
from covercast.operators.projection import select_columns
from covercast.spec import BLANKS, LABEL, TRUE_LABEL, TableSpec


def is_present(df: DataFrame, col: str, blanks: Sequence[str] = BLANKS) -> Column:
    """Check that the column is not null, NaN or blank. Never evaluates to null and supports Parquet predicate pushdown."""
    value = column(col)
    if is_float_column(df, col):
        return value.isNotNull() & ~isnan(value)
    if is_string_column(df, col) and blanks:
        return value.isNotNull() & ~value.isin(*blanks)
    return value.isNotNull()


def blank_to_null(
    df: DataFrame, cols: Sequence[str], blanks: Sequence[str] = BLANKS
) -> DataFrame:
    """Replace exact matches of ``blanks`` with null in the given columns, skipping non-string columns."""
    return df.withColumns(
        {
            col: when(is_present(df, col, blanks), column(col))
            for col in cols
            if is_string_column(df, col)
        }
    )


def drop_missing(
    df: DataFrame, cols: Sequence[str], blanks: Sequence[str] = ()
) -> DataFrame:
    """Drop rows where any of the given columns is null, NaN or one of ``blanks``."""
    return df.filter(all_of(is_present(df, col, blanks) for col in cols))


def fill_constants(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace null and NaN with a per-column constant, cast to the column's type."""

    def fill_column(col: str, constant: Any) -> Column:
        data_type = df.schema[col].dataType
        literal = lit(constant)
        if not (isinstance(constant, str) and is_string_column(df, col)):
            literal = literal.cast(data_type)
        return coalesce(nan_to_null(df, col), literal)

    return df.withColumns(
        {col: fill_column(col, constant) for col, constant in fill_values.items()}
    )


def impute_max(
    df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute missing values with each column's maximum in ``fit_on`` (default ``df``). Nulls remain if there is none."""
    max_values = column_max(df if fit_on is None else fit_on, cols).first()
    return fill_constants(df, max_values.asDict())


def binarize_label(
    df: DataFrame, col: str, positive_value: Any, output_col: str = LABEL
) -> DataFrame:
    """Add ``output_col``: 1 where the column equals ``positive_value`` and 0 otherwise, including for nulls."""
    return df.withColumn(output_col, column(col).eqNullSafe(positive_value).cast("int"))


def get_labelled_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop rows with a missing target and add the binary ``label``. No values are imputed."""
    return binarize_label(
        drop_missing(df, [spec.target], spec.blanks), spec.target, spec.positive
    )


def prepare(
    df: DataFrame, spec: TableSpec, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Prepare labelled rows for training, returning ``passthrough_cols``, the spec's imputed columns and ``label``."""
    return select_columns(
        fill_constants(get_labelled_rows(df, spec), spec.fills),
        [*passthrough_cols, *spec.columns, LABEL],
    )


def with_true_label(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``true_label`` to rows before scoring: the 0/1 target, or null if it is not yet known."""
    has_target = is_present(df, spec.target, spec.blanks)
    return df.withColumn(
        TRUE_LABEL, when(has_target, (column(spec.target) == spec.positive).cast("int"))
    )
