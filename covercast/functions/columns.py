"""Helpers for referencing columns by literal name and exploding records into rows."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, isnan, lit, struct, when
from pyspark.sql.types import DoubleType, FloatType, StringType


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL so that dots, spaces and backticks, as found in CSV headers, are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Reference columns by their literal names."""
    return [column(name) for name in names]


def is_string_column(df: DataFrame, name: str) -> bool:
    """Return whether the column has string type."""
    return isinstance(df.schema[name].dataType, StringType)


def is_float_column(df: DataFrame, name: str) -> bool:
    """Return whether the column is a float or double, and so can hold NaN and infinities."""
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null."""
    value = column(name)
    return when(~isnan(value), value) if is_float_column(df, name) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(or_, conditions, lit(False))


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator column that emits one row per record. All records must have the same fields."""
    return inline(array(*[struct(*alias_columns(record)) for record in records]))


def snake_case(name: str) -> str:
    """Convert a header name to snake case: ``EHBVarReason`` becomes ``ehb_var_reason``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name).lower()
