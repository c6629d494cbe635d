"""Strict parsing of numbers from strings.

Spark's casts and CSV reader accept values that filers do not intend as numbers (``1d``, ``0x1p3``, padded digits), so
the format is validated before casting. Every regex runs in time linear in the length of the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when
from pyspark.sql.types import DataType, FractionalType, IntegralType

INTEGER = r"^[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]{1,15}(?:\.[0-9]++)?\z"

# Candidate types for schema inference, narrowest first. Each accepts all values of the preceding types.
WIDENING_TYPES = ("int", "bigint", "double", "string")


def is_finite(number: Column) -> Column:
    """Check that a number is finite. NaN sorts above infinity, so a range predicate suffices and can be pushed down."""
    return (number > float("-inf")) & (number < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(number), number)


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, IntegralType):
        text = when(text.rlike(INTEGER), text)
    elif isinstance(data_type, FractionalType):
        text = when(text.rlike(DECIMAL_PATTERN), text)
    return text.try_cast(data_type)


def parse_plain_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``40.00``. Anything else, such as ``$35`` or ``1e3``, becomes null."""
    return when(
        _may_be_number(text) & text.rlike(PLAIN_DECIMAL_PATTERN),
        text.try_cast("double"),
    )


def infer_type_index(text: Column) -> Column:
    """Return the index in ``WIDENING_TYPES`` of the narrowest type that fits the value, or null for null input."""
    int_index = (
        when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    non_numeric = when(~_may_be_number(text), 3)
    return (
        non_numeric.when(text.rlike(INTEGER), int_index)
        .when(text.rlike(DECIMAL_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )


def type_name(type_index: Column) -> Column:
    """Map an ``infer_type_index`` result to its type name. A column without values defaults to string."""
    return coalesce(get(lit(list(WIDENING_TYPES)), type_index), lit("string"))


def min_max_scale(number: Column, low: float, high: float) -> Column:
    """Apply min-max scaling without clipping. If ``low`` equals ``high``, every non-null value maps to 0.5."""
    if high == low:
        return when(number.isNotNull(), 0.5)
    return (number - float(low)) / float(high - low)


def _may_be_number(text: Column) -> Column:
    """Rule out most free text by its first byte: signs, the decimal point and digits all sort in ``['+', ':')``."""
    return (text >= "+") & (text < ":")
