"""Fit vocabularies for categorical columns and encode their values as numeric codes.

A vocabulary's size is checked before it is collected. Small vocabularies are inlined as literals in the query plan;
large ones, such as those of free-text columns, stay distributed and are joined as lookup tables.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    coalesce,
    concat_ws,
    count,
    desc,
    expr,
    from_json,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    try_element_at,
    when,
)

from covercast.functions.columns import (
    explode_records,
    column,
    columns,
    quote_identifier,
)
from covercast.operators.lookup import lookup
from covercast.operators.ordering import add_row_numbers
from covercast.operators.profiling import value_counts
from covercast.operators.projection import melt, union_all
from covercast.sources.storage import materialize

INLINE_VALUES = 128
# Hash table overhead per entry, excluding the string itself.
ENTRY_BYTES = 64


def fit_vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's non-null values by descending count, breaking ties in UTF-8 byte order.

    Returns ``column_name, value, row_count, code``.
    """
    return _number_by_frequency(value_counts(df, cols), ["column_name"])


def compare_vocabularies(
    old_df: DataFrame, new_df: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Fit a vocabulary on each DataFrame and report whether each value's code is added, removed, moved or the same."""
    sides = {"old": old_df, "new": new_df}
    tagged_df = union_all(
        df.select(*columns(cols), lit(side).alias("_side"))
        for side, df in sides.items()
    )
    codes_df = _number_by_frequency(
        value_counts(tagged_df, cols, by=["_side"]), ["_side", "column_name"]
    )
    comparison_df = codes_df.groupBy("column_name", "value").agg(
        *[
            F.max(when(F.col("_side") == side, F.col(source_col))).alias(
                f"{side}_{suffix}"
            )
            for side in sides
            for suffix, source_col in (("count", "row_count"), ("code", "code"))
        ]
    )
    status = (
        when(F.col("old_code").isNull(), "added")
        .when(F.col("new_code").isNull(), "removed")
        .when(F.col("old_code") != F.col("new_code"), "moved")
        .otherwise("same")
    )
    return comparison_df.withColumn("status", status)


@dataclass(frozen=True)
class CodeBook:
    """A column's mapping to codes 0 to ``size - 1``, stored as ``values`` in code order or a ``value, code`` table."""

    size: int
    values: tuple[str, ...] | tuple[float, ...] = ()
    table: DataFrame | None = field(default=None, compare=False)
    table_bytes: int = 0

    def code(self, col: str) -> Column:
        """Return the column's code as a double, for use in ``join_codes``. Null and unseen values map to ``size``."""
        if self.table is not None:
            return expr(
                f"double(coalesce({quote_identifier(_code_column_name(col))}, {self.size}))"
            )
        code_map = map_from_arrays(
            self._literal(), expr(f"slice(sequence(0, {self.size}), 1, {self.size})")
        )
        return coalesce(
            try_element_at(code_map, self._value(col)), lit(float(self.size))
        )

    def lacks(self, col: str) -> Column:
        """Return a predicate matching null and out-of-vocabulary values."""
        if self.table is not None:
            return isnull(column(_code_column_name(col)))
        return ~coalesce(array_contains(self._literal(), self._value(col)), lit(False))

    @property
    def _kind(self) -> str:
        return (
            "string"
            if all(isinstance(value, str) for value in self.values)
            else "double"
        )

    def _value(self, col: str) -> Column:
        return expr(f"{self._kind}({quote_identifier(col)})")

    def _literal(self) -> Column:
        # One JSON literal is much faster to send to the JVM than one per value, and is constant-folded into an array.
        return from_json(lit(json.dumps(self.values)), f"array<{self._kind}>")


def join_codes(
    df: DataFrame, codebooks: Mapping[str, CodeBook], outputs: Mapping[str, Column]
) -> DataFrame:
    """Add ``outputs``, which may use the ``code`` of any of the codebooks. Only table-backed codebooks need a join."""
    table_codebooks = {
        col: codebook
        for col, codebook in codebooks.items()
        if codebook.table is not None
    }
    for col, codebook in table_codebooks.items():
        lookup_df = codebook.table.toDF("_value", _code_column_name(col))
        df = lookup(
            df.withColumn("_value", column(col).cast("string")),
            lookup_df,
            "_value",
            codebook.table_bytes,
        )
    encoded_df = df.withColumns(dict(outputs))
    return (
        encoded_df.drop("_value", *map(_code_column_name, table_codebooks))
        if table_codebooks
        else encoded_df
    )


@dataclass(frozen=True)
class ColumnValueStats:
    """Statistics on a column's distinct non-null values, collected in a single scan.

    Attributes:
        counts: Each ``value``, as a string, with its ``row_count``.
        size: The number of distinct values.
        table_bytes: Their estimated in-memory size as a lookup table.
        low: The minimum value, for a numeric column.
        high: The maximum value, for a numeric column.
        listed: The values by descending count, or None if there are too many to collect.
    """

    counts: DataFrame
    size: int = 0
    table_bytes: int = 0
    low: float | None = None
    high: float | None = None
    listed: tuple[str, ...] | None = ()

    def codes_by_frequency(self) -> CodeBook:
        """Build a codebook for string values, ordered as in ``fit_vocabulary``."""
        if self.listed is not None:
            return CodeBook(self.size, self.listed)
        lookup_df = materialize(
            _number_by_frequency(self.counts, ["column_name"]).select("value", "code")
        )
        return CodeBook(self.size, table=lookup_df, table_bytes=self.table_bytes)

    def codes_by_magnitude(self) -> CodeBook:
        """Build a codebook for collected numeric values: zero first, so it maps to code 0, then the rest ascending."""
        sorted_values = sorted(
            {float(value) for value in self.listed}, key=lambda x: (x != 0, x)
        )
        return CodeBook(len(sorted_values), tuple(sorted_values))


def collect_value_stats(
    df: DataFrame,
    cols: Sequence[str],
    subsets: Sequence[Column] | None = None,
    list_up_to: int = INLINE_VALUES,
) -> list[dict[str, ColumnValueStats]]:
    """Collect value statistics for each column and row subset in a single scan. Subsets may overlap.

    Args:
        subsets: A predicate or integer row weight for each subset. Defaults to a single subset of all rows.
        list_up_to: The maximum number of values collected to the driver per column and subset.
    """
    subsets = subsets or [lit(1)]
    counts_df = materialize(_subset_counts(df, cols, subsets))
    vocab_key = concat_ws(":", "subset", "column_name")

    numeric_value = F.col("value").try_cast("double")
    stats_df = counts_df.groupBy("subset", "column_name").agg(
        count("*").alias("size"),
        F.sum(octet_length("value") + ENTRY_BYTES).alias("table_bytes"),
        F.min(numeric_value).alias("low"),
        F.max(numeric_value).alias("high"),
    )
    stats_by_key = {(row.subset, row.column_name): row for row in stats_df.collect()}

    inline_keys = [
        f"{subset}:{col}"
        for (subset, col), row in stats_by_key.items()
        if row.size <= list_up_to
    ]
    values_by_key = defaultdict(list)
    # Python sorts strings by code point, which matches UTF-8 byte order.
    for row in sorted(
        counts_df.filter(vocab_key.isin(inline_keys)).collect(),
        key=lambda row: (-row.row_count, row.value),
    ):
        values_by_key[row.subset, row.column_name].append(row.value)

    def build_stats(subset: int, col: str) -> ColumnValueStats:
        col_counts_df = counts_df.filter(vocab_key == f"{subset}:{col}")
        row = stats_by_key.get((subset, col))
        if row is None:
            return ColumnValueStats(col_counts_df)
        values = tuple(values_by_key[subset, col]) if row.size <= list_up_to else None
        return ColumnValueStats(
            col_counts_df, row.size, row.table_bytes, row.low, row.high, values
        )

    return [
        {col: build_stats(subset, col) for col in cols}
        for subset in range(len(subsets))
    ]


def fit_code_books(df: DataFrame, cols: Sequence[str]) -> dict[str, CodeBook]:
    """Fit the same vocabulary as ``fit_vocabulary`` and return it as codebooks for ``index_strings``."""
    (stats_by_col,) = collect_value_stats(df, cols)
    return {col: stats.codes_by_frequency() for col, stats in stats_by_col.items()}


def index_strings(df: DataFrame, codebooks: Mapping[str, CodeBook]) -> DataFrame:
    """Add ``<column>_idx`` for each column in ``codebooks``. Null and unseen values get the out-of-vocabulary code."""
    return join_codes(
        df,
        codebooks,
        {f"{col}_idx": codebook.code(col) for col, codebook in codebooks.items()},
    )


def _code_column_name(col: str) -> str:
    return f"_code_{col}"


def _subset_counts(
    df: DataFrame, cols: Sequence[str], subsets: Sequence[Column]
) -> DataFrame:
    weights = {
        f"_rows_{subset}": weight.cast("bigint")
        for subset, weight in enumerate(subsets)
    }
    melted_df = melt(df.withColumns(weights), cols, keep=list(weights)).filter(
        F.col("value").isNotNull()
    )
    counts_df = melted_df.groupBy("column_name", "value").agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    per_subset = explode_records(
        {"subset": lit(subset), "row_count": F.col(name)}
        for subset, name in enumerate(weights)
    )
    return counts_df.select("column_name", "value", per_subset).filter(
        F.col("row_count") > 0
    )


def _number_by_frequency(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return add_row_numbers(
        counts_df.filter(F.col("value").isNotNull()),
        by,
        [desc("row_count"), asc("value")],
        "code",
    )
