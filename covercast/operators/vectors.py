"""Index and scale numeric columns, and assemble columns into a feature vector.

Features stay scalar columns until the last step, so they benefit from column pruning and code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, expr, lit

from covercast.functions.columns import any_of, column, quote_identifier
from covercast.functions.numbers import finite_or_null, min_max_scale
from covercast.operators.profiling import aggregate_per_column
from covercast.operators.vocabulary import collect_value_stats

MAX_CATEGORIES = 20
FEATURES = "features"

Unseen = Literal["keep", "skip"]


def handle_unseen(df: DataFrame, has_unseen: Column, unseen: Unseen) -> DataFrame:
    """Keep or drop rows containing a category not seen during fitting."""
    if unseen not in ("keep", "skip"):
        raise ValueError(f"unseen must be 'keep' or 'skip', not {unseen!r}")
    return df.filter(~has_unseen) if unseen == "skip" else df


def index_vector(
    df: DataFrame,
    cols: Sequence[str] | str,
    fit_on: DataFrame | None = None,
    max_categories: int = MAX_CATEGORIES,
    unseen: Unseen = "keep",
) -> DataFrame:
    """Add ``v_<column>``: a category code for low-cardinality columns in ``fit_on``, otherwise the original value.

    With k distinct values the codes are 0 to k - 1, zero first and the rest ascending. Unseen values get code k, or
    their rows are dropped with ``unseen="skip"``. If ``cols`` is the name of a vector column, the output is a vector.
    """
    if isinstance(cols, str):
        indexer = partial(index_vector, max_categories=max_categories, unseen=unseen)
        return _apply_to_vector_elements(indexer, df, cols, fit_on, "v_")
    (stats_by_col,) = collect_value_stats(
        df if fit_on is None else fit_on, cols, list_up_to=max_categories
    )
    codebooks = {
        col: stats.codes_by_magnitude()
        for col, stats in stats_by_col.items()
        if stats.size <= max_categories
    }
    outputs = {
        f"v_{col}": (
            codebooks[col].code(col) if col in codebooks else column(col).cast("double")
        )
        for col in cols
    }
    has_unseen = any_of(codebook.lacks(col) for col, codebook in codebooks.items())
    return handle_unseen(df.withColumns(outputs), has_unseen, unseen)


def scale_min_max(
    df: DataFrame, cols: Sequence[str] | str, fit_on: DataFrame | None = None
) -> DataFrame:
    """Add ``s_<column>``: the value min-max scaled by the column's range in ``fit_on``, without clipping.

    Constant columns scale to 0.5. Non-finite values are excluded from the range and scale to null. If ``cols`` is the
    name of a vector column, the output is a vector with NaN in place of null.
    """
    if isinstance(cols, str):
        return _apply_to_vector_elements(scale_min_max, df, cols, fit_on, "s_")
    values = {col: finite_or_null(column(col).cast("double")) for col in cols}
    ranges_df = aggregate_per_column(
        df if fit_on is None else fit_on,
        cols,
        lambda col: {"low": F.min(values[col]), "high": F.max(values[col])},
    )
    return df.withColumns(
        {
            f"s_{col}": (
                lit(None).cast("double")
                if low is None
                else min_max_scale(values[col], low, high)
            )
            for col, low, high in ranges_df.collect()
        }
    )


def assemble_vector(
    df: DataFrame, cols: Sequence[str], output_col: str = FEATURES
) -> DataFrame:
    """Concatenate numeric and vector columns, in order, into a dense vector column. Nulls raise an error."""

    def to_double(col: str) -> Column:
        return expr(
            f"coalesce(double({quote_identifier(col)}), raise_error('a feature vector cannot hold a null'))"
        )

    vector_cols = {
        col for col in cols if isinstance(df.schema[col].dataType, VectorUDT)
    }
    if vector_cols:
        values = concat(
            *[
                (
                    vector_to_array(column(col))
                    if col in vector_cols
                    else array(to_double(col))
                )
                for col in cols
            ]
        )
    else:
        values = array(*map(to_double, cols))
    return df.withColumn(output_col, array_to_vector(values))


def _apply_to_vector_elements(
    operator: Callable,
    df: DataFrame,
    vector_col: str,
    fit_on: DataFrame | None,
    prefix: str,
) -> DataFrame:
    """Expand a vector into scalar columns, apply ``operator``, and assemble its output columns into a new vector."""
    fit_on = df if fit_on is None else fit_on
    values = vector_to_array(column(vector_col))
    first_row = (
        fit_on.select(column(vector_col)).first()
        or df.select(column(vector_col)).first()
    )
    element_cols = {
        f"_slot_{idx}": values[idx]
        for idx in range(len(first_row[0]) if first_row else 1)
    }
    output_cols = [prefix + name for name in element_cols]
    output_vector = array_to_vector(
        array(*[coalesce(name, lit(float("nan"))) for name in output_cols])
    )
    transformed_df = operator(
        df.withColumns(element_cols),
        list(element_cols),
        fit_on.withColumns(element_cols),
    )
    return transformed_df.withColumn(prefix + vector_col, output_vector).drop(
        *element_cols, *output_cols
    )
