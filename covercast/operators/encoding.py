"""Fit feature encodings on training data and apply them to new data.

String columns are indexed by frequency, low-cardinality numeric columns are indexed by value, and other numeric
columns pass through. Every feature is then min-max scaled to its training range. All of this is derived from
per-column value counts, so a single scan fits every feature for any number of folds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from covercast.functions.columns import any_of, column, is_string_column
from covercast.functions.numbers import min_max_scale
from covercast.operators.projection import union_all
from covercast.operators.vectors import MAX_CATEGORIES, Unseen, handle_unseen
from covercast.operators.vocabulary import (
    INLINE_VALUES,
    CodeBook,
    ColumnValueStats,
    collect_value_stats,
    join_codes,
)
from covercast.sources.storage import read_json, write_json

HAS_UNSEEN = "has_unseen"


@dataclass(frozen=True)
class FeatureEncoding:
    """The fitted encoding of a single feature column.

    Attributes:
        name: Input column name.
        low: Minimum encoded training value, which is scaled to 0.
        high: Maximum encoded training value, which is scaled to 1.
        categorical: Whether the column is low-cardinality, in which case a new value flags its row as unseen.
        codes: The column's codebook, or None for a numeric column that is not indexed.
    """

    name: str
    low: float
    high: float
    categorical: bool
    codes: CodeBook | None

    @property
    def output(self) -> str:
        """The output column name."""
        return f"f_{self.name}"


@dataclass(frozen=True)
class Encoding:
    """Per-feature encodings fitted on training data, in feature vector order."""

    slots: tuple[FeatureEncoding, ...]

    @property
    def features(self) -> list[str]:
        """The input column names."""
        return [slot.name for slot in self.slots]

    @property
    def outputs(self) -> list[str]:
        """The feature columns that ``transform`` adds."""
        return [slot.output for slot in self.slots]

    @property
    def books(self) -> dict[str, CodeBook]:
        """The codebooks of the indexed columns, keyed by column name."""
        return {slot.name: slot.codes for slot in self.slots if slot.codes is not None}

    @property
    def is_empty(self) -> bool:
        """Whether there were no training rows to learn from."""
        return any(codebook.size == 0 for codebook in self.books.values())

    @cached_property
    def _expressions(self) -> dict[str, Column]:
        code_exprs = {
            name: codebook.code(name) for name, codebook in self.books.items()
        }
        scaled_exprs = {
            slot.output: min_max_scale(
                code_exprs.get(slot.name, column(slot.name)), slot.low, slot.high
            )
            for slot in self.slots
        }
        unseen_conditions = (
            slot.codes.lacks(slot.name) for slot in self.slots if slot.categorical
        )
        return {**scaled_exprs, HAS_UNSEEN: any_of(unseen_conditions)}

    def only(self, features: Sequence[str]) -> Encoding:
        """Return the encoding for a subset of features. Each is encoded independently, so no refit is needed."""
        return Encoding(
            tuple(self.slots[self.features.index(name)] for name in features)
        )

    def transform(self, df: DataFrame, unseen: Unseen = "keep") -> DataFrame:
        """Add ``f_<column>`` for each feature and ``has_unseen``, which flags rows with an unseen categorical value.

        Unseen values get the next index after the known values; ``unseen="skip"`` drops those rows instead. An empty
        encoding cannot encode any rows and returns an empty DataFrame.
        """
        encoded_df = handle_unseen(
            join_codes(df, self.books, self._expressions), column(HAS_UNSEEN), unseen
        )
        return encoded_df.filter(lit(False)) if self.is_empty else encoded_df

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the encoding to a new folder as one JSON file plus a Parquet table per large vocabulary."""
        metadata = []
        for i, slot in enumerate(self.slots):
            codes = slot.codes and {**vars(slot.codes), "table": None}
            if slot.codes and slot.codes.table is not None:
                codes["table"] = f"codes-{i}"
                slot.codes.table.write.parquet(f"{folder}/{codes['table']}")
            metadata.append({**vars(slot), "codes": codes})
        write_json(spark, f"{folder}/slots.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoding:
        """Read an encoding written by ``save``."""

        def load_codebook(codes: dict) -> CodeBook:
            table = codes["table"] and spark.read.parquet(f"{folder}/{codes['table']}")
            return CodeBook(
                codes["size"], tuple(codes["values"]), table, codes["table_bytes"]
            )

        metadata = read_json(spark, f"{folder}/slots.json")
        return cls(
            tuple(
                FeatureEncoding(
                    **{**slot, "codes": slot["codes"] and load_codebook(slot["codes"])}
                )
                for slot in metadata
            )
        )


def fit_encoding(
    train_df: DataFrame, features: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> Encoding:
    """Fit an encoding on all rows of ``train_df``. The feature columns must not contain nulls."""
    return fit_encodings(train_df, features, max_categories=max_categories)[0]


def fit_encodings(
    df: DataFrame,
    features: Sequence[str],
    subsets: Sequence[Column] | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> list[Encoding]:
    """Fit one encoding per subset of rows in a single scan. See ``collect_value_stats`` for the arguments."""

    def fit_feature(name: str, stats: ColumnValueStats) -> FeatureEncoding:
        is_categorical = stats.size <= max_categories
        if is_string_column(df, name):
            codebook = stats.codes_by_frequency()
        elif is_categorical:
            codebook = stats.codes_by_magnitude()
        else:
            return FeatureEncoding(
                name, stats.low, stats.high, is_categorical, codes=None
            )
        return FeatureEncoding(
            name, 0.0, max(codebook.size - 1.0, 0.0), is_categorical, codebook
        )

    subset_stats = collect_value_stats(
        df, features, subsets, list_up_to=max(INLINE_VALUES, max_categories)
    )
    return [
        Encoding(tuple(fit_feature(name, col_stats[name]) for name in features))
        for col_stats in subset_stats
    ]


def encode_out_of_fold(
    train_df: DataFrame, features: Sequence[str], num_folds: int
) -> DataFrame:
    """Encode each ``fold`` with an encoding fitted on the other folds, dropping rows with unseen categories.

    Takes one scan to fit and one per fold to transform, so materialize ``train_df`` first if it is costly to compute.
    """
    encodings = fit_encodings(
        train_df, features, [col("fold") != fold for fold in range(num_folds)]
    )
    return union_all(
        encoding.transform(train_df.filter(col("fold") == fold), "skip")
        for fold, encoding in enumerate(encodings)
    )
