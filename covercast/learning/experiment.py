"""Training, validation and test datasets for a modelling job.

The source is scanned once to count its patterns (distinct combinations of features and label). The encodings,
training sets and validation sets for all folds and candidates are derived from those counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count_if, lit, xxhash64

from covercast.functions.columns import column, columns
from covercast.learning.training_set import SLOTS, WEIGHT, TrainingSet
from covercast.operators.encoding import Encoding, fit_encodings
from covercast.operators.splitting import FOLDS, is_test, is_train
from covercast.operators.vectors import MAX_CATEGORIES, Unseen
from covercast.sources.storage import materialize
from covercast.spec import LABEL, TableSpec

TRAIN_COUNT = "_trains"
TEST_COUNT = "_tests"


@dataclass(frozen=True)
class DataSplit:
    """Encoded training and holdout sets, together with the encoding fitted on the training rows.

    ``held_out`` has the same columns as the training set's patterns: ``slots, label, row_weight``.
    """

    spec: TableSpec
    encoding: Encoding
    training: TrainingSet
    held_out: DataFrame

    def validated_on(
        self, prepared_df: DataFrame, unseen: Unseen = "keep"
    ) -> DataSplit:
        """Return a copy of this split that uses ``prepared_df`` as its holdout set."""
        patterns = count_patterns(
            prepared_df, self.spec.features, {"_held_out": lit(True)}
        )
        return replace(
            self, held_out=encode_patterns(self.encoding, patterns, "_held_out", unseen)
        )


@dataclass(frozen=True)
class Experiment:
    """Validation ``folds`` for model selection, and the ``final`` split of all training and test rows."""

    patterns: DataFrame
    folds: tuple[DataSplit, ...]
    final: DataSplit

    def test_rows(self) -> int:
        """Return the number of test rows, including those with unseen values."""
        return self.patterns.agg(F.sum(TEST_COUNT)).first()[0] or 0

    def fingerprint(self) -> int:
        """Return a hash that changes whenever the training rows or their fold assignments change."""
        train_df = self.patterns.filter(column(TRAIN_COUNT) > 0).drop(TEST_COUNT)
        return train_df.agg(bit_xor(xxhash64(*columns(train_df.columns)))).first()[0]


def count_patterns(
    df: DataFrame, features: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Materialize each distinct combination of features and label, with one row count column per condition."""
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return materialize(df.groupBy(*columns([*features, LABEL])).agg(*count_exprs))


def encode_patterns(
    encoding: Encoding, patterns: DataFrame, count_col: str, unseen: Unseen = "keep"
) -> DataFrame:
    """Encode the ``count_patterns`` rows with a positive ``count_col`` as ``slots, label, row_weight``."""
    encoded_df = encoding.transform(patterns.filter(column(count_col) > 0), unseen)
    return encoded_df.select(
        array(*columns(encoding.outputs)).alias(SLOTS),
        LABEL,
        column(count_col).alias(WEIGHT),
    )


def build_train_test_split(
    df: DataFrame, spec: TableSpec, unseen: Unseen = "skip"
) -> DataSplit:
    """Build the train/test split from prepared rows already tagged by ``assign_splits``."""
    return _build_experiment(df, spec, [], unseen).final


def build_train_only_split(
    prepared_df: DataFrame, spec: TableSpec, max_categories: int = MAX_CATEGORIES
) -> DataSplit:
    """Build a split that trains on every prepared row and has an empty holdout set."""
    return _build_experiment(
        prepared_df.withColumn("split", lit("train")), spec, [], "keep", max_categories
    ).final


def build_cv_experiment(
    df: DataFrame, spec: TableSpec, folds: int = FOLDS, unseen: Unseen = "skip"
) -> Experiment:
    """Build k-fold cross-validation splits, refitting the encoding on each split's training rows to avoid leakage."""
    return _build_experiment(
        df, spec, [col("fold") == fold for fold in range(folds)], unseen
    )


def build_holdout_experiment(
    df: DataFrame, spec: TableSpec, is_holdout: Column, unseen: Unseen = "skip"
) -> Experiment:
    """Build a single fold that validates on the training rows matching ``is_holdout`` and trains on the rest."""
    return _build_experiment(
        df.withColumn("_validates", is_holdout), spec, [col("_validates")], unseen
    )


def _build_experiment(
    df: DataFrame,
    spec: TableSpec,
    folds: Sequence[Column],
    unseen: Unseen,
    max_categories: int = MAX_CATEGORIES,
) -> Experiment:
    train_filters = {
        **{f"_fits_{i}": is_train() & ~fold for i, fold in enumerate(folds)},
        TRAIN_COUNT: is_train(),
    }
    holdout_filters = {
        **{f"_held_out_{i}": is_train() & fold for i, fold in enumerate(folds)},
        TEST_COUNT: is_test(),
    }
    patterns = count_patterns(df, spec.features, {**train_filters, **holdout_filters})
    encodings = fit_encodings(
        patterns, spec.features, columns(train_filters), max_categories
    )
    splits = [
        DataSplit(
            spec,
            encoding,
            TrainingSet(encode_patterns(encoding, patterns, train_count_col)),
            encode_patterns(encoding, patterns, holdout_count_col, unseen),
        )
        for encoding, train_count_col, holdout_count_col in zip(
            encodings, train_filters, holdout_filters
        )
    ]
    return Experiment(patterns, tuple(splits[:-1]), splits[-1])
