"""Training configuration, stored separately from fitted state so that retraining changes only the data."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from covercast.learning.experiment import build_train_only_split
from covercast.learning.families import MODEL_FAMILIES, Hyperparameters
from covercast.learning.model import Model, train
from covercast.operators.vectors import MAX_CATEGORIES
from covercast.sources.versions import latest_version, new_version, read_manifest
from covercast.spec import TableSpec


@dataclass(frozen=True)
class TrainingConfig:
    """The cleaning constants, features, model family, hyperparameters and category limit used for training."""

    spec: TableSpec
    family: str
    settings: Hyperparameters
    max_categories: int = MAX_CATEGORIES

    def fit(self, prepared_df: DataFrame) -> tuple[Model, int]:
        """Train a model on prepared data and return it with the training row count."""
        split = build_train_only_split(prepared_df, self.spec, self.max_categories)
        return (
            train(split, MODEL_FAMILIES[self.family], self.settings),
            split.training.row_count,
        )

    def save(self, spark: SparkSession, root: str) -> None:
        """Save the config as the next version at ``root``."""
        with new_version(spark, root) as version:
            version.manifest.update(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> TrainingConfig:
        """Load the latest config from ``root``."""
        manifest = read_manifest(spark, latest_version(spark, root))
        return cls(**{**manifest, "spec": TableSpec.from_dict(manifest["spec"])})
