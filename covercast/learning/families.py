"""The six classifier families: their MLlib estimators, default hyperparameters and search grids."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from threading import Semaphore
from typing import Any

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml import classification as mllib
from pyspark.sql import DataFrame

from covercast.functions.hashing import SEED
from covercast.learning.binning import bin_training_set
from covercast.learning.factorization import fit_factorization_machines, suits_patterns
from covercast.learning.forest import fit_forest, fit_trees, supports_count_training
from covercast.learning.parallel import PARALLELISM
from covercast.learning.training_set import WEIGHT, TrainingSet
from covercast.operators.vectors import FEATURES
from covercast.spec import LABEL

Hyperparameters = Mapping[str, Any]
Classifier = mllib.ClassificationModel

# Maps each hyperparameter to its MLlib param name.
MLLIB_PARAM_NAMES = {
    "batch_share": "miniBatchFraction",
    "bootstrap": "bootstrap",
    "factor_size": "factorSize",
    "features_per_split": "featureSubsetStrategy",
    "has_intercept": "fitIntercept",
    "has_linear_terms": "fitLinear",
    "impurity": "impurity",
    "initial_spread": "initStd",
    "l1_share": "elasticNetParam",
    "max_bins": "maxBins",
    "max_depth": "maxDepth",
    "max_iterations": "maxIter",
    "min_gain": "minInfoGain",
    "min_node_rows": "minInstancesPerNode",
    "penalty": "regParam",
    "sample_share": "subsamplingRate",
    "seed": "seed",
    "solver": "solver",
    "standardised": "standardization",
    "step_size": "stepSize",
    "stop_tolerance": "tol",
    "threshold": "threshold",
    "tree_count": "numTrees",
}


@dataclass(frozen=True)
class ModelFamily:
    """A classifier type and its hyperparameter search space.

    Attributes:
        name: Identifier used in results and in storage.
        estimator: The MLlib estimator class.
        model_class: The MLlib class of the fitted model.
        defaults: Hyperparameters for an untuned model, also used for any that are not in the grid.
        grid: The values to search for each hyperparameter.
        nested: Hyperparameters for which a smaller model is contained in a larger one, so only the largest is trained.
        for_weights: Adjusts MLlib params so that fitting weighted patterns is equivalent to fitting individual rows.
            None if the estimator requires individual rows. Above 10,000 rows MLlib computes split thresholds from
            a sample, so trees then depend on the row layout, as they also do between two unweighted fits.
        mllib_names: Maps each hyperparameter to the estimator's param name.
        execution: MLlib params that trade memory for speed without changing the model. They are omitted when the
            training data alone fills the cache.
    """

    name: str
    estimator: type
    model_class: type
    defaults: Hyperparameters
    grid: Mapping[str, tuple]
    nested: tuple[str, ...] = ()
    for_weights: Callable[[dict, TrainingSet], dict] | None = None
    mllib_names: Mapping[str, str] = field(default_factory=lambda: MLLIB_PARAM_NAMES)
    execution: Hyperparameters = field(default_factory=dict)

    def candidates(self) -> list[dict[str, Any]]:
        """Return every combination of grid values, with the last hyperparameter varying fastest."""
        return [dict(zip(self.grid, values)) for values in product(*self.grid.values())]

    def untuned(self) -> ModelFamily:
        """Return a copy of the family with its defaults as the only candidate."""
        return replace(self, grid={})

    @property
    def settings(self) -> list[str]:
        """Names of the supported hyperparameters. Those missing from ``defaults`` use MLlib's default."""
        return [
            name
            for name, mllib_name in self.mllib_names.items()
            if hasattr(self.estimator, mllib_name)
        ]

    def params(self, settings: Hyperparameters | None = None) -> dict[str, Any]:
        """Return the estimator's keyword arguments, with ``settings`` overriding the defaults."""
        unknown = sorted(set(settings or ()) - set(self.settings))
        if unknown:
            raise ValueError(
                f"{self.name} has no settings {unknown}; it has {self.settings}"
            )
        merged = {**self.defaults, **(settings or {})}
        return {
            **self.execution,
            **{self.mllib_names[name]: value for name, value in merged.items()},
        }

    def rows(self, training: TrainingSet) -> DataFrame:
        """Return the DataFrame this family trains on: weighted patterns or individual rows."""
        train_df = training.weighted if self.for_weights else training.repeated
        # If the metadata declares two classes but all labels are 0, logistic regression predicts 1 for every row.
        return (
            train_df.withMetadata(LABEL, {})
            if self.estimator is mllib.LogisticRegression
            else train_df
        )

    def fit(
        self, training: TrainingSet, settings: Hyperparameters | None = None
    ) -> Classifier:
        """Train one model."""
        return self.fit_counting(training, settings)[0]

    def fit_counting(
        self, training: TrainingSet, settings: Hyperparameters | None = None
    ) -> tuple[Classifier, int | None]:
        """Train one model and return it with its iteration count, which is None if MLlib does not report it."""
        estimator, train_df = self._problem(training, self.params(settings))
        classifier = self._solve(training, estimator, train_df)
        if not getattr(classifier, "hasSummary", False):
            return classifier, None
        iterations = classifier._java_obj.summary().totalIterations()
        # Clear the summary: it would be serialized into every scoring task along with the session, which fails
        # in Spark 4.1 once anything in that session has used an Observation.
        classifier._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
        return classifier, iterations

    def __call__(
        self,
        train: DataFrame,
        features: str = FEATURES,
        label: str = LABEL,
        **settings: Any,
    ) -> Classifier:
        """Train one model on rows that already have a feature vector and a 0/1 label."""
        return self.fit(
            TrainingSet.from_rows(train, features, label), settings
        ).setFeaturesCol(features)

    def _problem(
        self, training: TrainingSet, params: dict[str, Any]
    ) -> tuple[Estimator, DataFrame]:
        """Return the configured estimator and the DataFrame to fit it on."""
        train_df = self.rows(training)
        if training.fills_cache(weighted=bool(self.for_weights)):
            params = {
                name: value
                for name, value in params.items()
                if name not in self.execution
            }
        if self.for_weights:
            params = {**self.for_weights(params, training), "weightCol": WEIGHT}
        return self.estimator(**params), train_df

    def _solve(
        self, training: TrainingSet, estimator: Estimator, train_df: DataFrame
    ) -> Classifier:
        return estimator.fit(train_df)


class TreeFamily(ModelFamily):
    """Decision trees, which a grid search trains together in shared passes over the data."""

    def grow_together(
        self, training: TrainingSet, candidates: Sequence[Hyperparameters]
    ) -> list[pa.Table]:
        """Fit one tree per candidate and return their node tables. Candidates may differ only in ``TREE_RULES``."""
        return fit_trees(
            training,
            [
                self._problem(training, self.params(settings))[0]
                for settings in candidates
            ],
        )


class ForestFamily(ModelFamily):
    """Random forests, which sample individual rows but train on pattern counts when the hyperparameters allow it."""

    def _solve(
        self, training: TrainingSet, estimator: Estimator, train_df: DataFrame
    ) -> Classifier:
        return (
            fit_forest(training, estimator)
            if supports_count_training(estimator)
            else estimator.fit(train_df)
        )


class FactorizationMachineFamily(ModelFamily):
    """Factorization machines, which train on weighted patterns unless the hyperparameters require individual rows."""

    def fit(
        self, training: TrainingSet, settings: Hyperparameters | None = None
    ) -> Classifier:
        return self.fit_together(training, [settings])[0]

    def fit_together(
        self, training: TrainingSet, candidates: Sequence[Hyperparameters | None]
    ) -> list[Classifier]:
        """Train one model per candidate, sharing passes over the patterns if all candidates support it."""
        estimators = [
            self.estimator(**self.params(settings)) for settings in candidates
        ]
        if all(map(suits_patterns, estimators)):
            return fit_factorization_machines(training, estimators)
        return [self.fit_counting(training, settings)[0] for settings in candidates]

    def _problem(
        self, training: TrainingSet, params: dict[str, Any]
    ) -> tuple[Estimator, DataFrame]:
        # MLlib's own estimator ignores weights.
        return self.estimator(**params), training.repeated


class BoostedFamily(ModelFamily):
    """Gradient-boosted trees. Patterns in the same bins are merged first to speed up the many training passes."""

    def _problem(
        self, training: TrainingSet, params: dict[str, Any]
    ) -> tuple[Estimator, DataFrame]:
        return bin_training_set(super()._problem(training, params)[0], training)


def max_concurrent_fits(
    training: TrainingSet, families: Iterable[ModelFamily], limit: int = PARALLELISM
) -> int:
    """Return how many fits of these families the cluster can run concurrently, capped at ``limit``."""
    return min(
        limit,
        training.room_for_copies(
            weighted=all(family.for_weights for family in families)
        ),
    )


class FitScheduler:
    """Limits concurrency separately for weighted and unweighted fits, so each kind throttles only itself.

    Attributes:
        fits: Maximum number of fits to start at once. Each must then acquire the semaphore returned by ``turn``.
    """

    def __init__(
        self,
        training: TrainingSet,
        families: Iterable[ModelFamily],
        limit: int = PARALLELISM,
    ) -> None:
        concurrency = {
            bool(family.for_weights): max_concurrent_fits(training, [family], limit)
            for family in families
        }
        self._turns = {
            weighted: Semaphore(count) for weighted, count in concurrency.items()
        }
        self.fits = max(concurrency.values(), default=1)

    def turn(self, family: ModelFamily) -> Semaphore:
        """Return the semaphore to hold while fitting a model of this family."""
        return self._turns[bool(family.for_weights)]


def _adjust_penalty_for_weights(params: dict, training: TrainingSet) -> dict:
    """Scale down regularization of standardised coefficients to offset MLlib's inflated feature variance."""
    if not params["standardization"] or not params["regParam"]:
        return params
    inflation = training.variance_inflation
    l1_ratio = params.get("elasticNetParam", 0.0)
    lasso = params["regParam"] * l1_ratio / math.sqrt(inflation)
    ridge = params["regParam"] * (1 - l1_ratio) / inflation
    return {
        **params,
        "regParam": lasso + ridge,
        **({"elasticNetParam": lasso / (lasso + ridge)} if lasso else {}),
    }


def _adjust_node_size_for_weights(params: dict, training: TrainingSet) -> dict:
    """Convert the minimum node size to a weight fraction, since ``minInstancesPerNode`` would count patterns."""
    if "minInstancesPerNode" not in params:
        return params
    min_weight_fraction = (params["minInstancesPerNode"] - 0.5) / training.row_count
    if min_weight_fraction >= 0.5:
        return {**params, "maxDepth": 0}
    return {
        **params,
        "minInstancesPerNode": 1,
        "minWeightFractionPerNode": min_weight_fraction,
    }


class _ForestModel(mllib.RandomForestClassificationModel):
    """Makes ``trees`` a plain property. Otherwise PySpark 4.1 eagerly wraps every tree, taking seconds per forest."""

    @property
    def trees(self) -> list[mllib.DecisionTreeClassificationModel]:
        return super().trees


class _ForestClassifier(mllib.RandomForestClassifier):
    def _create_model(self, java_model: Any) -> _ForestModel:
        return _ForestModel(java_model)


# Each family's default hyperparameters, followed by the grid that the study searches.

logistic_regression = ModelFamily(
    "lr",
    mllib.LogisticRegression,
    mllib.LogisticRegressionModel,
    defaults=dict(
        penalty=0.3,
        l1_share=0.0,
        max_iterations=10,
        stop_tolerance=1e-6,
        standardised=True,
        threshold=0.35,
    ),
    grid=dict(penalty=(0.01, 0.3), l1_share=(0.0, 0.5), max_iterations=(10, 20)),
    for_weights=_adjust_penalty_for_weights,
)

decision_tree = TreeFamily(
    "dt",
    mllib.DecisionTreeClassifier,
    mllib.DecisionTreeClassificationModel,
    defaults=dict(
        max_bins=64, max_depth=5, impurity="gini", min_node_rows=1, seed=SEED
    ),
    grid=dict(
        max_bins=(64, 128, 256),
        max_depth=(2, 5, 10),
        impurity=("gini", "entropy"),
        min_node_rows=(1, 5, 10),
    ),
    nested=("max_depth",),
    for_weights=_adjust_node_size_for_weights,
)

# Bootstrapping samples individual rows, so weighted patterns would give a different forest. The samples also depend
# on the number of trees, so a forest is nested only in a deeper one with the same tree count.
random_forest = ForestFamily(
    "rf",
    _ForestClassifier,
    mllib.RandomForestClassificationModel,
    defaults=dict(tree_count=50, max_bins=64, max_depth=5, seed=SEED),
    grid=dict(tree_count=(50, 100, 150), max_bins=(64, 128, 256), max_depth=(2, 5, 10)),
    nested=("max_depth",),
    execution=dict(cacheNodeIds=True, checkpointInterval=20),
)

factorization_machine = FactorizationMachineFamily(
    "fm",
    mllib.FMClassifier,
    mllib.FMClassificationModel,
    defaults=dict(
        penalty=0.01, step_size=0.1, factor_size=2, max_iterations=100, seed=SEED
    ),
    grid=dict(penalty=(0.01, 0.1), step_size=(0.1, 1.0), factor_size=(2, 4)),
    for_weights=lambda params, training: params,
)

gradient_boosted_trees = BoostedFamily(
    "gbt",
    mllib.GBTClassifier,
    mllib.GBTClassificationModel,
    defaults=dict(
        max_depth=5, tree_count=20, max_bins=32, step_size=0.1, min_gain=0.0, seed=SEED
    ),
    grid=dict(max_depth=(2, 5), tree_count=(10, 20)),
    nested=("tree_count",),
    for_weights=_adjust_node_size_for_weights,
    # Exclude subsampling, since sampling weighted patterns is not equivalent to sampling rows.
    mllib_names={
        name: MLLIB_PARAM_NAMES[name]
        for name in MLLIB_PARAM_NAMES
        if name != "sample_share"
    }
    | {"tree_count": "maxIter"},
)

linear_svm = ModelFamily(
    "svm",
    mllib.LinearSVC,
    mllib.LinearSVCModel,
    defaults=dict(
        penalty=0.01,
        max_iterations=5,
        stop_tolerance=1e-4,
        has_intercept=True,
        standardised=True,
    ),
    grid=dict(
        penalty=(0.01, 0.5),
        max_iterations=(1, 5),
        stop_tolerance=(1e-4, 1e-3),
        has_intercept=(True, False),
        standardised=(True, False),
    ),
    for_weights=_adjust_penalty_for_weights,
)

MODEL_FAMILIES = {
    family.name: family
    for family in (
        logistic_regression,
        decision_tree,
        random_forest,
        factorization_machine,
        gradient_boosted_trees,
        linear_svm,
    )
}
