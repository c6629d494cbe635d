"""Explainability jobs for the coverage models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from covercast.learning import explain, families
from covercast.learning.experiment import build_train_test_split
from covercast.learning.model import train, train_default_models
from covercast.learning.tuning import tune
from covercast.learning.weights import fit_converged_weights
from covercast.operators.comparison import MODEL
from covercast.operators.projection import union_all
from covercast.plans.predictions import training_split
from covercast.plans.searches import training_folds
from covercast.plans.tables import COVERAGE, read_rows_with_splits


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune gradient-boosted trees and rank features by their share of the best model's impurity decrease."""
    _, best_model = tune(
        training_folds(spark, data_dir), families.gradient_boosted_trees
    )
    return explain.feature_importance(spark, best_model)


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by decision tree and random forest importance, to cross-check the boosted model's ranking."""
    models = train_default_models(
        training_split(spark, data_dir),
        [families.decision_tree, families.random_forest],
    )
    return union_all(
        explain.feature_importance(spark, model).select(
            lit(model.name).alias(MODEL), "feature", "importance", "rank"
        )
        for model in models
    )


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree as a table of coverage rules with their training row counts."""
    return explain.tree_rules(
        spark, train(training_split(spark, data_dir), families.decision_tree)
    )


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression to convergence for each penalty in its search grid and return the coefficients."""
    return fit_converged_weights(
        training_split(spark, data_dir), families.logistic_regression
    )


def svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear SVM to convergence for both penalties in its search grid and return the coefficients."""
    return fit_converged_weights(training_split(spark, data_dir), families.linear_svm)


def boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training and test metrics after each boosting round, to check whether 10 or 20 trees are enough."""
    split = build_train_test_split(read_rows_with_splits(spark, data_dir), COVERAGE)
    return explain.boosting_progress(
        train(split, families.gradient_boosted_trees), split
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's contribution to logistic regression, and whether adding ``exclusions`` would help."""
    df = read_rows_with_splits(spark, data_dir)
    return explain.feature_ablation(
        df, COVERAGE, families.logistic_regression, extras=["exclusions"]
    )
