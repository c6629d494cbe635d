"""Classification metrics over the confusion matrix columns ``tp``, ``fp``, ``tn`` and ``fn``, and loss functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, greatest, lit, log1p, try_divide

CONFUSION_MATRIX_COLUMNS = ("tp", "fp", "tn", "fn")


def row_count() -> Column:
    """Return the number of evaluated rows."""
    return expr("tp + fp + tn + fn").alias("row_count")


def accuracy() -> Column:
    """Return the fraction of rows predicted correctly."""
    return expr("try_divide(tp + tn, tp + fp + tn + fn)").alias("accuracy")


def precision() -> Column:
    """Return the fraction of predicted positives that are correct, or null if there are no predicted positives."""
    return expr("try_divide(tp, tp + fp)").alias("precision")


def recall() -> Column:
    """Return the fraction of actual positives predicted correctly, or null if there are no actual positives."""
    return expr("try_divide(tp, tp + fn)").alias("recall")


def f1_positive() -> Column:
    """Return the F1 score of class 1, or 0 if that class is neither present nor predicted."""
    return expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)").alias(
        "f1_positive"
    )


def f1_negative() -> Column:
    """Return the F1 score of class 0, or 0 if that class is neither present nor predicted."""
    return expr("coalesce(try_divide(2 * tn, 2 * tn + fp + fn), 0D)").alias(
        "f1_negative"
    )


def weighted_f1() -> Column:
    """Return the mean F1 score of both classes, weighted by class support."""
    weighted_sum = f1_positive() * expr("tp + fn") + f1_negative() * expr("tn + fp")
    return try_divide(weighted_sum, row_count()).alias("weighted_f1")


def log_loss(log_odds: Column, label: Column) -> Column:
    """Return the negative log-likelihood of a 0/1 label, avoiding overflow for large log-odds."""
    negated_margin = (1 - 2 * label) * log_odds
    return greatest(negated_margin, lit(0.0)) + log1p(exp(-F.abs(negated_margin)))


def hinge_loss(margin: Column, label: Column) -> Column:
    """Return the hinge loss of the margin for a 0/1 label."""
    return greatest(1 - (2 * label - 1) * margin, lit(0.0))
