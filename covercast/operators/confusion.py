"""Binary classification metrics for 0/1 predictions and labels, with 1 as the positive class.

Rows with any other prediction or label, such as scoring failures and open cases, are excluded. All metrics are
derived from a single aggregation of the four confusion counts, grouped by ``by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    rint,
    row_number,
    sequence,
    when,
)

from covercast.functions import rates
from covercast.functions.columns import explode_records, column, columns
from covercast.spec import TRUE_LABEL

PREDICTION = "prediction"
SCORE = "score"


def has_label() -> Column:
    """Return a predicate matching rows with a 0/1 label."""
    return col(TRUE_LABEL).isin(0, 1)


def has_prediction_and_label() -> Column:
    """Return a predicate matching rows with both a 0/1 prediction and a 0/1 label."""
    return col(PREDICTION).isin(0, 1) & has_label()


def confusion_matrix(
    scored_df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the ``tp, fp, tn, fn`` counts, optionally weighted by the ``weight`` column. Supports streaming."""

    def count_where(cond: Column) -> Column:
        return (
            coalesce(F.sum(when(cond, column(weight))), lit(0))
            if weight
            else count_if(cond)
        )

    outcomes = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}
    counts = [
        count_where((col(PREDICTION) == predicted) & (col(TRUE_LABEL) == actual)).alias(
            name
        )
        for name, (predicted, actual) in outcomes.items()
    ]
    return (
        scored_df.filter(has_prediction_and_label()).groupBy(*columns(by)).agg(*counts)
    )


def confusion_report(matrix_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot a confusion matrix into six ``metric, value`` rows: TP, FP, TN, FN, Precision and Recall."""
    metrics = {
        **{name.upper(): col(name) for name in rates.CONFUSION_MATRIX_COLUMNS},
        "Precision": rates.precision(),
    }
    metrics["Recall"] = rates.recall()
    records = explode_records(
        {"metric": lit(name), "value": value.cast("double")}
        for name, value in metrics.items()
    )
    return matrix_df.select(*columns(by), records)


def precision_recall(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the six-row ``confusion_report`` from scored rows. A rate is null if its denominator is zero."""
    return confusion_report(confusion_matrix(scored_df, by), by)


def accuracy(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of correct predictions."""
    return confusion_matrix(scored_df, by).select(*columns(by), rates.accuracy())


def weighted_f1(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the average F1 score of the two classes, weighted by class support."""
    return confusion_matrix(scored_df, by).select(*columns(by), rates.weighted_f1())


def threshold_sweep(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts at each threshold from 1% to 99%, predicting positive when the probability exceeds it.

    ``is_best`` flags the most accurate threshold, taking the lowest on ties. Rows are pre-aggregated by the number
    of thresholds they exceed, so at most 200 counts per group are exploded across the thresholds.
    """
    score = col(SCORE)
    # Compare with the nearest threshold to avoid floating-point rounding errors in score * 100.
    nearest_pct = rint(score * 100)
    num_exceeded = when(score > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    buckets_df = (
        scored_df.filter(has_label() & score.between(0, 1))
        .groupBy(
            *columns(by), greatest(num_exceeded, lit(0)).alias("exceeded"), TRUE_LABEL
        )
        .agg(count("*").alias("rows"))
    )
    pred = col("exceeded") >= col("threshold_pct")
    actual = col(TRUE_LABEL) == 1
    conditions = {
        "tp": pred & actual,
        "fp": pred & ~actual,
        "tn": ~pred & ~actual,
        "fn": ~pred & actual,
    }
    matrices_df = (
        buckets_df.withColumn("threshold_pct", explode(sequence(lit(1), lit(99))))
        .groupBy(*columns(by), "threshold_pct")
        .agg(
            *[
                F.sum(when(cond, col("rows")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ]
        )
    )
    accuracy_window = Window.partitionBy(*columns(by)).orderBy(
        desc(col("tp") + col("tn")), "threshold_pct"
    )
    is_best = row_number().over(accuracy_window) == 1
    return matrices_df.select(
        "*", rates.precision(), rates.recall(), is_best.alias("is_best")
    )
