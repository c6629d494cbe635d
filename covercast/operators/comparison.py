"""Model comparison operators over a DataFrame of scored rows, with each model identified by ``model_name``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from covercast.functions import rates
from covercast.functions.columns import explode_records, column
from covercast.functions.numbers import is_finite
from covercast.operators.confusion import (
    PREDICTION,
    SCORE,
    confusion_matrix,
    has_prediction_and_label,
)
from covercast.operators.curves import auc_roc, curve_areas
from covercast.operators.projection import null_safe_join
from covercast.spec import TRUE_LABEL

MODEL = "model_name"
RAW_SCORE = "raw_score"

# Maps each row title in the comparison table to its column in the model results.
METRIC_TITLES = {
    "Computation Time (min)": "minutes",
    "ROC": "roc_auc",
    "PR": "pr_auc",
    "Accuracy": "accuracy",
    "F1 Score": "weighted_f1",
    "Precision": "precision",
    "Recall": "recall",
}


def compare_models(scored_df: DataFrame) -> DataFrame:
    """Compute confusion counts, exact ROC and PR AUC, accuracy, weighted F1, precision and recall per model."""
    joined_df = null_safe_join(
        confusion_matrix(scored_df, [MODEL]),
        curve_areas(scored_df, [MODEL]),
        [MODEL],
        "full",
    )
    derived_metrics = [
        rates.accuracy(),
        rates.weighted_f1(),
        rates.precision(),
        rates.recall(),
    ]
    return joined_df.select(
        MODEL, *rates.CONFUSION_MATRIX_COLUMNS, "roc_auc", "pr_auc", *derived_metrics
    )


def comparison_table(results_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot the output of ``compare_models`` to one row per ``metric`` and one column per model.

    Tuning time is the first row if the results include ``minutes``. A model without results gets a column of nulls.
    """
    metric_cols = {
        title: name
        for title, name in METRIC_TITLES.items()
        if name in results_df.columns
    }
    metrics = struct(*metric_cols.values())
    pivoted_df = results_df.agg(
        *[F.max(when(col(MODEL) == model, metrics)).alias(model) for model in models]
    )
    return pivoted_df.select(
        explode_records(
            {"metric": lit(title), **{model: column(model)[name] for model in models}}
            for title, name in metric_cols.items()
        )
    )


def metrics_by_group(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and exact ROC AUC per group, all from the same rows."""
    valid_df = scored_df.filter(has_prediction_and_label() & is_finite(col(SCORE)))
    metrics_df = confusion_matrix(valid_df, by).select(
        "*", rates.accuracy(), rates.precision(), rates.recall()
    )
    return null_safe_join(
        metrics_df, auc_roc(valid_df, by).drop("positives", "negatives"), by
    )


def model_disagreement(scored_df: DataFrame, case_col: str) -> DataFrame:
    """For each pair of models, count the shared cases that both, only one or neither predicted correctly.

    A model is correct on a case only if all its predictions for that case are correct. To avoid a self-join, each
    case is reduced to the set of models that scored it and the set that misclassified it. Identical outcomes are
    counted together, and only those counts are exploded into model pairs.
    """
    incorrect_model = when(col(PREDICTION) != col(TRUE_LABEL), col(MODEL))
    outcomes_df = (
        scored_df.filter(has_prediction_and_label())
        .groupBy(column(case_col))
        .agg(
            sort_array(collect_set(MODEL)).alias("models"),
            sort_array(collect_set(incorrect_model)).alias("wrong"),
        )
        .groupBy("models", "wrong")
        .agg(count("*").alias("cases"))
    )
    model_a_df = outcomes_df.select("*", posexplode("models").alias("place", "model_a"))
    pairs_df = model_a_df.withColumn(
        "model_b", explode(F.slice("models", col("place") + 2, size("models")))
    )
    a_wrong = array_contains("wrong", col("model_a"))
    b_wrong = array_contains("wrong", col("model_b"))
    conditions = {
        "both_right": ~a_wrong & ~b_wrong,
        "only_a_right": ~a_wrong & b_wrong,
        "only_b_right": a_wrong & ~b_wrong,
        "both_wrong": a_wrong & b_wrong,
    }
    return pairs_df.groupBy("model_a", "model_b").agg(
        F.sum("cases").alias("shared_cases"),
        *[
            F.sum(when(cond, col("cases")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ],
    )


def get_top_errors(scored_df: DataFrame, case_col: str, n: int = 10) -> DataFrame:
    """Return each model's ``n`` most confident false positives and false negatives, after deduplication.

    Spark applies the limit in every task before the final shuffle, so no task receives all of a model's errors.
    """
    is_false_positive = col("error_kind") == "false_positive"
    error_kind = when(col(PREDICTION) == 1, "false_positive").otherwise(
        "false_negative"
    )
    errors_df = (
        scored_df.filter(
            has_prediction_and_label() & (col(PREDICTION) != col(TRUE_LABEL))
        )
        .filter(is_finite(col(SCORE)) & is_finite(col(RAW_SCORE)))
        .select(
            MODEL, error_kind.alias("error_kind"), column(case_col), SCORE, RAW_SCORE
        )
        .distinct()
    )
    sort_key = when(is_false_positive, -col(SCORE)).otherwise(col(SCORE))
    rank = row_number().over(
        Window.partitionBy(MODEL, "error_kind").orderBy(
            sort_key, column(case_col), RAW_SCORE
        )
    )
    ranked_df = errors_df.select(
        MODEL, "error_kind", rank.alias("position"), column(case_col), SCORE, RAW_SCORE
    )
    return ranked_df.filter(col("position") <= n)
