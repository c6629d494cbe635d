"""Final evaluation of trained models on a test set that was not used for model selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from covercast.functions import rates
from covercast.learning.model import Model, score_all
from covercast.operators.comparison import MODEL, compare_models
from covercast.operators.confusion import confusion_report
from covercast.operators.projection import rename_columns
from covercast.operators.vectors import Unseen
from covercast.sources.storage import create_small_table
from covercast.sources.versions import write_table
from covercast.spec import LABEL, TRUE_LABEL


def evaluate_models(
    models: Sequence[Model],
    test_df: DataFrame,
    output: str,
    keep_cols: Sequence[str] = (),
    unseen: Unseen = "skip",
) -> DataFrame:
    """Score prepared test rows with all models in one scan, and return the result of ``compare_models``.

    Writes three tables under ``output``: ``predictions`` with ``keep_cols``, raw scores and true labels,
    ``metrics`` with the returned rows, and ``confusion`` with a six-row report per model.
    """
    scored_df = score_all(
        models,
        rename_columns(test_df, {LABEL: TRUE_LABEL}),
        [*keep_cols, TRUE_LABEL],
        unseen,
    )
    predictions_df = write_table(scored_df, f"{output}/predictions")

    models_df = create_small_table(
        test_df.sparkSession,
        ({MODEL: model.name} for model in models),
        f"{MODEL} string",
    )
    results_df = models_df.join(compare_models(predictions_df), MODEL, "left").fillna(
        0, subset=list(rates.CONFUSION_MATRIX_COLUMNS)
    )
    metrics_df = write_table(results_df, f"{output}/metrics")
    write_table(confusion_report(metrics_df, [MODEL]), f"{output}/confusion")
    return metrics_df
