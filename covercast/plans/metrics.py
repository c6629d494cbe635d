"""Jobs that evaluate deployed models from their logged predictions and ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covercast.functions import rates
from covercast.learning.families import MODEL_FAMILIES
from covercast.operators import comparison, confusion, curves
from covercast.operators.calibration import calibration_steps
from covercast.operators.comparison import MODEL, RAW_SCORE
from covercast.operators.significance import compare_auc
from covercast.operators.sketches import quantiles
from covercast.plans.tables import read
from covercast.spec import TRUE_LABEL


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's true and false positives and negatives."""
    return confusion.confusion_matrix(read(spark, data_dir, "score_log"), [MODEL])


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix counts, precision and recall, with one metric per row."""
    return confusion.precision_recall(read(spark, data_dir, "score_log"), [MODEL])


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy."""
    return confusion.accuracy(read(spark, data_dir, "score_log"), [MODEL])


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 score over both classes, weighted by class support."""
    return confusion.weighted_f1(read(spark, data_dir, "score_log"), [MODEL])


def accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's accuracy, per-class F1 and weighted F1 together, since they are easily confused."""
    metric_exprs = [
        rates.row_count(),
        rates.accuracy(),
        rates.f1_positive(),
        rates.f1_negative(),
        rates.weighted_f1(),
    ]
    return confusion_matrix(spark, data_dir).select(MODEL, *metric_exprs)


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return curves.auc_roc(read(spark, data_dir, "score_log"), [MODEL])


def auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the precision-recall curve."""
    return curves.auc_pr(read(spark, data_dir, "score_log"), [MODEL])


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and PR AUC from raw scores using about 1,000 bins, as MLlib's evaluator does by default."""
    return curves.curve_areas(
        read(spark, data_dir, "score_log"), [MODEL], RAW_SCORE, bins=1000
    ).drop("positives")


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves, with one point per distinct score."""
    return curves.score_curves(read(spark, data_dir, "score_log"), [MODEL])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a comparison table of six metrics across the six model families."""
    score_log_df = read(spark, data_dir, "score_log")
    metrics_df = comparison.compare_models(
        score_log_df.filter(score_log_df[MODEL].isin(*MODEL_FAMILIES))
    )
    return comparison.comparison_table(metrics_df, list(MODEL_FAMILIES))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate probability thresholds in steps of 0.01. The SVM is excluded because it logs margins."""
    score_log_df = read(spark, data_dir, "score_log")
    return confusion.threshold_sweep(
        score_log_df.filter(score_log_df[MODEL] != "svm"), [MODEL]
    )


def metrics_by_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model per issuer to identify where it underperforms."""
    return comparison.metrics_by_group(
        read(spark, data_dir, "score_log"), [MODEL, "issuer_id"]
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on their shared cases, counting those where only one model is correct."""
    return comparison.model_disagreement(read(spark, data_dir, "score_log"), "case_id")


def auc_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each model pair's ROC AUC difference on their shared cases is statistically significant."""
    return compare_auc(read(spark, data_dir, "score_log"), "case_id", "scored_at")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a calibration table that maps each model's score ranges, including margins, to observed coverage rates."""
    return calibration_steps(read(spark, data_dir, "score_log"), [MODEL])


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's ten most confident false positives and false negatives."""
    return comparison.get_top_errors(read(spark, data_dir, "score_log"), "case_id")


def raw_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw score quantiles per model and true label."""
    labelled_df = read(spark, data_dir, "score_log").filter(confusion.has_label())
    return quantiles(
        labelled_df, RAW_SCORE, (1, 5, 25, 50, 75, 95, 99), [MODEL, TRUE_LABEL]
    )
