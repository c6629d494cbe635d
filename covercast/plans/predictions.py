"""Jobs that train a classifier with fixed hyperparameters and predict whether benefits are covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from covercast.functions import rates
from covercast.learning import families, model
from covercast.learning.evaluation import evaluate_models
from covercast.learning.experiment import (
    DataSplit,
    build_cv_experiment,
    build_train_test_split,
)
from covercast.learning.model import PROBABILITY
from covercast.operators.cleaning import prepare, with_true_label
from covercast.operators.comparison import MODEL, RAW_SCORE
from covercast.operators.confusion import PREDICTION, precision_recall
from covercast.operators.encoding import HAS_UNSEEN
from covercast.operators.projection import rename_columns
from covercast.operators.splitting import assign_splits, is_test, get_training_rows
from covercast.operators.vectors import Unseen
from covercast.plans.tables import (
    COVERAGE,
    FILING_ID,
    ROW_ID,
    filings,
    is_dental,
    read_rows_with_splits,
    read,
    read_training_rows,
)
from covercast.sources.storage import scratch_folder
from covercast.sources.versions import write_table
from covercast.spec import LABEL, TRUE_LABEL

PREDICTED = (ROW_ID, TRUE_LABEL, RAW_SCORE, PROBABILITY, PREDICTION)


def training_split(spark: SparkSession, data_dir: str) -> DataSplit:
    """Return the benefit table's training rows and their encoding, with no holdout set."""
    return build_train_test_split(read_training_rows(spark, data_dir), COVERAGE)


def score_test_rows(
    spark: SparkSession, data_dir: str, trained: model.Model, unseen: Unseen = "skip"
) -> DataFrame:
    """Score the benefit table's test rows, returning them with ``true_label`` and the model's raw scores."""
    return model.extract_raw_scores(
        model.score(trained, _test_rows(spark, data_dir), unseen)
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with L2-regularised logistic regression, predicting covered above a probability of 0.35."""
    return _test_predictions(spark, data_dir, families.logistic_regression).select(
        *PREDICTED
    )


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a decision tree of depth 5. Raw scores are the leaf's training row counts per class."""
    scored_df = _test_predictions(spark, data_dir, families.decision_tree)
    count_columns = ["raw_negative", col(RAW_SCORE).alias("raw_positive")]
    return scored_df.select(ROW_ID, TRUE_LABEL, *count_columns, PROBABILITY, PREDICTION)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest of 50 trees. The raw score is the sum of the trees' votes."""
    return _test_predictions(spark, data_dir, families.random_forest).select(*PREDICTED)


def factorization_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a factorization machine, which also models pairwise feature interactions."""
    return _test_predictions(spark, data_dir, families.factorization_machine).select(
        *PREDICTED
    )


def gradient_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with 20 gradient-boosted trees. The raw score is half the log odds."""
    return _test_predictions(spark, data_dir, families.gradient_boosted_trees).select(
        *PREDICTED
    )


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a linear SVM, which outputs a margin but no probability."""
    return (
        _test_predictions(spark, data_dir, families.linear_svm)
        .select(*PREDICTED)
        .drop(PROBABILITY)
    )


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test row with logistic regression, flagging rows with unseen values instead of dropping them."""
    scored_df = _test_predictions(
        spark, data_dir, families.logistic_regression, unseen="keep"
    )
    return scored_df.select(*PREDICTED, HAS_UNSEEN)


def logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confusion matrix counts, precision and recall for logistic regression on the test set."""
    return precision_recall(logistic_regression(spark, data_dir))


def raw_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both raw scores, the prediction and the true label for each test row and model family."""
    models = model.train_default_models(
        training_split(spark, data_dir), families.MODEL_FAMILIES.values()
    )
    scored_df = model.score_all(
        models, _test_rows(spark, data_dir), [ROW_ID, TRUE_LABEL], "skip"
    )
    return scored_df.select(
        MODEL,
        ROW_ID,
        "raw_negative",
        col(RAW_SCORE).alias("raw_positive"),
        PREDICTION,
        TRUE_LABEL,
    )


def evaluate_families(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate one untuned model per family on the test set, writing predictions and confusion reports."""
    splits_df = read_rows_with_splits(spark, data_dir)
    experiment = build_cv_experiment(splits_df, COVERAGE, folds=0)
    models = model.train_default_models(
        experiment.final, families.MODEL_FAMILIES.values()
    )
    metrics_df = evaluate_models(
        models,
        splits_df.filter(is_test()),
        output or scratch_folder(spark, "evaluation"),
        [ROW_ID],
    )
    return metrics_df.select(
        MODEL,
        lit(experiment.test_rows()).cast("bigint").alias("test_rows"),
        rates.row_count().alias("scored_rows"),
        (col("tp") + col("fn")).alias("positives"),
        *metrics_df.drop(MODEL).columns,
    )


def score_new_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees, save the model to ``output/model`` and score every filing with the saved model."""
    output = output or scratch_folder(spark, "scoring")
    trained_model = model.train(
        training_split(spark, data_dir), families.gradient_boosted_trees
    )
    model.save_model(spark, trained_model, f"{output}/model")
    return score_filings(spark, data_dir, f"{output}/model", output)


def score_filings(
    spark: SparkSession, data_dir: str, model_root: str, output: str
) -> DataFrame:
    """Predict every filing with the newest model at ``model_root``, replacing the table ``output/predictions``."""
    loaded_model = model.load_model(spark, model_root)
    filings_df = filings(
        spark, data_dir, [ROW_ID, *loaded_model.spec.features, loaded_model.spec.target]
    )
    scored_df = model.extract_raw_scores(
        model.score(loaded_model, with_true_label(filings_df, loaded_model.spec))
    )
    return write_table(
        scored_df.select(FILING_ID, ROW_ID, TRUE_LABEL, PROBABILITY, PREDICTION),
        f"{output}/predictions",
    )


def score_dental_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on dental benefits only, then score the test and unlabelled dental rows."""
    dental_df = read(spark, data_dir, "benefits").filter(is_dental())
    split = build_train_test_split(
        get_training_rows(prepare(dental_df, COVERAGE, [ROW_ID]), ROW_ID), COVERAGE
    )
    inference_df = assign_splits(with_true_label(dental_df, COVERAGE), ROW_ID).filter(
        is_test() | col(TRUE_LABEL).isNull()
    )
    scored_df = model.train_and_predict(
        split, families.gradient_boosted_trees, inference_df
    )
    return scored_df.select(ROW_ID, "state_code", TRUE_LABEL, PROBABILITY, PREDICTION)


def _test_predictions(
    spark: SparkSession,
    data_dir: str,
    family: families.ModelFamily,
    unseen: Unseen = "skip",
) -> DataFrame:
    return score_test_rows(
        spark, data_dir, model.train(training_split(spark, data_dir), family), unseen
    )


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_columns(
        read_rows_with_splits(spark, data_dir).filter(is_test()), {LABEL: TRUE_LABEL}
    )
