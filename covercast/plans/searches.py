"""Hyperparameter tuning and model selection jobs. The test set is never used for selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from covercast.learning import campaign, families, tuning
from covercast.learning.experiment import Experiment, build_cv_experiment
from covercast.learning.model import save_model
from covercast.operators.cleaning import fill_constants, get_labelled_rows
from covercast.operators.comparison import MODEL
from covercast.operators.curves import auc_roc
from covercast.operators.salting import salted_lookup
from covercast.plans.predictions import score_test_rows, training_split
from covercast.plans.tables import (
    COVERAGE,
    FILING_ID,
    ROW_ID,
    filings,
    read,
    read_training_rows,
)
from covercast.sources.storage import scratch_folder, create_small_table, stage


def training_folds(spark: SparkSession, data_dir: str) -> Experiment:
    """Build a three-fold cross-validation experiment from the benefit table's training rows."""
    return build_cv_experiment(read_training_rows(spark, data_dir), COVERAGE)


def tune_logistic_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate 8 combinations of penalty and iteration limit, and save the refitted best to ``output/model``."""
    return _tune(spark, data_dir, families.logistic_regression, output)


def tune_decision_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate 54 combinations of bins, depth, impurity and node size, then refit and save the best model."""
    return _tune(spark, data_dir, families.decision_tree, output)


def tune_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate 27 combinations of tree count, bins and depth, then refit and save the best model."""
    return _tune(spark, data_dir, families.random_forest, output)


def tune_factorization_machine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate 8 combinations of regularisation, step size and factor size, then refit and save the best model."""
    return _tune(spark, data_dir, families.factorization_machine, output)


def tune_gradient_boosted_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate 4 combinations of depth and tree count, then refit and save the best model."""
    return _tune(spark, data_dir, families.gradient_boosted_trees, output)


def tune_linear_svm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate 32 combinations of five linear SVM hyperparameters, then refit and save the best model."""
    return _tune(spark, data_dir, families.linear_svm, output)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold ROC AUC of each logistic regression candidate to show the variation across folds."""
    return tuning.cross_validate(
        training_folds(spark, data_dir), families.logistic_regression
    ).trials(spark)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each gradient-boosted tree candidate on labelled filings for lines not yet in the benefit table."""
    filings_df = stage(
        get_labelled_rows(
            filings(spark, data_dir, [ROW_ID, *COVERAGE.features, COVERAGE.target]),
            COVERAGE,
        )
    )
    new_lines_df = filter_new_line_filings(
        filings_df, read(spark, data_dir, "benefits")
    )
    split = training_split(spark, data_dir).validated_on(
        fill_constants(new_lines_df, COVERAGE.feature_fills)
    )
    result = tuning.grid_search(split, families.gradient_boosted_trees)
    return _single_split_table(spark, result, "train_rows")


def filter_new_line_filings(filings_df: DataFrame, benefits: DataFrame) -> DataFrame:
    """Return filings whose ``row_id`` is not in ``benefits``.

    The join is salted to avoid skew from lines with many versions.
    """
    existing_keys_df = benefits.select(ROW_ID, lit(True).alias("_known"))
    return (
        salted_lookup(filings_df, existing_keys_df, ROW_ID, FILING_ID)
        .filter(isnull("_known"))
        .drop("_known")
    )


def holdout_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune logistic regression on a single 80/20 split of the training rows, then refit and save the best model."""
    train_df = read_training_rows(spark, data_dir)
    result, best_model = tuning.holdout_validate(
        train_df, COVERAGE, families.logistic_regression, ROW_ID
    )
    save_model(spark, best_model, _model_root(spark, output))
    return _single_split_table(spark, result, "fit_rows")


def select_best(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the best of six untuned model families by cross-validation, save it, then evaluate it on the test set."""
    experiment = training_folds(spark, data_dir)
    search_results = tuning.search(
        experiment.folds,
        [family.untuned() for family in families.MODEL_FAMILIES.values()],
    )
    best_model = tuning.select_best(search_results, experiment.final)
    save_model(spark, best_model, _model_root(spark, output))

    test_auc = auc_roc(score_test_rows(spark, data_dir, best_model)).first().roc_auc
    rows = (
        {
            MODEL: result.family.name,
            "train_rows": experiment.final.training.row_count,
            "mean_auc": result.best_area,
            "is_best": result.family.name == best_model.name,
            "test_auc": test_auc if result.family.name == best_model.name else None,
        }
        for result in search_results
    )
    schema = f"{MODEL} string, train_rows bigint, mean_auc double, is_best boolean, test_auc double"
    return create_small_table(spark, rows, schema)


def train_families(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune all six model families on the same folds and save the best model of each.

    Rerunning with the same ``output`` resumes the previous run.
    """
    experiment = training_folds(spark, data_dir)
    output = output or scratch_folder(spark, "training")
    best_by_family = campaign.train_families(
        experiment, families.MODEL_FAMILIES.values(), output
    )
    return campaign.winners_table(experiment, best_by_family.values()).drop("minutes")


def tuning_measure_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report where AUC on binned raw scores, as in MLlib's evaluator, and exact AUC select different candidates.

    Both metrics are computed on the same fitted models. Each family's best candidate by raw-score AUC is refitted and
    saved under ``models``.
    """
    experiment = training_folds(spark, data_dir)
    output = output or scratch_folder(spark, "measure-audit")
    rows = []
    for family in families.MODEL_FAMILIES.values():
        raw_result, exact_result = tuning.search(
            experiment.folds, [family], measures=[tuning.BINNED_RAW, tuning.EXACT]
        )
        save_model(
            spark,
            tuning.select_best([raw_result], experiment.final),
            f"{output}/models/{family.name}",
        )
        rows += [
            {
                MODEL: family.name,
                "candidate": candidate,
                "valid_rows": sum(raw_result.valid_rows),
                "raw_auc": raw_auc,
                "exact_auc": exact_auc,
                "best_by_raw": candidate == raw_result.best,
                "best_by_exact": candidate == exact_result.best,
            }
            for candidate, (raw_auc, exact_auc) in enumerate(
                zip(raw_result.mean_areas, exact_result.mean_areas)
            )
        ]
    schema = (
        f"{MODEL} string, candidate int, valid_rows bigint, raw_auc double, exact_auc double, "
        "best_by_raw boolean, best_by_exact boolean"
    )
    return create_small_table(spark, rows, schema)


def _tune(
    spark: SparkSession, data_dir: str, family: families.ModelFamily, output: str | None
) -> DataFrame:
    result, best_model = tuning.tune(training_folds(spark, data_dir), family)
    save_model(spark, best_model, _model_root(spark, output))
    return result.table(spark)


def _model_root(spark: SparkSession, output: str | None) -> str:
    return f"{output or scratch_folder(spark, 'tuning')}/model"


def _single_split_table(
    spark: SparkSession, found: tuning.SearchResult, fit_rows: str
) -> DataFrame:
    return found.table(spark).select(
        "candidate",
        *found.family.grid,
        lit(found.fit_rows[0]).cast("bigint").alias(fit_rows),
        lit(found.valid_rows[0]).cast("bigint").alias("valid_rows"),
        col("mean_auc").alias("roc_auc"),
        "is_best",
    )
