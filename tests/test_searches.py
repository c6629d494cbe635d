"""Tests for the hyperparameter tuning and model selection jobs on the benefit tables."""

from itertools import product
from statistics import fmean

import pytest
from pyspark.sql.functions import spark_partition_id

from covercast.learning import families
from covercast.learning.model import load_model, extract_raw_scores, score, train
from covercast.plans import explanations, ingestion_sql, predictions, searches, study
from covercast.plans.features_sql import ENCODE_FOLDS
from covercast.plans.tables import read_rows_with_splits
from covercast.plans.tables_sql import FILINGS, HAS_OUTCOME, ROWS_WITH_SPLITS, hash_sql
from covercast.sources.versions import read_table
from tests import made_up
from tests.support import (
    pairwise_auc,
    settings,
    fetch_sql_rows,
    disable_skew_mitigation,
)

TRAINING_ROW_COUNT_SQL = (
    f"SELECT count(*) FROM ({ROWS_WITH_SPLITS}) WHERE split = 'train'"
)
CANDIDATE_COUNTS = {"lr": 8, "dt": 54, "rf": 27, "fm": 8, "gbt": 4, "svm": 32}


def compute_auc(scored_df, label="true_label", ranked_by="score") -> float:
    return pairwise_auc(*zip(*scored_df.select(label, ranked_by).collect()))


def assert_and_get_best_row(rows, metric: str):
    """Return the only row flagged as best, asserting that it is the first row with the highest metric value."""
    [best] = [row for row in rows if row.is_best]
    assert best == max(rows, key=lambda row: row[metric])
    return best


@pytest.mark.parametrize(
    "job, grid",
    [
        (
            searches.tune_logistic_regression,
            dict(penalty=(0.01, 0.3), l1_share=(0, 0.5), max_iterations=(10, 20)),
        ),
        (
            searches.tune_decision_tree,
            dict(
                max_bins=(64, 128, 256),
                max_depth=(2, 5, 10),
                impurity=("gini", "entropy"),
                min_node_rows=(1, 5, 10),
            ),
        ),
        (
            searches.tune_random_forest,
            dict(
                tree_count=(50, 100, 150), max_bins=(64, 128, 256), max_depth=(2, 5, 10)
            ),
        ),
        (
            searches.tune_factorization_machine,
            dict(penalty=(0.01, 0.1), step_size=(0.1, 1), factor_size=(2, 4)),
        ),
        (
            searches.tune_gradient_boosted_trees,
            dict(max_depth=(2, 5), tree_count=(10, 20)),
        ),
        (
            searches.tune_linear_svm,
            dict(
                penalty=(0.01, 0.5),
                max_iterations=(1, 5),
                stop_tolerance=(0.0001, 0.001),
                has_intercept=(True, False),
                standardised=(True, False),
            ),
        ),
    ],
    ids=list(families.MODEL_FAMILIES),
)
def test_tuning_reports_full_grid_and_saves_best_model(
    spark, small_dir, tmp_path, job, grid
):
    result = job(spark, small_dir, str(tmp_path))
    assert result.columns == [
        "candidate",
        *grid,
        "auc_0",
        "auc_1",
        "auc_2",
        "mean_auc",
        "is_best",
    ]
    rows = sorted(result.collect())
    assert [row[:-5] for row in rows] == [
        (index, *values) for index, values in enumerate(product(*grid.values()))
    ]
    assert [row.mean_auc for row in rows] == pytest.approx(
        [fmean(row[-5:-2]) for row in rows]
    )

    best = assert_and_get_best_row(rows, "mean_auc")
    saved_model = load_model(spark, f"{tmp_path}/model")
    assert best.mean_auc > 0.70
    assert {name: saved_model.settings[name] for name in grid} == {
        name: best[name] for name in grid
    }


def test_fold_auc_is_computed_on_encodable_validation_rows(spark, odd_dir):
    trial_aucs = {
        row[1:3]: row.roc_auc
        for row in searches.cross_validate(spark, odd_dir).collect()
    }
    assert sorted(trial_aucs) == list(product(range(8), range(3)))
    encoded_rows = fetch_sql_rows(odd_dir, ENCODE_FOLDS)
    for fold, split in enumerate(searches.training_folds(spark, odd_dir).folds):
        model = train(
            split,
            families.logistic_regression,
            families.logistic_regression.candidates()[3],
        )
        scored_df = extract_raw_scores(
            score(
                model,
                read_rows_with_splits(spark, odd_dir).filter(f"fold = {fold}"),
                "skip",
            )
        )
        assert scored_df.count() == sum(row[1] == fold for row in encoded_rows)
        assert trial_aucs[3, fold] == pytest.approx(
            compute_auc(scored_df, label="label")
        )


def test_grid_search_validates_on_labelled_filings_of_new_lines(spark, sample_dir):
    rows = sorted(searches.grid_search(spark, sample_dir).collect())
    validation_count_sql = f"SELECT count(*) FROM ({FILINGS}) WHERE {HAS_OUTCOME} AND row_id NOT IN (SELECT row_id FROM benefits)"
    expected_counts = fetch_sql_rows(
        sample_dir, f"SELECT ({TRAINING_ROW_COUNT_SQL}), ({validation_count_sql})"
    )
    assert [(row.train_rows, row.valid_rows) for row in rows] == expected_counts * 4
    assert assert_and_get_best_row(rows, "roc_auc").roc_auc > 0.70


def test_new_line_filter_balances_skewed_key_across_partitions(spark, many_partitions):
    filings_df = spark.range(12_000).selectExpr(
        "id AS filing_id", "if(id % 3 = 0, -1, id) AS row_id"
    )
    with disable_skew_mitigation(spark), settings(
        spark, {"spark.sql.shuffle.partitions": "24"}
    ):
        new_lines_df = searches.filter_new_line_filings(
            filings_df, spark.range(300).toDF("row_id")
        )
        partition_sizes = [
            count
            for _, count in new_lines_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 11_800 and max(partition_sizes) < 2.5 * fmean(
        partition_sizes
    )


def test_grid_search_without_validation_rows_selects_first_candidate(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, benefits=made_up.generate_edge_case_tables()["benefits"][:12]
    )
    actual = [
        row[-3:] for row in sorted(searches.grid_search(spark, data_dir).collect())
    ]
    assert actual == [(0, None, True)] + [(0, None, False)] * 3


def test_holdout_validation_splits_training_rows_by_id_hash(spark, sample_dir):
    best = assert_and_get_best_row(
        sorted(searches.holdout_validate(spark, sample_dir).collect()), "roc_auc"
    )
    fit_count_sql = f"{TRAINING_ROW_COUNT_SQL} AND {hash_sql('holdout')} % 10000 < 8000"
    [(train_rows, fit_rows)] = fetch_sql_rows(
        sample_dir, f"SELECT ({TRAINING_ROW_COUNT_SQL}), ({fit_count_sql})"
    )
    assert best.fit_rows == fit_rows
    assert 0 <= train_rows - fit_rows - best.valid_rows < 15
    assert best.roc_auc > 0.70


def test_study_reports_all_families_with_metrics_matching_confusion_matrix(
    spark, small_dir
):
    rows = study.coverage_study(spark, small_dir).collect()
    prepared = fetch_sql_rows(small_dir, ingestion_sql.PREPARE_CSV)
    assert sorted((row.model_name, row.candidates) for row in rows) == sorted(
        CANDIDATE_COUNTS.items()
    )
    for row in rows:
        tp, fp, tn, fn = counts = row.tp, row.fp, row.tn, row.fn
        assert row.prepared_rows == row.train_rows + row.test_rows == len(prepared)
        assert 0.9 * row.test_rows < sum(counts) <= row.test_rows and 0.6 < min(
            row.roc_auc, row.pr_auc
        )
        f1 = (
            (tp + fn) * 2 * tp / (2 * tp + fp + fn)
            + (tn + fp) * 2 * tn / (2 * tn + fp + fn)
        ) / sum(counts)
        assert row[-4:] == pytest.approx(
            ((tp + tn) / sum(counts), f1, tp / (tp + fp), tp / (tp + fn))
        )


def test_ablation_evaluates_all_variants_on_same_holdout_rows(spark, odd_dir):
    variants = {
        row.variant: row
        for row in explanations.feature_ablation(spark, odd_dir).collect()
    }
    baseline_df = predictions.logistic_regression(spark, odd_dir)
    assert sorted(row.feature_count for row in variants.values()) == [6] * 7 + [7, 8]
    assert {row.scored_rows for row in variants.values()} == {baseline_df.count()}
    assert variants["all"][-2:] == pytest.approx(
        (compute_auc(baseline_df, ranked_by="probability"), 0)
    )
    assert abs(variants["without_quant_limit_on_svc"].auc_change) < 0.001
    assert variants["with_exclusions"].auc_change != 0
