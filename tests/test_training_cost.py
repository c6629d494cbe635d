"""Tests that training and tuning skip redundant work on duplicate rows and related candidates, with the same results."""

import pickle
import time
import uuid
from dataclasses import replace
from threading import Barrier

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, expr, posexplode

from covercast.learning import (
    binning,
    factorization,
    families,
    training_set,
    trees,
    tuning,
)
from covercast.learning.experiment import DataSplit
from covercast.learning.model import train_default_models
from covercast.learning.training_set import TrainingSet
from covercast.operators import curves, score_runs
from covercast.sources.storage import materialize, create_small_table
from tests.support import settings as spark_settings


def generate_weighted_patterns(spark, count, seed):
    """Generate synthetic weighted patterns with one continuous feature and two low-cardinality features."""
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [rng.random(count), rng.integers(0, 4, count) / 3, rng.integers(0, 2, count)]
    )
    labels = (
        rng.random(count)
        < 0.15 + 0.4 * features[:, 0] * features[:, 2] + 0.4 * features[:, 1]
    )
    rows = (
        {
            "slots": row_features,
            "label": int(label),
            "row_weight": int(rng.integers(1, 5)),
        }
        for row_features, label in zip(features.tolist(), labels)
    )
    return materialize(
        create_small_table(
            spark, rows, "slots array<double>, label int, row_weight bigint"
        )
    )


def count_spark_jobs(spark, action) -> int:
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return len(context.statusTracker().getJobIdsForGroup(job_group))


@pytest.fixture(scope="module")
def split(spark):
    return DataSplit(
        None,
        None,
        TrainingSet(generate_weighted_patterns(spark, 900, 1)),
        generate_weighted_patterns(spark, 400, 2),
    )


@pytest.mark.parametrize(
    "settings",
    [
        dict(),
        dict(step_size=1.0, penalty=0.1, factor_size=4, max_iterations=15),
        dict(
            has_intercept=False,
            has_linear_terms=False,
            initial_spread=0.3,
            seed=7,
            stop_tolerance=0.1,
        ),
    ],
    ids=["defaults", "long_steps", "stops_early"],
)
def test_factorization_machine_matches_mllib_without_expanding_weighted_rows(
    split, monkeypatch, settings
):
    family = families.factorization_machine
    expected = family.estimator(**family.params(settings)).fit(split.training.repeated)
    monkeypatch.delattr(TrainingSet, "repeated")
    actual = family.fit(split.training, settings)
    assert actual.intercept == pytest.approx(expected.intercept, abs=1e-9)
    assert np.allclose(
        actual.linear.toArray(), expected.linear.toArray(), rtol=0, atol=1e-9
    )
    assert np.allclose(
        actual.factors.toArray(), expected.factors.toArray(), rtol=0, atol=1e-9
    )
    assert actual.getFactorSize() == expected.getFactorSize()


def test_factorization_machine_with_large_row_weights_saves_loads_and_scores(
    split, monkeypatch, tmp_path
):
    monkeypatch.delattr(TrainingSet, "repeated")
    family = families.factorization_machine
    upweighted_training = TrainingSet(
        split.training.patterns.withColumn("row_weight", col("row_weight") * 10**7)
    )
    baseline_model = family.fit(split.training, dict(max_iterations=3))
    family.fit(upweighted_training, dict(max_iterations=3)).save(f"{tmp_path}/model")
    actual, expected = (
        model.transform(split.training.weighted)
        .select(vector_to_array("probability")[1])
        .collect()
        for model in (family.model_class.load(f"{tmp_path}/model"), baseline_model)
    )
    assert np.allclose(actual, expected, rtol=0, atol=1e-9)


def test_mini_batches_are_sampled_from_expanded_rows(split):
    family = families.factorization_machine
    settings = dict(batch_share=0.5, max_iterations=3)
    expected = family.estimator(**family.params(settings)).fit(split.training.repeated)
    assert family.fit(split.training, settings).linear == expected.linear


def test_factorization_machine_candidates_share_data_passes(spark, split):
    family = families.factorization_machine
    family = replace(family, defaults={**family.defaults, "max_iterations": 10})
    assert 10 <= count_spark_jobs(spark, lambda: tuning.grid_search(split, family)) < 30


def test_forests_differing_only_in_depth_share_one_fit_and_match_separate_fits(
    split, monkeypatch
):
    family = replace(
        families.random_forest, grid=dict(tree_count=(7, 50), max_depth=(2, 5, 10))
    )
    metrics = [tuning.EXACT, tuning.BINNED_RAW]
    fitted_depths = []
    original_fit = families.ModelFamily.fit

    def spy_fit(family, training, settings):
        fitted_depths.append(settings["max_depth"])
        return original_fit(family, training, settings)

    monkeypatch.setattr(families.ModelFamily, "fit", spy_fit)
    shared_fit_results = tuning.search([split], [family], measures=metrics)
    assert fitted_depths == [10, 10]

    monkeypatch.setattr(trees, "LEVEL_BYTES", 0)
    assert tuning.search([split], [family], measures=metrics) == shared_fit_results
    assert sorted(fitted_depths[2:]) == [2, 2, 5, 5, 10, 10]


@pytest.fixture
def score_table(spark, monkeypatch):
    """Yield synthetic scores spanning many sorted runs and slices: distinct, tied, signed zero, partly and all null."""
    for name, value in dict(
        SCORES_PER_SORT=1000, ROWS_PER_MARK=10, MARKS_PER_SLICE=20
    ).items():
        monkeypatch.setattr(score_runs, name, value)
    edge_case_sql = "element_at(array(null, double('nan'), double('-inf'), cos(id), cos(id)), int(id % 5) + 1)"
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        yield spark.range(0, 3000, 1, 3).selectExpr(
            f"array(sin(id) + id % 2, double(id % 3), if(id % 4 = 0, 0d, -0d), {edge_case_sql}, double(null)) AS score",
            "if(id % 17 = 0, null, id % 2) AS true_label",
            "id % 7 + 1 AS copies",
        )


def explode_scores(scored_df):
    return scored_df.select(
        "true_label", "copies", posexplode("score").alias("model", "score")
    )


@pytest.mark.parametrize(
    "kept, weight", [("true", "copies"), ("true_label = 1", None), ("false", None)]
)
def test_auc_of_score_array_matches_exploded_scores(score_table, kept, weight):
    scored_df = score_table.filter(kept)
    expected_df = curves.auc_roc(explode_scores(scored_df), ["model"], weight=weight)
    assert sorted(
        curves.auc_roc(scored_df, ["model"], weight=weight).collect()
    ) == sorted(expected_df.collect())


def test_scores_are_shuffled_as_packed_runs_in_balanced_slices(score_table):
    runs_df = score_runs.build_sorted_runs(score_table, "score").filter("place = 0")
    sizes_df = runs_df.groupBy("_slice").agg(
        F.count("*").alias("pieces"), expr("sum(positives + negatives) AS rows")
    )
    run_count, max_slice_rows = sizes_df.agg(F.sum("pieces"), F.max("rows")).first()
    assert run_count < 300 and max_slice_rows < 500


def test_candidates_with_identical_models_are_evaluated_once(split, monkeypatch):
    family = replace(families.linear_svm, grid=dict(stop_tolerance=(1e-9, 1e-8)))
    evaluated_scorers = []
    original_areas = tuning._areas

    def spy_areas(holdout, scorers, metric):
        evaluated_scorers.extend(scorers)
        return original_areas(holdout, scorers, metric)

    monkeypatch.setattr(tuning, "_areas", spy_areas)
    first_auc, second_auc = tuning.grid_search(split, family).mean_areas
    assert first_auc == second_auc > 0.6 and len(evaluated_scorers) == 1


@pytest.mark.parametrize("kept", ["true", "true_label = 1", "false"])
def test_downsampled_auc_of_score_array_matches_exploded_scores(score_table, kept):
    actual, expected = (
        sorted(
            curves.downsampled_auc_roc(
                scored_df, ["model"], weight="copies", points=40
            ).collect()
        )
        for scored_df in (
            score_table.filter(kept),
            explode_scores(score_table.filter(kept)),
        )
    )
    assert actual == expected


@pytest.mark.parametrize(
    "settings", [dict(max_bins=8), dict(max_bins=3, min_node_rows=2000, seed=5)]
)
def test_boosting_on_binned_patterns_produces_same_trees(spark, monkeypatch, settings):
    family = families.gradient_boosted_trees
    settings = dict(tree_count=4, max_depth=4, **settings)
    training = TrainingSet(
        generate_weighted_patterns(spark, 15_000, 3).withColumn(
            "slots", array_append("slots", 0.5)
        )
    )
    expected = family.fit(training, settings)
    monkeypatch.setattr(binning, "FEWEST_PATTERNS", 0)
    actual = family.fit(training, settings)

    assert family._problem(training, family.params(settings))[1].count() < 200
    expected_nodes, actual_nodes = (
        sorted(trees.tree_nodes(spark, model).collect()) for model in (expected, actual)
    )
    assert [node[:6] for node in actual_nodes] == [node[:6] for node in expected_nodes]
    assert [node.prediction for node in actual_nodes] == pytest.approx(
        [node.prediction for node in expected_nodes], abs=1e-9
    )
    assert np.allclose(
        actual.featureImportances.toArray(),
        expected.featureImportances.toArray(),
        rtol=0,
        atol=1e-9,
    )


@pytest.fixture
def crowded_families(monkeypatch):
    """Return two linear families that fail unless trained concurrently, and two forests that fail if they overlap."""
    barrier = Barrier(2)
    active_forests = []
    original_fit = families.ModelFamily.fit_counting

    def fit_with_concurrency_check(family, training, settings=None):
        if family.for_weights:
            barrier.wait(timeout=60)
        else:
            active_forests.append(family.name)
            time.sleep(0.3)
            assert active_forests == [family.name]
            active_forests.clear()
        return original_fit(family, training, settings)

    monkeypatch.setattr(
        families.ModelFamily, "fit_counting", fit_with_concurrency_check
    )
    monkeypatch.setattr(
        TrainingSet, "room_for_copies", lambda training, weighted: 4 if weighted else 1
    )
    base_families = [
        families.logistic_regression,
        families.random_forest,
        families.linear_svm,
    ]
    return [
        family.untuned()
        for family in (
            *base_families,
            replace(families.random_forest, name="second forest"),
        )
    ]


def test_memory_limited_forests_do_not_block_other_search_candidates(
    split, crowded_families
):
    assert all(
        result.best_area > 0.6 for result in tuning.search([split], crowded_families)
    )


def test_memory_limited_forests_do_not_block_other_default_models(
    split, crowded_families
):
    assert [model.name for model in train_default_models(split, crowded_families)] == [
        "lr",
        "rf",
        "svm",
        "second forest",
    ]


def test_forest_over_cache_limit_disables_node_id_cache_and_produces_same_trees(
    spark, split, monkeypatch
):
    cached_model = families.random_forest.fit(split.training)
    monkeypatch.setattr(training_set, "CACHED_ROWS_PER_CORE", 1)
    uncached_model = families.random_forest.fit(split.training)
    assert cached_model.getCacheNodeIds() and not uncached_model.getCacheNodeIds()
    assert sorted(trees.tree_nodes(spark, uncached_model).collect()) == sorted(
        trees.tree_nodes(spark, cached_model).collect()
    )


def test_factorization_machine_uses_compact_blocks_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.delattr(TrainingSet, "weighted")
    monkeypatch.setattr(factorization, "PATTERNS_PER_BLOCK", 5000)
    columns = (
        "array(id % 7 / 7, id % 40 / 40, id % 101 / 101) slots",
        "int(id % 7 > id % 3) label",
        "1L row_weight",
    )
    family = families.factorization_machine
    training = TrainingSet(spark.range(20_000).selectExpr(*columns))
    assert (
        len(pickle.dumps(factorization._build_blocks(training, 1).collect()))
        < 6 * training.pattern_count
    )

    expected = family.fit(training, dict(max_iterations=3))
    monkeypatch.setattr(factorization, "GRADIENTS_PER_TASK", 7000)
    actual = family.fit(
        TrainingSet(training.patterns.repartition(5)), dict(max_iterations=3)
    )
    assert (actual.intercept, actual.linear, actual.factors) == (
        expected.intercept,
        expected.linear,
        expected.factors,
    )
