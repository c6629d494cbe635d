"""Test optimized training and tuning against standard MLlib, using a churn dataset unrelated to benefits."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, spark_partition_id

from covercast import TableSpec
from covercast.learning import families, training_set, tuning
from covercast.learning.experiment import build_cv_experiment, build_train_test_split
from covercast.learning.explain import feature_importance, tree_rules
from covercast.learning.model import (
    featurize,
    load_model,
    extract_raw_scores,
    score_all,
    train,
)
from covercast.learning.pipeline import build_feature_pipeline
from covercast.learning.scorers import apply_scorers, forest_scorer, formula_scorer
from covercast.learning.training_set import TrainingSet
from covercast.learning.trees import build_submodel_scorer
from covercast.operators.cleaning import prepare
from covercast.operators.splitting import assign_splits, is_test, is_train
from covercast.sources.storage import create_small_table, stage
from covercast.sources.versions import read_table
from tests.support import assert_same_rows, pairwise_auc

CHURN = TableSpec(
    "left",
    "yes",
    ("plan.type", "age", "calls"),
    {"plan.type": "?", "age": 0, "calls": 0},
)


@pytest.fixture(scope="module")
def rows(spark):
    """Build a DataFrame of synthetic subscribers, a third of whom have identical features."""
    rng = random.Random(3)

    def generate_subscriber(subscriber_id):
        plan = rng.choice(["a", "b", "c", None])
        age = rng.randrange(20, 45)
        calls = rng.randrange(4)
        if subscriber_id % 3 == 0:
            plan, age, calls = "b", 30, 2
        churned = rng.random() < 0.1 + 0.18 * calls + (
            0.3 if plan == "a" and age > 32 else 0
        )
        return {
            "id": subscriber_id,
            "plan.type": plan,
            "age": age,
            "calls": calls,
            "left": "yes" if churned else "no",
        }

    schema = "id int, `plan.type` string, age int, calls int, left string"
    subscribers_df = create_small_table(
        spark, map(generate_subscriber, range(1800)), schema
    )
    return stage(
        assign_splits(prepare(subscribers_df, CHURN, ["id"]), "id").coalesce(1)
    )


@pytest.fixture(scope="module")
def experiment(rows):
    return build_cv_experiment(rows, CHURN)


def score_with_mllib(classifier, split):
    """Score the held-out patterns with MLlib's ``transform``, sorted by features and label."""
    scored_df = extract_raw_scores(
        classifier.transform(
            split.held_out.withColumn("features", array_to_vector("slots"))
        )
    )
    return scored_df.drop("features").orderBy("slots", "label").toArrow().to_pandas()


def score_with_scorer(scorer, split):
    """Score the held-out patterns with ``scorer``, sorted by model index and then as in ``score_with_mllib``."""
    return (
        apply_scorers(split.held_out, [scorer])
        .orderBy("place", "slots", "true_label")
        .toArrow()
        .to_pandas()
    )


@pytest.mark.parametrize(
    "family, settings",
    [
        (
            families.logistic_regression,
            dict(penalty=0.05, l1_share=0.5, max_iterations=200, stop_tolerance=1e-13),
        ),
        (families.decision_tree, dict(max_depth=4, min_node_rows=10)),
        (families.decision_tree, dict(min_node_rows=1000)),
        (families.gradient_boosted_trees, dict(tree_count=3, max_depth=3)),
        (
            families.gradient_boosted_trees,
            dict(tree_count=3, max_depth=3, max_bins=6, min_node_rows=40),
        ),
    ],
    ids=["penalty", "node_size", "unsplittable", "boosting", "more_values_than_bins"],
)
def test_weighted_fit_matches_fit_on_unaggregated_rows(
    rows, experiment, family, settings
):
    train_df = featurize(rows.where(is_train()), CHURN, experiment.final.encoding)
    expected = score_with_mllib(
        family.estimator(**family.params(settings)).fit(train_df), experiment.final
    )
    actual = score_with_mllib(family(train_df, **settings), experiment.final)
    assert np.allclose(actual.raw_score, expected.raw_score, rtol=0, atol=1e-5)


def test_high_weight_patterns_are_split_across_partitions_without_row_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(training_set, "FEWEST_COSTLY_ROWS_PER_TASK", 10)
    monkeypatch.setattr(training_set, "MOST_ROWS_PER_TASK", 50_000)
    monkeypatch.setattr(training_set, "MOST_PIECES_PER_STEP", 7)
    patterns_df = spark.range(200).selectExpr(
        "array(double(id)) slots", "1 label", "if(id = 0, 200001, 2) row_weight"
    )
    training = TrainingSet(patterns_df)

    partition_sizes = [
        row[1]
        for row in training.repeated.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == training.row_count == 200001 + 199 * 2
    assert max(partition_sizes) < sum(partition_sizes) / 3
    total_weight, max_weight = training.weighted.agg(
        F.sum("row_weight"), F.max("row_weight")
    ).first()
    assert total_weight == training.row_count and max_weight < total_weight / 20


@pytest.mark.parametrize(
    "family", families.MODEL_FAMILIES.values(), ids=list(families.MODEL_FAMILIES)
)
def test_single_class_data_produces_binary_model(spark, family):
    negatives_df = spark.range(20).select(
        array_to_vector(array(col("id") / 20)).alias("x"), lit(0).alias("y")
    )
    fast_settings = {
        name: 3 for name in ("max_iterations", "tree_count") if name in family.defaults
    }
    scored_df = extract_raw_scores(
        family(negatives_df, features="x", label="y", **fast_settings).transform(
            negatives_df
        )
    )
    assert {row.prediction for row in scored_df.collect()} == {0}


@pytest.mark.parametrize("name", ["lr", "fm", "svm", "rf"])
def test_scorers_match_mllib(experiment, name):
    build_scorer, settings = (
        (forest_scorer, {"tree_count": 5})
        if name == "rf"
        else (formula_scorer, {"max_iterations": 8})
    )
    classifier = families.MODEL_FAMILIES[name].fit(experiment.final.training, settings)
    expected = score_with_mllib(classifier, experiment.final)
    score_cols = ["score", "raw_score"]
    assert np.allclose(
        score_with_scorer(build_scorer(classifier), experiment.final)[score_cols],
        expected[score_cols],
        rtol=1e-12,
    )


@pytest.mark.parametrize(
    "family, parts, compared",
    [
        (
            families.decision_tree,
            [(1, 0), (1, 1), (1, 2), (1, 3), (1, 5), (1, 9)],
            ["score", "raw_score"],
        ),
        (families.gradient_boosted_trees, [(1, 3), (2, 3), (4, 3)], "raw_score"),
    ],
    ids=["depths", "boosted_counts"],
)
def test_submodels_match_independently_trained_models(
    spark, experiment, family, parts, compared
):
    def fit(tree_count, max_depth):
        settings = {"tree_count": tree_count, "max_depth": max_depth}
        return family.fit(
            experiment.final.training,
            {name: settings[name] for name in settings if name in family.defaults},
        )

    actual = score_with_scorer(
        build_submodel_scorer(spark, fit(*parts[-1]), parts), experiment.final
    )
    for index, submodel_size in enumerate(parts):
        expected = score_with_mllib(fit(*submodel_size), experiment.final)
        assert np.allclose(
            actual[actual.place == index][compared], expected[compared], rtol=1e-12
        )


def test_seeded_forest_is_independent_of_parallelism(rows, monkeypatch):
    monkeypatch.setattr(training_set, "FEWEST_COSTLY_ROWS_PER_TASK", 100)
    scores = []
    for parallelism in (2, 5):
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", parallelism)
        split = build_train_test_split(rows.repartition(parallelism), CHURN)
        scores.append(
            score_with_mllib(
                families.random_forest.fit(split.training, {"tree_count": 5}), split
            ).score
        )
    assert list(scores[0]) == list(scores[1])


def test_hyperparameters_without_defaults_are_passed_to_estimator(spark, experiment):
    forest = families.random_forest.fit(
        experiment.final.training, dict(impurity="entropy", min_node_rows=7)
    )
    assert (forest.getImpurity(), forest.getMinInstancesPerNode()) == ("entropy", 7)
    search_result, best_model = tuning.tune(
        experiment,
        replace(families.logistic_regression, grid=dict(has_intercept=(False,))),
    )
    assert (
        best_model.classifier.intercept == 0
        and search_result.table(spark).first().has_intercept is False
    )


def test_binned_raw_auc_matches_mllib_default_evaluator(rows, experiment):
    family = replace(families.decision_tree, grid=dict(max_depth=(2, 6)))
    split = experiment.final
    binned_result, exact_result = tuning.search(
        [split], [family], measures=[tuning.BINNED_RAW, tuning.EXACT]
    )
    test_df = featurize(rows.where(is_test()), CHURN, split.encoding, "skip")
    scored_dfs = [
        family.fit(split.training, settings).transform(test_df)
        for settings in family.candidates()
    ]
    assert binned_result.mean_areas == pytest.approx(
        list(map(BinaryClassificationEvaluator().evaluate, scored_dfs)), abs=1e-4
    )
    assert binned_result.mean_areas != pytest.approx(exact_result.mean_areas, abs=0.01)


def test_cross_validation_matches_mllib_cross_validator(rows, experiment):
    family = replace(
        families.decision_tree, grid=dict(max_depth=(1, 3), min_node_rows=(5, 150))
    )
    estimator = family.estimator(**family.params())
    cross_validator = CrossValidator(
        estimator=build_feature_pipeline(CHURN, estimator, unseen="skip"),
        estimatorParamMaps=[
            {
                estimator.getParam(name): value
                for name, value in family.params(settings).items()
            }
            for settings in family.candidates()
        ],
        evaluator=BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        ),
        foldCol="fold",
        parallelism=4,
    )
    expected = cross_validator.fit(rows.where(is_train())).avgMetrics

    search_result, best_model = tuning.tune(experiment, family)
    assert search_result.mean_areas == pytest.approx(expected)
    assert best_model.settings == {
        **family.defaults,
        **family.candidates()[np.argmax(expected)],
    }


@pytest.mark.parametrize("name", ["lr", "svm", "rf"])
def test_grid_search_auc_matches_independently_trained_models(experiment, name):
    convergence_grid = dict(
        max_iterations=(1, 3, 15), penalty=(0.3,), stop_tolerance=(1e-3, 0.2)
    )
    grid = (
        dict(tree_count=(3, 8), max_depth=(2, 4)) if name == "rf" else convergence_grid
    )
    family = replace(families.MODEL_FAMILIES[name], grid=grid)
    split = experiment.final
    for settings, [auc] in zip(
        family.candidates(), tuning.grid_search(split, family).areas, strict=True
    ):
        predictions = score_with_mllib(family.fit(split.training, settings), split)
        expected = pairwise_auc(
            predictions.label.repeat(predictions.row_weight),
            predictions.score.repeat(predictions.row_weight),
        )
        assert auc == pytest.approx(expected, abs=1e-12)


def test_holdout_validation_does_not_require_key_column(rows):
    search_result, best_model = tuning.holdout_validate(
        rows.drop("id"), CHURN, families.decision_tree.untuned()
    )
    train_count = rows.where(is_train()).count()
    assert search_result.fit_rows[0] + search_result.valid_rows[0] == train_count
    assert search_result.fit_rows[0] == pytest.approx(0.8 * train_count, rel=0.05)
    root = tree_rules(rows.sparkSession, best_model).where("node_id = 1").first()
    assert root.negatives + root.positives == train_count


@pytest.mark.parametrize(
    "values, place", [([0.6, 0.7, 0.7], 1), ([None, 0.0], 1), ([None, None], 0)]
)
def test_argmax_returns_index_of_first_maximum(values, place):
    assert tuning.argmax(values) == place


def test_param_grids_have_expected_size_and_order():
    grid_sizes = {
        name: len(family.candidates())
        for name, family in families.MODEL_FAMILIES.items()
    }
    assert grid_sizes == {"lr": 8, "dt": 54, "rf": 27, "fm": 8, "gbt": 4, "svm": 32}
    assert families.gradient_boosted_trees.candidates()[1] == {
        "max_depth": 2,
        "tree_count": 20,
    }


def test_pipeline_save_load_round_trip_before_and_after_fitting(rows, tmp_path):
    build_feature_pipeline(CHURN, LogisticRegression(maxIter=3)).save(
        f"{tmp_path}/unfitted"
    )
    pipeline_model = Pipeline.load(f"{tmp_path}/unfitted").fit(rows.where(is_train()))
    pipeline_model.save(f"{tmp_path}/pipeline")
    original_scores, reloaded_scores = (
        extract_raw_scores(model.transform(rows.where(is_test())))
        .select("id", "score")
        .collect()
        for model in (pipeline_model, PipelineModel.load(f"{tmp_path}/pipeline"))
    )
    assert_same_rows(reloaded_scores, original_scores)


def test_invalid_arguments_raise_descriptive_errors(spark, rows, experiment):
    svm_model = train(experiment.final, families.linear_svm)
    with pytest.raises(ValueError, match="only tree models"):
        feature_importance(spark, svm_model)
    with pytest.raises(ValueError, match="single decision tree"):
        tree_rules(spark, svm_model)
    with pytest.raises(ValueError, match="no settings"):
        train(experiment.final, families.linear_svm, {"max_depth": 3})
    with pytest.raises(ValueError, match="share their spec and encoding"):
        score_all(
            [svm_model, replace(svm_model, encoding=svm_model.encoding.only(["age"]))],
            rows,
            ["id"],
        )


def test_large_training_sets_limit_concurrent_fits(spark):
    training = TrainingSet(
        spark.range(9).selectExpr(
            "array(double(id)) slots", "1 label", "bigint(1e12) row_weight"
        )
    )
    assert (
        families.max_concurrent_fits(training, [families.decision_tree], limit=5) == 5
    )
    assert (
        families.max_concurrent_fits(
            training, [families.decision_tree, families.random_forest], limit=5
        )
        == 1
    )
