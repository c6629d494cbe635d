"""Test metrics against hand-computed values and MLlib evaluators, and approximations against their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import lit, rand

from covercast.operators import comparison, confusion, curves, sketches
from covercast.plans import metrics, profiles
from covercast.plans.tables import read
from tests.support import fetch_sql_rows, table


@pytest.fixture
def ten_rows(spark):
    pairs = [
        (1, 0.9),
        (1, 0.8),
        (0, 0.8),
        (1, 0.7),
        (0, 0.6),
        (1, 0.6),
        (1, 0.4),
        (0, 0.3),
        (1, 0.2),
        (1, 0.1),
    ]
    return table(
        spark,
        "true_label int, score double, prediction int",
        [(*pair, int(pair[1] > 0.5)) for pair in pairs],
    )


def test_ungrouped_metrics_match_hand_computed_values(ten_rows, many_partitions):
    expected = {"TP": 4, "FP": 2, "TN": 1, "FN": 3, "Precision": 4 / 6, "Recall": 4 / 7}
    assert dict(confusion.precision_recall(ten_rows).collect()) == expected
    assert confusion.accuracy(ten_rows).first().accuracy == 0.5
    assert confusion.weighted_f1(ten_rows).first().weighted_f1 == pytest.approx(
        0.7 * 8 / 13 + 0.3 * 2 / 7
    )
    assert curves.auc_roc(ten_rows).first().roc_auc == 10 / 21
    assert curves.auc_pr(ten_rows).first().pr_auc == pytest.approx(0.752806, abs=1e-6)
    assert curves.curve_areas(ten_rows, bins=1000).first() == pytest.approx(
        (10, 7, 10 / 21, 0.752806), abs=1e-6
    )


def test_precision_is_null_without_predicted_positives(ten_rows):
    assert (
        dict(
            confusion.precision_recall(
                ten_rows.withColumn("prediction", lit(0))
            ).collect()
        )["Precision"]
        is None
    )


def test_roc_auc_handles_pair_counts_beyond_long_range(ten_rows):
    weighted_df = ten_rows.withColumn("copies", lit(10**12))
    assert curves.auc_roc(
        weighted_df, weight="copies"
    ).first().roc_auc == pytest.approx(10 / 21)


def test_compare_models_matches_mllib_evaluators(spark, sample_dir, many_partitions):
    log_df = (
        read(spark, sample_dir, "score_log")
        .filter("model_name = 'rf'")
        .dropna(subset=["score", "true_label"])
    )
    binary = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="true_label", numBins=0
    )
    multiclass = MulticlassClassificationEvaluator(labelCol="true_label")
    evaluators = [
        (binary, "areaUnderROC"),
        (binary, "areaUnderPR"),
        (multiclass, "accuracy"),
        (multiclass, "f1"),
    ]
    expected = [
        evaluator.setMetricName(name).evaluate(log_df) for evaluator, name in evaluators
    ]
    actual = (
        comparison.compare_models(log_df)
        .select("roc_auc", "pr_auc", "accuracy", "weighted_f1")
        .first()
    )
    assert list(actual) == pytest.approx(expected)


def assert_aucs_close(estimated, exact):
    exact = {row.model_name: row for row in exact.collect()}
    estimated = estimated.collect()
    assert sorted(row.model_name for row in estimated) == sorted(exact)
    for row in estimated:
        expected = exact[row.model_name]
        assert row.row_count == expected.row_count
        assert (row.roc_auc, row.pr_auc) == pytest.approx(
            (expected.roc_auc, expected.pr_auc), abs=0.005
        ), row.model_name


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_binned_auc_is_close_to_exact_auc(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_df = curves.curve_areas(
        read(spark, data_dir, "score_log"), ["model_name"], "raw_score"
    )
    assert_aucs_close(metrics.auc_binned(spark, data_dir), exact_df)


def test_binned_auc_handles_too_many_models_to_broadcast(spark):
    model_expr = "if(id % 3 = 0, 'big', string(id % 5000)) AS model_name"
    base_df = spark.range(0, 30_000, numPartitions=4)
    scored_df = base_df.selectExpr(
        model_expr, "rand(1) AS score", "int(rand(9) < 0.6) AS true_label"
    )
    assert_aucs_close(
        *(
            curves.curve_areas(scored_df, ["model_name"], bins=bins)
            for bins in (1000, 0)
        )
    )


def test_binned_auc_handles_pathological_score_distributions(spark):
    distributions = {
        "rare positives on top": ("id", "id > 39900 AND noise < 0.5"),
        "rare negatives": ("id", "noise > 0.001"),
        "a huge tie under the positives": (
            "if(id < 39000, 1, id)",
            "id >= 39000 OR noise < 0.02",
        ),
        "ties among single scores": (
            "if(id % 2 = 0, id div 8000 * 8000, id)",
            "noise < if(id % 2 = 0, 0.05, 0.9)",
        ),
        "enormous range": ("exp(id / 60)", "noise < id / 40000"),
        "tiny range": ("1 + id * 1e-15", "noise < id / 40000"),
        "stripes": ("id", "id div 30 % 3 = 0"),
    }
    base_df = spark.range(0, 40_000, numPartitions=4).withColumn("noise", rand(1))
    stack_args = ", ".join(
        f"'{name}', double({score}), int({label})"
        for name, (score, label) in distributions.items()
    )
    scored_df = base_df.selectExpr(
        f"stack({len(distributions)}, {stack_args}) AS (model_name, score, true_label)"
    )
    assert_aucs_close(
        *(
            curves.curve_areas(scored_df, ["model_name"], bins=bins)
            for bins in (1000, 0)
        )
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_quantiles_are_observed_scores_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores_by_group = defaultdict(list)
    clauses = "true_label IN (0, 1) AND isfinite(raw_score) ORDER BY raw_score"
    for *group, value in fetch_sql_rows(
        data_dir,
        f"SELECT model_name, true_label, raw_score FROM score_log WHERE {clauses}",
    ):
        scores_by_group[tuple(group)].append(value)

    quantiles = metrics.raw_score_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 7 * len(scores_by_group)
    for model, label, percentile, row_count, value in quantiles:
        values = scores_by_group[model, label]
        tolerance = row_count / 200 + 1
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert row_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= row_count * percentile / 100 <= max_rank + tolerance
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_cardinality_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = profiles.distinct_counts_approx(spark, data_dir).collect()
    assert len(actual) == 15
    for name, value_count, estimate in actual:
        values = [
            value
            for (value,) in fetch_sql_rows(
                data_dir, f"SELECT {name} FROM benefits WHERE {name} IS NOT NULL"
            )
        ]
        values = [
            value
            for value in values
            if not (isinstance(value, float) and math.isnan(value))
        ]
        assert value_count == len(values)
        assert estimate == pytest.approx(
            len(set(values)), rel=0.05, abs=2 if values else 0
        )


def assert_finds_frequent_items(actual, exact_counts):
    total = sum(exact_counts.values())
    estimates = {item: estimate for item, estimate, _ in actual}
    assert {
        item for item, count in exact_counts.items() if count >= total / 500
    } <= set(estimates)
    for item, estimate, total_values in actual:
        assert total_values == total and exact_counts[item] >= total / 1000 >= abs(
            estimate - exact_counts[item]
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_frequent_exclusions_finds_all_heavy_hitters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = fetch_sql_rows(
        data_dir,
        "SELECT exclusions, count(*) FROM benefits WHERE exclusions IS NOT NULL GROUP BY 1",
    )
    assert_finds_frequent_items(
        profiles.frequent_exclusions(spark, data_dir).collect(), dict(counts)
    )


def test_frequent_values_handles_cardinality_beyond_sketch_capacity(spark):
    df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "string(if(id % 500 < 100, id % 500, id)) AS text"
    )
    actual = sketches.frequent_values(df, "text", one_in=500).collect()
    assert len(actual) == 100
    assert_finds_frequent_items(actual, dict(df.groupBy("text").count().collect()))
