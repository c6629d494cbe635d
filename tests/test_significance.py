"""Tests for ROC AUC comparison: correctness against a reference implementation, and shuffle volume.

All score logs in this module are synthetic.
"""

import math
import random
from itertools import combinations
from statistics import mean, variance

import pytest
from pyspark.sql import DataFrame

from covercast.operators import lookup, significance
from covercast.operators.significance import compare_auc
from covercast.sources.storage import stage
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    table,
    disable_skew_mitigation,
)

SCORE_LOG_SCHEMA = "model_name string, id bigint, at int, score double, true_label int"


def run_auc_comparison(spark, score_log) -> DataFrame:
    return compare_auc(table(spark, SCORE_LOG_SCHEMA, score_log), "id", "at")


def reference_auc_comparison(score_log) -> list[tuple]:
    """Compute the expected result by comparing every positive case with every negative case."""
    valid_rows = [
        row
        for row in score_log
        if None not in (row[0], row[3]) and math.isfinite(row[3]) and row[4] in (0, 1)
    ]
    sorted_rows = sorted(
        valid_rows, key=lambda row: (-math.inf if row[2] is None else row[2], *row[3:])
    )
    latest = {
        (model, case): (score, label) for model, case, _, score, label in sorted_rows
    }
    scores = {}
    for (model, case), (score, label) in latest.items():
        scores.setdefault(model, {})[case, label] = score
    model_pairs = [
        (a, b)
        for a, b in combinations(sorted(scores), 2)
        if scores[a].keys() & scores[b].keys()
    ]
    return [
        (a, b, *_compute_comparison_stats(scores[a], scores[b])) for a, b in model_pairs
    ]


def _compute_comparison_stats(a: dict, b: dict) -> tuple:
    positives, negatives = (
        [case for case in a if case in b and case[1] == label] for label in (1, 0)
    )
    counts = len(positives), len(negatives)

    def compute_auc(scores: dict, pos_cases: list, neg_cases: list) -> float:
        return mean(
            (scores[p] > scores[n]) + (scores[p] == scores[n]) / 2
            for p in pos_cases
            for n in neg_cases
        )

    aucs = [
        compute_auc(scores, positives, negatives) if min(counts) else None
        for scores in (a, b)
    ]
    if min(counts) < 2:
        return *counts, *aucs, None, None
    pos_variance = variance(
        compute_auc(a, [case], negatives) - compute_auc(b, [case], negatives)
        for case in positives
    )
    neg_variance = variance(
        compute_auc(a, positives, [case]) - compute_auc(b, positives, [case])
        for case in negatives
    )
    std_error = math.sqrt(pos_variance / len(positives) + neg_variance / len(negatives))
    return *counts, *aucs, std_error, abs(aucs[0] - aucs[1]) > 1.96 * std_error


def generate_noisy_score_log(model_count: int) -> list[tuple]:
    """Generate a score log with missing cases, rescored cases, occasional label noise and frequent ties."""
    rng = random.Random(model_count)

    def generate_row(model: int, case: int) -> tuple:
        label = case % 2 if rng.random() < 0.9 else rng.randrange(2)
        score = rng.gauss(label * (model % 3), 1)
        return (
            f"m{model}",
            case,
            rng.randrange(3),
            rng.choice([score, round(score, 0)]),
            label,
        )

    return [
        generate_row(model, rng.randrange(40))
        for model in range(model_count)
        for _ in range(50)
    ]


def get_shuffle_row_counts(spark, score_log) -> list[int]:
    """Return the number of rows written by each shuffle in the comparison's final executed plan."""
    with disable_skew_mitigation(spark):
        result = run_auc_comparison(spark, score_log)
        result.collect()
    nodes = [result._jdf.queryExecution().executedPlan()]
    row_counts = []
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return row_counts


@pytest.mark.parametrize("models", [2, 8, 19])
def test_compares_each_model_pair_on_shared_cases(spark, many_partitions, models):
    score_log = generate_noisy_score_log(models)
    assert_same_rows(
        run_auc_comparison(spark, score_log).collect(),
        reference_auc_comparison(score_log),
    )


def test_matches_reference_when_models_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(significance, "INLINE_VALUES", 0)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    score_log = generate_noisy_score_log(9)
    assert_same_rows(
        run_auc_comparison(spark, score_log).collect(),
        reference_auc_comparison(score_log),
    )


def test_handles_null_keys_duplicates_and_edge_case_values(spark, many_partitions):
    edge_case_rows = [
        *[(None, case, 0, 0.5, case % 2) for case in range(6)],
        *[(model, None, None, 0.7, 1) for model in ("m0", "m1", "")],
        *[
            ("m0", case, 9, score, 1)
            for case, score in enumerate([None, math.nan, math.inf, -math.inf])
        ],
        *[("m1", case, 9, 0.5, label) for case, label in enumerate([None, 2, -1])],
        *[("m2", case, None, 9.0, 0) for case in range(6)],
        *[
            ("\U0001f9b7", case, 0, -0.0 if case % 2 else 0.0, case % 2)
            for case in range(20)
        ],
        *[("～", case, 0, case / 10, 0) for case in range(20)],
        ("apart", 1000, 0, 0.5, 1),
    ]
    score_log = (generate_noisy_score_log(3) + edge_case_rows) * 2
    assert_same_rows(
        run_auc_comparison(spark, score_log).collect(),
        reference_auc_comparison(score_log),
    )


@pytest.mark.parametrize("models", [0, 1])
def test_returns_no_rows_for_fewer_than_two_models(spark, models):
    assert run_auc_comparison(spark, generate_noisy_score_log(models)).collect() == []


def test_small_model_set_is_indexed_without_join(spark, monkeypatch):
    plans = []

    def spy_stage(cases_df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(cases_df))
        return stage(cases_df)

    monkeypatch.setattr(significance, "stage", spy_stage)
    run_auc_comparison(spark, generate_noisy_score_log(2))
    assert plans and not any("Join" in plan for plan in plans)


def test_scores_are_not_shuffled_once_per_model_pair(spark):
    score_log = [
        (f"m{model}", case, 0, case // 2 / 100, case % 2)
        for model in range(6)
        for case in range(200)
    ]
    assert max(get_shuffle_row_counts(spark, score_log)) <= len(score_log)


def test_totals_of_untied_scores_are_not_joined_back(spark):
    score_log = [
        (f"m{model}", case, 0, case / 200, case % 2)
        for model in range(2)
        for case in range(200)
    ]
    # Three shuffles detect ties and one pairs the models. Joining the totals back would add two more.
    assert (
        sum(
            row_count >= len(score_log)
            for row_count in get_shuffle_row_counts(spark, score_log)
        )
        <= 4
    )
