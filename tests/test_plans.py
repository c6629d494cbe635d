"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from covercast.plans import features, metrics, preparation, profiles
from tests.support import get_physical_plan


def test_cleaning_prunes_columns_and_pushes_down_filters(spark, small_dir):
    plan = get_physical_plan(preparation.prepare_benefits(spark, small_dir))
    assert "Exchange" not in plan and "explanation" not in plan
    assert re.search(
        r"PushedFilters: \[IsNotNull\(is_covered\), Not\(In\(is_covered", plan
    )


def test_sketch_reads_one_column_and_merges_in_two_stages(spark, small_dir):
    plan = get_physical_plan(profiles.frequent_exclusions(spark, small_dir))
    assert (
        "ReadSchema: struct<exclusions:string>" in plan and plan.count("Exchange") == 2
    )


def test_encoding_transform_uses_no_shuffle_join_or_udf(spark, small_dir):
    assert not re.search(
        "Exchange|Join|UDF|Python|from_json",
        get_physical_plan(features.encode_features(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        profiles.null_profile,
        profiles.describe_columns,
        profiles.distinct_counts,
        profiles.distinct_counts_approx,
        profiles.frequent_exclusions,
        profiles.row_counts,
        profiles.fill_audit,
        profiles.coverage_by_feature,
        profiles.dental_rates_by_state,
        features.unseen_value_audit,
        metrics.auc_roc,
        metrics.threshold_sweep,
        metrics.model_disagreement,
        metrics.raw_score_quantiles,
    ],
)
def test_report_scans_once_and_aggregates_before_shuffle(spark, small_dir, job):
    above_scan, _ = get_physical_plan(job(spark, small_dir)).split("FileScan")
    assert "Aggregate" in above_scan.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize(
    "job",
    [metrics.auc_roc, metrics.auc_pr, metrics.score_curves, features.fit_vocabulary],
)
def test_windows_are_partitioned_by_slice(spark, small_dir, job):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        get_physical_plan(job(spark, small_dir)),
    )
    assert windows and all("_slice" in window for window in windows)


def test_exact_auc_shuffles_scores_only_twice(spark, small_dir):
    above_arrow_map, below_arrow_map = get_physical_plan(
        metrics.auc_roc(spark, small_dir)
    ).split("MapInArrow")
    assert below_arrow_map.count("Exchange") == 2
    assert re.search(
        r"Aggregate\(keys=\[model_name#\d+, _slice#\d+\]",
        above_arrow_map.rsplit("Exchange", 1)[1],
    )


def test_top_n_queries_apply_limit_per_partition(spark, small_dir):
    assert "10, Partial" in get_physical_plan(metrics.worst_errors(spark, small_dir))
    assert "TakeOrderedAndProject(limit=20" in get_physical_plan(
        preparation.preview(spark, small_dir)
    )
