"""Test calibration, backtesting, retraining and plan ranking against Python and SQL reference implementations."""

import csv
from collections import defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate

import pytest

from covercast import cli
from covercast.learning.experiment import build_train_only_split
from covercast.learning.families import gradient_boosted_trees
from covercast.learning.model import load_model, extract_raw_scores, score, train
from covercast.learning.recipe import TrainingConfig
from covercast.operators.curves import auc_roc, downsampled_auc_roc
from covercast.plans import (
    ingestion_sql,
    metrics,
    preparation,
    preparation_sql,
    rankings,
    retraining,
)
from covercast.plans.tables import COVERAGE, read
from covercast.plans.tables_sql import HAS_OUTCOME, LABEL, PREPARED, hash_sql
from covercast.sources.versions import read_table
from tests import made_up
from tests.support import assert_same_rows, pairwise_auc, fetch_sql_rows


def reference_isotonic_regression(points):
    """Yield isotonic regression steps from a brute-force lower convex hull of the cumulative counts."""
    scores, counts, positives = zip(*points)
    cum_rows, cum_pos, start = (
        list(accumulate(counts, initial=0)),
        list(accumulate(positives, initial=0)),
        0,
    )
    while start < len(scores):
        ends = range(len(scores), start, -1)
        end = min(
            ends,
            key=lambda end: Fraction(
                cum_pos[end] - cum_pos[start], cum_rows[end] - cum_rows[start]
            ),
        )
        yield scores[start], scores[end - 1], cum_rows[end] - cum_rows[start], cum_pos[
            end
        ] - cum_pos[start]
        start = end


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_calibration_matches_reference_isotonic_regression(
    spark, request, folder, many_partitions, monkeypatch
):
    monkeypatch.setattr("covercast.operators.calibration.SLICES_PER_MERGE", 3)
    data_dir = request.getfixturevalue(folder)
    points_by_model = defaultdict(list)
    counts_sql = """SELECT model_name, score, count(*), sum(true_label) FROM score_log
                 WHERE isfinite(score) AND true_label IN (0, 1) GROUP BY ALL ORDER BY score"""
    for model, *point in fetch_sql_rows(data_dir, counts_sql):
        points_by_model[model].append(point)
    expected = [
        (model, step_number, *step, step[3] / step[2])
        for model in points_by_model
        for step_number, step in enumerate(
            reference_isotonic_regression(points_by_model[model]), start=1
        )
    ]
    assert_same_rows(metrics.calibrate_scores(spark, data_dir).collect(), expected)


def test_downsampled_auc_is_close_to_exact_auc(spark, sample_dir):
    log_df = read(spark, sample_dir, "score_log")
    exact, downsampled = (
        {row.model_name: row.roc_auc for row in auc_df.collect()}
        for auc_df in (
            auc_roc(log_df, ["model_name"]),
            downsampled_auc_roc(log_df, ["model_name"], points=50),
        )
    )
    assert downsampled != exact and downsampled == pytest.approx(exact, abs=0.005)


def test_backtest_evaluates_each_year_with_model_trained_on_prior_years(
    spark, small_dir
):
    rows = sorted(retraining.backtest_by_year(spark, small_dir).collect())
    expected_sql = f"""
        SELECT business_year, sum(size) OVER earlier, size, positives
        FROM (SELECT business_year, count(*) AS size, sum(label) AS positives FROM ({PREPARED}) GROUP BY ALL)
        WHERE business_year <> 0 WINDOW earlier AS (ORDER BY business_year ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
        QUALIFY sum(positives) OVER earlier BETWEEN 1 AND sum(size) OVER earlier - 1
    """
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(small_dir, expected_sql))
    assert all(
        sum(row[4:8]) == row.test_rows and row.tp + row.fn == row.positives
        for row in rows
    )

    result = max(rows, key=lambda row: min(row[1:3]))
    prepared_df = preparation.prepare_benefits(spark, small_dir)
    prior_years_df = prepared_df.filter(
        f"business_year < {result.business_year} AND business_year <> 0"
    )
    model = train(
        build_train_only_split(prior_years_df, COVERAGE), gradient_boosted_trees
    )
    scored = extract_raw_scores(
        score(model, prepared_df.filter(f"business_year = {result.business_year}"))
    ).collect()
    assert result.roc_auc == pytest.approx(
        pairwise_auc([row.label for row in scored], [row.score for row in scored])
    )
    assert result.tp == sum(row.label * row.prediction for row in scored)


def test_backtest_is_empty_without_prior_years(spark, empty_dir):
    assert retraining.backtest_by_year(spark, empty_dir).collect() == []


def test_best_model_is_promoted_and_keeps_serving_after_interrupted_retraining(
    spark, small_dir, tmp_path, monkeypatch
):
    rows = retraining.retrain_and_promote(spark, small_dir, str(tmp_path)).collect()
    counts_sql = f"""SELECT count(*) FILTER (trains), count(*) FILTER (NOT trains), sum({LABEL}) FILTER (NOT trains)
                FROM (SELECT *, {hash_sql("split")} % 10000 < 7000 AS trains FROM @ WHERE {HAS_OUTCOME})"""
    [before], [after] = (
        fetch_sql_rows(small_dir, counts_sql.replace("@", source))
        for source in ("benefits", f"({preparation_sql.MERGE_FILINGS})")
    )
    assert [row[:4] for row in rows] == [
        ("current", before[0], *after[1:]),
        ("retrained", *after),
    ]
    [serving] = [row for row in rows if row.is_serving]
    assert serving == max(rows, key=lambda row: row.roc_auc) and serving.roc_auc > 0.70
    serving_uid = load_model(
        spark, f"{tmp_path}/models/{serving.version}"
    ).classifier.uid

    def interrupt_promotion(*args, **kwargs):
        raise InterruptedError

    replace(
        TrainingConfig.load(spark, f"{tmp_path}/recipe"), settings={"tree_count": 2}
    ).save(spark, f"{tmp_path}/recipe")
    monkeypatch.setattr(retraining, "promote", interrupt_promotion)
    with pytest.raises(InterruptedError):
        retraining.retrain_and_promote(spark, small_dir, str(tmp_path))
    assert load_model(spark, f"{tmp_path}/models/current").settings["tree_count"] == 2
    assert load_model(spark, f"{tmp_path}/serving").classifier.uid == serving_uid


def test_auc_tie_keeps_current_model(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, benefits=made_up.generate_edge_case_tables()["benefits"]
    )
    TrainingConfig(COVERAGE, "dt", {}).save(spark, f"{tmp_path}/output/recipe")
    current, retrained = retraining.retrain_and_promote(
        spark, data_dir, f"{tmp_path}/output"
    ).collect()
    assert (
        current[1:5] == retrained[1:5]
        and current.is_serving
        and not retrained.is_serving
    )


def test_plans_are_ranked_by_expected_dental_coverage_across_csv_dialects(
    spark, small_dir, tmp_path
):
    ranking = rankings.rank_dental_plans(spark, small_dir, str(tmp_path)).collect()
    dental_rows = read_table(spark, f"{tmp_path}/dental_rows").collect()
    plans = defaultdict(lambda: defaultdict(list))
    dental_sql = f"""SELECT ifnull(state_code, ''), ifnull(business_year, 0), plan_id FROM ({ingestion_sql.SCAN_CSV})
               WHERE plan_id NOT NULL AND regexp_matches(benefit_name, '(?i)(^|[^a-z])dental($|[^a-z])')"""
    assert_same_rows(
        [(row.state_code, row.business_year, row.plan_id) for row in dental_rows],
        fetch_sql_rows(small_dir, dental_sql),
    )
    for row in dental_rows:
        coverage_prob = (
            row.probability
            if row.is_covered in (None, " ")
            else float(row.is_covered == "Covered")
        )
        plans[row.state_code, row.business_year, row.plan_id][row.benefit_name].append(
            coverage_prob
        )
    max_probs = {
        plan: list(map(max, probs_by_benefit.values()))
        for plan, probs_by_benefit in plans.items()
    }
    expected = [
        (*plan, len(probs), probs.count(1), sum(0 < x < 1 for x in probs), sum(probs))
        for plan, probs in max_probs.items()
    ]
    assert_same_rows([row[:-1] for row in ranking], expected)
    for row in ranking:
        assert row.rank == sum(
            other[:2] == row[:2] and (-other[6], other[2]) <= (-row[6], row[2])
            for other in ranking
        )

    with open(tmp_path / "filings.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter=";").writerows(
            fetch_sql_rows(small_dir, ingestion_sql.SCAN_CSV)
        )
    dialect_args = ["--delimiter", ";", "--no-header"]
    cli.main(
        [
            "rank",
            "--input",
            f"{tmp_path}/filings.csv",
            "--output",
            str(tmp_path),
            *dialect_args,
        ]
    )
    assert_same_rows(read_table(spark, f"{tmp_path}/ranking").collect(), ranking)
