"""Test the score semantics and predictive performance of the six classifiers on the benefit tables."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from covercast.learning import families
from covercast.learning.model import load_model, extract_raw_scores, score, train
from covercast.plans import explanations, predictions
from covercast.plans.features import ENCODED
from covercast.plans.features_sql import ENCODE_FEATURES
from covercast.plans.preparation_sql import SPLIT_ROWS
from covercast.plans.tables import COVERAGE, filings
from covercast.plans.tables_sql import FILINGS, HAS_OUTCOME, LABEL
from covercast.sources.versions import read_table
from tests import made_up
from tests.support import assert_same_rows, connect_duckdb, pairwise_auc, fetch_sql_rows

ENCODED_FEATURES = list(ENCODED)


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def encoded(sample_dir) -> pd.DataFrame:
    connection = connect_duckdb(sample_dir)
    result = connection.sql(ENCODE_FEATURES)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


@pytest.fixture(scope="module")
def training(encoded) -> pd.DataFrame:
    return encoded[encoded.split == "train"]


@pytest.fixture
def predict(spark, sample_dir, encoded):
    """Return a function that runs a prediction job, checks shared invariants and joins its output to the features."""

    def run_job(job, score_col="probability") -> pd.DataFrame:
        pdf = to_pandas(job(spark, sample_dir)).merge(
            encoded[encoded.split == "test"], "outer", "row_id", validate="1:1"
        )
        assert (pdf.true_label == pdf.label).all()
        assert pdf.groupby(ENCODED_FEATURES)[score_col].nunique().max() == 1
        assert pairwise_auc(pdf.label, pdf[score_col]) > 0.70
        return pdf

    return run_job


def assert_linear_in(terms, scores):
    design_matrix = np.column_stack([np.ones(len(terms)), terms])
    assert np.allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, scores)[0], scores, atol=1e-9
    )


def test_logistic_regression_uses_custom_threshold(predict):
    pdf = predict(predictions.logistic_regression)
    assert_linear_in(pdf[ENCODED_FEATURES], pdf.raw_score)
    assert np.allclose(pdf.probability, sigmoid(pdf.raw_score))
    assert (pdf.prediction == (pdf.probability > 0.35)).all()
    assert pdf.probability.between(0.35, 0.5).any()


def test_decision_tree_counts_training_rows_per_leaf(predict, training):
    pdf = predict(predictions.decision_tree)
    leaves = pdf[["raw_negative", "raw_positive"]].drop_duplicates()
    assert len(leaves) <= 32
    assert 0.99 * len(training) < leaves.to_numpy().sum() <= len(training)
    assert np.allclose(
        pdf.probability, pdf.raw_positive / (pdf.raw_negative + pdf.raw_positive)
    )
    assert (pdf.prediction == (pdf.probability > 0.5)).all()


def test_random_forest_sums_votes_of_fifty_trees(predict):
    pdf = predict(predictions.random_forest)
    assert np.allclose(pdf.probability, pdf.raw_score / 50)
    assert (pdf.prediction == (pdf.probability > 0.5)).all()


def test_factorization_machine_adds_pairwise_interactions(predict):
    pdf = predict(predictions.factorization_machine)
    features = pdf[ENCODED_FEATURES].to_numpy()
    left_idx, right_idx = np.triu_indices(len(ENCODED_FEATURES), k=1)
    assert_linear_in(
        np.column_stack([features, features[:, left_idx] * features[:, right_idx]]),
        pdf.raw_score,
    )
    assert np.allclose(pdf.probability, sigmoid(pdf.raw_score))
    assert (pdf.prediction == (pdf.probability > 0.5)).all()


def test_linear_svm_predicts_by_margin_sign(predict):
    pdf = predict(predictions.linear_svm, score_col="raw_score")
    assert_linear_in(pdf[ENCODED_FEATURES], pdf.raw_score)
    assert (pdf.prediction == (pdf.raw_score > 0)).all()
    assert "probability" not in pdf


def test_gbt_predictions_match_final_boosting_round_metrics(
    spark, sample_dir, predict, training
):
    pdf = predict(predictions.gradient_boosted_trees)
    assert np.allclose(pdf.probability, sigmoid(2 * pdf.raw_score))
    assert (pdf.prediction == (pdf.raw_score > 0)).all()

    history = to_pandas(explanations.boosting_rounds(spark, sample_dir)).sort_values(
        "round_no"
    )
    assert list(history.round_no) == list(range(1, 21))
    assert set(zip(history.train_rows, history.scored_rows)) == {
        (len(training), len(pdf))
    }
    assert history.train_loss.is_monotonic_decreasing
    true_class_prob = np.where(pdf.label == 1, pdf.probability, 1 - pdf.probability)
    assert history.test_loss.iloc[-1] == pytest.approx(-np.log(true_class_prob).mean())
    assert history.test_auc.iloc[-1] == pytest.approx(
        pairwise_auc(pdf.label, pdf.probability)
    )


def test_score_keeps_and_flags_rows_with_unseen_values(spark, odd_dir):
    pdf = to_pandas(predictions.score(spark, odd_dir))
    test_ids = {
        row_id
        for row_id, split, _ in fetch_sql_rows(odd_dir, SPLIT_ROWS)
        if split == "test"
    }
    encoded_ids = {row[0] for row in fetch_sql_rows(odd_dir, ENCODE_FEATURES)}
    assert sorted(pdf.row_id) == sorted(test_ids)
    assert set(pdf.row_id[pdf.has_unseen]) == test_ids - encoded_ids != set()


def test_scores_are_independent_of_test_labels_and_row_order(
    spark, small_dir, tmp_path
):
    test_ids = {
        row_id
        for row_id, split, _ in fetch_sql_rows(small_dir, SPLIT_ROWS)
        if split == "test"
    }
    rows = pq.read_table(f"{small_dir}/benefits.parquet").to_pylist()[::-1]
    relabelled = [
        {**row, "is_covered": "Covered"} if row["row_id"] in test_ids else row
        for row in rows
    ]
    for part in range(3):
        made_up.append_parquet_file(tmp_path, "benefits", relabelled[part::3])

    before_df, after_df = (
        predictions.raw_scores(spark, str(path)).drop("true_label")
        for path in (small_dir, tmp_path)
    )
    assert {row.model_name for row in before_df.collect()} == set(
        families.MODEL_FAMILIES
    )
    assert_same_rows(after_df.collect(), before_df.collect())


def test_raw_scores_match_per_family_jobs(spark, small_dir):
    scores_pdf = to_pandas(predictions.raw_scores(spark, small_dir))
    for name, model_pdf in scores_pdf.groupby("model_name"):
        threshold = 2 * np.log(0.35 / 0.65) if name == "lr" else 0
        assert (
            model_pdf.prediction
            == (model_pdf.raw_positive - model_pdf.raw_negative > threshold)
        ).all()
    for name, job, total in (
        ("rf", predictions.random_forest, 50),
        ("svm", predictions.linear_svm, 0),
    ):
        pdf = scores_pdf[scores_pdf.model_name == name].merge(
            to_pandas(job(spark, small_dir)), "outer", ["row_id", "true_label"]
        )
        assert np.allclose(pdf.raw_positive, pdf.raw_score) and np.allclose(
            pdf.raw_negative, total - pdf.raw_score
        )


def test_scoring_works_in_session_with_observed_metrics(spark, small_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    report = dict(predictions.logistic_report(session, small_dir).collect())
    pdf = to_pandas(predictions.logistic_regression(spark, small_dir))
    tn, fn, fp, tp = np.bincount(2 * pdf.prediction + pdf.true_label, minlength=4)
    assert report == {
        "TP": tp,
        "FP": fp,
        "TN": tn,
        "FN": fn,
        "Precision": tp / (tp + fp),
        "Recall": tp / (tp + fn),
    }


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no training rows"):
        predictions.decision_tree(spark, empty_dir)


def test_evaluate_families_reports_metrics_per_model(spark, small_dir, tmp_path):
    results = predictions.evaluate_families(spark, small_dir, str(tmp_path)).collect()
    scored_pdf = to_pandas(read_table(spark, f"{tmp_path}/predictions"))
    [(test_count,)] = fetch_sql_rows(
        small_dir, f"SELECT count(*) FROM ({SPLIT_ROWS}) WHERE split = 'test'"
    )

    assert sorted(row.model_name for row in results) == sorted(families.MODEL_FAMILIES)
    for row in results:
        model_pdf = scored_pdf[scored_pdf.model_name == row.model_name]
        assert (row.test_rows, row.scored_rows, row.positives) == (
            test_count,
            len(model_pdf),
            model_pdf.true_label.sum(),
        )
        assert row.tp == (model_pdf.prediction * model_pdf.true_label).sum()
        assert row.accuracy == pytest.approx(
            (model_pdf.prediction == model_pdf.true_label).mean()
        )
        assert row.roc_auc == pytest.approx(
            pairwise_auc(model_pdf.true_label, model_pdf.score)
        )
        assert model_pdf.probability.isna().all() == (row.model_name == "svm")
    assert read_table(spark, f"{tmp_path}/confusion").count() == 36


def test_saved_model_matches_in_memory_model_on_all_filings(
    spark, sample_dir, tmp_path
):
    actual_df = predictions.score_new_filings(spark, sample_dir, str(tmp_path))
    expected_sql = f"SELECT filing_id, row_id, CASE WHEN {HAS_OUTCOME} THEN {LABEL} END FROM ({FILINGS})"
    assert_same_rows(
        [row[:3] for row in actual_df.collect()],
        fetch_sql_rows(sample_dir, expected_sql),
    )
    labelled_pdf = to_pandas(actual_df).dropna()
    assert pairwise_auc(labelled_pdf.true_label, labelled_pdf.probability) > 0.70

    trained = train(
        predictions.training_split(spark, sample_dir), families.gradient_boosted_trees
    )
    expected_df = extract_raw_scores(
        score(trained, filings(spark, sample_dir, COVERAGE.features))
    )
    compare_cols = ["filing_id", "probability", "prediction"]
    assert_same_rows(
        actual_df.select(compare_cols).collect(),
        expected_df.select(compare_cols).collect(),
    )
    loaded = load_model(spark, f"{tmp_path}/model")
    assert (loaded.spec, loaded.settings, loaded.encoding) == (
        trained.spec,
        trained.settings,
        trained.encoding,
    )


def test_dental_model_scores_all_dental_rows_outside_training_split(spark, sample_dir):
    scored_df = predictions.score_dental_rows(spark, sample_dir)
    expected_sql = f"""
        SELECT row_id, ifnull(state_code, ''), CASE WHEN {HAS_OUTCOME} THEN {LABEL} END FROM benefits
        WHERE regexp_matches(benefit_name, '(?i)(^|[^a-z])dental($|[^a-z])')
          AND row_id NOT IN (SELECT row_id FROM ({SPLIT_ROWS}) WHERE split = 'train')
    """
    assert_same_rows(
        [row[:3] for row in scored_df.collect()],
        fetch_sql_rows(sample_dir, expected_sql),
    )
    labelled_pdf = to_pandas(scored_df).dropna()
    assert pairwise_auc(labelled_pdf.true_label, labelled_pdf.probability) > 0.70


@pytest.mark.parametrize(
    "name, expected", [("Eye", []), ("Dental", [(1, "", None, 0.5, 0)])]
)
def test_dental_rows_get_default_probability_without_training_data(
    spark, tmp_path, name, expected
):
    data_dir = made_up.write_tables(
        tmp_path, benefits=[{"row_id": 1, "benefit_name": name}]
    )
    scored_df = predictions.score_dental_rows(spark, data_dir)
    assert [dtype for _, dtype in scored_df.dtypes] == [
        "bigint",
        "string",
        "int",
        "double",
        "int",
    ]
    assert scored_df.collect() == expected


def test_decision_tree_node_stats_match_training_data(spark, sample_dir, training):
    def gini(pdf):
        return 2 * pdf.label.mean() * (1 - pdf.label.mean())

    def split_node(pdf, feature, threshold):
        children = pdf[pdf[feature] <= threshold], pdf[pdf[feature] > threshold]
        return children, gini(pdf) - sum(
            len(child) * gini(child) for child in children
        ) / len(pdf)

    nodes = sorted(explanations.decision_tree_nodes(spark, sample_dir).collect())
    rows_by_node = {1: training}
    for node in nodes:
        node_pdf = rows_by_node.pop(node.node_id)
        assert (node.negatives + node.positives, node.positives) == (
            len(node_pdf),
            node_pdf.label.sum(),
        )
        assert node.depth == int(np.log2(node.node_id)) <= 5
        if node.feature is not None:
            children, gain = split_node(node_pdf, f"f_{node.feature}", node.threshold)
            rows_by_node[2 * node.node_id], rows_by_node[2 * node.node_id + 1] = (
                children
            )
            assert 0 < node.gain == pytest.approx(gain)
    assert not rows_by_node
    best_gain = max(
        split_node(training, col, value)[1]
        for col in ENCODED_FEATURES
        for value in np.unique(training[col])[:-1]
    )
    assert nodes[0].gain >= 0.9 * best_gain


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_logistic_weights_satisfy_optimality_conditions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_data = np.array(
        [
            row[2:]
            for row in fetch_sql_rows(data_dir, ENCODE_FEATURES)
            if row[1] == "train"
        ]
    )
    sign = 2 * train_data[:, 0] - 1
    features = train_data[:, 1:]
    stddev = features.std(axis=0, ddof=1)

    fits = explanations.logistic_weights(spark, data_dir).collect()
    assert sorted(fit[:2] for fit in fits) == [
        (0.01, 0.0),
        (0.01, 0.5),
        (0.3, 0.0),
        (0.3, 0.5),
    ]
    for penalty, l1_ratio, objective, intercept, *weights in fits:
        margin = sign * (intercept + features @ weights)
        scaled_weights = stddev * weights
        reg_term = penalty * np.sum(
            l1_ratio * abs(scaled_weights) + (1 - l1_ratio) * scaled_weights**2 / 2
        )
        assert objective == pytest.approx(
            np.log1p(np.exp(-margin)).mean() + reg_term, abs=1e-10
        )

        residuals = -sign * sigmoid(-margin)
        grad = (
            residuals @ features / len(features)
            + penalty * (1 - l1_ratio) * scaled_weights * stddev
        )
        l1_reg = penalty * l1_ratio * stddev
        violation = np.where(
            scaled_weights == 0,
            np.maximum(abs(grad) - l1_reg, 0),
            grad + l1_reg * np.sign(scaled_weights),
        )
        assert np.allclose([residuals.mean(), *violation], 0, atol=1e-6)
        assert not np.any(np.array(weights)[stddev == 0])


def test_svm_objective_is_within_one_percent_of_dual_bound(spark, sample_dir, training):
    sign = 2.0 * training.label.to_numpy() - 1
    features = training[ENCODED_FEATURES].to_numpy()
    stddev = features.std(axis=0, ddof=1)

    fits = explanations.svm_weights(spark, sample_dir).collect()
    assert sorted(fit.penalty for fit in fits) == [0.01, 0.5]
    for penalty, objective, intercept, *weights in fits:
        margin_violation = 1 - sign * (intercept + features @ weights)
        reg_term = penalty * np.sum((stddev * weights) ** 2) / 2
        assert objective == pytest.approx(
            np.maximum(margin_violation, 0).mean() + reg_term
        )

        # By weak duality, any multipliers in [0, 1] with equal sums per class give a lower bound on the minimum.
        multipliers = (1 + np.tanh(margin_violation / 0.002)) / 2
        class_totals = {label: multipliers[sign == label].sum() for label in (-1, 1)}
        multipliers *= min(class_totals.values()) / np.where(
            sign == 1, class_totals[1], class_totals[-1]
        )
        direction = (multipliers * sign) @ (features / stddev) / len(features)
        assert objective <= 1.01 * (
            multipliers.mean() - direction @ direction / (2 * penalty)
        )


def test_svm_weights_converge_with_many_duplicate_rows(spark, small_dir, tmp_path):
    rows = pq.read_table(f"{small_dir}/benefits.parquet").to_pylist()
    repeated_row = next(
        row
        for row in rows
        if (row["is_covered"], row["is_ehb"]) == ("Not Covered", "Yes")
    )
    data_dir = made_up.write_tables(
        tmp_path, benefits=rows + [{**repeated_row, "row_id": -n} for n in range(1000)]
    )
    train_data = np.array(
        [
            row[2:]
            for row in fetch_sql_rows(data_dir, ENCODE_FEATURES)
            if row[1] == "train"
        ]
    )
    signed_x = np.c_[np.ones(len(train_data)), train_data[:, 1:]] * (
        2 * train_data[:, :1] - 1
    )

    for penalty, objective, *weights in explanations.svm_weights(
        spark, data_dir
    ).collect():
        ridge = penalty * np.append(0, train_data[:, 1:].var(axis=0, ddof=1))
        # Compute an independent reference solution with iteratively reweighted least squares.
        ref_weights = np.zeros(len(weights))
        for _ in range(1000):
            abs_residuals = np.maximum(abs(1 - signed_x @ ref_weights), 1e-6)
            weighted = signed_x.T / (2 * abs_residuals * len(train_data))
            ref_weights = np.linalg.solve(
                weighted @ signed_x + np.diag(ridge), weighted @ (1 + abs_residuals)
            )
        loss, ref_loss = (
            np.maximum(1 - signed_x @ w, 0).mean() + ridge @ np.square(w) / 2
            for w in (weights, ref_weights)
        )
        assert objective == pytest.approx(loss) and loss <= 1.001 * ref_loss


def test_svm_objective_is_zero_for_single_class_data(spark, tmp_path):
    covered_rows = [
        {"row_id": n, "business_year": n % 3, "is_covered": "Covered"}
        for n in range(20)
    ]
    fits = explanations.svm_weights(
        spark, made_up.write_tables(tmp_path, benefits=covered_rows)
    ).collect()
    assert [fit.objective for fit in fits] == pytest.approx([0, 0], abs=1e-9)


@pytest.fixture(scope="module")
def decided_by_year(tmp_path_factory):
    """Write synthetic benefits where coverage depends only on the year and ``quant_limit_on_svc`` is constant."""
    rows = made_up.generate_edge_case_tables()["benefits"]
    relabelled = [
        {**row, "is_covered": "Covered" if row["business_year"] == 2023 else "No"}
        for row in rows
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("by_year"), benefits=relabelled)


def assert_year_ranked_first(ranking: pd.DataFrame):
    ranking = ranking.sort_values("rank")
    assert list(ranking["rank"]) == list(range(1, 8))
    assert sorted(ranking.feature) == sorted(COVERAGE.features)
    assert ranking.feature.iloc[0] == "business_year"
    assert (
        ranking.importance.sum() == pytest.approx(1)
        and ranking.importance.is_monotonic_decreasing
    )
    unused = list(ranking.feature[ranking.importance == 0])
    assert "quant_limit_on_svc" in unused and unused == [
        name for name in COVERAGE.features if name in unused
    ]


def test_gbt_importances_map_to_correct_features(spark, decided_by_year):
    assert_year_ranked_first(
        to_pandas(explanations.feature_importance(spark, decided_by_year))
    )


def test_tree_importances_map_to_correct_features(spark, decided_by_year):
    rankings = to_pandas(explanations.tree_importances(spark, decided_by_year))
    for name in ("dt", "rf"):
        assert_year_ranked_first(rankings[rankings.model_name == name])


@pytest.mark.parametrize(
    "job", [explanations.feature_importance, explanations.tree_importances]
)
def test_importances_are_zero_when_all_features_are_constant(spark, tmp_path, job):
    rows = [
        {"row_id": row_id, "is_covered": "Covered" if row_id % 3 else "No"}
        for row_id in range(60)
    ]
    ranking_df = job(spark, made_up.write_tables(tmp_path, benefits=rows)).select(
        "rank", "feature", "importance"
    )
    assert set(ranking_df.collect()) == {
        (rank, name, 0.0) for rank, name in enumerate(COVERAGE.features, start=1)
    }
