"""DuckDB reference queries for the jobs in ``metrics`` that compute exact results."""

from covercast.plans.tables_sql import render_per_column

LABELLED_PREDICTIONS = (
    "SELECT * FROM score_log WHERE prediction IN (0, 1) AND true_label IN (0, 1)"
)
_LABELLED_SCORES = (
    "SELECT * FROM score_log WHERE isfinite(score) AND true_label IN (0, 1)"
)

CONFUSION_COUNTS = """
count(*) FILTER (prediction = 1 AND true_label = 1) AS tp, count(*) FILTER (prediction = 1 AND true_label = 0) AS fp,
count(*) FILTER (prediction = 0 AND true_label = 0) AS tn, count(*) FILTER (prediction = 0 AND true_label = 1) AS fn
"""
ACCURACY_EXPR = "(tp + tn) / (tp + fp + tn + fn) AS accuracy"
PRECISION_RECALL_EXPRS = (
    'tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall'
)


def _rank_sum_auc_sql(input_sql: str, group_columns: str) -> str:
    """Build a query for ROC AUC per group using the Mann-Whitney rank sum, which avoids computing the curve."""
    return f"""
    SELECT {group_columns}, sum(true_label)::BIGINT AS positives, count(*) - positives AS negatives,
           (sum(true_label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_columns} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_columns}, score) - 1) / 2 AS mid_rank
        FROM ({input_sql})
    )
    GROUP BY {group_columns}
    """


CONFUSION_MATRIX = f"SELECT model_name, {CONFUSION_COUNTS} FROM ({LABELLED_PREDICTIONS}) GROUP BY model_name"

PRECISION_RECALL = f"""
SELECT model_name, unnest(['TP', 'FP', 'TN', 'FN', 'Precision', 'Recall']) AS metric,
       unnest([tp, fp, tn, fn, "precision", recall])::DOUBLE AS value
FROM (SELECT *, {PRECISION_RECALL_EXPRS} FROM ({CONFUSION_MATRIX}))
"""

ACCURACY_F1 = f"""
SELECT model_name, tp + fp + tn + fn AS row_count, {ACCURACY_EXPR},
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_positive, 2 * tn / greatest(2 * tn + fp + fn, 1) AS f1_negative,
       (f1_positive * (tp + fn) + f1_negative * (tn + fp)) / row_count AS weighted_f1
FROM ({CONFUSION_MATRIX})
"""

ACCURACY = f"SELECT model_name, accuracy FROM ({ACCURACY_F1})"

WEIGHTED_F1 = f"SELECT model_name, weighted_f1 FROM ({ACCURACY_F1})"

AUC_ROC = _rank_sum_auc_sql(_LABELLED_SCORES, "model_name")

SCORE_CURVES = f"""
SELECT DISTINCT model_name, score, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr,
       tp / (tp + fp) AS "precision"
FROM (
    SELECT model_name, score,
           (sum(true_label) OVER from_top)::BIGINT AS tp, (sum(1 - true_label) OVER from_top)::BIGINT AS fp,
           sum(true_label) OVER model AS positives, sum(1 - true_label) OVER model AS negatives
    FROM ({_LABELLED_SCORES})
    WINDOW model AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY score DESC)
)
"""

AUC_PR = f"""
SELECT model_name, max(tp + fp) AS row_count, max(tp) AS positives, sum(width * height) AS pr_auc
FROM (
    SELECT *, tpr - ifnull(lag(tpr) OVER from_top, 0) AS width,
           ("precision" + ifnull(lag("precision") OVER from_top, "precision")) / 2 AS height
    FROM ({SCORE_CURVES})
    WINDOW from_top AS (PARTITION BY model_name ORDER BY score DESC)
)
GROUP BY model_name
"""

COMPARE_MODELS = f"""
WITH results AS (
    SELECT model_name, [roc_auc, pr_auc, accuracy, weighted_f1, "precision", recall] AS figures
    FROM ({AUC_ROC}) FULL JOIN ({AUC_PR}) USING (model_name) FULL JOIN ({ACCURACY_F1}) USING (model_name)
    FULL JOIN (SELECT model_name, {PRECISION_RECALL_EXPRS} FROM ({CONFUSION_MATRIX})) USING (model_name)
)
SELECT unnest(['ROC', 'PR', 'Accuracy', 'F1 Score', 'Precision', 'Recall']) AS metric,
       {render_per_column(["lr", "dt", "rf", "fm", "gbt", "svm"], "unnest(first(figures) FILTER (model_name = '@')) AS @", ", ")}
FROM results
"""

THRESHOLD_SWEEP = f"""
WITH called AS (
    SELECT model_name, true_label, threshold_pct, (score > threshold_pct / 100)::INTEGER AS prediction
    FROM (SELECT *, unnest(range(1, 100))::INTEGER AS threshold_pct FROM ({_LABELLED_SCORES}))
    WHERE score BETWEEN 0 AND 1 AND model_name <> 'svm'
)
SELECT *, {PRECISION_RECALL_EXPRS}, row_number() OVER (PARTITION BY model_name ORDER BY tp + tn DESC, threshold_pct) = 1 AS is_best
FROM (SELECT model_name, threshold_pct, {CONFUSION_COUNTS} FROM called GROUP BY model_name, threshold_pct)
"""

_LABELLED_PREDICTIONS_WITH_SCORES = f"{LABELLED_PREDICTIONS} AND isfinite(score)"
METRICS_BY_ISSUER = f"""
SELECT counts.*, {ACCURACY_EXPR}, {PRECISION_RECALL_EXPRS}, roc_auc
FROM (SELECT model_name, issuer_id, {CONFUSION_COUNTS} FROM ({_LABELLED_PREDICTIONS_WITH_SCORES}) GROUP BY model_name, issuer_id) AS counts
JOIN ({_rank_sum_auc_sql(_LABELLED_PREDICTIONS_WITH_SCORES, "model_name, issuer_id")}) AS areas
  ON counts.model_name = areas.model_name AND counts.issuer_id IS NOT DISTINCT FROM areas.issuer_id
"""

MODEL_DISAGREEMENT = f"""
WITH per_model AS (SELECT case_id, model_name, bool_and(prediction = true_label) AS ok FROM ({LABELLED_PREDICTIONS}) GROUP BY ALL)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_cases,
       count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right, count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
FROM per_model AS a JOIN per_model AS b ON a.case_id = b.case_id AND a.model_name < b.model_name
GROUP BY ALL
"""

WORST_ERRORS = f"""
SELECT model_name, error_kind,
       (row_number() OVER (
           PARTITION BY model_name, error_kind
           ORDER BY if(error_kind = 'false_positive', -score, score), case_id, raw_score
       ))::INTEGER AS "position",
       case_id, score, raw_score
FROM (
    SELECT DISTINCT model_name, if(prediction = 1, 'false_positive', 'false_negative') AS error_kind,
           case_id, score, raw_score
    FROM ({_LABELLED_PREDICTIONS_WITH_SCORES}) WHERE prediction <> true_label AND isfinite(raw_score)
)
QUALIFY "position" <= 10
"""


def _placement_value_sql(score_column: str) -> str:
    """Build the SQL expression for a case's DeLong placement value.

    A case's mid-rank among all shared cases minus its mid-rank within its own class is the number of
    opposite-class cases ranked below it.
    """

    def mid_rank_sql(partition_keys: str) -> str:
        tie_count = f"count(*) OVER (PARTITION BY {partition_keys}, {score_column})"
        return f"(rank() OVER (PARTITION BY {partition_keys} ORDER BY {score_column}) + {tie_count} / 2)"

    pair_keys = "model_a, model_b"
    class_keys = "model_a, model_b, true_label"
    opposite_class_count = f"nullif(count(*) OVER (PARTITION BY {pair_keys}) - count(*) OVER (PARTITION BY {class_keys}), 0)"
    return f"abs(1 - true_label - ({mid_rank_sql(pair_keys)} - {mid_rank_sql(class_keys)}) / {opposite_class_count})"


AUC_SIGNIFICANCE = f"""
WITH latest AS (
    {_LABELLED_SCORES}
    QUALIFY row_number() OVER (PARTITION BY model_name, case_id ORDER BY (scored_at, score, true_label) DESC) = 1
), shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, true_label, a.score AS score_a, b.score AS score_b
    FROM latest AS a JOIN latest AS b USING (case_id, true_label) WHERE a.model_name < b.model_name
)
SELECT model_a, model_b, sum(true_label)::BIGINT AS positives, count(*) - positives AS negatives,
       avg(a) FILTER (true_label = 1) AS auc_a, avg(b) FILTER (true_label = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (true_label = 1) / positives + var_samp(a - b) FILTER (true_label = 0) / negatives)
           AS std_error,
       abs(auc_a - auc_b) > 1.96 * std_error AS significant
FROM (SELECT *, {_placement_value_sql("score_a")} AS a, {_placement_value_sql("score_b")} AS b FROM shared)
GROUP BY model_a, model_b
"""
