"""Walk-forward backtesting: evaluate a model family on each period after training on earlier periods only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from covercast.functions import rates
from covercast.functions.columns import column, quote_identifier
from covercast.learning.experiment import TRAIN_COUNT, count_patterns, encode_patterns
from covercast.learning.families import ModelFamily, max_concurrent_fits
from covercast.learning.model import Model, extract_raw_scores, score
from covercast.learning.parallel import parallel_map
from covercast.learning.training_set import WEIGHT, TrainingSet
from covercast.operators.confusion import PREDICTION, SCORE, confusion_matrix
from covercast.operators.curves import auc_roc
from covercast.operators.encoding import fit_encodings
from covercast.operators.projection import union_all
from covercast.sources.storage import create_small_table, stage
from covercast.spec import LABEL, TRUE_LABEL, TableSpec


def backtest(
    prepared_df: DataFrame, spec: TableSpec, family: ModelFamily, period_col: str
) -> DataFrame:
    """Return row counts, confusion matrix counts and ROC AUC of an untuned model for each period.

    A period is evaluated only if the earlier periods contain both labels. A single scan computes the pattern counts
    from which every period's encoding, training set and test set are derived. Rows with unseen feature values are
    kept; rows with a null period are excluded.
    """
    spark = prepared_df.sparkSession
    period = column(period_col)
    group_cols = list(dict.fromkeys([*spec.features, period_col]))
    patterns = count_patterns(
        prepared_df.filter(period.isNotNull()), group_cols, {WEIGHT: lit(True)}
    )
    first_seen = [
        first for _, first in patterns.groupBy(LABEL).agg(F.min(period)).collect()
    ]
    period_rows = (
        patterns.filter(period > max(first_seen)).select(period).distinct().collect()
        if len(first_seen) == 2
        else []
    )
    if not period_rows:
        counts_ddl = ", ".join(
            f"{name} bigint"
            for name in (
                "train_rows",
                "test_rows",
                "positives",
                *rates.CONFUSION_MATRIX_COLUMNS,
            )
        )
        return create_small_table(
            spark,
            [],
            f"{quote_identifier(period_col)} {dict(prepared_df.dtypes)[period_col]}, {counts_ddl}, roc_auc double",
        )

    test_periods = sorted((row[0] for row in period_rows), reverse=True)
    train_weights = [
        when(period < test_period, col(WEIGHT)).otherwise(0)
        for test_period in test_periods
    ]
    encodings = fit_encodings(patterns, spec.features, train_weights)
    training_sets = [
        TrainingSet(
            encode_patterns(
                encoding, patterns.withColumn(TRAIN_COUNT, weight), TRAIN_COUNT
            )
        )
        for encoding, weight in zip(encodings, train_weights)
    ]

    def fit_and_score(index: int) -> DataFrame:
        model = Model(
            family.name,
            family.defaults,
            spec,
            encodings[index],
            family.fit(training_sets[index]),
        )
        train_rows = (
            lit(training_sets[index].row_count).cast("bigint").alias("train_rows")
        )
        scored_df = extract_raw_scores(
            score(model, patterns.filter(period == test_periods[index]))
        )
        return scored_df.select(
            period,
            train_rows,
            column(LABEL).alias(TRUE_LABEL),
            WEIGHT,
            SCORE,
            PREDICTION,
        )

    parallelism = max_concurrent_fits(training_sets[0], [family])
    keys = [period_col, "train_rows"]
    predictions_df = stage(
        union_all(
            parallel_map(spark, fit_and_score, range(len(test_periods)), parallelism)
        )
    )
    metrics_df = confusion_matrix(predictions_df, keys, WEIGHT).join(
        auc_roc(predictions_df, keys, weight=WEIGHT), keys
    )
    test_rows = rates.row_count().alias("test_rows")
    return metrics_df.select(
        period,
        "train_rows",
        test_rows,
        "positives",
        *rates.CONFUSION_MATRIX_COLUMNS,
        "roc_auc",
    )
