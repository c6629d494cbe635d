"""Jobs for model backtesting, retraining and promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from covercast.learning.backtest import backtest
from covercast.learning.families import gradient_boosted_trees
from covercast.learning.model import promote, extract_raw_scores, save_model, score
from covercast.learning.parallel import parallel_map
from covercast.learning.recipe import TrainingConfig
from covercast.learning.tuning import argmax
from covercast.operators.cleaning import prepare
from covercast.operators.curves import auc_roc
from covercast.operators.projection import rename_columns
from covercast.operators.splitting import (
    assign_splits,
    is_test,
    is_train,
    get_training_rows,
)
from covercast.operators.upsert import upsert
from covercast.plans.tables import COVERAGE, FILING_ORDER, ROW_ID, read, to_feed_schema
from covercast.sources.storage import scratch_folder, create_small_table, stage
from covercast.sources.versions import has_version
from covercast.spec import LABEL, TRUE_LABEL


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest year-ahead coverage predictions using gradient-boosted trees trained on all earlier plan years."""
    known_year_df = prepare(read(spark, data_dir, "benefits"), COVERAGE).filter(
        col("business_year") != 0
    )
    return backtest(known_year_df, COVERAGE, gradient_boosted_trees, "business_year")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train before and after upserting the feed, and promote the retrained model only if its test AUC is higher.

    The training config at ``output/recipe`` defaults to the study's gradient-boosted trees. Both models are saved
    under ``output/models`` and evaluated on the merged table's test set. Only then is ``output/serving`` updated to
    point ``load_model`` at the better one.
    """
    output = output or scratch_folder(spark, "retraining")
    if not has_version(spark, f"{output}/recipe"):
        TrainingConfig(
            COVERAGE, gradient_boosted_trees.name, gradient_boosted_trees.defaults
        ).save(spark, f"{output}/recipe")
    config = TrainingConfig.load(spark, f"{output}/recipe")

    required_cols = [ROW_ID, *FILING_ORDER, *config.spec.columns, config.spec.target]
    benefits_df = to_feed_schema(read(spark, data_dir, "benefits")).select(
        required_cols
    )
    merged_df = upsert(
        benefits_df,
        read(spark, data_dir, "benefit_feed").select(required_cols),
        ROW_ID,
        FILING_ORDER,
    )
    split_df = stage(assign_splits(prepare(merged_df, config.spec, [ROW_ID]), ROW_ID))
    test_df = rename_columns(split_df.filter(is_test()), {LABEL: TRUE_LABEL})
    training_sets = {
        "current": get_training_rows(
            prepare(benefits_df, config.spec, [ROW_ID]), ROW_ID
        ),
        "retrained": split_df.filter(is_train()),
    }

    def train_and_evaluate(version: str) -> dict:
        model, train_rows = config.fit(training_sets[version])
        metrics = (
            auc_roc(extract_raw_scores(score(model, test_df)))
            .fillna(0, ["positives", "negatives"])
            .first()
        )
        return {
            "version": version,
            "train_rows": train_rows,
            "test_rows": metrics.positives + metrics.negatives,
            "positives": metrics.positives,
            "roc_auc": metrics.roc_auc,
            "folder": save_model(spark, model, f"{output}/models/{version}"),
        }

    results = parallel_map(spark, train_and_evaluate, training_sets)
    best = results[argmax([result["roc_auc"] for result in results])]
    promote(
        spark,
        best["folder"],
        f"{output}/serving",
        version=best["version"],
        roc_auc=best["roc_auc"],
    )
    schema = "version string, train_rows bigint, test_rows bigint, positives bigint, roc_auc double, is_serving boolean"
    return create_small_table(
        spark, ({**result, "is_serving": result is best} for result in results), schema
    )
