"""Pipeline that reads raw CSV files and ranks each state's plans by dental benefit coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
)

from covercast.learning.experiment import build_train_only_split
from covercast.learning.families import gradient_boosted_trees
from covercast.learning.model import PROBABILITY, train_and_predict
from covercast.operators.cleaning import prepare, with_true_label
from covercast.operators.ordering import running_totals
from covercast.plans.ingestion import EXPORTED, export_csv_archive
from covercast.plans.tables import (
    COVERAGE,
    BENEFIT_LINE_SCHEMA,
    STUDY_COLUMNS,
    is_dental,
)
from covercast.sources.csv_files import scan_csv
from covercast.sources.storage import scratch_folder, stage
from covercast.sources.versions import write_table
from covercast.spec import TRUE_LABEL

MARKET = ("state_code", "business_year")


def rank_dental_plans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank plans by covered dental benefits per state and year, using predictions for unlabelled rows."""
    return rank_files(
        spark,
        export_csv_archive(spark, data_dir),
        output or scratch_folder(spark, "ranking"),
        **EXPORTED,
    )


def rank_files(spark: SparkSession, path: str, output: str, **dialect) -> DataFrame:
    """Train gradient-boosted trees on all labelled records at ``path`` and overwrite ``dental_rows`` and ``ranking``.

    The files are parsed once. ``dialect`` accepts ``sep``, ``header`` and the other ``scan_csv`` options.
    """
    benefits_df = stage(
        scan_csv(spark, path, schema=BENEFIT_LINE_SCHEMA, **dialect).select(
            "plan_id", "benefit_name", *STUDY_COLUMNS
        )
    )
    split = build_train_only_split(prepare(benefits_df, COVERAGE), COVERAGE)
    dental_df = with_true_label(
        benefits_df.filter(is_dental() & col("plan_id").isNotNull()), COVERAGE
    )
    scored_df = write_table(
        train_and_predict(split, gradient_boosted_trees, dental_df),
        f"{output}/dental_rows",
    )
    return write_table(_rank_plans(scored_df), f"{output}/ranking")


def _rank_plans(scored_df: DataFrame) -> DataFrame:
    """Rank plans within each market by their expected number of covered benefits.

    Each benefit contributes its maximum row value: the label if known, otherwise the predicted probability.
    """
    benefit_scores_df = scored_df.groupBy(*MARKET, "plan_id", "benefit_name").agg(
        bool_or(col(TRUE_LABEL).eqNullSafe(1)).alias("covered"),
        bool_or(isnull(TRUE_LABEL)).alias("unlabelled"),
        F.max(coalesce(TRUE_LABEL, PROBABILITY)).alias("worth"),
    )
    plan_scores_df = benefit_scores_df.groupBy(*MARKET, "plan_id").agg(
        count("*").alias("dental_benefits"),
        count_if("covered").alias("covered_benefits"),
        count_if(~col("covered") & col("unlabelled")).alias("open_benefits"),
        # Sum as decimal so the result is order-independent and equivalent plans tie exactly.
        F.sum(col("worth").cast("decimal(19, 18)"))
        .cast("double")
        .alias("expected_benefits"),
    )
    return running_totals(
        plan_scores_df,
        MARKET,
        [desc("expected_benefits"), asc("plan_id")],
        {"rank": lit(1)},
    )
