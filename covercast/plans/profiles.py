"""Reports on the benefit table: column profiles, cleaning audits and coverage rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, when

from covercast.operators import audits, profiling, sketches
from covercast.operators.cleaning import fill_constants, get_labelled_rows, prepare
from covercast.operators.drift import value_drift
from covercast.operators.projection import rename_columns
from covercast.operators.splitting import class_balance
from covercast.plans.preparation import prepare_benefits
from covercast.plans.tables import (
    COVERAGE,
    FILED_AT,
    BENEFIT_LINE_SCHEMA,
    SPARSE_COLUMNS,
    filings,
    is_dental,
    read_rows_with_splits,
    read,
    read_training_rows,
)
from covercast.spec import LABEL


def null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the benefit rows with a null target. Blank strings are not counted."""
    return profiling.null_count(read(spark, data_dir, "benefits"), COVERAGE.target)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the raw benefit table."""
    return profiling.null_profile(read(spark, data_dir, "benefits"))


def column_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum of each sparse text column over the labelled rows."""
    return profiling.column_max(
        get_labelled_rows(read(spark, data_dir, "benefits"), COVERAGE), SPARSE_COLUMNS
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every raw column with its count, mean, standard deviation, minimum and maximum."""
    return profiling.describe_columns(
        read(spark, data_dir, "benefits"), BENEFIT_LINE_SCHEMA.names
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each prepared text column."""
    return profiling.distinct_counts(
        prepare_benefits(spark, data_dir), COVERAGE.text_columns
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to distinguish categorical columns from free text before encoding."""
    return sketches.estimate_distinct_counts(
        read(spark, data_dir, "benefits"), BENEFIT_LINE_SCHEMA.names
    )


def frequent_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ``exclusions`` values with a frequency of at least 1 in 500, without counting the long tail."""
    return sketches.frequent_values(
        read(spark, data_dir, "benefits"), "exclusions", one_in=500
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and class balance of the training set, the test set and each fold."""
    return class_balance(read_rows_with_splits(spark, data_dir))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how cleaning maps each raw target value to a label, flagging values that silently become negatives."""
    return audits.label_audit(read(spark, data_dir, "benefits"), COVERAGE)


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each text column's constant fill value with its maximum and mode."""
    return audits.audit_imputation(read(spark, data_dir, "benefits"), COVERAGE)


def cleaning_by_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per issuer how many rows cleaning drops and how much of the remaining data is imputed."""
    return audits.audit_cleaning_by_group(
        read(spark, data_dir, "benefits"), COVERAGE, "issuer_id"
    )


def coverage_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed coverage rate for every value of every feature."""
    rates_df = audits.compute_positive_rates(
        prepare_benefits(spark, data_dir), COVERAGE.features
    )
    return rename_columns(
        rates_df, {"positives": "covered_rows", "positive_rate": "coverage_rate"}
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's weekly distribution drift between new filings and the training set. Weeks start on Monday."""
    filings_df = fill_constants(
        filings(spark, data_dir, [FILED_AT, *COVERAGE.features]), COVERAGE.feature_fills
    )
    weekly_df = filings_df.withColumn(
        "week_start", trunc(col(FILED_AT).cast("date"), "week")
    )
    drift_df = value_drift(
        weekly_df, read_training_rows(spark, data_dir), COVERAGE.features, "week_start"
    )
    return rename_columns(
        drift_df, {"column_name": "feature", "row_count": "filing_count"}
    )


def dental_rates_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dental coverage rates and plan counts by state and year.

    Pre-aggregating by plan reduces data skew from large states and avoids distinct counts in the final aggregation.
    """
    dental_df = prepare(
        read(spark, data_dir, "benefits").filter(is_dental()), COVERAGE, ["plan_id"]
    )
    plan_totals_df = dental_df.groupBy("state_code", "business_year", "plan_id").agg(
        count("*").alias("lines"), F.sum(LABEL).alias("covered")
    )
    return plan_totals_df.groupBy("state_code", "business_year").agg(
        F.sum("lines").alias("row_count"),
        F.sum("covered").alias("covered_rows"),
        (F.sum("covered") / F.sum("lines")).alias("coverage_rate"),
        count("plan_id").alias("plan_count"),
        count(when(col("covered") > 0, col("plan_id"))).alias("covering_plans"),
    )
