"""Jobs that clean, update and split the loaded benefit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covercast.operators import cleaning, projection
from covercast.operators.upsert import upsert
from covercast.plans.tables import (
    COVERAGE,
    FILING_ID,
    FILING_ORDER,
    ROW_ID,
    SPARSE_COLUMNS,
    STUDY_COLUMNS,
    read_rows_with_splits,
    read,
    to_feed_schema,
)
from covercast.sources.storage import scratch_folder
from covercast.sources.versions import read_table, versions, write_table
from covercast.spec import BLANKS, LABEL


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and the nine study columns from the benefit table."""
    return projection.select_columns(
        read(spark, data_dir, "benefits"), [ROW_ID, *STUDY_COLUMNS]
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study columns with the raw target column renamed to ``label``."""
    return projection.rename_columns(
        select_columns(spark, data_dir), {COVERAGE.target: LABEL}
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the essential health benefits that were filed as not covered."""
    return projection.filter_rows(
        select_columns(spark, data_dir), "is_ehb = 'Yes' AND is_covered = 'Not Covered'"
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study columns with empty and single-space target values replaced by null."""
    return cleaning.blank_to_null(select_columns(spark, data_dir), [COVERAGE.target])


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in both labelled and unlabelled rows with the study's constant fill values."""
    return cleaning.fill_constants(select_columns(spark, data_dir), COVERAGE.fills)


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row's raw target value and the binary label derived from it."""
    return cleaning.get_labelled_rows(
        read(spark, data_dir, "benefits"), COVERAGE
    ).select(ROW_ID, COVERAGE.target, LABEL)


def prepare_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and label the benefit table for use as model input."""
    return cleaning.prepare(read(spark, data_dir, "benefits"), COVERAGE, [ROW_ID])


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 prepared rows, ordered by row ID."""
    return projection.preview(prepare_benefits(spark, data_dir), order_by=[ROW_ID])


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with missing values as an alternative to imputation. ``exclusions`` is optional and may be missing."""
    benefits_df = read(spark, data_dir, "benefits").select(
        ROW_ID, *COVERAGE.columns, "coinsurance", COVERAGE.target
    )
    complete_df = cleaning.drop_missing(
        benefits_df, [*COVERAGE.features, "coinsurance", COVERAGE.target], BLANKS
    )
    return cleaning.blank_to_null(complete_df, ["exclusions"])


def impute_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the sparse text columns of the labelled rows with each column's maximum instead of a constant."""
    labelled_df = cleaning.get_labelled_rows(
        read(spark, data_dir, "benefits"), COVERAGE
    ).select(ROW_ID, *SPARSE_COLUMNS)
    return cleaning.impute_max(labelled_df, SPARSE_COLUMNS)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled rows deterministically by ID into train (70%) and test, assigning training rows to three folds."""
    return read_rows_with_splits(spark, data_dir).select(ROW_ID, "split", "fold")


def merge_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the table ``output/merged``, which is initialised from the benefit table.

    Each row tracks its source filing, so replaying a stale or duplicate feed never overwrites newer data.
    """
    table_path = f"{output or scratch_folder(spark, 'merge')}/merged"
    existing_df = (
        read_table(spark, table_path)
        if versions(spark, table_path)
        else to_feed_schema(read(spark, data_dir, "benefits"))
    )
    merged_df = upsert(
        existing_df, read(spark, data_dir, "benefit_feed"), ROW_ID, FILING_ORDER
    )
    return write_table(merged_df, table_path).select(ROW_ID, FILING_ID, *STUDY_COLUMNS)
