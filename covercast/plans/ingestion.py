"""Ingestion jobs for the raw CSV filings, archived in ``benefit_csv`` with one row per record."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from covercast.operators.audits import profile_cleaning
from covercast.operators.cleaning import prepare
from covercast.operators.profiling import null_counters
from covercast.operators.projection import select_columns
from covercast.operators.splitting import assign_splits
from covercast.plans.tables import (
    COVERAGE,
    CSV_HEADER,
    BENEFIT_LINE_SCHEMA,
    STUDY_COLUMNS,
    read,
)
from covercast.session import create_observation_session
from covercast.sources import csv_files, csv_records
from covercast.sources.storage import scratch_folder, stage
from covercast.sources.versions import read_table, write_table

log = logging.getLogger(__name__)

# Exported records have at most one more field than the header, so the reader can skip scanning for the column count.
EXPORTED = {"maxColumns": len(BENEFIT_LINE_SCHEMA) + 2}


def export_csv_archive(
    spark: SparkSession, data_dir: str, verbatim: bool = False
) -> str:
    """Write the archived filings as CSV files to a new folder on shared storage, and return its path."""
    export_dir = scratch_folder(spark, "filings")
    csv_records.export_records(
        read(spark, data_dir, "benefit_csv"), export_dir, CSV_HEADER, verbatim
    )
    return export_dir


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV filings into typed rows, preserving commas, quotes and line breaks in quoted fields."""
    return csv_files.scan_csv(
        spark,
        export_csv_archive(spark, data_dir),
        schema=BENEFIT_LINE_SCHEMA,
        **EXPORTED,
    )


def scan_csv_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV filings one physical line at a time, for reconciliation with Spark's default CSV reader."""
    return csv_files.scan_csv_by_line(
        spark, export_csv_archive(spark, data_dir, verbatim=True)
    ).toDF(*BENEFIT_LINE_SCHEMA.names)


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all records, taking column names from the first file's header."""
    types_df = csv_files.infer_schema(
        spark, export_csv_archive(spark, data_dir), **EXPORTED
    ).drop("column_name")
    return csv_records.header_names(
        read(spark, data_dir, "benefit_csv"), BENEFIT_LINE_SCHEMA
    ).join(types_df, "position")


def check_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type mismatches that would widen a numeric column's inferred type, with the first such record per file."""
    return csv_records.check_types(
        read(spark, data_dir, "benefit_csv"), BENEFIT_LINE_SCHEMA
    )


def validate_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid CSV records as typed rows, and quarantine and return invalid records with a rejection reason."""
    output = output or scratch_folder(spark, "validation")
    _, quarantine_df = csv_records.validate_records(
        read(spark, data_dir, "benefit_csv"), BENEFIT_LINE_SCHEMA, f"{output}/validated"
    )
    return quarantine_df


def prepare_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and label the CSV filings, and write them as the training input table."""
    return prepare_files(
        spark,
        export_csv_archive(spark, data_dir),
        output or scratch_folder(spark, "preparation"),
        **EXPORTED,
    )


def prepare_files(spark: SparkSession, path: str, output: str, **dialect) -> DataFrame:
    """Clean and label the CSV files at ``path``, replacing the table ``output/prepared``.

    The null label count is collected in the same pass and logged. ``dialect`` accepts ``sep``, ``header``
    and the other options of ``csv_files.scan_csv``.
    """
    raw_df = csv_files.scan_csv(
        create_observation_session(spark), path, schema=BENEFIT_LINE_SCHEMA, **dialect
    )
    null_observation = Observation()
    write_table(
        prepare(
            raw_df.observe(null_observation, *null_counters([COVERAGE.target])),
            COVERAGE,
        ),
        f"{output}/prepared",
    )
    log.info(
        "%d records had a null label before cleaning",
        null_observation.get[COVERAGE.target],
    )
    return read_table(spark, f"{output}/prepared")


def profile_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model column of the CSV filings before and after cleaning: nulls, min/max, mean and cardinality."""
    raw_df = scan_csv(spark, data_dir)
    log.info("schema of the CSV filings:\n%s", raw_df.schema.treeString())
    return profile_cleaning(stage(select_columns(raw_df, STUDY_COLUMNS)), COVERAGE)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the cleaned CSV rows, which have no key, to the training set (probability 0.7) or test set."""
    return assign_splits(prepare(scan_csv(spark, data_dir), COVERAGE)).drop("fold")
