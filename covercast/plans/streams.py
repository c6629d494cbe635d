"""Structured Streaming jobs over the CSV files, the filing feed and the score log.

Each job processes all available data, stops, and returns its output table. Rerunning with the same ``output``
processes only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from covercast.learning.families import logistic_regression
from covercast.learning.model import save_model, train
from covercast.operators.projection import rename_columns
from covercast.plans.ingestion import EXPORTED
from covercast.plans.predictions import training_split
from covercast.plans.tables import (
    COVERAGE,
    CSV_HEADER,
    FILE_STREAM_OPTIONS,
    FILED_AT,
    FILING_ID,
    FILING_ORDER,
    BENEFIT_LINE_SCHEMA,
    ROW_ID,
    STUDY_COLUMNS,
    read,
    read_stream,
    read_training_rows,
    to_feed_schema,
)
from covercast.sources.csv_files import SOURCE_FILE, stream_files
from covercast.sources.csv_records import restore_files, restored_file_id
from covercast.sources.storage import scratch_folder
from covercast.sources.versions import (
    latest_version,
    new_version,
    read_appended,
    versions,
)
from covercast.streaming import loading, monitors, scoring
from covercast.streaming.monitors import DAY

AS_FILINGS = {"message_count": "filing_count"}


def stream_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived CSV files into the prepared table via a landing folder, and return a per-file load report.

    The archive is extracted once per ``output``. For a folder that keeps receiving files, use ``load_landed_files``.
    """
    output = output or scratch_folder(spark, "csv-load")
    if not versions(spark, f"{output}/landing"):
        with new_version(spark, f"{output}/landing") as pending_version:
            restore_files(
                read(spark, data_dir, "benefit_csv"), pending_version.folder, CSV_HEADER
            )
    report_df = load_landed_files(
        spark, latest_version(spark, f"{output}/landing"), output, **EXPORTED
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in report_df.columns if name != SOURCE_FILE
    ]
    return report_df.groupBy(restored_file_id(col(SOURCE_FILE)).alias("file_id")).agg(
        *sum_exprs
    )


def load_landed_files(
    spark: SparkSession, folder: str, output: str, **dialect
) -> DataFrame:
    """Append new CSV files in ``folder`` to the prepared table, and return the cumulative load report."""
    file_stream = stream_files(spark, folder, **FILE_STREAM_OPTIONS)
    loading.load_files(
        file_stream, BENEFIT_LINE_SCHEMA, COVERAGE, output, **dialect
    ).awaitTermination()
    return read_appended(spark, f"{output}/load_report")


def stream_prepare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate, clean and label incoming filings to produce training rows."""
    output = output or scratch_folder(spark, "feed-preparation")
    feed_stream = read_stream(spark, data_dir, "benefit_feed")
    loading.prepare_messages(
        feed_stream, COVERAGE, FILING_ID, [ROW_ID], output
    ).awaitTermination()
    return read_appended(spark, f"{output}/prepared")


def stream_merge_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming filings into a copy of the benefit table, handling late and duplicate deliveries."""
    output = output or scratch_folder(spark, "feed-merge")
    feed_stream = read_stream(spark, data_dir, "benefit_feed")
    benefits_df = to_feed_schema(read(spark, data_dir, "benefits"))
    loading.merge_messages(
        feed_stream, benefits_df, ROW_ID, FILING_ID, FILING_ORDER, output
    ).awaitTermination()
    merged_df = rename_columns(
        loading.merged_table(output, ROW_ID, FILING_ORDER).read(spark), AS_FILINGS
    )
    return merged_df.select(ROW_ID, FILING_ID, "filing_count", *STUDY_COLUMNS)


def stream_null_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily counts of null and blank values in incoming filings."""
    output = output or scratch_folder(spark, "missing-values")
    feed_stream = read_stream(spark, data_dir, "benefit_feed")
    monitors.monitor_missing_values(
        feed_stream, STUDY_COLUMNS, FILING_ID, FILED_AT, output
    ).awaitTermination()
    return rename_columns(
        monitors.missing_values_table(output).read(spark),
        {DAY: "filed_on", **AS_FILINGS},
    )


def stream_unseen_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track feature values in incoming filings that are absent from the training set, as a signal to retrain."""
    output = output or scratch_folder(spark, "unseen-values")
    feed_stream = read_stream(spark, data_dir, "benefit_feed")
    train_df = read_training_rows(spark, data_dir)
    monitors.monitor_unseen_values(
        feed_stream, train_df, COVERAGE, FILING_ID, FILED_AT, output
    ).awaitTermination()
    return rename_columns(monitors.unseen_values_table(output).read(spark), AS_FILINGS)


def stream_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming filings with the model at ``output/model``, training a logistic regression if none exists."""
    output = output or scratch_folder(spark, "feed-scoring")
    if not versions(spark, f"{output}/model"):
        save_model(
            spark,
            train(training_split(spark, data_dir), logistic_regression),
            f"{output}/model",
        )
    feed_stream = read_stream(spark, data_dir, "benefit_feed")
    scoring.score_messages(
        feed_stream, f"{output}/model", FILING_ID, [ROW_ID], output
    ).awaitTermination()
    return read_appended(spark, f"{output}/predictions")


def stream_confusion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each model's daily confusion matrix, accuracy, precision and recall as scored rows arrive."""
    output = output or scratch_folder(spark, "daily-metrics")
    monitors.monitor_predictions(
        read_stream(spark, data_dir, "score_log"), "scored_at", output
    ).awaitTermination()
    return rename_columns(
        monitors.daily_metrics_table(output).read(spark), {DAY: "scored_on"}
    )
