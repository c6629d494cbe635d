"""Streaming monitors for data quality, drift and model performance, which signal when a model needs retraining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from covercast.functions import rates
from covercast.functions.columns import (
    explode_records,
    column,
    columns,
    is_string_column,
)
from covercast.operators.cleaning import fill_constants
from covercast.operators.comparison import MODEL
from covercast.operators.confusion import confusion_matrix
from covercast.operators.projection import melt
from covercast.sources.versions import read_table, write_version_if_absent
from covercast.spec import BLANKS, TableSpec
from covercast.streaming.deduplication import deduplicate_messages
from covercast.streaming.sinks import KeyedTable, start

DAY = "day"


def missing_values_table(output: str) -> KeyedTable:
    """Return the table of ``message_count, null_count, blank_count``, keyed by ``day`` and ``column_name``."""
    return KeyedTable(f"{output}/missing_values", [DAY, "column_name"])


def unseen_values_table(output: str) -> KeyedTable:
    """Return the table of ``message_count, first_seen, last_seen``, keyed by ``feature`` and ``value``."""
    return KeyedTable(f"{output}/unseen_values", ["feature", "value"])


def daily_metrics_table(output: str) -> KeyedTable:
    """Return the table of confusion counts and ``accuracy, precision, recall``, keyed by ``model_name`` and ``day``."""
    return KeyedTable(f"{output}/daily_metrics", [MODEL, DAY])


def monitor_missing_values(
    messages: DataFrame,
    cols: Sequence[str],
    id_col: str,
    time_col: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``missing_values_table`` from deduplicated messages by event date, skipping null ``time_col`` values."""

    def blank_flag(col: str) -> Column:
        is_blank = (
            column(col).isin(*BLANKS) if is_string_column(messages, col) else lit(False)
        )
        return when(column(col).isNotNull(), is_blank)

    # Reduce each value to a flag (null, blank or populated) to avoid shuffling long strings.
    flags_df = messages.filter(column(time_col).isNotNull()).select(
        column(id_col),
        column(time_col).cast("date").alias(DAY),
        *[blank_flag(col).alias(col) for col in cols],
    )
    daily_counts = (
        deduplicate_messages(flags_df, id_col)
        .select(
            DAY,
            explode_records(
                {"column_name": lit(col), "blank": column(col)} for col in cols
            ),
        )
        .groupBy(DAY, "column_name")
        .agg(
            count("*").alias("message_count"),
            count_if(F.col("blank").isNull()).alias("null_count"),
            count_if("blank").alias("blank_count"),
        )
    )
    return start(
        messages.sparkSession,
        missing_values_table(output).follow(daily_counts),
        output,
        every,
    )


def monitor_unseen_values(
    messages: DataFrame,
    train_df: DataFrame,
    spec: TableSpec,
    id_col: str,
    time_col: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``unseen_values_table`` with feature values, after null filling, absent from the prepared ``train_df``.

    Known values are stored when the job first starts. Messages are aggregated by value before the anti join, so a
    frequent value is joined once per micro-batch rather than once per message.
    """
    known_values_root = f"{output}/known_values"
    write_version_if_absent(
        melt(train_df, spec.features, name="feature").distinct(), known_values_root, 0
    )

    projected_df = messages.select(
        column(id_col),
        column(time_col).cast("date").alias(DAY),
        *columns(spec.features),
    )
    filled_df = fill_constants(
        deduplicate_messages(projected_df, id_col), spec.feature_fills
    )
    counts = (
        melt(filled_df, spec.features, keep=[DAY], name="feature")
        .groupBy("feature", "value")
        .agg(
            count("*").alias("message_count"),
            F.min(DAY).alias("first_seen"),
            F.max(DAY).alias("last_seen"),
        )
    )

    def filter_unseen(updates: DataFrame) -> DataFrame:
        return updates.join(
            read_table(updates.sparkSession, known_values_root),
            ["feature", "value"],
            "left_anti",
        )

    return start(
        messages.sparkSession,
        unseen_values_table(output).follow(counts, only=filter_unseen),
        output,
        every,
    )


def monitor_predictions(
    scored_df: DataFrame, time_col: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Update ``daily_metrics_table`` from a stream of scored rows, grouped by model and the date of ``time_col``."""
    confusion_counts = confusion_matrix(
        scored_df.withColumn(DAY, column(time_col).cast("date")), [MODEL, DAY]
    )
    daily_metrics = confusion_counts.select(
        "*", rates.accuracy(), rates.precision(), rates.recall()
    )
    return start(
        scored_df.sparkSession,
        daily_metrics_table(output).follow(daily_metrics),
        output,
        every,
    )
