"""Streaming ingestion of training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from covercast.operators.cleaning import prepare, with_true_label
from covercast.operators.projection import select_columns
from covercast.sources.csv_files import SOURCE_FILE, scan_csv
from covercast.sources.versions import (
    create_table_if_not_exists,
    write_version_if_absent,
)
from covercast.spec import TRUE_LABEL, TableSpec
from covercast.streaming.deduplication import deduplicate_messages
from covercast.streaming.sinks import (
    MESSAGE_COUNT,
    VersionedUpsertTable,
    create_append_writer,
    start,
)


def load_files(
    files: DataFrame,
    schema: StructType,
    spec: TableSpec,
    output: str,
    every: str | None = None,
    **csv_options,
) -> StreamingQuery:
    """Clean the CSV files from ``stream_files``, appending the rows to ``prepared`` and metrics to ``load_report``.

    The report has one row per ``source_file``, with ``record_count, dropped_rows, positives, negatives``.
    ``csv_options``, such as ``sep`` and ``header``, are forwarded to ``scan_csv``.
    """
    spark = files.sparkSession

    def build_load_report(df: DataFrame) -> DataFrame:
        label = col(TRUE_LABEL)
        return (
            with_true_label(df, spec)
            .groupBy(SOURCE_FILE)
            .agg(
                count("*").alias("record_count"),
                count_if(label.isNull()).alias("dropped_rows"),
                count_if(label == 1).alias("positives"),
                count_if(label == 0).alias("negatives"),
            )
        )

    table_transforms = {
        f"{output}/prepared": lambda df: prepare(df, spec),
        f"{output}/load_report": build_load_report,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in batch_df.collect()]
        records = (
            scan_csv(spark, paths, schema=schema, with_source=True, **csv_options)
            if paths
            else empty_df
        )
        projected_df = select_columns(
            records, [SOURCE_FILE, *spec.columns, spec.target]
        ).persist()
        try:
            for root, transform in table_transforms.items():
                write_version_if_absent(transform(projected_df), root, batch_id + 1)
        finally:
            projected_df.unpersist()

    empty_df = spark.createDataFrame([], schema).withColumn(
        SOURCE_FILE, lit(None).cast("string")
    )
    for root, transform in table_transforms.items():
        create_table_if_not_exists(spark, root, transform(empty_df).schema)
    return start(spark, files.writeStream.foreachBatch(process_batch), output, every)


def prepare_messages(
    messages: DataFrame,
    spec: TableSpec,
    id_col: str,
    keep_cols: Sequence[str],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Clean, deduplicate and append labelled messages to ``prepared``. The state store holds one ID per message."""
    prepared_df = deduplicate_messages(
        prepare(messages, spec, [id_col, *keep_cols]), id_col
    )
    return start(
        messages.sparkSession,
        create_append_writer(prepared_df, f"{output}/prepared"),
        output,
        every,
    )


def merge_messages(
    messages: DataFrame,
    initial_df: DataFrame,
    key_col: str,
    id_col: str,
    version_cols: Sequence[str],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest message for each key into ``merged_table``, which is initialized from ``initial_df``.

    ``message_count`` counts distinct messages per key. The state store holds only message IDs. Each micro-batch
    writes its latest row per key without reading the table. Rows are merged on read by version, so a late-arriving
    message never overwrites a newer one.
    """
    table = merged_table(output, key_col, version_cols)
    table.create(initial_df.withColumn(MESSAGE_COUNT, lit(0).cast("bigint")))
    deduped_df = deduplicate_messages(messages, id_col).withColumn(
        MESSAGE_COUNT, lit(1)
    )
    writer = deduped_df.writeStream.foreachBatch(
        lambda df, batch_id: table.upsert(table.merged(df), batch_id)
    )
    return start(messages.sparkSession, writer, output, every)


def merged_table(
    output: str, key_col: str, version_cols: Sequence[str]
) -> VersionedUpsertTable:
    """Return the table maintained by ``merge_messages``."""
    return VersionedUpsertTable(f"{output}/merged", [key_col], version=version_cols)
