"""Streaming query startup and sinks for append-only and upsert tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from covercast.operators.projection import null_safe_join, select_columns
from covercast.operators.upsert import get_latest_records
from covercast.session import default_settings
from covercast.sources.versions import (
    create_table_if_not_exists,
    read_versions,
    versions,
    write_version_if_absent,
    write_table,
)

BATCH = "_batch"
MESSAGE_COUNT = "message_count"
COMPACT_EVERY = 50
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with a trigger interval such as '5 minutes', or with ``availableNow`` by default.

    State that tracks every id would outgrow the heap, so the state store defaults to RocksDB unless the session
    overrides it. A query copies its configuration on start, so the session's settings can be restored immediately.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with default_settings(spark, STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def create_append_writer(df: DataFrame, root: str) -> DataStreamWriter:
    """Return a writer that idempotently appends each micro-batch to the table ``read_appended`` reads at ``root``."""
    create_table_if_not_exists(df.sparkSession, root, df.schema)
    return df.writeStream.foreachBatch(
        lambda batch_df, batch_id: _write_batch(batch_df, root, batch_id + 1)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one row per key, stored as a snapshot plus subsequent change batches.

    Each batch writes only its own rows, regardless of table size. Reads merge the changes into the snapshot, and
    the result is compacted into a new snapshot every ``compact_every`` batches.
    """

    root: str
    keys: Sequence[str]
    compact_every: int = COMPACT_EVERY

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot unless the table already exists."""
        write_version_if_absent(df, f"{self.root}/snapshots", 0)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, whose keys must be unique. Replaying a batch is idempotent."""
        version = batch_id + 1
        _write_batch(
            batch_df.withColumn(BATCH, lit(version)), f"{self.root}/changes", version
        )
        if version % self.compact_every == 0:
            write_version_if_absent(
                self.read(batch_df.sparkSession), f"{self.root}/snapshots", version
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest snapshot with all subsequent changes applied."""
        version, snapshot_path = max(versions(spark, f"{self.root}/snapshots").items())
        snapshot_df = read_versions(spark, [snapshot_path])
        batch_paths = list(
            versions(spark, f"{self.root}/changes", since=version + 1).values()
        )
        if not batch_paths:
            return snapshot_df
        changes_df = read_versions(spark, batch_paths)
        unchanged_df = null_safe_join(
            snapshot_df, select_columns(changes_df, self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            self._changed_rows(snapshot_df, changes_df, len(batch_paths))
        )

    def _changed_rows(
        self, snapshot_df: DataFrame, changes_df: DataFrame, num_batches: int
    ) -> DataFrame:
        return (
            get_latest_records(changes_df, self.keys, [BATCH])
            if num_batches > 1
            else changes_df
        ).drop(BATCH)

    def follow(
        self, agg_df: DataFrame, only: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataStreamWriter:
        """Return a writer that upserts a streaming aggregate's updated groups, optionally filtered by ``only``."""
        create_table_if_not_exists(
            agg_df.sparkSession, f"{self.root}/snapshots", agg_df.schema
        )
        return agg_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self.upsert(
                only(batch_df) if only else batch_df, batch_id
            )
        )


@dataclass(frozen=True, kw_only=True)
class VersionedUpsertTable(KeyedTable):
    """A keyed table that keeps the row with the highest ``version`` per key, regardless of batch order.

    ``message_count`` is summed per key across batches. Snapshot rows with a count of 0 are overwritten by any update.
    """

    version: Sequence[str]

    def merged(self, df: DataFrame) -> DataFrame:
        """Return the highest-version row for each key, with the key's total message count."""
        total_count = F.sum(MESSAGE_COUNT).alias("_total")
        latest_df = get_latest_records(df, self.keys, self.version, total_count)
        return latest_df.drop(MESSAGE_COUNT).withColumnRenamed("_total", MESSAGE_COUNT)

    def _changed_rows(
        self, snapshot_df: DataFrame, changes_df: DataFrame, num_batches: int
    ) -> DataFrame:
        previously_merged_df = snapshot_df.filter(col(MESSAGE_COUNT) > 0)
        matched_df = null_safe_join(
            previously_merged_df,
            select_columns(changes_df, self.keys),
            self.keys,
            "left_semi",
        )
        return self.merged(matched_df.unionByName(changes_df.drop(BATCH)))


def _write_batch(batch_df: DataFrame, root: str, version: int) -> None:
    # Rewrite a replayed batch instead of skipping it: streaming state only advances when the batch is consumed.
    write_table(batch_df, root, version)
