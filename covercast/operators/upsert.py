"""Deduplicate and upsert versioned records, keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from covercast.functions.columns import any_of, column, columns


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest record per key by ``version_cols`` (nulls sort first), plus any extra aggregates.

    Uses an aggregation instead of a window, so hot keys are partially aggregated before the shuffle and streaming
    DataFrames are supported.
    """
    payload = struct(*columns(name for name in df.columns if name not in keys))
    latest = max_by(payload, struct(*columns(version_cols))).alias("_winner")
    grouped_df = df.groupBy(*columns(keys)).agg(latest, *aggregates)
    return grouped_df.select(
        *columns(keys), "_winner.*", *columns(grouped_df.columns[len(keys) + 1 :])
    )


def upsert(
    target_df: DataFrame, changes_df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Insert new keys and replace target rows for which ``changes_df`` has an equal or newer version.

    Both inputs must have the same columns, and target keys must be unique. Rows with an all-null version are treated
    as older than any change. Reapplying the same changes, or applying them in another order, gives the same result.
    """
    latest_df = get_latest_records(changes_df, [key], version_cols)
    row_version = struct(*columns(version_cols))

    def get_max_versions(df: DataFrame) -> DataFrame:
        return df.groupBy(column(key).alias("_key")).agg(
            F.max(row_version).alias("_version")
        )

    # Join full rows against keys and versions only. Target versions are needed only for previously changed rows.
    versioned_df = target_df.filter(
        any_of(column(name).isNotNull() for name in version_cols)
    )
    same_key = column(key) == col("_key")
    retained_df = target_df.join(
        get_max_versions(changes_df),
        same_key & (col("_version") >= row_version),
        "left_anti",
    )
    upserts_df = latest_df.join(
        get_max_versions(versioned_df),
        same_key & (col("_version") > row_version),
        "left_anti",
    )
    return retained_df.unionByName(upserts_df)
