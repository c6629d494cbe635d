"""Salted joins and aggregations for adding per-key values to rows with heavily skewed keys.

Each key is split into as many salt buckets as there are shuffle partitions. Only one row per bucket is shuffled by
key alone, and the result is joined back on key and salt. No broadcast is required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

SALT = "_salt"


def add_salt(df: DataFrame, salt_by: str | Column) -> DataFrame:
    """Add ``_salt`` by hashing ``salt_by``. Unlike a random salt, this is deterministic across task retries."""
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SALT, pmod(xxhash64(salt_by), lit(num_buckets)))


def with_group_minimum(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum of ``value_col`` across rows with the same non-null ``key``."""
    df = add_salt(df, value_col)
    bucket_min_df = df.groupBy(key, SALT).agg(F.min(value_col).alias(output_col))
    return df.join(
        bucket_min_df.withColumn(
            output_col, F.min(output_col).over(Window.partitionBy(key))
        ),
        [key, SALT],
    ).drop(SALT)


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str | Column
) -> DataFrame:
    """Perform a salted left join to a lookup table of any size with unique keys. Unmatched rows get nulls."""
    df = add_salt(df, salt_by)
    salted_lookup_df = df.select(key, SALT).distinct().join(lookup_df, key)
    return df.join(salted_lookup_df, [key, SALT], "left").drop(SALT)
