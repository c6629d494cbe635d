"""Left joins against a lookup table with unique keys, with support for large tables and skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from covercast.operators.salting import SALT, salted_lookup
from covercast.operators.sketches import frequent_values
from covercast.sources.storage import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEY_ONE_IN = 2000
STREAM_SALTS = 32


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the size of a table's rows serialized as JSON, as a rough estimate of their in-memory size."""
    return table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def lookup(rows: DataFrame, table: DataFrame, key: str, table_bytes: int) -> DataFrame:
    """Left join ``rows`` to ``table`` on ``key``, leaving the lookup columns null for unmatched rows.

    ``table_bytes`` is the table's measured size and determines whether it is broadcast. Larger tables use a shuffle
    join, with hot keys handled separately to avoid skew: their entries are broadcast, falling back to a salted join
    if those are also too large. Hot keys cannot be detected in a stream, so every streaming key is salted across
    ``STREAM_SALTS`` replicas of the table.
    """
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), key, "left")
    table = table.hint("merge")
    if rows.isStreaming:
        replicated_df = table.withColumn(
            SALT, explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
        )
        return (
            rows.withColumn(SALT, spark_partition_id() % STREAM_SALTS)
            .join(replicated_df, [key, SALT], "left")
            .drop(SALT)
        )

    hot_keys_df = frequent_values(rows, key, HOT_KEY_ONE_IN).select(key)
    hot_lookup_df = materialize(
        hot_keys_df.join(table, key, "left").withColumn("_hot", lit(True))
    )
    if estimate_size_bytes(hot_lookup_df) > BROADCAST_BYTES:
        return salted_lookup(rows, table, key, to_json(struct("*")))
    flagged_df = rows.join(broadcast(hot_lookup_df), key, "left")
    is_resolved = col("_hot").isNotNull() | col(key).isNull()
    value_cols = [name for name in table.columns if name != key]
    remaining_df = (
        flagged_df.filter(~is_resolved).drop(*value_cols).join(table, key, "left")
    )
    return flagged_df.filter(is_resolved).unionByName(remaining_df).drop("_hot")
