"""Deterministic hash bucketing by row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

SEED = 42


def hash_bucket(key: Column, salt: str, num_buckets: int, seed: int = SEED) -> Column:
    """Assign a bucket from 0 to ``num_buckets - 1`` using the first 32 bits of the MD5 of ``salt:seed:key``.

    Different salts give independent buckets. MD5 makes the result reproducible in any other SQL engine.
    """
    digest = md5(concat(lit(f"{salt}:{seed}:"), key.cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets).cast(
        "int"
    )
