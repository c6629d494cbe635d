"""Unstratified train/test splits and cross-validation folds.

With a key, rows are assigned by its hash, which is deterministic across runs and storage layouts. Without one, they
are assigned by a seeded random number, which is reproducible only if partitioning and row order stay the same, as when
reading directly from files or a checkpoint. Neither method sorts or shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    floor,
    least,
    lit,
    rand,
    try_divide,
    when,
)

from covercast.functions.columns import explode_records, column
from covercast.functions.hashing import SEED, hash_bucket
from covercast.sources.storage import materialize
from covercast.spec import LABEL

BUCKETS = 10_000
TRAIN_SHARE = 0.7
FOLDS = 3


def is_train() -> Column:
    """Return a predicate matching the training rows from ``assign_splits``."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Return a predicate matching the test rows from ``assign_splits``."""
    return F.col("split") == "test"


def is_in_sample(
    key: str | None, fraction: float, salt: str = "split", seed: int = SEED
) -> Column:
    """Return a predicate sampling about ``fraction`` of keys (or rows, without a key), independently for each salt."""
    if key is None:
        return rand(crc32(f"{salt}:{seed}".encode())) < fraction
    return hash_bucket(_key_text(key), salt, BUCKETS, seed) < round(fraction * BUCKETS)


def assign_splits(
    df: DataFrame,
    key: str | None = None,
    train_share: float = TRAIN_SHARE,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``fold`` (zero-based for training rows, null for test rows)."""
    if not 0 < train_share <= 1 or num_folds < 2:
        raise ValueError(
            "train_share must be above 0 and at most 1, and there must be at least two folds"
        )
    if key is None:
        df = df.withColumn("_draw", rand(seed))
        in_train = F.col("_draw") < train_share
        fold = least(
            floor(F.col("_draw") / train_share * num_folds), lit(num_folds - 1)
        ).cast("int")
    else:
        in_train = is_in_sample(key, train_share, seed=seed)
        fold = hash_bucket(_key_text(key), "fold", num_folds, seed)
    split_df = df.withColumn("split", when(in_train, "train").otherwise("test"))
    return split_df.withColumn("fold", when(is_train(), fold)).drop("_draw")


def get_training_rows(
    df: DataFrame,
    key: str,
    train_share: float = TRAIN_SHARE,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the training rows of ``assign_splits``, avoiding the extra hash per key of filtering its result."""
    fold = hash_bucket(_key_text(key), "fold", num_folds, seed)
    return df.filter(is_in_sample(key, train_share, seed=seed)).withColumns(
        {"split": lit("train"), "fold": fold}
    )


def split_rows(
    df: DataFrame,
    weights: Sequence[float] = (0.7, 0.3),
    key: str | None = None,
    seed: int = SEED,
) -> list[DataFrame]:
    """Split all rows into disjoint DataFrames, sized roughly in proportion to ``weights``.

    Without a key, the random assignments are materialized first, so the splits are consistent whatever the lineage
    of ``df``.
    """
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be positive")
    if key is None:
        bucketed_df = materialize(df.withColumn("_bucket", floor(rand(seed) * BUCKETS)))
    else:
        bucketed_df = df.withColumn(
            "_bucket", hash_bucket(_key_text(key), "split", BUCKETS, seed)
        )
    bounds = [
        round(BUCKETS * total / sum(weights))
        for total in accumulate(weights, initial=0)
    ]
    return [
        bucketed_df.filter(F.col("_bucket").between(low, high - 1)).drop("_bucket")
        for low, high in pairwise(bounds)
    ]


def class_balance(df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Return the row count and positive rate of the training set, test set and each fold, including empty ones."""
    counts_df = df.groupBy("split", "fold").agg(
        count("*").alias("size"), F.sum(LABEL).alias("positive")
    )
    subsets = {
        "train": is_train(),
        "test": is_test(),
        **{f"fold_{k}": F.col("fold") == k for k in range(num_folds)},
    }

    def sum_if(condition: Column, col: str) -> Column:
        return coalesce(F.sum(when(condition, F.col(col))), lit(0))

    totals_df = counts_df.agg(
        explode_records(
            {
                "subset": lit(name),
                "row_count": sum_if(condition, "size"),
                "positives": sum_if(condition, "positive"),
            }
            for name, condition in subsets.items()
        )
    )
    return totals_df.withColumn("positive_rate", try_divide("positives", "row_count"))


def _key_text(key: str) -> Column:
    # Rows with a null key must still be assigned to a split.
    return coalesce(column(key).cast("string"), lit(""))
