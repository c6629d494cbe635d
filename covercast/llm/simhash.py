"""Near-duplicate detection using SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from covercast.llm.components import connected_components
from covercast.llm.gray_index import FINGERPRINT, find_near_duplicate_edges
from covercast.llm.texts import DOC_ID, TEXT, map_texts
from covercast.operators.salting import salted_lookup, with_group_minimum
from covercast.sources.storage import stage

COMPONENT_ID = "component_id"
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the document's connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Exact duplicates share a
    fingerprint, which is indexed only once. No text is shuffled.

    Null and blank texts have fingerprint 0, so they are grouped together. Long texts are not truncated, and tied bit
    votes resolve to 0. Returns one row per input row, including duplicates and rows with a null id; ``component_id``
    is null only if every id in the component is null. Empty input returns no rows.
    """

    def kernel(texts: pa.BinaryArray) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return group_fingerprints(
        stage(map_texts(docs, lambda: kernel, f"{FINGERPRINT} long")), max_distance
    )


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    edges_df = find_near_duplicate_edges(
        stage(fingerprints_df.select(FINGERPRINT).distinct()), max_distance
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", FINGERPRINT)
    joined_df = salted_lookup(
        fingerprints_df, roots_df, FINGERPRINT, DOC_ID
    ).withColumn("root", coalesce("root", FINGERPRINT))
    return with_group_minimum(joined_df, "root", DOC_ID, COMPONENT_ID).select(
        DOC_ID, FINGERPRINT, COMPONENT_ID
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``find_near_duplicate_groups``, preserving all columns.

    Exactly one row is kept per group, even with duplicate rows, duplicate ids or null ids. Rows with the same id and
    text are deduplicated before the shuffle, using the other columns as a tiebreaker, so results are deterministic
    and heavily duplicated rows do not cause skew.
    """
    dedup_key = struct(
        isnull(DOC_ID).alias("unnamed"), DOC_ID, xxhash64(TEXT).alias("digest")
    )
    groups_df = find_near_duplicate_groups(
        docs.select(dedup_key.alias(DOC_ID), TEXT), shingle_words, max_distance
    )
    # Cast the join key to string so its type matches on both sides and the join reuses the aggregation's partitioning.
    canonical_keys_df = groups_df.filter(col(DOC_ID) == col(COMPONENT_ID)).select(
        col(DOC_ID).cast("string").alias("key")
    )
    keyed_df = docs.select(
        dedup_key.cast("string").alias("key"), struct("*").alias("row")
    )
    deduped_df = keyed_df.groupBy("key").agg(
        min_by("row", to_json(col("row").dropFields(TEXT))).alias("row")
    )
    return deduped_df.join(canonical_keys_df, "key", "left_semi").select("row.*")
