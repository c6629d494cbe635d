"""Cross-document line deduplication for boilerplate such as menus and footers.

Two Bloom filters find candidate lines that may occur in more than one document. Only the candidates are shuffled, to
be compared exactly, counted and assigned to the one document that retains them. Documents with no candidate lines are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    dense_rank,
    flatten,
    inline,
    isnotnull,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from covercast.llm.bloom import MAX_FILTER_BYTES, DuplicateBloomFilter, twice_seen
from covercast.llm.ragged import to_list_array, list_sizes, sizes_to_offsets
from covercast.llm.texts import DOC_ID, TEXT, let, iter_text_chunks, text_or_empty
from covercast.operators.lookup import lookup, estimate_size_bytes
from covercast.sources.storage import stage

# A key is hot (skewed) if its row count exceeds both CROWDED_HOLDERS and 1 / CROWDED_ONE_IN of all candidate rows.
CROWDED_HOLDERS = 256
CROWDED_ONE_IN = 100_000
_SUSPECT = pa.struct({"key": pa.binary(), "places": pa.list_(pa.int32())})


@dataclass(frozen=True)
class LineDedupPolicy:
    """Settings for line deduplication.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key with at least ``min_chars`` code
    points that occurs in at least ``min_documents`` documents is retained in only one of them: the document with the
    highest id if ``newest_first`` is set, otherwise the one with the lowest.
    """

    min_chars: int = 20
    min_documents: int = 3
    newest_first: bool = True
    max_filter_bytes: int = MAX_FILTER_BYTES

    def __post_init__(self):
        if self.min_documents < 2:
            raise ValueError("a line repeats only if at least two documents hold it")


def dedup_lines(
    docs: DataFrame, policy: LineDedupPolicy = LineDedupPolicy()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, and line counts ``n_lines`` (original) and ``n_dropped``.

    A null or empty text counts as one empty line and is unchanged; a text with every line dropped becomes empty. Long
    texts are not truncated. Rows that share an id count as one document. Rows with a null id do not count towards
    ``min_documents`` and never retain a deduplicated line. The output has one row per input row, and empty input
    produces empty output.
    """
    return _deduplicate_lines(docs.select(DOC_ID, TEXT), policy).select(
        "row.*", "n_lines", "n_dropped"
    )


def drop_repeated_lines(
    docs: DataFrame, policy: LineDedupPolicy = LineDedupPolicy()
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, preserving all input rows and columns."""
    return _deduplicate_lines(docs, policy).select("row.*")


def _deduplicate_lines(docs: DataFrame, policy: LineDedupPolicy) -> DataFrame:
    text_bytes = text_or_empty().cast("binary")
    min_chars = policy.min_chars

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _hash_line_keys(_index_lines_by_key(chunk[TEXT], min_chars))
            for chunk in iter_text_chunks(batches)
        )

    line_count = docs.agg(F.sum(_line_count())).first()[0] or 0
    bloom_filter = twice_seen(
        docs.select(text_bytes.alias(TEXT)),
        hash_batches,
        line_count,
        policy.max_filter_bytes,
    )
    filter_bc = docs.sparkSession.sparkContext.broadcast(
        (bloom_filter.shards, bloom_filter.rows)
    )

    @arrow_udf("array<struct<key: binary, places: array<int>>>")
    def find_candidates(texts: pa.Array) -> pa.Array:
        return _find_candidate_lines(
            texts, min_chars, DuplicateBloomFilter(*filter_bc.value)
        )

    @arrow_udf("boolean")
    def has_candidates(texts: pa.Array) -> pa.Array:
        return pa.array(
            list_sizes(
                _find_candidate_lines(
                    texts, min_chars, DuplicateBloomFilter(*filter_bc.value)
                )
            )
            > 0
        )

    # The digest distinguishes different texts with the same id. Wrapping the id in a struct makes the join null-safe.
    version = struct(DOC_ID, xxhash64(TEXT).alias("digest")).alias("version")
    candidates = docs.select(version, inline(find_candidates(text_bytes))).withColumn(
        "hash", xxhash64("key")
    )
    lines_to_drop = _find_lines_to_drop(stage(candidates), policy)

    columns = struct("*").alias("row"), _line_count().alias("n_lines")
    unchanged_docs = docs.filter(~has_candidates(text_bytes)).select(
        *columns, lit(0).cast("long").alias("n_dropped")
    )
    candidate_docs = (
        docs.filter(has_candidates(text_bytes))
        .select(version, *columns)
        .join(lines_to_drop, "version", "left")
    )
    return unchanged_docs.unionByName(
        candidate_docs.select(
            col("row")
            .withField(TEXT, _remove_lines(col("row")[TEXT], col("dropped")))
            .alias("row"),
            "n_lines",
            coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        )
    )


def _find_lines_to_drop(candidates: DataFrame, policy: LineDedupPolicy) -> DataFrame:
    """Return the line indices to remove, as ``dropped``, for each affected document ``version``.

    All rows for a regular key are processed in one task, so its text is shuffled once. Hot keys, of which there are
    fewer than ``CROWDED_ONE_IN``, use partial aggregation to avoid skew, and the results are joined back to their rows.
    """
    pick_canonical = F.max if policy.newest_first else F.min
    # Large lookups build a sketch of the join keys, which Spark supports for strings but not for binary.
    lines = candidates.withColumns(
        {DOC_ID: col("version")[DOC_ID], "key": col("key").cast("string")}
    )
    skew_threshold = max(CROWDED_HOLDERS, candidates.count() // CROWDED_ONE_IN)
    hot_hashes = broadcast(
        stage(lines.groupBy("hash").count().filter(col("count") > skew_threshold))
    )
    hot_lines, regular_lines = (
        lines.join(hot_hashes, "hash", how) for how in ("left_semi", "left_anti")
    )

    key_window = Window.partitionBy("key")
    ranked = regular_lines.withColumn(
        "holder", dense_rank().over(key_window.orderBy(asc_nulls_last(DOC_ID)))
    )
    doc_count = F.max(when(isnotnull(DOC_ID), col("holder"))).over(key_window)
    regular_with_stats = ranked.withColumns(
        {"holders": doc_count, "keeper": pick_canonical(DOC_ID).over(key_window)}
    ).drop("holder")

    hot_stats = stage(
        hot_lines.groupBy("key").agg(
            count_distinct(DOC_ID).alias("holders"),
            pick_canonical(DOC_ID).alias("keeper"),
        )
    )
    lines_with_stats = regular_with_stats.unionByName(
        lookup(hot_lines, hot_stats, "key", estimate_size_bytes(hot_stats))
    )
    duplicates = lines_with_stats.filter(
        (col("holders") >= policy.min_documents)
        & ~col(DOC_ID).eqNullSafe(col("keeper"))
    )
    # Duplicate rows have the same version and line indices, so use collect_set to count them once.
    return duplicates.groupBy("version").agg(
        flatten(collect_set("places")).alias("dropped")
    )


def _remove_lines(text: Column, drop_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
        return concat_ws("\n", transform(keep_indices, lambda index: lines[index]))

    return when(drop_indices.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def _line_count() -> Column:
    text = text_or_empty()
    return (octet_length(text) - octet_length(replace(text, lit("\n"))) + 1).cast(
        "long"
    )


def _index_lines_by_key(
    texts: pa.BinaryArray, min_chars: int
) -> list[dict[bytes, list[int]]]:
    """For each text, map every key of at least ``min_chars`` code points to its line indices."""
    line_maps = []
    for text in texts.to_pylist():
        indices_by_key = {}
        for index, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                indices_by_key.setdefault(key, []).append(index)
        line_maps.append(indices_by_key)
    return line_maps


def _hash_line_keys(line_maps: list[dict[bytes, list[int]]]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(line_maps)), np.uint64
    )


def _find_candidate_lines(
    texts: pa.BinaryArray, min_chars: int, bloom_filter: DuplicateBloomFilter
) -> pa.ListArray:
    results = [pa.array([], pa.list_(_SUSPECT))]
    for chunk in iter_text_chunks([pa.record_batch({TEXT: texts})]):
        line_maps = _index_lines_by_key(chunk[TEXT], min_chars)
        candidate_mask = bloom_filter.suspects(_hash_line_keys(line_maps))
        entries = compress(
            chain.from_iterable(map(dict.items, line_maps)), candidate_mask
        )
        results.append(
            to_list_array(
                pa.array(entries, _SUSPECT),
                sizes_to_offsets(candidate_mask)[
                    sizes_to_offsets(list(map(len, line_maps)))
                ],
            )
        )
    return pa.concat_arrays(results)
