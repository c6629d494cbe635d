"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit quantization.

Each vector is centred, randomly rotated and reduced to its sign bits plus two scalars: one makes the signs an unbiased
estimator of any inner product, the other bounds the estimate's error (Gao and Long, "RaBitQ", 2024). A search computes
exact scores for the top candidates, and then only for vectors whose upper bound shows they could rank higher.

The index is sharded and the queries are split into blocks, both by id, so duplicate vectors cause no skew. Shards are
searched in batches of increasing size, and each query's current k-th best neighbour is its pruning threshold for the
next batch. The number of rows emitted per query therefore grows logarithmically, not linearly, with the shard count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from covercast.functions.numbers import is_finite
from covercast.llm.ragged import list_sizes, concat_ranges, run_starts
from covercast.sources.storage import stage
from covercast.sources.versions import (
    latest_version,
    read_manifest,
    read_versions,
    write_table,
)

VEC_ID = "vec_id"
EMBEDDING = "embedding"
MIN_CODE_BITS = 256
# About 1 in 160 estimates is too low by more than this many standard errors.
CONFIDENCE = 2.5
SHARD_BITS = 2**23
BLOCK_COMPONENTS = 2**21
ESTIMATES_AT_ONCE = 2**21
FIRST_WAVE_SHARDS = 4
WAVE_GROWTH = 8
_ROUNDING = 1e-5
_FOUND = pa.schema({"query_id": pa.int64(), VEC_ID: pa.int64(), "score": pa.float64()})


@dataclass(frozen=True)
class Quantizer:
    """One-bit vector quantizer. ``rotation`` has one orthonormal row per dimension and one column per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert the vectors to rows of a float64 matrix, zero-padding short ones."""
        rows = np.zeros((len(vectors), len(self.centre)))
        rows[np.arange(len(self.centre)) < list_sizes(vectors)[:, np.newaxis]] = (
            vectors.flatten().to_numpy()
        )
        return rows

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's packed sign bits, estimator ``scale``, and standard ``error`` for a unit-norm query."""
        bits = self.rotation.shape[1]
        unit_vectors, norms = _normalize_vectors(rows - self.centre)
        rotated = unit_vectors @ self.rotation
        cosine = np.clip(
            np.abs(rotated).sum(axis=1) / np.sqrt(bits), 1 / np.sqrt(bits), 1
        )
        error = norms * np.sqrt((1 - cosine**2) / (bits - 1)) / cosine
        return np.packbits(rotated > 0, axis=1), norms / cosine / np.sqrt(bits), error


@dataclass(frozen=True)
class VectorIndex:
    """Quantized index. ``entries`` is a stored table of ``size`` rows: ``vec_id, embedding, code, scale, error``."""

    quantizer: Quantizer
    entries: DataFrame
    size: int

    def save(self, root: str) -> None:
        """Save the index as a new version under ``root``, committing the entries and quantizer atomically."""
        quantizer = {
            "centre": self.quantizer.centre.tolist(),
            "rotation": self.quantizer.rotation.tolist(),
        }
        write_table(self.entries, root, notes=lambda: {**quantizer, "size": self.size})

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> VectorIndex:
        """Load the latest index version written by ``save``."""
        version_dir = latest_version(spark, root)
        manifest = read_manifest(spark, version_dir)
        quantizer = Quantizer(
            np.array(manifest["centre"]), np.array(manifest["rotation"])
        )
        return cls(quantizer, read_versions(spark, [version_dir]), manifest["size"])


def build_index(
    vectors: DataFrame, code_bits: int = MIN_CODE_BITS, seed: int = 42
) -> VectorIndex:
    """Index the valid ``vec_id, embedding`` rows, using ``code_bits`` or one bit per dimension, whichever is larger.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or non-finite component.
    Vectors shorter than the longest are treated as zero-padded. Other columns are ignored.
    """
    valid = _filter_valid_vectors(vectors)
    components = valid.select(posexplode(EMBEDDING).alias("place", "value"))
    sums = sorted(
        components.groupBy("place")
        .agg(F.sum("value").alias("total"), count("*").alias("rows"))
        .collect()
    )
    size = sums[0].rows if sums else 0
    centre = np.array([row.total / size for row in sums] or [0.0])
    bits = -(-max(code_bits, len(centre)) // 8) * 8
    quantizer = Quantizer(
        centre,
        np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, len(centre))))[0].T,
    )
    return VectorIndex(quantizer, _encode_and_stage_entries(valid, quantizer), size)


def add_vectors(index: VectorIndex, vectors: DataFrame) -> VectorIndex:
    """Return the index with ``vectors`` appended, filtered as in ``build_index``. Only the new rows are encoded.

    The error bounds hold for any centre, so distribution drift only increases the number of exact scores computed.
    Raises ``ValueError`` if a vector has more dimensions than the index.
    """
    valid = _filter_valid_vectors(vectors)
    size, dimensions = valid.agg(count("*"), F.max(F.size(EMBEDDING))).first()
    if size and dimensions > len(index.quantizer.centre):
        raise ValueError(
            f"a vector has {dimensions} dimensions, the index {len(index.quantizer.centre)}"
        )
    entries = index.entries.unionByName(
        _encode_and_stage_entries(valid, index.quantizer)
    )
    return VectorIndex(index.quantizer, entries, index.size + size)


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, confidence: float = CONFIDENCE
) -> DataFrame:
    """Return up to ``k`` neighbours per query by largest inner product, as ``query_id, rank, vec_id, score``.

    Queries have the same columns and validity rules as the indexed vectors. A query never matches its own id.
    Scores are exact, in double precision, and ties go to the smaller id. Duplicate query or neighbour ids are
    deduplicated, keeping the best score. Returns no rows if the queries or the index are empty.
    """
    quantizer, (dimensions, bits) = index.quantizer, index.quantizer.rotation.shape
    queries = _filter_valid_vectors(queries).withColumn(
        EMBEDDING, F.slice(EMBEDDING, 1, dimensions)
    )
    # Split even a small index into a few shards so that it is searched in parallel.
    num_shards = max(index.size * bits // SHARD_BITS + 1, min(index.size // 1024, 12))
    num_blocks = queries.count() * dimensions // BLOCK_COMPONENTS + 1

    def search_shard(entries: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(entries):
            return _FOUND.empty_table()
        shard = IndexShard(quantizer, entries)
        batches = query_block.to_batches(max(1, ESTIMATES_AT_ONCE // len(entries)))
        return pa.Table.from_batches(
            [shard.search(batch, k, confidence) for batch in batches if len(batch)],
            _FOUND,
        )

    def search_batch(shards: range, query_df: DataFrame) -> DataFrame:
        entries = index.entries.withColumn("shard", _vector_bucket(num_shards)).filter(
            col("shard").between(shards[0], shards[-1])
        )
        entries = entries.withColumn("block", _explode_range(range(num_blocks)))
        shard_queries = query_df.withColumns(
            {"shard": _explode_range(shards), "block": _vector_bucket(num_blocks)}
        )
        cogrouped = entries.groupBy("shard", "block").cogroup(
            shard_queries.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            search_shard, f"query_id long, {VEC_ID} long, score double"
        )

    first_batch, *remaining_batches = _iter_shard_batches(num_shards)
    null_cutoffs = {
        "rival_score": lit(None).cast("double"),
        "rival_id": lit(None).cast("long"),
    }
    top_k = _select_top_k(
        search_batch(first_batch, queries.withColumns(null_cutoffs)), k
    )
    for shards in remaining_batches:
        top_k = stage(top_k)
        cutoffs = (
            top_k.filter(col("rank") == k)
            .select("query_id", "score", VEC_ID)
            .toDF(VEC_ID, *null_cutoffs)
        )
        top_k = _select_top_k(
            top_k.drop("rank").unionByName(
                search_batch(shards, queries.join(cutoffs, VEC_ID, "left"))
            ),
            k,
        )
    return top_k


class IndexShard:
    """One shard of index entries, unpacked in memory for searching."""

    def __init__(self, quantizer: Quantizer, entries: pa.Table):
        entries = entries.sort_by(VEC_ID)
        self._quantizer = quantizer
        self._ids = entries[VEC_ID].to_numpy()
        self._by_dimension = np.ascontiguousarray(
            quantizer.matrix(entries[EMBEDDING].combine_chunks()).T
        )
        codes = np.frombuffer(b"".join(entries["code"].to_pylist()), np.uint8).reshape(
            len(entries), -1
        )
        # Normalize estimates by the largest scale so that they fit in float32 regardless of the vector norms.
        self._unit = entries["scale"].to_numpy().max() or 1.0
        self._error = (entries["error"].to_numpy() / self._unit).astype(np.float32)
        scale = (entries["scale"].to_numpy() / self._unit).astype(np.float32)[
            :, np.newaxis
        ]
        self._signs = np.where(np.unpackbits(codes, axis=1), scale, -scale)

    def search(
        self, queries: pa.RecordBatch, k: int, confidence: float
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` in this shard, pruned by its ``rival_score, rival_id`` cutoff if set."""
        ids = queries[VEC_ID].to_numpy()
        rows = self._quantizer.matrix(queries[EMBEDDING])
        cutoff_scores = queries["rival_score"].fill_null(-np.inf).to_numpy()
        cutoff_ids = queries["rival_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        query, entry = self.candidates(ids, rows, k, confidence, cutoff_scores)
        scores = self._exact(rows, query, entry)
        vec_ids = self._ids[entry]
        pruned = (scores < cutoff_scores[query]) | (scores == cutoff_scores[query]) & (
            vec_ids > cutoff_ids[query]
        )
        if pruned.all():
            return pa.RecordBatch.from_pylist([], _FOUND)
        query = query[~pruned]
        vec_ids = vec_ids[~pruned]
        scores = scores[~pruned]
        distinct = run_starts(query, vec_ids)
        query = query[distinct]
        vec_ids = vec_ids[distinct]
        scores = np.maximum.reduceat(scores, distinct)
        starts = run_starts(query)
        top_k = np.lexsort((-scores, query))[
            concat_ranges(starts, np.minimum(np.diff(starts, append=len(query)), k))
        ]
        return pa.record_batch(
            [ids[query[top_k]], vec_ids[top_k], scores[top_k]], _FOUND
        )

    def candidates(
        self,
        ids: np.ndarray,
        rows: np.ndarray,
        k: int,
        confidence: float,
        cutoffs: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of pairs whose upper bound reaches the query's k-th best known score.

        If any query has no such score in ``cutoffs``, the shard's top candidates are scored exactly to establish one.
        """
        not_self = self._ids != ids[:, np.newaxis]
        unit_vectors, norms = _normalize_vectors(rows)
        estimates = (unit_vectors @ self._quantizer.rotation).astype(
            np.float32
        ) @ self._signs.T
        if (
            np.isneginf(cutoffs).any()
            and len(distinct := run_starts(self._ids)) > 2 * k
        ):
            query = np.arange(len(rows))[:, np.newaxis]
            shortlist = distinct[
                np.argpartition(estimates.take(distinct, axis=1), -2 * k, axis=1)[
                    :, -2 * k :
                ]
            ]
            scores = np.where(
                not_self[query, shortlist], self._exact(rows, query, shortlist), -np.inf
            )
            cutoffs = np.maximum(cutoffs, np.sort(scores, axis=1)[:, -k])
        floor = (cutoffs - rows @ self._quantizer.centre) / np.where(norms, norms, 1)
        margin = _ROUNDING * (self._unit + np.linalg.norm(self._quantizer.centre))
        estimates += confidence * self._error
        return np.nonzero(
            not_self
            & ~(
                estimates
                < ((floor - margin) / self._unit).astype(np.float32)[:, np.newaxis]
            )
        )

    def _exact(
        self, rows: np.ndarray, query: np.ndarray, entry: np.ndarray
    ) -> np.ndarray:
        # Sum one dimension at a time: a matrix product may round identical vectors differently and break their tie.
        return sum(
            query_dim[query] * entry_dim[entry]
            for query_dim, entry_dim in zip(rows.T, self._by_dimension)
        )


def _encode_and_stage_entries(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scale, error = quantizer.encode(quantizer.matrix(batch[EMBEDDING]))
            encoded_columns = {
                "code": pa.array(map(bytes, codes), pa.binary()),
                "scale": scale,
                "error": error,
            }
            yield pa.record_batch(
                {VEC_ID: batch[VEC_ID], EMBEDDING: batch[EMBEDDING], **encoded_columns}
            )

    schema = StructType(
        [
            *vectors.schema,
            *StructType.fromDDL("code binary, scale double, error double"),
        ]
    )
    return stage(vectors.mapInArrow(encode, schema))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = forall(EMBEDDING, is_finite) & exists(
        EMBEDDING, lambda value: value != 0
    )
    return vectors.filter(col(VEC_ID).isNotNull() & is_valid).select(
        col(VEC_ID).cast("long"), EMBEDDING
    )


def _normalize_vectors(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(rows, axis=1)
    return rows / np.where(norms, norms, 1)[:, np.newaxis], norms


def _vector_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64(VEC_ID), lit(num_buckets)).cast("int")


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]), lit(numbers[-1])))


def _iter_shard_batches(num_shards: int) -> Iterator[range]:
    start, end = 0, FIRST_WAVE_SHARDS
    while start < num_shards:
        yield range(start, min(end, num_shards))
        start, end = end, end * WAVE_GROWTH


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        matches.repartition("query_id")
        .groupBy("query_id", VEC_ID)
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), VEC_ID)
    )
    return deduplicated.select("query_id", rank.alias("rank"), VEC_ID, "score").filter(
        col("rank") <= k
    )
