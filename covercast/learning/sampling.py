"""Random forest sampling: per-tree bootstrap counts for each row, and per-node feature subsets.

Both reproduce MLlib's sampling, so the same seed produces the same forest as in MLlib.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_append, col

from covercast.learning.training_set import TrainingSet
from covercast.operators.vectors import FEATURES
from covercast.sources.storage import materialize
from covercast.spec import LABEL

ROWS_PER_RUN = 2_048
# Maximum number of duplicate rows to merge, so that their summed sample count almost always fits in one byte.
MOST_MERGED_ROWS = 128


def bootstrap(
    estimator: RandomForestClassifier, training_set: TrainingSet
) -> DataFrame:
    """Return batches of ``patterns`` with per-tree sample counts in ``draws``, to be decoded by ``unpack_batch``.

    Rows are sampled individually, then the counts of duplicate rows are summed. The result is cached and shared by
    forests with the same sampling parameters.
    """
    params = (
        estimator.getNumTrees(),
        estimator.getSubsamplingRate(),
        estimator.getBootstrap(),
        estimator.getSeed(),
    )
    batches_df = training_set.once("runs", lambda: _pack_batches(training_set))
    return training_set.once(
        f"bootstrap {params}",
        lambda: _draw_bagging_samples(batches_df, training_set.width, *params),
    )


def unpack_batch(
    batch: Row, width: int, num_trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a batch into its patterns (features, then label) and their sample counts (one row per tree)."""
    patterns = np.frombuffer(batch.patterns).reshape(-1, width + 1)
    return patterns, np.frombuffer(
        batch.draws, f"u{len(batch.draws) // (num_trees * len(patterns))}"
    ).reshape(num_trees, -1)


def sample_feature_subsets(
    seed: int, offset: int, num_nodes: int, width: int, subset_size: int
) -> np.ndarray:
    """Reservoir-sample ``subset_size`` feature indices per node, skipping the forest's first ``offset`` subsets."""
    state, subsets = _hash_seeds(
        _node_seeds(seed, offset + num_nodes)[offset:]
    ), np.tile(np.arange(subset_size), (num_nodes, 1))

    def next_bits(num_bits: int) -> np.ndarray:
        nonlocal state
        state ^= state << 21
        state ^= state >> 35
        state ^= state << 4
        return state & (2**num_bits - 1)

    for feature_index in range(subset_size, width):
        position = (
            ((next_bits(26) << 27) + next_bits(27)) / 2**53 * (feature_index + 1)
        ).astype(np.intp)
        subsets[position < subset_size, position[position < subset_size]] = (
            feature_index
        )
    return subsets


def _pack_batches(training_set: TrainingSet) -> DataFrame:
    """Pack the unweighted rows, in order, into fixed-size matrices. The last one in each partition may be smaller."""
    num_columns = training_set.width + 1
    batch_size = ROWS_PER_RUN

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((0, num_columns))
        for batch in batches:
            buffer = np.vstack(
                [buffer, batch[0].flatten().to_numpy().reshape(-1, num_columns)]
            )
            while len(buffer) >= batch_size:
                yield pa.record_batch({"rows": [buffer[:batch_size].tobytes()]})
                buffer = buffer[batch_size:]
        if len(buffer):
            yield pa.record_batch({"rows": [buffer.tobytes()]})

    rows_df = training_set.repeated.select(
        array_append(vector_to_array(FEATURES), col(LABEL)).alias("row")
    )
    return materialize(rows_df.mapInArrow(pack_partition, "rows binary"))


def _draw_bagging_samples(
    batches_df: DataFrame,
    width: int,
    num_trees: int,
    subsampling_rate: float,
    with_replacement: bool,
    seed: int,
) -> DataFrame:
    """Draw one long sample per batch. MLlib samples by row and then by tree, so this yields the same counts."""
    spark = batches_df.sparkSession
    batch_size = ROWS_PER_RUN
    max_merged_rows = MOST_MERGED_ROWS
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    sampler = getattr(
        getattr(spark._jvm.org.apache.spark.ml.tree.impl, "BaggedPoint$"), "MODULE$"
    )
    packed_ds = getattr(batches_df._jdf, "as")(encoders.BINARY())
    unit_weight = getattr(sampler, "convertToBaggedRDD$default$5")
    bagged_rdd = sampler.convertToBaggedRDD(
        packed_ds.rdd(),
        subsampling_rate,
        batch_size * num_trees,
        with_replacement,
        unit_weight(),
        seed,
    )
    java_encoder = encoders.javaSerialization(
        spark._jvm.java.lang.Class.forName("java.io.Serializable")
    )
    zipped_ds = spark._jsparkSession.createDataset(
        packed_ds.javaRDD().zip(bagged_rdd.toJavaRDD()).rdd(),
        encoders.tuple(encoders.BINARY(), java_encoder),
    )
    # A serialized sample holds the batch followed by the counts as a Java int array: descriptor, length and elements.
    header = bytes.fromhex("5b49 4dba602676eab2a5 020000 7870") + (
        batch_size * num_trees
    ).to_bytes(4)

    def merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_rows, sample in zip(
                *(map(pa.BinaryScalar.as_py, column) for column in batch.columns)
            ):
                rows = np.frombuffer(packed_rows).reshape(-1, width + 1)
                counts = np.frombuffer(
                    sample,
                    ">i4",
                    len(rows) * num_trees,
                    sample.index(header, len(packed_rows)) + len(header),
                )
                is_group_start = np.arange(len(rows)) % max_merged_rows == 0
                is_group_start[1:] |= (rows[1:] != rows[:-1]).any(axis=1)
                draws = np.add.reduceat(
                    counts.reshape(-1, num_trees),
                    np.flatnonzero(is_group_start),
                    dtype=np.int32,
                ).T
                draws = draws.astype(np.min_scalar_type(draws.max()))
                yield pa.record_batch(
                    {
                        "patterns": [rows[is_group_start].tobytes()],
                        "draws": [draws.tobytes()],
                    }
                )

    return materialize(
        DataFrame(zipped_ds.toDF(), spark).mapInArrow(
            merge_duplicates, "patterns binary, draws binary"
        )
    )


def _node_seeds(seed: int, count: int) -> np.ndarray:
    """Compute the first ``count`` longs of ``java.util.Random(seed)`` locally, to avoid one JVM call per value."""
    multiplier, increment = 0x5DEECE66D, 11
    powers = np.cumprod(
        np.append(np.uint64(1), np.full(2 * count, multiplier, np.uint64))
    )
    states = (
        powers[1:] * ((seed ^ multiplier) % 2**48) + np.cumsum(powers[:-1]) * increment
    )
    high, low = (states >> 16).astype(np.int32).astype(np.int64).reshape(-1, 2).T
    return (high << 32) + low


def _hash_seeds(seeds: np.ndarray) -> np.ndarray:
    """Compute each node's initial RNG state from two chained MurmurHash3 hashes of its seed."""
    words = seeds.astype(">i8").view("<u4").reshape(-1, 2).T * 0xCC9E2D51
    words = (words << 15 | words >> 17) * 0x1B873593

    def murmur3_hash(state: np.ndarray) -> np.ndarray:
        for word in words:
            state = state ^ word
            state = (state << 13 | state >> 19) * 5 + 0xE6546B64
        state ^= seeds.itemsize
        state = (state ^ state >> 16) * 0x85EBCA6B
        state = (state ^ state >> 13) * 0xC2B2AE35
        return state ^ state >> 16

    low = murmur3_hash(np.full(len(seeds), 0x3C074A61, np.uint32))
    return murmur3_hash(low).astype(np.uint64) << 32 | low
