"""Histogram-based training of random forests and decision trees from pattern counts.

MLlib's estimator visits every row once per tree and level. Here each level is one shuffle: tasks count their sampled
patterns by node, feature, bin and label, Spark groups the histograms by tree, and only each node's best split is
collected to the driver. Thresholds, sampling and tie-breaking match MLlib, so the model is identical node for node.
The one exception is that logarithm rounding may break ties between splits of equal entropy differently.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat

from covercast.learning.binning import find_thresholds
from covercast.learning.sampling import bootstrap, sample_feature_subsets, unpack_batch
from covercast.learning.training_set import WEIGHT, TrainingSet
from covercast.operators.vectors import FEATURES
from covercast.sources.storage import (
    materialize,
    scratch_folder,
    create_small_table,
    write_text,
)
from covercast.spec import LABEL

TreeEstimator = DecisionTreeClassifier | RandomForestClassifier

# Decision trees that differ only in these hyperparameters can be trained in the same passes.
TREE_RULES = ("impurity", "max_depth", "min_node_rows", "min_gain")

# Sized so that a block fits in a core's cache and a task amortizes its startup overhead.
RUNS_PER_BLOCK = 32
PATTERNS_PER_TASK = 200_000
DRAWS_PER_TASK = 10_000_000
BINS_PER_TASK = 8_000_000
# Size of a bin's two label counts, counted against the estimator's ``maxMemoryInMB``.
BIN_BYTES = 16

# Rows whose bin for feature ``slot`` is at most ``bin`` go to ``left``, others to ``left + 1``. Leaves have ``left`` 0.
_NODE = np.dtype(
    [(name, np.intp) for name in ("tree", "depth", "left", "slot", "bin")]
    + [("gain", float), ("counts", float, 2)]
)
_SPLIT = np.dtype(
    [("slot", np.intp), ("bin", np.intp), ("gain", float), ("sides", float, (2, 2))]
)
_SAVED_NODE = (
    "struct(node AS id, prediction, impurity, statistics AS impurityStats, "
    "bigint(statistics[0] + statistics[1]) AS rawCount, gain, `left` AS leftChild, `right` AS rightChild, "
    "struct(slot AS featureIndex, array_compact(array(threshold)) AS leftCategoriesOrThreshold, -1 AS numCategories) "
    "AS split)"
)


class _PatternBlock(NamedTuple):
    """A block of binned patterns and their sample counts.

    ``codes`` has one row per pattern, holding ``2 * bin + label`` for each feature. ``draws`` has one row per tree.
    """

    codes: np.ndarray
    draws: Sequence[np.ndarray]


class _SplitCriteria(NamedTuple):
    """A tree's impurity measure and split constraints."""

    impurity: Callable[[np.ndarray], np.ndarray]
    max_depth: int
    fewest_rows: float
    least_gain: float

    @classmethod
    def of(cls, estimator: TreeEstimator, training: TrainingSet) -> _SplitCriteria:
        # Transferring the params makes MLlib reject out-of-range values.
        estimator._transfer_params_to_java()
        min_rows = max(
            estimator.getMinInstancesPerNode(),
            estimator.getMinWeightFractionPerNode() * training.row_count,
        )
        impurity = {"gini": _gini, "entropy": _entropy}[estimator.getImpurity().lower()]
        return cls(
            impurity, estimator.getMaxDepth(), min_rows, estimator.getMinInfoGain()
        )


class _TreeState(NamedTuple):
    """A partially grown tree in which each leaf points to itself.

    ``open`` holds the nodes to split in this pass, and ``tried`` holds the feature subset for each.
    """

    number: int
    depth: int
    left: np.ndarray
    slot: np.ndarray
    last_left_code: np.ndarray
    open: np.ndarray
    tried: np.ndarray


class LazyForestModel(RandomForestClassificationModel):
    """An MLlib forest that is loaded into the JVM on first use, since a grid search needs only its ``nodes``."""

    hasSummary = False

    def __init__(self, spark: SparkSession, nodes: pa.Table, width: int) -> None:
        super().__init__()
        self._spark = spark
        self.nodes = nodes
        self._width = width

    @property
    def _java_obj(self) -> Any:
        if self._loaded is None:
            self._loaded = _load_mllib_forest(
                self._spark, self.nodes, self._width, self.uid
            )
            self._transfer_params_to_java()
        return self._loaded

    @_java_obj.setter
    def _java_obj(self, model: Any) -> None:
        self._loaded = model

    def __del__(self) -> None:
        if self._loaded is not None:
            super().__del__()


def supports_count_training(estimator: RandomForestClassifier) -> bool:
    """Return whether ``fit_forest`` supports the estimator.

    It requires Gini impurity, the default feature subset strategy, a positive depth and no minimum weight fraction.
    """
    uses_defaults = (
        estimator.getImpurity() == "gini"
        and estimator.getFeatureSubsetStrategy() == "auto"
    )
    return (
        uses_defaults
        and estimator.getMaxDepth() > 0
        and not estimator.getMinWeightFractionPerNode()
    )


def fit_forest(
    training: TrainingSet, estimator: RandomForestClassifier
) -> LazyForestModel:
    """Fit the same forest that the estimator would learn from ``training.repeated``."""
    width = training.width
    num_trees = estimator.getNumTrees()
    batches_per_block = RUNS_PER_BLOCK
    criteria = _SplitCriteria.of(estimator, training)
    cache_key = (
        f"thresholds of {estimator.getMaxBins()} bins, seed {estimator.getSeed()}"
    )
    thresholds = training.once(
        cache_key, lambda: find_thresholds(estimator, training.repeated)
    )

    def bin_partition(batches: Iterator[Row]) -> Iterator[_PatternBlock]:
        for chunk in batched(batches, batches_per_block):
            patterns, sample_counts = zip(
                *(unpack_batch(batch, width, num_trees) for batch in chunk)
            )
            yield _PatternBlock(
                _codes(np.vstack(patterns), thresholds), np.hstack(sample_counts)
            )

    blocks = (
        bootstrap(estimator, training)
        .coalesce(_tasks(training, num_trees))
        .rdd.mapPartitions(bin_partition)
    )
    subset_size = math.ceil(math.sqrt(width)) if num_trees > 1 else width
    spark = training.patterns.sparkSession
    nodes = _grow_trees(
        spark, blocks, thresholds, estimator, [criteria] * num_trees, subset_size
    )
    return estimator._copyValues(LazyForestModel(spark, nodes, width))


def fit_trees(
    training: TrainingSet, estimators: Sequence[DecisionTreeClassifier]
) -> list[pa.Table]:
    """Fit the tree that each estimator would learn from ``training.weighted`` and return their node tables.

    The estimators may differ only in ``TREE_RULES``.
    """
    width, num_trees = training.width, len(estimators)
    rules = [_SplitCriteria.of(estimator, training) for estimator in estimators]
    thresholds = find_thresholds(estimators[0], training.weighted)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"rows": [batch[0].flatten().to_numpy().tobytes()]})

    def bin_batch(batch: Row) -> _PatternBlock:
        rows = np.frombuffer(batch.rows).reshape(-1, width + 2)
        return _PatternBlock(
            _codes(rows[:, :-1], thresholds), [rows[:, -1].astype(np.int64)] * num_trees
        )

    flat_df = training.weighted.select(
        concat(vector_to_array(FEATURES), F.array(LABEL, WEIGHT)).alias("row")
    )
    packed_df = training.once(
        "packed", lambda: materialize(flat_df.mapInArrow(pack_batches, "rows binary"))
    )
    blocks = packed_df.coalesce(_tasks(training, num_trees)).rdd.map(bin_batch)
    nodes = _grow_trees(
        flat_df.sparkSession, blocks, thresholds, estimators[0], rules, width
    )
    reindexed_nodes = nodes.set_column(0, "tree", pa.repeat(0, len(nodes)))
    return [
        reindexed_nodes.filter(nodes["tree"].to_numpy() == tree_id)
        for tree_id in range(num_trees)
    ]


def _tasks(training: TrainingSet, trees: int) -> int:
    return math.ceil(
        training.pattern_count / min(PATTERNS_PER_TASK, DRAWS_PER_TASK / trees)
    )


def _codes(patterns: np.ndarray, thresholds: list[np.ndarray]) -> np.ndarray:
    *features, labels = patterns.T
    codes = [
        2 * np.searchsorted(edges, feature) + labels
        for edges, feature in zip(thresholds, features)
    ]
    return np.column_stack(codes).astype(
        np.min_scalar_type(2 * max(map(len, thresholds)) + 1)
    )


def _grow_trees(
    spark: SparkSession,
    blocks: RDD[_PatternBlock],
    thresholds: list[np.ndarray],
    estimator: TreeEstimator,
    rules: Sequence[_SplitCriteria],
    slots_per_node: int,
) -> pa.Table:
    """Grow one tree per entry in ``rules`` using the estimator's seed and memory limit, and return the node table."""
    bins = np.array([len(edges) + 1 for edges in thresholds])
    max_depths = np.array([rule.max_depth for rule in rules])
    nodes, pending, rng_offset = (
        np.zeros(len(rules), _NODE),
        np.arange(len(rules))[::-1],
        0,
    )
    nodes["tree"] = range(len(rules))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while len(pending):
            subsets = sample_feature_subsets(
                estimator.getSeed(), rng_offset, len(pending), len(bins), slots_per_node
            )
            # Defer nodes whose histograms exceed the memory limit. The first one still consumes a feature subset.
            fits_in_memory = (
                np.cumsum(bins[subsets].sum(axis=1)) * BIN_BYTES
                <= estimator.getMaxMemoryInMB() * 2**20
            )
            batch_size = max(1, np.count_nonzero(fits_in_memory))
            rng_offset += min(batch_size + 1, len(pending))
            tree_ids, nodes_by_tree, first_child = (
                nodes["tree"][pending[:batch_size]],
                _node_indices_by_tree(nodes),
                len(nodes),
            )
            positions = {
                tree: np.flatnonzero(tree_ids == tree)
                for tree in _turns(spark, frozenset(tree_ids.tolist()))
            }
            states = {
                tree: _build_tree_state(
                    nodes, nodes_by_tree[tree], pending[idx], subsets[idx]
                )
                for tree, idx in positions.items()
            }
            splits = _find_best_splits(blocks, states, bins, rules)
            nodes = _add_child_nodes(
                nodes, pending[np.concatenate(list(positions.values()))], splits
            )
            splittable = nodes["counts"].all(axis=1) & (
                nodes["depth"] < max_depths[nodes["tree"]]
            )
            pending = np.append(
                first_child + np.flatnonzero(splittable[first_child:])[::-1],
                pending[batch_size:],
            )
    finally:
        blocks.unpersist()
    return _build_node_table(_prune_leaves(nodes), thresholds)


def _find_best_splits(
    blocks: RDD,
    states: dict[int, _TreeState],
    bins: np.ndarray,
    rules: Sequence[_SplitCriteria],
) -> np.ndarray:
    """Return the best split for every open node, grouped by tree.

    Counts are integers, so the result does not depend on partitioning.
    """

    def count_partition(
        partition: Iterator[_PatternBlock],
    ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        partition_blocks = list(partition)
        for tree_id, tree in states.items():
            yield tree_id, _build_histograms(partition_blocks, tree, bins)

    def select_tree_splits(
        group: tuple[int, Iterable[tuple[np.ndarray, np.ndarray]]],
    ) -> tuple[int, np.ndarray]:
        tree_id, partial_histograms = group
        counts = np.zeros(2 * bins[states[tree_id].tried].sum())
        for indices, values in partial_histograms:
            counts[indices] += values
        return tree_id, _select_splits(
            counts.reshape(-1, 2).T.copy(), states[tree_id].tried, bins, rules[tree_id]
        )

    shuffled_bins = blocks.getNumPartitions() * sum(
        bins[tree.tried].sum() for tree in states.values()
    )
    num_partitions = min(math.ceil(shuffled_bins / BINS_PER_TASK), len(states))
    splits = (
        blocks.mapPartitions(count_partition)
        .groupByKey(num_partitions, int)
        .map(select_tree_splits)
        .collectAsMap()
    )
    return np.concatenate([splits[tree_id] for tree_id in states])


def _build_histograms(
    blocks: list[_PatternBlock], tree: _TreeState, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count sampled rows by open node, candidate feature, bin and label.

    Return the indices and values of the nonzero counts, flattened in that order.
    """
    sizes = 2 * bins[tree.tried]
    total_size = sizes.sum()
    left = tree.left.astype(np.intp)
    split_features = tree.slot.astype(np.intp)
    # Rows that reach other leaves are counted in padding past ``total_size`` and discarded.
    counts = np.zeros(total_size + 2 * bins.max(), np.int64)
    shape = (sizes.shape[1], len(left))
    subsets = np.zeros(shape, np.intp)
    starts = np.full(shape, total_size)
    subsets[:, tree.open], starts[:, tree.open] = (
        tree.tried.T,
        (sizes.cumsum().reshape(sizes.shape) - sizes).T,
    )
    for codes, sample_counts in blocks:
        sampled = np.flatnonzero(sample_counts[tree.number] > 0)
        weights = sample_counts[tree.number].take(sampled).astype(np.int64)
        row_offsets = sampled * codes.shape[1]
        node = 0
        last_left_code = tree.last_left_code.astype(codes.dtype)
        for _ in range(tree.depth):
            node = left.take(node) + (
                codes.take(row_offsets + split_features.take(node))
                > last_left_code.take(node)
            )
        for feature, start in zip(subsets, starts):
            np.add.at(
                counts,
                start.take(node) + codes.take(row_offsets + feature.take(node)),
                weights,
            )
    indices = np.flatnonzero(counts[:total_size] > 0)
    values = counts[indices]
    return indices.astype(np.min_scalar_type(total_size)), values.astype(
        np.min_scalar_type(values.max(initial=0))
    )


def _select_splits(
    counts: np.ndarray, subsets: np.ndarray, bins: np.ndarray, criteria: _SplitCriteria
) -> np.ndarray:
    """Return each node's highest-gain split, taking the first on ties.

    The gain is 0 if no split is allowed. ``counts`` has one row per label.
    """
    sizes = bins[subsets].ravel()
    starts = sizes.cumsum() - sizes
    cumulative = counts.cumsum(axis=1)
    left = cumulative - (cumulative - counts)[:, starts].repeat(sizes, axis=1)
    parent = left[:, starts + sizes - 1].repeat(sizes, axis=1)
    right = parent - left
    rows, left_rows, right_rows = (
        label_counts.sum(axis=0) for label_counts in (parent, left, right)
    )
    with np.errstate(invalid="ignore"):
        gain = (
            criteria.impurity(parent)
            - left_rows / rows * criteria.impurity(left)
            - right_rows / rows * criteria.impurity(right)
        )
    gain[
        (np.minimum(left_rows, right_rows) < criteria.fewest_rows)
        | (gain < criteria.least_gain)
        | (criteria.max_depth == 0)
    ] = 0

    node_starts = starts[:: subsets.shape[1]]
    max_gain_indices = np.flatnonzero(
        gain == np.maximum.reduceat(gain, node_starts).repeat(bins[subsets].sum(axis=1))
    )
    best = max_gain_indices[np.searchsorted(max_gain_indices, node_starts)]
    feature_pos = np.searchsorted(starts, best, "right") - 1
    splits = np.empty(len(subsets), _SPLIT)
    splits["slot"], splits["bin"], splits["gain"] = (
        subsets.ravel()[feature_pos],
        best - starts[feature_pos],
        gain[best],
    )
    splits["sides"] = np.stack([left[:, best].T, right[:, best].T], axis=1)
    return splits


def _gini(counts: np.ndarray) -> np.ndarray:
    negative, positive = counts / np.maximum(counts.sum(axis=0), 1)
    return 1 - negative * negative - positive * positive


def _entropy(counts: np.ndarray) -> np.ndarray:
    probabilities = np.where(counts > 0, counts / np.maximum(counts.sum(axis=0), 1), 1)
    return -(probabilities * (np.log(probabilities) / math.log(2))).sum(axis=0)


@lru_cache(maxsize=256)
def _turns(spark: SparkSession, trees: frozenset[int]) -> tuple[int, ...]:
    """Return the tree IDs in Scala map iteration order, which MLlib follows when sampling feature subsets."""
    scala_map = spark._jvm.scala.collection.mutable.HashMap()
    for tree_id in trees:
        scala_map.update(tree_id, tree_id)
    ordered_keys = getattr(spark._jvm.scala.collection.immutable.Map, "from")(
        scala_map
    ).keysIterator()
    return tuple(map(int, ordered_keys.mkString(",").split(",")))


def _node_indices_by_tree(nodes: np.ndarray) -> list[np.ndarray]:
    """Return each tree's node indices in ascending order."""
    return np.split(
        np.argsort(nodes["tree"], kind="stable"),
        np.bincount(nodes["tree"]).cumsum()[:-1],
    )


def _build_tree_state(
    nodes: np.ndarray,
    indices: np.ndarray,
    open_indices: np.ndarray,
    subsets: np.ndarray,
) -> _TreeState:
    tree = nodes[indices]
    left = np.searchsorted(indices, np.where(tree["left"], tree["left"], indices))
    # -1 wraps to the maximum unsigned code, so rows that reach a leaf stay there.
    arrays = (
        left,
        tree["slot"],
        np.where(tree["left"], 2 * tree["bin"] + 1, -1),
        np.searchsorted(indices, open_indices),
        subsets,
    )
    return _TreeState(
        tree["tree"][0],
        nodes["depth"][open_indices].max(),
        *(array.astype(np.int32) for array in arrays),
    )


def _add_child_nodes(
    nodes: np.ndarray, open_indices: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    has_gain = splits["gain"] > 0
    parents = open_indices[has_gain]
    children = np.zeros(2 * np.count_nonzero(has_gain), _NODE)
    children["tree"], children["depth"] = (
        nodes["tree"][parents].repeat(2),
        nodes["depth"][parents].repeat(2) + 1,
    )
    children["counts"] = splits["sides"][has_gain].reshape(-1, 2)
    all_nodes = np.concatenate([nodes, children])
    all_nodes["counts"][open_indices] = splits["sides"].sum(axis=1)
    all_nodes["left"][parents] = np.arange(len(nodes), len(all_nodes), 2)
    for name in ("slot", "bin", "gain"):
        all_nodes[name][parents] = splits[name][has_gain]
    return all_nodes


def _prune_leaves(nodes: np.ndarray) -> np.ndarray:
    """Merge sibling leaves that predict the same label, working bottom-up."""
    nodes, keep_mask, prediction = (
        nodes.copy(),
        np.ones(len(nodes), bool),
        nodes["counts"].argmax(axis=1),
    )
    for depth in reversed(range(nodes["depth"].max())):
        parents = np.flatnonzero((nodes["depth"] == depth) & (nodes["left"] > 0))
        left = nodes["left"][parents]
        prunable = (nodes["left"][left] + nodes["left"][left + 1] == 0) & (
            prediction[left] == prediction[left + 1]
        )
        nodes["left"][parents[prunable]] = 0
        keep_mask[left[prunable]] = keep_mask[left[prunable] + 1] = False
    nodes["left"] = (keep_mask.cumsum() - 1)[nodes["left"]]
    return nodes[keep_mask]


def _build_node_table(nodes: np.ndarray, thresholds: list[np.ndarray]) -> pa.Table:
    """Convert the nodes to an Arrow table with the same columns as ``tree_nodes``."""
    node_ids = np.empty(len(nodes), np.int32)
    edges = np.zeros((len(thresholds), max(map(len, thresholds)) + 1))
    for indices in _node_indices_by_tree(nodes):
        node_ids[indices] = np.arange(len(indices))
    for row, feature_thresholds in zip(edges, thresholds):
        row[: len(feature_thresholds)] = feature_thresholds
    is_internal = nodes["left"] > 0
    offsets = np.arange(len(nodes) + 1, dtype=np.int32) * 2
    return pa.table(
        {
            "tree": nodes["tree"].astype(np.int32),
            "node": node_ids,
            "left": np.where(is_internal, node_ids[nodes["left"]], -1),
            "right": np.where(is_internal, node_ids[nodes["left"]] + 1, -1),
            "slot": np.where(is_internal, nodes["slot"], -1).astype(np.int32),
            "threshold": pa.array(
                edges[nodes["slot"], nodes["bin"]], mask=~is_internal
            ),
            "gain": np.where(is_internal, nodes["gain"], -1),
            "prediction": nodes["counts"].argmax(axis=1).astype(float),
            "statistics": pa.ListArray.from_arrays(offsets, nodes["counts"].ravel()),
        }
    )


def _load_mllib_forest(
    spark: SparkSession, nodes: pa.Table, width: int, uid: str
) -> Any:
    """Write the nodes in MLlib's persistence format and load them as a JVM forest model."""

    def build_metadata(model_type: str, **extra_metadata: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "uid": uid,
            "timestamp": 0,
        }
        params = {"paramMap": {}, "defaultParamMap": {"impurity": "gini"}}
        return json.dumps(
            {**header, "sparkVersion": spark.version, **params, **extra_metadata}
        )

    folder = scratch_folder(spark, "forest")
    num_trees = len(nodes["tree"].unique())
    impurity = _gini(
        nodes["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, 2).T
    )
    nodes_df = spark.createDataFrame(
        nodes.append_column("impurity", [impurity])
    ).coalesce(1)
    nodes_df.selectExpr("tree AS treeID", f"{_SAVED_NODE} AS nodeData").write.parquet(
        f"{folder}/data"
    )
    rows = (
        {"treeID": tree, "metadata": build_metadata("DecisionTree"), "weights": 1.0}
        for tree in range(num_trees)
    )
    create_small_table(
        spark, rows, "treeID int, metadata string, weights double"
    ).write.parquet(f"{folder}/treesMetadata")
    metadata = build_metadata(
        "RandomForest", numFeatures=width, numClasses=2, numTrees=num_trees
    )
    write_text(spark, f"{folder}/metadata/part-00000", metadata)
    return spark._jvm.org.apache.spark.ml.classification.RandomForestClassificationModel.load(
        folder
    )
