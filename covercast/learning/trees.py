"""Extract the nodes of MLlib tree models as a table, and score the submodels they contain.

Trees grow greedily from the root, and boosting adds trees sequentially. Truncating a deep tree therefore gives the
shallower tree, and a prefix of the boosted trees gives the smaller ensemble, without retraining. A random forest
samples features level by level, so truncating it likewise gives the shallower forest with the same number of trees.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from covercast.learning.families import Classifier, Hyperparameters
from covercast.learning.forest import BIN_BYTES, LazyForestModel
from covercast.learning.scorers import SCORES_TYPE, Scorer
from covercast.learning.training_set import SLOTS
from covercast.sources.storage import scratch_folder

_SAVED_NODE = (
    "id int, prediction double, impurityStats array<double>, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>>"
)
# MLlib's default ``maxMemoryInMB``.
LEVEL_BYTES = 256 * 1024 * 1024


def tree_nodes(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return one row per node of a tree or ensemble, by saving the model and reading its Parquet data.

    Node IDs start at 0, the root, within each ``tree``. A row goes to ``left`` if its feature at index ``slot`` is at
    most ``threshold``. For leaves, ``left`` and ``right`` are -1. For classification trees, ``statistics`` holds the
    weight of each class.
    """
    model_path = scratch_folder(spark, "trees")
    classifier.save(model_path)
    if isinstance(classifier, DecisionTreeClassificationModel):
        nodes_df = (
            spark.read.schema(_SAVED_NODE)
            .parquet(f"{model_path}/data")
            .selectExpr("0 AS treeID", "*")
        )
    else:
        ensemble_df = spark.read.schema(
            f"treeID int, nodeData struct<{_SAVED_NODE}>"
        ).parquet(f"{model_path}/data")
        nodes_df = ensemble_df.selectExpr("treeID", "nodeData.*")
    return nodes_df.selectExpr(
        "treeID AS tree",
        "id AS node",
        "leftChild AS left",
        "rightChild AS right",
        "split.featureIndex AS slot",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "gain",
        "prediction",
        "impurityStats AS statistics",
    )


def grows_level_wise(params: Hyperparameters, width: int) -> bool:
    """Return whether MLlib splits each level of a forest in one pass, making it a truncation of any deeper forest.

    A level too large for one pass is interleaved with the next, so its feature subsets depend on the maximum depth.
    """
    max_level_nodes = params["tree_count"] * 2 ** (params["max_depth"] - 1)
    return max_level_nodes * width * params["max_bins"] * BIN_BYTES < LEVEL_BYTES


def build_submodel_scorer(
    spark: SparkSession, classifier: Classifier, parts: Sequence[tuple[int, int]]
) -> Scorer:
    """Build a scorer that evaluates every ``(tree_count, max_depth)`` submodel in ``parts`` in a single traversal.

    A single tree returns the leaf's fraction and count of positives. A forest returns its probability and votes, and
    can only be truncated by depth. Boosted trees return the margin for both scores, and can only be truncated by tree
    count, since each tree was fitted to the residuals of the preceding full-depth trees.
    """
    nodes = (
        classifier.nodes
        if isinstance(classifier, LazyForestModel)
        else tree_nodes(spark, classifier).toArrow()
    )
    return nodes_scorer(nodes, parts, classifier)


def nodes_scorer(
    nodes: pa.Table,
    parts: Sequence[tuple[int, int]],
    classifier: Classifier | None = None,
) -> Scorer:
    """Like ``build_submodel_scorer``, but from ``tree_nodes`` output. ``classifier`` is optional for a single tree."""
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    tree_ids, left, right, prediction = (
        nodes[name].to_numpy() for name in ("tree", "left", "right", "prediction")
    )
    roots = np.flatnonzero(nodes["node"].to_numpy() == 0)
    # Leaves point to themselves, so rows that reach a leaf early stay there.
    children = np.where(
        left < 0, np.arange(len(tree_ids)), np.stack([left, right]) + roots[tree_ids]
    ).T
    feature_indices = np.maximum(nodes["slot"].to_numpy(), 0)
    thresholds = nodes["threshold"].fill_null(0.0).to_numpy()

    depths = sorted({depth for _, depth in parts})
    is_forest = isinstance(classifier, RandomForestClassificationModel)
    if isinstance(classifier, GBTClassificationModel):
        margin = prediction * np.array(classifier.treeWeights)[tree_ids]
        outputs = dict.fromkeys(depths, np.column_stack([margin, margin]))
    else:
        weights = (
            nodes["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
        )
        probabilities = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
        node_outputs = (
            probabilities
            if is_forest
            else np.column_stack([probabilities[:, 1], weights[:, 1]])
        )
        outputs = {
            depth: _pruned_outputs(roots, children, prediction, node_outputs, depth)
            for depth in depths
        }
    parts, next_node, field_names = (
        list(parts),
        children.ravel(),
        SCORES_TYPE.elementType.names,
    )

    @arrow_udf(SCORES_TYPE)
    def score_batch(features: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy()
        num_rows = len(features)
        row_starts = np.arange(0, len(values), len(values) // num_rows)
        sums = {depth: np.zeros((num_rows, 2)) for depth in depths}
        scores = np.empty((num_rows, len(parts), 2))
        for trees_visited, root in enumerate(roots, start=1):
            node = np.full(num_rows, root)
            for depth in range(depths[-1] + 1):
                if depth:
                    node = next_node.take(
                        2 * node
                        + (
                            values.take(row_starts + feature_indices.take(node))
                            > thresholds.take(node)
                        )
                    )
                if depth in sums:
                    sums[depth] += outputs[depth].take(node, axis=0)
            for submodel_index, (tree_count, depth) in enumerate(parts):
                if tree_count == trees_visited:
                    scores[:, submodel_index] = sums[depth]
        if is_forest:
            scores[..., 0] = scores[..., 1] / np.where(
                scores.any(axis=2), scores.sum(axis=2), np.nan
            )
        offsets = np.arange(num_rows + 1, dtype=np.int32) * len(parts)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(scores.reshape(-1, 2).T, field_names)
        )

    return Scorer(score_batch(SLOTS))


def _pruned_outputs(
    roots: np.ndarray,
    children: np.ndarray,
    prediction: np.ndarray,
    node_outputs: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return each node's output after truncating the trees at ``depth``.

    MLlib recursively merges sibling leaves that predict the same label, so descendants of a merged node inherit its
    entry in ``node_outputs``.
    """
    is_leaf = children[:, 0] == np.arange(len(node_outputs))
    parents_by_level, level_nodes = [], roots
    for _ in range(depth):
        parents_by_level.append(level_nodes[~is_leaf[level_nodes]])
        level_nodes = children[parents_by_level[-1]].ravel()
    is_leaf[level_nodes] = True

    for parents in reversed(parents_by_level):
        left, right = children[parents].T
        is_leaf[parents] = (
            is_leaf[left] & is_leaf[right] & (prediction[left] == prediction[right])
        )
    output = node_outputs.copy()
    for parents in parents_by_level:
        merged_nodes = parents[is_leaf[parents]]
        output[children[merged_nodes]] = output[merged_nodes, np.newaxis]
    return output
