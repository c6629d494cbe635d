"""Pre-aggregation of training patterns that fall into the same feature bins.

A tree compares each feature with a few precomputed split thresholds, so patterns in the same bins always share the
same node and residual. Aggregating them into one weighted row yields the same trees, and the number of rows scanned
in each of boosting's hundred passes is then bounded by the bins, regardless of the input size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from covercast.learning.training_set import SLOTS, WEIGHT, TrainingSet
from covercast.operators.vectors import FEATURES
from covercast.sources.storage import materialize, create_small_table
from covercast.spec import LABEL

# Below this pattern count, binning costs more time than it saves.
FEWEST_PATTERNS = 200_000
# MLlib samples ``maxBins`` squared rows to find thresholds, and that count must fit in a 32-bit integer.
MOST_BINS = 46_340


class _BinnedPatterns(NamedTuple):
    rows: DataFrame
    count: int


def bin_training_set(
    estimator: GBTClassifier, training_set: TrainingSet
) -> tuple[GBTClassifier, DataFrame]:
    """Return an estimator and reduced dataset equivalent to fitting ``estimator`` on ``training_set.weighted``."""
    if training_set.pattern_count < FEWEST_PATTERNS:
        return estimator, training_set.weighted
    cache_key = f"cells of {estimator.getMaxBins()} bins, seed {estimator.getSeed()}"
    binned = training_set.once(
        cache_key,
        lambda: _bin_patterns(
            training_set, find_thresholds(estimator, training_set.weighted)
        ),
    )
    if binned.count > MOST_BINS**2:
        return estimator, training_set.weighted
    # The threshold search must cover every binned row, and no node may contain only zero-weight rows.
    min_weight_fraction = max(
        estimator.getMinWeightFractionPerNode(), 0.5 / training_set.row_count
    )
    return (
        estimator.setParams(
            maxBins=MOST_BINS, minWeightFractionPerNode=min_weight_fraction
        ),
        binned.rows,
    )


def find_thresholds(estimator: Estimator, rows: DataFrame) -> list[np.ndarray]:
    """Find each feature's split thresholds using the first step of MLlib's fit, which PySpark does not expose."""
    jvm = rows.sparkSession._jvm
    ml = jvm.org.apache.spark.ml
    mllib_config = jvm.org.apache.spark.mllib.tree.configuration
    estimator._transfer_params_to_java()
    instances = getattr(getattr(ml.util, "DatasetUtils$"), "MODULE$").extractInstances(
        estimator._java_obj, rows._jdf, jvm.scala.Option.apply(2)
    )
    strategy = mllib_config.Strategy.defaultStrategy("Regression")
    strategy.setMaxBins(estimator.getMaxBins())
    metadata = ml.tree.impl.DecisionTreeMetadata.buildMetadata(instances, strategy)
    forest = getattr(getattr(ml.tree.impl, "RandomForest$"), "MODULE$")
    splits = forest.findSplits(instances, metadata, estimator.getSeed())
    return [
        np.array([split.threshold() for split in feature_splits])
        for feature_splits in splits
    ]


def _bin_patterns(
    training_set: TrainingSet, thresholds: list[np.ndarray]
) -> _BinnedPatterns:
    """Aggregate patterns by bin, choosing feature values from which MLlib recovers the same thresholds.

    MLlib uses the midpoints between adjacent values, so each bin is represented by a value just below its upper
    threshold, with a zero-weight sentinel row just above it. Any extra midpoint splits the weight the same way as the
    preceding threshold, and ties between splits resolve to the first one.
    """
    below, above = (
        [np.nextafter(edges, direction) for edges in thresholds]
        for direction in (-np.inf, np.inf)
    )
    bin_values = [
        np.append(low, high[-1] if len(high) else 0.0)
        for low, high in zip(below, above)
    ]

    @arrow_udf("array<double>")
    def bin_features(features: pa.Array) -> pa.Array:
        matrix = features.flatten().to_numpy().reshape(len(features), len(thresholds))
        binned = [
            values[np.searchsorted(edges, col)]
            for values, edges, col in zip(bin_values, thresholds, matrix.T)
        ]
        offsets = np.arange(len(features) + 1, dtype=np.int32) * len(thresholds)
        return pa.ListArray.from_arrays(offsets, np.column_stack(binned).ravel())

    patterns = training_set.weighted.select(
        bin_features(vector_to_array(FEATURES)).alias(SLOTS), LABEL, WEIGHT
    )
    aggregated = TrainingSet(
        materialize(patterns.groupBy(SLOTS, LABEL).agg(F.sum(WEIGHT).alias(WEIGHT)))
    )

    boundary_values = [
        np.append(values, high) for values, high in zip(bin_values, above)
    ]
    sentinels = np.column_stack(
        [
            np.resize(values, max(map(len, boundary_values)))
            for values in boundary_values
        ]
    ).tolist()
    sentinel_df = create_small_table(
        patterns.sparkSession,
        ({SLOTS: row} for row in sentinels),
        f"{SLOTS} array<double>",
    )
    binned_df = aggregated.weighted.union(
        sentinel_df.select(array_to_vector(F.col(SLOTS)), lit(0.0), lit(0))
    )
    return _BinnedPatterns(binned_df, binned_df.count())
