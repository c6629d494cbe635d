"""Train multiple factorization machines on weighted patterns, sharing each pass over the data.

MLlib's estimator ignores weights, so it must scan every row once per model and iteration. Identical rows have
identical gradients, so this module sums weighted gradients over the patterns instead. Initialization, AdamW updates
and the stopping criterion match ``FMClassifier``, so the resulting model is the same up to floating-point error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from covercast.learning.training_set import SLOTS, WEIGHT, TrainingSet
from covercast.spec import LABEL

# AdamW constants, matching MLlib.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8

# Blocks are sized to fit in a core's cache. Launching a task costs about as much as GRADIENTS_PER_TASK gradients.
PATTERNS_PER_BLOCK = 16_000
GRADIENTS_PER_TASK = 1_000_000


class _PatternBlock(NamedTuple):
    """Dictionary-encoded patterns. ``lines`` holds ``(values, codes)`` for each feature, the label and the weight."""

    number: int
    lines: list[tuple[np.ndarray, np.ndarray]]


def suits_patterns(estimator: FMClassifier) -> bool:
    """Return whether ``fit_factorization_machines`` supports the estimator, which must use full-batch AdamW.

    Mini-batches sample individual rows, which aggregated patterns cannot provide.
    """
    return estimator.getSolver() == "adamW" and estimator.getMiniBatchFraction() == 1


def fit_factorization_machines(
    training_set: TrainingSet, estimators: Sequence[FMClassifier]
) -> list[FMClassificationModel]:
    """Fit one model per estimator. Each pass over the patterns updates all models that are still training."""
    training_set.require_rows()
    blocks = _build_blocks(training_set, len(estimators))
    states = [
        _OptimizerState(
            training_set.patterns.sparkSession, estimator, training_set.width
        )
        for estimator in estimators
    ]
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while active := [state for state in states if not state.stopped]:
            for state, gradient_sum in zip(
                active, _sum_gradients(blocks, [state.parts() for state in active])
            ):
                state.step(gradient_sum / training_set.row_count)
    finally:
        blocks.unpersist()
    return [state.model() for state in states]


class _OptimizerState:
    """AdamW state for one model. ``point`` concatenates the per-feature factors, linear weights and intercept."""

    def __init__(
        self, spark: SparkSession, estimator: FMClassifier, width: int
    ) -> None:
        # Triggers MLlib's validation, which rejects out-of-range parameters.
        estimator._transfer_params_to_java()
        rng = spark._jvm.java.util.Random(estimator.getSeed())
        num_factors = width * estimator.getFactorSize()
        self.estimator, self.width = estimator, width
        self.point = (
            np.pad([rng.nextGaussian() for _ in range(num_factors)], (0, width + 1))
            * estimator.getInitStd()
        )
        self.learned = np.repeat(
            [True, estimator.getFitLinear(), estimator.getFitIntercept()],
            [num_factors, width, 1],
        )
        self.mean = self.square = np.zeros(len(self.point))
        self.steps = 0
        self.stopped = estimator.getMaxIter() == 0

    def parts(self) -> tuple[np.ndarray, np.ndarray, float]:
        factors, linear, [intercept] = np.split(self.point, [-self.width - 1, -1])
        return factors.reshape(self.width, -1), linear, float(intercept)

    def step(self, gradient: np.ndarray) -> None:
        gradient = gradient * self.learned
        estimator = self.estimator
        self.steps += 1
        self.mean = MEAN_DECAY * self.mean + (1 - MEAN_DECAY) * gradient
        self.square = SQUARE_DECAY * self.square + (1 - SQUARE_DECAY) * gradient**2
        m_hat = self.mean / (1 - MEAN_DECAY**self.steps)
        v_hat = self.square / (1 - SQUARE_DECAY**self.steps)
        update = (
            estimator.getStepSize() * m_hat / (np.sqrt(v_hat) + EPSILON)
            + estimator.getRegParam() * self.point
        )
        self.point = self.point - update
        converged = np.linalg.norm(update) < estimator.getTol() * max(
            np.linalg.norm(self.point), 1
        )
        self.stopped = self.steps == estimator.getMaxIter() or (
            self.steps > 1 and converged
        )

    def model(self) -> FMClassificationModel:
        factors, linear, intercept = self.parts()
        java_model = self.estimator._new_java_obj(
            "org.apache.spark.ml.classification.FMClassificationModel",
            self.estimator.uid,
            intercept,
            DenseVector(linear),
            DenseMatrix(*factors.shape, factors.ravel(), isTransposed=True),
        )
        model = self.estimator._copyValues(FMClassificationModel(java_model))
        model._transfer_params_to_java()
        return model


def _build_blocks(training_set: TrainingSet, num_models: int) -> RDD[_PatternBlock]:
    """Hash-partition the patterns into blocks with deterministic contents and order, in a few large partitions."""
    width = training_set.width
    num_blocks = math.ceil(training_set.pattern_count / PATTERNS_PER_BLOCK)

    def serialize_block(table: pa.Table) -> pa.Table:
        features, labels, weights, block_ids = (
            column.combine_chunks() for column in table.columns
        )
        block = np.vstack(
            [
                features.flatten().to_numpy().reshape(len(table), width).T,
                labels,
                weights,
            ]
        )
        if not np.isfinite(block).all() or not np.isin(block[-2], (0, 1)).all():
            raise ValueError("features must be finite, and labels 0 or 1")
        return pa.table(
            {"number": block_ids[:1], "block": [block[:, np.lexsort(block)].tobytes()]}
        )

    def dictionary_encode(row: Row) -> _PatternBlock:
        encoded = (
            np.unique(col, return_inverse=True)
            for col in np.frombuffer(row.block).reshape(width + 2, -1)
        )
        return _PatternBlock(
            row.number,
            [
                (values, codes.astype(np.min_scalar_type(len(values))))
                for values, codes in encoded
            ],
        )

    num_cores = training_set.patterns.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(training_set.pattern_count * num_models / GRADIENTS_PER_TASK),
        num_cores,
    )
    block_id = pmod(xxhash64(SLOTS, LABEL), lit(num_blocks)).alias("number")
    df = training_set.patterns.select(
        F.col(SLOTS).cast("array<double>"), LABEL, WEIGHT, block_id
    )
    blocks_df = (
        df.repartition(num_partitions, "number")
        .groupBy("number")
        .applyInArrow(serialize_block, "number bigint, block binary")
    )
    return blocks_df.rdd.map(dictionary_encode)


def _sum_gradients(
    blocks: RDD[_PatternBlock], models: Sequence[tuple[np.ndarray, np.ndarray, float]]
) -> list[np.ndarray]:
    """Sum each model's log loss gradient over all rows, using the same layout as ``_OptimizerState.point``."""

    def compute_block_gradients(block: _PatternBlock) -> tuple[int, list[np.ndarray]]:
        *feature_arrays, labels, weights = (
            values.take(codes) for values, codes in block.lines
        )
        features = np.vstack(feature_arrays)
        gradients = []
        features_squared = features**2
        for factors, linear, intercept in models:
            projected = factors.T @ features
            interactions = (
                (projected**2).sum(axis=0) - (factors**2).sum(axis=1) @ features_squared
            ) / 2
            with np.errstate(over="ignore"):
                errors = weights * (
                    1 / (1 + np.exp(-(intercept + linear @ features + interactions)))
                    - labels
                )
            factor_gradient = (
                features @ (projected * errors).T
                - factors * (features_squared @ errors)[:, np.newaxis]
            )
            gradients.append(
                np.concatenate(
                    [factor_gradient.ravel(), features @ errors, [errors.sum()]]
                )
            )
        return block.number, gradients

    # Sum in block order so that floating-point rounding is reproducible across runs and clusters.
    block_sums = blocks.map(compute_block_gradients).collectAsMap()
    return [
        np.sum(gradients, axis=0)
        for gradients in zip(*(block_sums[block_id] for block_id in sorted(block_sums)))
    ]
