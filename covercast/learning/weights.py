"""Fit linear model weights to convergence, rather than stopping after a few iterations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from covercast.functions.columns import column, quote_identifier
from covercast.functions.rates import hinge_loss, log_loss
from covercast.learning.experiment import DataSplit
from covercast.learning.families import (
    ModelFamily,
    Hyperparameters,
    max_concurrent_fits,
    linear_svm,
    logistic_regression,
)
from covercast.learning.parallel import parallel_map
from covercast.learning.training_set import SLOTS, WEIGHT
from covercast.sources.storage import materialize, create_small_table
from covercast.spec import LABEL

LOSSES = {logistic_regression.name: log_loss, linear_svm.name: hinge_loss}
# MLlib stops once the log loss no longer decreases, well before this iteration limit.
CONVERGENCE_PARAMS = {"max_iterations": 100_000, "stop_tolerance": 1e-12}

# The hinge smoothing width shrinks each time the improvement becomes negligible, down to this minimum.
MIN_SMOOTHING_WIDTH = 5e-5
MIN_IMPROVEMENT = 1e-3
STEP_SIZES = np.append(0, 3.0 ** -np.arange(15))


def fit_converged_weights(split: DataSplit, family: ModelFamily) -> DataFrame:
    """Minimise a linear family's objective for each regularisation setting in its grid.

    Returns one row per setting: its hyperparameters, ``objective``, ``intercept`` and ``w_<feature>``. The objective is
    the mean loss plus the elastic-net penalty on the weights, each scaled by its feature's sample standard deviation.
    """
    training_set = split.training
    features = split.encoding.features
    loss_fn = LOSSES[family.name]
    training_set.require_rows()
    patterns_df = materialize(training_set.patterns)
    feature_exprs = [f"{SLOTS}[{index}]" for index in range(len(features))]

    # Training features are in [0, 1], so computing the variance from the mean of squares loses negligible precision.
    moments = [
        array(
            *[_weighted_mean(F.expr(f"pow({expr}, {power})")) for expr in feature_exprs]
        )
        for power in (1, 2)
    ]
    means, mean_squares = map(np.array, patterns_df.agg(*moments).first())
    stddevs = np.sqrt(
        np.maximum(mean_squares - means**2, 0)
        * training_set.row_count
        / max(training_set.row_count - 1, 1)
    )

    def fit_candidate(params: Hyperparameters) -> dict[str, float]:
        if loss_fn is hinge_loss:
            intercept, weights = _minimise_hinge(
                patterns_df, training_set.row_count, params["penalty"], means, stddevs
            )
        else:
            classifier = family.fit(training_set, {**params, **CONVERGENCE_PARAMS})
            intercept, weights = classifier.intercept, classifier.coefficients.toArray()
        margin = F.expr(
            " + ".join(
                f"{weight!r}D * {expr}"
                for weight, expr in zip(weights.tolist(), feature_exprs)
            )
        )
        [mean_loss] = patterns_df.agg(
            _weighted_mean(loss_fn(margin + intercept, column(LABEL)))
        ).first()
        magnitudes = np.abs(weights * stddevs)
        l1_ratio = params.get("l1_share", 0.0)
        return {
            **params,
            "objective": mean_loss
            + params["penalty"]
            * np.sum(l1_ratio * magnitudes + (1 - l1_ratio) * magnitudes**2 / 2),
            "intercept": intercept,
            **{f"w_{feature}": weight for feature, weight in zip(features, weights)},
        }

    grid = {
        name: values
        for name, values in family.grid.items()
        if name in ("penalty", "l1_share")
    }
    spark = patterns_df.sparkSession
    candidates = replace(family, grid=grid).candidates()
    rows = parallel_map(
        spark, fit_candidate, candidates, max_concurrent_fits(training_set, [family])
    )
    return create_small_table(
        spark, rows, ", ".join(f"{quote_identifier(name)} double" for name in rows[0])
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(column(WEIGHT) * value) / F.sum(WEIGHT)


def _minimise_hinge(
    patterns_df: DataFrame,
    row_count: int,
    penalty: float,
    means: np.ndarray,
    stddevs: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights of the optimal linear SVM, to within about 0.1%, in roughly 20 passes.

    MLlib's solver is not used because it stalls at the hinge's non-differentiable point, several percent above the
    minimum, when many duplicate rows lie on the margin. Newton's method on a smoothed hinge loss avoids this.
    """
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    l2_penalty = np.append(np.full(len(means), penalty), 0)
    coefs = np.zeros(len(l2_penalty))
    direction = np.zeros(len(l2_penalty))
    smoothing_width = 1.0
    shrink_width = True
    while smoothing_width >= MIN_SMOOTHING_WIDTH:
        trial_coefs = coefs - np.outer(STEP_SIZES, direction)
        sums = _aggregate_smoothed_hinge(
            patterns_df, trial_coefs, smoothing_width, means, scales
        )
        losses, gradients, hessians = (total / row_count for total in sums)
        objectives = losses + trial_coefs**2 @ l2_penalty / 2
        best = np.argmin(objectives)
        coefs = trial_coefs[best]
        gradient = gradients[best] + l2_penalty * trial_coefs[best]
        # The lower bound ensures termination when one class is missing and the objective keeps decreasing towards 0.
        tolerance = MIN_IMPROVEMENT * max(objectives[best], 1e-9)
        direction = np.linalg.solve(
            hessians[best] + np.diag(l2_penalty + tolerance), gradient
        )
        shrink_width = gradient @ direction <= tolerance or (
            best == 0 and not shrink_width
        )
        if shrink_width:
            smoothing_width /= 4
    weights = coefs[:-1] * scales
    return float(coefs[-1] - weights @ means), weights


def _aggregate_smoothed_hinge(
    patterns_df: DataFrame,
    trial_coefs: np.ndarray,
    smoothing_width: float,
    means: np.ndarray,
    scales: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the smoothed hinge loss, its gradient and its Hessian over all rows in a single pass.

    Each row of ``trial_coefs`` holds the weights of the standardised features, followed by the intercept.
    """
    num_trials, num_coefs = trial_coefs.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_trials, 1 + num_coefs + num_coefs**2))
        for batch in batches:
            features = batch[SLOTS].flatten().to_numpy().reshape(-1, num_coefs - 1)
            counts = batch[WEIGHT].to_numpy()
            sign = 2.0 * batch[LABEL].to_numpy() - 1
            signed_features = (
                np.column_stack([(features - means) * scales, np.ones(len(features))])
                * sign[:, np.newaxis]
            )
            for total, coefs in zip(totals, trial_coefs):
                violation = (1 - signed_features @ coefs) / smoothing_width
                sigmoid = (1 + np.tanh(violation / 2)) / 2
                hessian = (
                    signed_features.T
                    * (counts * sigmoid * (1 - sigmoid) / smoothing_width)
                ) @ signed_features
                loss = smoothing_width * counts @ np.logaddexp(0, violation)
                gradient = -(counts * sigmoid) @ signed_features
                total += np.concatenate([[loss], gradient, hessian.ravel()])
        yield pa.record_batch(
            {"place": np.arange(totals.size), "total": totals.ravel()}
        )

    sums_df = (
        patterns_df.mapInArrow(sum_partition, "place bigint, total double")
        .groupBy("place")
        .sum("total")
    )
    totals = np.array([total for _, total in sorted(sums_df.collect())]).reshape(
        num_trials, -1
    )
    return (
        totals[:, 0],
        totals[:, 1 : num_coefs + 1],
        totals[:, num_coefs + 1 :].reshape(num_trials, num_coefs, num_coefs),
    )
