"""ROC and precision-recall curves and their AUCs, for any number of groups of any size.

Only rows with a 0/1 ``true_label`` and a finite score are used. They are pre-aggregated by distinct score, which
collapses ties before the shuffle, then summed in range-partitioned slices so no group is confined to a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    floor,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from covercast.functions.columns import column, columns
from covercast.functions.numbers import is_finite
from covercast.operators.confusion import SCORE, has_label
from covercast.operators.lookup import lookup, estimate_size_bytes
from covercast.operators.ordering import SLICE, running_totals, slice_running_totals
from covercast.operators.score_runs import PLACE, build_sorted_runs, summarise_slices
from covercast.operators.sketches import quantile_arrays
from covercast.sources.storage import materialize
from covercast.spec import TRUE_LABEL


def auc_roc(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = SCORE,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and exact ``roc_auc`` per group. The AUC is null if a class is missing.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting half.
    Pair counts can be merged across slices, so the curve itself is never built. ``weight`` names an optional column
    of frequency weights.

    ``score`` may also be an array column with one score per model, which is far cheaper than one row per model.
    Results are then grouped by zero-based array index, returned in the single column named in ``by``.
    """
    positives = col("positives")
    negatives = col("negatives")
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives", "pairs_won")]
    if _is_array(scored_df, score):
        slices_df = _pair_counts_by_position(
            scored_df, score, weight
        ).withColumnRenamed(PLACE, *by)
    else:
        points_df = slice_running_totals(
            _score_points(scored_df, by, score, weight),
            by,
            [desc(SCORE)],
            {"tp": positives},
        )
        pair_counts_df = points_df.withColumn(
            "pairs_won", negatives * (col("tp") - positives / 2)
        )
        slices_df = pair_counts_df.groupBy(*columns(by), SLICE).agg(*sums)

    # A slice's negatives also rank below every positive in the preceding slices.
    tp_before = (
        F.sum(positives).over(Window.partitionBy(*columns(by)).orderBy(SLICE))
        - positives
    ).cast("double")
    adjusted_df = slices_df.withColumn(
        "pairs_won", col("pairs_won") + tp_before * negatives
    )
    totals_df = adjusted_df.groupBy(*columns(by)).agg(*sums)
    auc = try_divide("pairs_won", col("positives").cast("double") * col("negatives"))
    return totals_df.select(
        *columns(by), "positives", "negatives", auc.alias("roc_auc")
    )


def downsampled_auc_roc(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = SCORE,
    weight: str | None = None,
    points: int = 1000,
) -> DataFrame:
    """Approximate ``auc_roc`` using about ``points`` evenly spaced points on the curve.

    Unlike the sketch used by ``curve_areas``, identical rankings give identical AUCs, as model selection requires.
    """

    def segment_index(tp: Column, fp: Column) -> Column:
        return floor(
            (try_divide(tp, "tp_total") + try_divide(fp, "fp_total")) * points / 4
        )

    positives = col("positives")
    negatives = col("negatives")
    tp = col("tp")
    fp = col("fp")
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    if _is_array(scored_df, score):
        curve_df = _curve_steps_by_position(
            scored_df, score, weight, points
        ).withColumnRenamed(PLACE, *by)
    else:
        # Merge scores within the same curve segment. A score that crosses a segment boundary keeps its own step.
        step = segment_index(tp - positives, fp - negatives) + segment_index(tp, fp)
        curve_df = _with_totals(
            _exact_curve(scored_df, by, score, weight), by
        ).withColumn("_step", step)
    steps_df = curve_df.groupBy(*columns(by), "_step").agg(*sums, F.max(tp).alias("tp"))
    auc = try_divide(
        F.sum(negatives * (tp - positives / 2)),
        F.sum(positives).cast("double") * F.sum(negatives),
    )
    return steps_df.groupBy(*columns(by)).agg(*sums, auc.alias("roc_auc"))


def auc_pr(
    scored_df: DataFrame, by: Sequence[str] = (), score: str = SCORE
) -> DataFrame:
    """Compute ``row_count``, ``positives`` and exact ``pr_auc`` per group. The AUC is null without positives.

    Uses the trapezoidal rule, starting at recall 0 with the precision of the top score. This is not average precision.
    """
    return curve_areas(scored_df, by, score).select(
        *columns(by), "row_count", "positives", "pr_auc"
    )


def curve_areas(
    scored_df: DataFrame, by: Sequence[str] = (), score: str = SCORE, bins: int = 0
) -> DataFrame:
    """Compute ``row_count, positives, roc_auc, pr_auc`` per group from a single curve.

    The AUCs are exact by default. If ``bins`` is set, they are estimated from a curve with about that many points,
    which takes two scans but shuffles only sketches and bin counts.
    """
    curve_df = (
        _binned_curve(scored_df, by, score, bins)
        if bins
        else _exact_curve(scored_df, by, score)
    )
    positives = col("positives")
    negatives = col("negatives")
    tp = col("tp")
    fp = col("fp")
    precision = tp / (tp + fp)
    prev_precision = coalesce(
        try_divide(tp - positives, tp + fp - positives - negatives), precision
    )
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return curve_df.groupBy(*columns(by)).agg(
        F.sum(positives + negatives).alias("row_count"),
        F.sum(positives).alias("positives"),
        try_divide(F.sum(negatives * (tp - positives / 2)), total_pairs).alias(
            "roc_auc"
        ),
        try_divide(
            F.sum(positives * (precision + prev_precision) / 2), F.sum(positives)
        ).alias("pr_auc"),
    )


def score_curves(
    scored_df: DataFrame, by: Sequence[str] = (), score: str = SCORE
) -> DataFrame:
    """Compute ROC and PR curve points per group, using each distinct ``score`` as an inclusive threshold."""
    return _with_totals(_exact_curve(scored_df, by, score), by).select(
        *columns(by),
        SCORE,
        "tp",
        "fp",
        try_divide("tp", "tp_total").alias("tpr"),
        try_divide("fp", "fp_total").alias("fpr"),
        (col("tp") / (col("tp") + col("fp"))).alias("precision"),
    )


def _is_array(scored_df: DataFrame, score: str) -> bool:
    return isinstance(scored_df.select(column(score)).schema[0].dataType, ArrayType)


def _pair_counts_by_position(
    scored_df: DataFrame, scores: str, weight: str | None
) -> DataFrame:
    """Compute ``positives, negatives`` and within-slice ``pairs_won`` per score array index (``place``) and slice."""

    def count_pairs(
        positives: np.ndarray, negatives: np.ndarray, _: Mapping
    ) -> dict[str, list]:
        concordant_pairs = negatives @ (positives.cumsum() - positives / 2)
        return {
            "positives": [positives.sum()],
            "negatives": [negatives.sum()],
            "pairs_won": [concordant_pairs],
        }

    schema = "positives bigint, negatives bigint, pairs_won double"
    return summarise_slices(
        build_sorted_runs(scored_df, scores, weight), count_pairs, schema
    )


def _curve_steps_by_position(
    scored_df: DataFrame, scores: str, weight: str | None, points: int
) -> DataFrame:
    """Compute ``positives, negatives, tp`` per score array index (``place``), slice and downsampled ``_step``."""

    def downsample(
        positives: np.ndarray, negatives: np.ndarray, totals: Mapping
    ) -> dict[str, np.ndarray]:
        tp = np.cumsum(np.r_[totals["tp_before"], positives])
        fp = np.cumsum(np.r_[totals["fp_before"], negatives])
        segments = np.floor(
            (tp / max(totals["tp_total"], 1) + fp / max(totals["fp_total"], 1))
            * points
            / 4
        )
        steps, starts = np.unique(
            (segments[:-1] + segments[1:]).astype(np.int64), return_index=True
        )
        edges = np.append(starts, len(positives))
        return {
            "_step": steps,
            "positives": np.diff(tp[edges]),
            "negatives": np.diff(fp[edges]),
            "tp": tp[edges[1:]],
        }

    runs_df = materialize(build_sorted_runs(scored_df, scores, weight))
    window = Window.partitionBy(PLACE)
    counts = {"tp": F.sum("positives"), "fp": F.sum("negatives")}
    totals_df = runs_df.groupBy(PLACE, SLICE).agg(
        *[
            (F.sum(count).over(window.orderBy(SLICE)) - count).alias(f"{name}_before")
            for name, count in counts.items()
        ],
        *[
            F.sum(count).over(window).alias(f"{name}_total")
            for name, count in counts.items()
        ],
    )
    schema = "_step bigint, positives bigint, negatives bigint, tp bigint"
    return summarise_slices(
        runs_df.join(broadcast(totals_df), [PLACE, SLICE]), downsample, schema
    )


def _filter_valid_scores(scored_df: DataFrame, score: str) -> DataFrame:
    return scored_df.filter(has_label() & is_finite(column(score)))


def _score_points(
    scored_df: DataFrame, by: Sequence[str], score: str, weight: str | None = None
) -> DataFrame:
    return _count_labels(_filter_valid_scores(scored_df, score), by, score, weight)


def _count_labels(
    df: DataFrame, by: Sequence[str], score: str, weight: str | None = None
) -> DataFrame:
    row_weight = column(weight) if weight else lit(1)
    label = col(TRUE_LABEL).cast("int")
    return df.groupBy(*columns(by), column(score).alias(SCORE)).agg(
        F.sum(row_weight * label).alias("positives"),
        F.sum(row_weight * (1 - label)).alias("negatives"),
    )


def _group_key(by: Sequence[str]) -> Column:
    return to_json(struct(*columns(by), lit(0)))


def _with_totals(df: DataFrame, by: Sequence[str]) -> DataFrame:
    sums_df = df.groupBy(*columns(by)).agg(
        F.sum("positives").alias("tp_total"), F.sum("negatives").alias("fp_total")
    )
    totals_df = materialize(
        sums_df.select(_group_key(by).alias("_group"), "tp_total", "fp_total")
    )
    return lookup(
        df.withColumn("_group", _group_key(by)),
        totals_df,
        "_group",
        estimate_size_bytes(totals_df),
    )


def _exact_curve(
    scored_df: DataFrame, by: Sequence[str], score: str, weight: str | None = None
) -> DataFrame:
    measures = {"tp": col("positives"), "fp": col("negatives")}
    return running_totals(
        _score_points(scored_df, by, score, weight), by, [desc(SCORE)], measures
    )


def _binned_curve(
    scored_df: DataFrame, by: Sequence[str], score: str, bins: int
) -> DataFrame:
    """Build a curve binned at per-class score quantiles, so minority and majority classes get equal resolution."""
    df = _filter_valid_scores(scored_df, score).select(
        *columns(by), TRUE_LABEL, column(score).cast("double").alias(SCORE)
    )
    steps = max(bins // 2, 1)
    quantiles_df = quantile_arrays(
        df, SCORE, [step / steps for step in range(1, steps + 1)], [*by, TRUE_LABEL]
    )

    group_key = _group_key(by)
    cut_points = sort_array(flatten(collect_list("quantiles")))
    cuts_df = materialize(
        quantiles_df.groupBy(group_key.alias("_group")).agg(cut_points.alias("_cuts"))
    )
    joined_df = lookup(
        df.withColumn("_group", group_key),
        cuts_df,
        "_group",
        table_bytes=cuts_df.count() * 16 * steps,
    )

    # Each group has at most bins + 1 points after binning, so a regular window is sufficient.
    window = Window.partitionBy(*columns(by)).orderBy(desc(SCORE))
    points_df = _count_labels(_with_bin(joined_df, 2 * steps), by, "_bin")
    return points_df.withColumns(
        {"tp": F.sum("positives").over(window), "fp": F.sum("negatives").over(window)}
    )


def _with_bin(df: DataFrame, cut_count: int) -> DataFrame:
    """Add ``_bin``, the number of cut points in ``_cuts`` at or below the score, using binary search."""
    bin_idx, score = col("_bin"), col(SCORE)
    df = df.withColumn("_bin", lit(0))
    for power in reversed(range(cut_count.bit_length())):
        candidate = bin_idx + 2**power
        df = df.withColumn(
            "_bin",
            when(get("_cuts", candidate - 1) <= score, candidate).otherwise(bin_idx),
        )
    # A score frequent enough to match two cut points uses the empty bin between them, separate from higher scores.
    return df.withColumn(
        "_bin", when(get("_cuts", bin_idx - 2) == score, bin_idx - 1).otherwise(bin_idx)
    )
