"""Training data deduplicated into patterns with row counts, and partitioned for MLlib.

A pattern is a distinct combination of features and label. Categorical features repeat, so a table has far fewer
patterns than rows, and estimators that support weights iterate over the patterns only. Partitioning depends on the
patterns alone, not on the source layout or cluster size, so the same rows and seed produce the same model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from threading import RLock
from typing import Any

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, least, lit, sequence

from covercast.functions.columns import column
from covercast.operators.vectors import FEATURES
from covercast.sources.storage import materialize
from covercast.spec import LABEL

SLOTS = "slots"
WEIGHT = "row_weight"

# Rows needed to justify a task's overhead. Estimators that need unweighted rows cost much more per row.
FEWEST_ROWS_PER_TASK = 25_000
FEWEST_COSTLY_ROWS_PER_TASK = 16_000
# Up to this many tasks are used for parallelism. More are added only to limit partition size.
EAGER_TASKS = 8
MOST_ROWS_PER_TASK = 500_000
# A 150-tree forest caches up to 1 KB per row, so this is at most 0.5 GB.
CACHED_ROWS_PER_CORE = 500_000
# Estimators that support weights cache much less per pattern.
CACHED_PATTERNS_PER_CORE = 2_000_000
# Trees choose split thresholds from a sample of rows, which a few very large weights would skew.
HEAVIEST_TO_MEAN_WEIGHT = 8
LONGEST_RUN_OF_COPIES = 1_000
MOST_PIECES_PER_STEP = 50_000


class TrainingSet:
    """Training data stored as ``patterns``: a ``slots`` feature array, a 0/1 ``label`` and a count in ``row_weight``.

    Each layout is built lazily, cached, and shared by all fits across threads.
    """

    def __init__(self, patterns: DataFrame) -> None:
        self.patterns = patterns
        self._built: dict[str, Any] = {}
        self._locks: dict[str, RLock] = {}

    @classmethod
    def from_rows(
        cls, train: DataFrame, features: str = FEATURES, label: str = LABEL
    ) -> TrainingSet:
        """Build a training set from rows with a feature vector and a 0/1 label."""
        group_cols = [
            vector_to_array(column(features)).alias(SLOTS),
            column(label).cast("int").alias(LABEL),
        ]
        return cls(
            materialize(train.groupBy(*group_cols).agg(count("*").alias(WEIGHT)))
        )

    def only(self, places: Sequence[int]) -> TrainingSet:
        """Select the features at the given indices, merging patterns that become duplicates."""
        selected_features = array(
            *[expr(f"{SLOTS}[{index}]") for index in places]
        ).alias(SLOTS)
        return TrainingSet(
            self.patterns.groupBy(selected_features, LABEL).agg(
                F.sum(WEIGHT).alias(WEIGHT)
            )
        )

    @property
    def row_count(self) -> int:
        """The number of rows before deduplication."""
        return self._measures.rows or 0

    @property
    def pattern_count(self) -> int:
        """The number of distinct patterns."""
        return self._measures.patterns

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return self._measures.width or 0

    def require_rows(self) -> None:
        """Raise ``ValueError`` if the training set is empty."""
        if not self.row_count:
            raise ValueError("there are no training rows to learn from")

    def room_for_copies(self, weighted: bool) -> int:
        """Return how many copies of a layout the cluster can cache, at least one. Each running fit caches its own."""
        num_rows = self._measures.patterns if weighted else self.row_count
        rows_per_core = CACHED_PATTERNS_PER_CORE if weighted else CACHED_ROWS_PER_CORE
        return max(1, rows_per_core * self._cores // max(num_rows, 1))

    def fills_cache(self, weighted: bool) -> bool:
        """Return whether a layout is too large for the cluster to cache a second copy."""
        return self.room_for_copies(weighted) == 1

    @property
    def weighted(self) -> DataFrame:
        """The ``features, label, row_weight`` layout, for estimators that support weights."""

        def build() -> DataFrame:
            self.require_rows()
            max_weight = math.ceil(
                HEAVIEST_TO_MEAN_WEIGHT * self.row_count / self._measures.patterns
            )
            chunks_df = self._pieces(
                max_weight, self._tasks(self._measures.patterns, FEWEST_ROWS_PER_TASK)
            )
            return materialize(chunks_df.select(*self._mllib_columns(), WEIGHT))

        return self.once("weighted", build)

    @property
    def repeated(self) -> DataFrame:
        """One ``features, label`` row per original row, for estimators that ignore weights or resample rows."""

        def build() -> DataFrame:
            self.require_rows()
            chunks_df = self._pieces(
                LONGEST_RUN_OF_COPIES,
                self._tasks(self.row_count, FEWEST_COSTLY_ROWS_PER_TASK),
            )
            materialized_df = materialize(
                chunks_df.select(*self._mllib_columns(), WEIGHT)
            )
            return materialized_df.withColumn(
                WEIGHT, explode(sequence(lit(1), WEIGHT))
            ).drop(WEIGHT)

        return self.once("repeated", build)

    @property
    def variance_inflation(self) -> float:
        """The ratio of the variance MLlib computes on ``weighted`` to the sample variance of the original rows.

        MLlib uses reliability weights rather than frequency weights, which changes the denominator of the variance.
        """

        def build() -> float:
            sum_squared_weights = self.weighted.agg(F.sum(F.pow(WEIGHT, 2))).first()[0]
            denominator = self.row_count - sum_squared_weights / self.row_count
            return (self.row_count - 1) / denominator if denominator > 0 else 1.0

        return self.once("variance_inflation", build)

    def once(self, name: str, build: Callable[[], Any]) -> Any:
        """Return the value cached under ``name``, calling ``build`` to create it on first use."""
        with self._locks.setdefault(name, RLock()):
            if name not in self._built:
                self._built[name] = build()
            return self._built[name]

    @property
    def _cores(self) -> int:
        return self.patterns.sparkSession.sparkContext.defaultParallelism

    @property
    def _measures(self) -> Row:
        def build() -> Row:
            return self.patterns.agg(
                F.sum(WEIGHT).alias("rows"),
                count("*").alias("patterns"),
                F.max(WEIGHT).alias("heaviest"),
                F.max(F.size(SLOTS)).alias("width"),
            ).first()

        return self.once("measures", build)

    def _tasks(self, rows: int, min_rows_per_task: int) -> int:
        return max(
            min(math.ceil(rows / min_rows_per_task), EAGER_TASKS),
            math.ceil(rows / MOST_ROWS_PER_TASK),
        )

    def _pieces(self, max_weight: int, num_partitions: int) -> DataFrame:
        """Split patterns into chunks of at most ``max_weight`` rows, evenly partitioned and deterministically sorted.

        Very frequent patterns are split in several steps, with a shuffle after each, to avoid task skew.
        """
        chunk_sizes = [max_weight]
        while chunk_sizes[-1] * MOST_PIECES_PER_STEP < self._measures.heaviest:
            chunk_sizes.append(chunk_sizes[-1] * MOST_PIECES_PER_STEP)

        chunks_df = self.patterns.withColumn("start", lit(0))
        for size in reversed(chunk_sizes):
            exploded_df = chunks_df.withColumn(
                "step", explode(sequence(lit(0), col(WEIGHT) - 1, lit(size)))
            )
            chunks_df = exploded_df.select(
                SLOTS,
                LABEL,
                (col("start") + col("step")).alias("start"),
                least(col(WEIGHT) - col("step"), lit(size)).alias(WEIGHT),
            ).repartition(num_partitions, SLOTS, LABEL, "start")
        return chunks_df.sortWithinPartitions(SLOTS, LABEL, "start")

    def _mllib_columns(self) -> list[Column]:
        """Attach ML metadata, which saves two scans per fit and keeps the model binary when one class is missing."""
        return [
            array_to_vector(col(SLOTS)).alias(
                FEATURES, metadata={"ml_attr": {"num_attrs": self._measures.width}}
            ),
            col(LABEL)
            .cast("double")
            .alias(LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}),
        ]
