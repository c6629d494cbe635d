"""Score the same rows with many candidate models in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, LinearSVCModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    expr,
    posexplode,
    struct,
    try_divide,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from covercast.functions.columns import column
from covercast.learning.families import Classifier
from covercast.learning.training_set import SLOTS, WEIGHT
from covercast.operators.comparison import RAW_SCORE
from covercast.operators.confusion import SCORE
from covercast.operators.score_runs import PLACE
from covercast.operators.vectors import FEATURES
from covercast.sources.storage import stage
from covercast.spec import LABEL, TRUE_LABEL

SCORES_TYPE = ArrayType(
    StructType().add(SCORE, DoubleType()).add(RAW_SCORE, DoubleType())
)


@dataclass(frozen=True)
class Scorer:
    """An expression giving a ``score`` and ``raw_score`` per candidate. It may reference columns added by ``model``."""

    scores: Column
    model: Classifier | None = None


def apply_scorers(patterns_df: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Return one row per pattern and candidate: ``slots, true_label, row_weight``, its ``place`` index, both scores."""
    exploded_scores = posexplode(arrays_zip(SCORE, RAW_SCORE)).alias(PLACE, "_scores")
    scored_df = score_arrays(patterns_df, scorers).select(
        SLOTS, TRUE_LABEL, WEIGHT, exploded_scores
    )
    return scored_df.select(SLOTS, TRUE_LABEL, WEIGHT, PLACE, "_scores.*")


def score_arrays(patterns_df: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Return one row per pattern: ``slots, true_label, row_weight``, and both scores as arrays indexed by candidate."""
    df = patterns_df.withColumn(FEATURES, array_to_vector(col(SLOTS)))
    models = [scorer.model for scorer in scorers if scorer.model]
    for model in models:
        df = model.transform(df)
    scores = concat(*[scorer.scores for scorer in scorers]).alias("_scores")
    df = df.select(SLOTS, column(LABEL).alias(TRUE_LABEL), WEIGHT, scores)
    if models:
        # Truncate the lineage, or every downstream task would receive and deserialize all the models with the plan.
        df = stage(df)
    return df.select(
        SLOTS, TRUE_LABEL, WEIGHT, f"_scores.{SCORE}", f"_scores.{RAW_SCORE}"
    )


def forest_scorer(forest: Classifier) -> Scorer:
    """Build a scorer for MLlib's probability and votes. Mutates ``forest`` to output only its raw prediction."""
    votes = vector_to_array(col(forest.uid))
    scores = array(
        struct(
            try_divide(votes[1], votes[0] + votes[1]).alias(SCORE),
            votes[1].alias(RAW_SCORE),
        )
    )
    return Scorer(
        scores,
        forest.setRawPredictionCol(forest.uid)
        .setProbabilityCol("")
        .setPredictionCol(""),
    )


def formula_scorer(
    classifier: Classifier, places: Sequence[int] | None = None
) -> Scorer:
    """Build a SQL scorer for the margin and, if available, probability of a linear model or factorization machine.

    ``places`` holds the indices of the features the model was trained on, and defaults to all features.
    """

    def build_terms(coefficients: Iterable[float]) -> list[str]:
        return [
            f"{SLOTS}[{index}] * double('{weight}')"
            for index, weight in zip(feature_indices, coefficients)
        ]

    is_fm = isinstance(classifier, FMClassificationModel)
    weights = (classifier.linear if is_fm else classifier.coefficients).toArray()
    feature_indices = places or range(len(weights))
    # Sending one SQL string is much faster than making a JVM call per term.
    margin_sql = " + ".join(
        [f"double('{classifier.intercept}')", *build_terms(weights)]
    )
    for terms in map(build_terms, classifier.factors.toArray().T if is_fm else ()):
        margin_sql += f" + (pow({' + '.join(terms)}, 2) - {' - '.join(f'pow({term}, 2)' for term in terms)}) / 2"
    score_sql = (
        "margin" if isinstance(classifier, LinearSVCModel) else "1 / (1 + exp(-margin))"
    )
    return Scorer(
        expr(
            f"transform(array({margin_sql}), margin -> struct({score_sql} AS {SCORE}, margin AS {RAW_SCORE}))"
        )
    )
