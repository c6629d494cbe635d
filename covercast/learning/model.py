"""Training, persistence and scoring for a classifier bundled with its preprocessing."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from covercast.functions.columns import columns, alias_columns
from covercast.learning.experiment import DataSplit
from covercast.learning.families import (
    MODEL_FAMILIES,
    Classifier,
    ModelFamily,
    FitScheduler,
    Hyperparameters,
)
from covercast.learning.parallel import parallel_map
from covercast.operators.cleaning import fill_constants
from covercast.operators.comparison import MODEL, RAW_SCORE
from covercast.operators.confusion import PREDICTION, SCORE
from covercast.operators.encoding import Encoding
from covercast.operators.vectors import Unseen, assemble_vector
from covercast.sources.versions import latest_version, new_version, read_manifest
from covercast.spec import TableSpec

RAW_PREDICTION = "rawPrediction"
PROBABILITY = "probability"


@dataclass(frozen=True)
class Model:
    """A fitted classifier of family ``name``, with the hyperparameters, fill values and encoding used to train it."""

    name: str
    settings: Hyperparameters
    spec: TableSpec
    encoding: Encoding
    classifier: Classifier


def train(
    split: DataSplit, family: ModelFamily, settings: Hyperparameters | None = None
) -> Model:
    """Train one model on a split's training set, with ``settings`` overriding the family's defaults."""
    classifier = family.fit(split.training, settings)
    return Model(
        family.name,
        {**family.defaults, **(settings or {})},
        split.spec,
        split.encoding,
        classifier,
    )


def train_default_models(
    split: DataSplit, families: Collection[ModelFamily]
) -> list[Model]:
    """Train one untuned model per family, running fits concurrently as cluster capacity allows."""
    scheduler = FitScheduler(split.training, families)

    def train_family(family: ModelFamily) -> Model:
        with scheduler.turn(family):
            return train(split, family)

    return parallel_map(
        split.held_out.sparkSession, train_family, families, scheduler.fits
    )


def save_model(spark: SparkSession, model: Model, root: str, **metadata: Any) -> str:
    """Save a model as the next version at ``root`` and return its folder. ``metadata`` is added to its manifest."""
    with new_version(spark, root) as version:
        model.encoding.save(spark, f"{version.folder}/encoding")
        model.classifier.save(f"{version.folder}/classifier")
        version.manifest.update(
            metadata,
            family=model.name,
            settings=dict(model.settings),
            spec=asdict(model.spec),
        )
    return version.folder


def promote(spark: SparkSession, model_folder: str, root: str, **metadata: Any) -> None:
    """Atomically mark a model saved by ``save_model`` as the active model at ``root``."""
    with new_version(spark, root) as version:
        version.manifest.update(metadata, model_folder=model_folder)


def load_model(spark: SparkSession, root: str) -> Model:
    """Load the model most recently saved or promoted at ``root``."""
    latest_folder = latest_version(spark, root)
    folder = read_manifest(spark, latest_folder).get("model_folder", latest_folder)
    manifest = read_manifest(spark, folder)
    return Model(
        manifest["family"],
        manifest["settings"],
        TableSpec.from_dict(manifest["spec"]),
        Encoding.load(spark, f"{folder}/encoding"),
        MODEL_FAMILIES[manifest["family"]].model_class.load(f"{folder}/classifier"),
    )


def featurize(
    df: DataFrame, spec: TableSpec, encoding: Encoding, unseen: Unseen = "keep"
) -> DataFrame:
    """Fill missing values and add ``has_unseen`` and the ``features`` vector."""
    encoded_df = encoding.transform(fill_constants(df, spec.feature_fills), unseen)
    return assemble_vector(encoded_df, encoding.outputs).drop(*encoding.outputs)


def score(model: Model, df: DataFrame, unseen: Unseen = "keep") -> DataFrame:
    """Featurize raw rows and add MLlib's ``rawPrediction``, ``prediction`` and, if available, ``probability``.

    No shuffle is needed unless a vocabulary is too large to broadcast. Also supports streaming DataFrames.
    """
    return model.classifier.transform(featurize(df, model.spec, model.encoding, unseen))


def extract_raw_scores(scored_df: DataFrame) -> DataFrame:
    """Replace the vector columns added by ``score`` with scalar columns.

    ``raw_negative`` and ``raw_score`` are the raw scores of the two classes. ``probability`` is the class 1
    probability, or null if the model has none. ``score`` ranks rows: the probability if available, else the raw score.
    """
    return scored_df.withColumns(_scalar_scores(scored_df)).drop(RAW_PREDICTION)


def train_and_predict(
    split: DataSplit, family: ModelFamily, df: DataFrame
) -> DataFrame:
    """Fill missing values and add an untuned model's ``probability`` and ``prediction``, keeping every row.

    An empty training set gives no evidence for either label, so every row gets probability 0.5 and prediction 0.
    """
    if not split.training.row_count:
        default_scores = {PROBABILITY: lit(0.5), PREDICTION: lit(0)}
        return fill_constants(df, split.spec.feature_fills).withColumns(default_scores)
    return extract_raw_scores(score(train(split, family), df)).select(
        *columns(df.columns), PROBABILITY, PREDICTION
    )


def _with_scores(
    features_df: DataFrame, classifier: Classifier, output_col: str
) -> DataFrame:
    """Add the ``extract_raw_scores`` columns as one struct, so multiple classifiers can score a row in one scan."""
    scored_df = classifier.transform(features_df)
    return scored_df.select(
        *columns(features_df.columns),
        struct(*alias_columns(_scalar_scores(scored_df))).alias(output_col),
    )


def score_all(
    models: Sequence[Model],
    df: DataFrame,
    keep_cols: Sequence[str],
    unseen: Unseen = "keep",
) -> DataFrame:
    """Score rows with several models from the same split in a single scan.

    Return one row per scored row and model, with ``keep_cols``, ``model_name`` and the ``extract_raw_scores`` columns.
    """
    if any(
        (model.spec, model.encoding) != (models[0].spec, models[0].encoding)
        for model in models
    ):
        raise ValueError("the models must share their spec and encoding")
    scored_df = featurize(df, models[0].spec, models[0].encoding, unseen)
    score_structs = []
    for index, model in enumerate(models):
        scored_df = _with_scores(scored_df, model.classifier, f"_scores_{index}")
        score_structs.append(
            struct(lit(model.name).alias(MODEL), col(f"_scores_{index}.*"))
        )
    return scored_df.select(*columns(keep_cols), inline(array(*score_structs)))


def _scalar_scores(scored_df: DataFrame) -> dict[str, Column]:
    raw_scores = vector_to_array(col(RAW_PREDICTION))
    probability = (
        vector_to_array(col(PROBABILITY))[1]
        if PROBABILITY in scored_df.columns
        else None
    )
    return {
        "raw_negative": raw_scores[0],
        RAW_SCORE: raw_scores[1],
        PROBABILITY: lit(None).cast("double") if probability is None else probability,
        SCORE: raw_scores[1] if probability is None else probability,
        PREDICTION: col(PREDICTION).cast("int"),
    }
