"""Imputation and feature encoding as a ``pyspark.ml`` stage, for use with MLlib pipelines and tuners."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from covercast.learning.model import featurize
from covercast.operators.cleaning import fill_constants
from covercast.operators.encoding import Encoding, fit_encoding
from covercast.operators.vectors import Unseen
from covercast.spec import TableSpec


def build_feature_pipeline(
    spec: TableSpec, classifier: Estimator | None = None, unseen: Unseen = "keep"
) -> Pipeline:
    """Build a pipeline that encodes the spec's raw columns as a ``features`` vector, with an optional classifier."""
    return Pipeline(
        stages=[FeatureEncoder(spec, unseen), *([classifier] if classifier else [])]
    )


class _EncoderPersistenceMixin(MLReadable, MLWritable):
    def write(self) -> MLWriter:
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _EncoderReader(cls)


class FeatureEncoder(Estimator, _EncoderPersistenceMixin):
    """Fits the encoding of a spec's features in one scan. It is saved and loaded with its unfitted pipeline."""

    def __init__(self, spec: TableSpec, unseen: Unseen = "keep") -> None:
        super().__init__()
        self.spec, self.unseen = spec, unseen

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        filled_df = fill_constants(dataset, self.spec.feature_fills)
        return FeatureEncoderModel(
            self.spec, fit_encoding(filled_df, self.spec.features), self.unseen
        )


class FeatureEncoderModel(Model, _EncoderPersistenceMixin):
    """Fills missing values and adds ``has_unseen`` and ``features``. It is saved and loaded with its pipeline."""

    def __init__(self, spec: TableSpec, encoding: Encoding, unseen: Unseen) -> None:
        super().__init__()
        self.spec = spec
        self.encoding = encoding
        self.unseen = unseen

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return featurize(dataset, self.spec, self.encoding, self.unseen)


class _EncoderWriter(MLWriter):
    def __init__(self, stage: FeatureEncoder | FeatureEncoderModel) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        metadata = {"spec": asdict(self.stage.spec), "unseen": self.stage.unseen}
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, extraMetadata=metadata
        )
        if isinstance(self.stage, FeatureEncoderModel):
            self.stage.encoding.save(self.sparkSession, f"{path}/encoding")


class _EncoderReader(MLReader):
    def __init__(self, kind: type) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> FeatureEncoder | FeatureEncoderModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        spec = TableSpec.from_dict(metadata["spec"])
        if self.kind is FeatureEncoder:
            return FeatureEncoder(spec, metadata["unseen"])
        return FeatureEncoderModel(
            spec,
            Encoding.load(self.sparkSession, f"{path}/encoding"),
            metadata["unseen"],
        )
