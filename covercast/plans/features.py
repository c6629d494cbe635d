"""Jobs that fit category encodings and scalers on the benefit table, and apply them to it and to new filings."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from covercast.learning import pipeline
from covercast.operators import audits, vectors, vocabulary
from covercast.operators.cleaning import fill_constants, prepare
from covercast.operators.encoding import (
    HAS_UNSEEN,
    Encoding,
    encode_out_of_fold,
    fit_encoding,
)
from covercast.operators.splitting import FOLDS, is_test, is_train
from covercast.operators.upsert import upsert
from covercast.plans.preparation import prepare_benefits
from covercast.plans.tables import (
    COVERAGE,
    FILING_ID,
    FILING_ORDER,
    NUMERIC_COLUMNS,
    ROW_ID,
    STUDY_COLUMNS,
    filings,
    read_rows_with_splits,
    read,
    read_training_rows,
    to_feed_schema,
)
from covercast.sources.storage import scratch_folder, stage
from covercast.sources.versions import latest_version, new_version
from covercast.spec import LABEL

ENCODED = tuple(f"f_{name}" for name in COVERAGE.features)
ZEROS = dict.fromkeys(NUMERIC_COLUMNS, 0)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a frequency-ordered vocabulary for each prepared text column, including the free-text exclusions."""
    return vocabulary.fit_vocabulary(
        prepare_benefits(spark, data_dir), COVERAGE.text_columns
    )


def refresh_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of a saved model's category codes would change if they were refitted after upserting the feed."""
    required_cols = [ROW_ID, *FILING_ORDER, *STUDY_COLUMNS]
    benefits_df = to_feed_schema(read(spark, data_dir, "benefits")).select(
        required_cols
    )
    merged_df = upsert(
        benefits_df,
        read(spark, data_dir, "benefit_feed").select(required_cols),
        ROW_ID,
        FILING_ORDER,
    )
    old_df = prepare(benefits_df, COVERAGE)
    new_df = prepare(merged_df, COVERAGE)
    return vocabulary.compare_vocabularies(old_df, new_df, COVERAGE.text_columns)


def index_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each filing's raw text with the benefit table's codes; unseen values get the out-of-vocabulary code."""
    codebooks = vocabulary.fit_code_books(
        prepare_benefits(spark, data_dir), COVERAGE.text_columns
    )
    indexed_df = vocabulary.index_strings(
        filings(spark, data_dir, COVERAGE.text_columns), codebooks
    )
    return indexed_df.drop(*COVERAGE.text_columns)


def index_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the filings' numeric columns that are categorical in the benefit table, filling missing values with 0."""
    benefits_df = fill_constants(read(spark, data_dir, "benefits"), ZEROS)
    filings_df = fill_constants(filings(spark, data_dir, NUMERIC_COLUMNS), ZEROS)
    return vectors.index_vector(filings_df, NUMERIC_COLUMNS, fit_on=benefits_df).drop(
        *NUMERIC_COLUMNS
    )


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each filing's numeric columns by their ranges in the benefit table."""
    filings_df = filings(spark, data_dir, NUMERIC_COLUMNS)
    benefits_df = read(spark, data_dir, "benefits")
    return vectors.scale_min_max(filings_df, NUMERIC_COLUMNS, fit_on=benefits_df).drop(
        *NUMERIC_COLUMNS
    )


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each benefit row's zero-filled numeric columns into a vector and return one row per element."""
    assembled_df = vectors.assemble_vector(
        fill_constants(read(spark, data_dir, "benefits"), ZEROS), NUMERIC_COLUMNS
    )
    return assembled_df.select(
        ROW_ID,
        posexplode(vector_to_array(col(vectors.FEATURES))).alias("slot", "value"),
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the seven features of all labelled rows, using an encoding fitted on the training set.

    Test rows with a category not seen in training are dropped; ``unseen_value_audit`` reports on those.
    """
    df = read_rows_with_splits(spark, data_dir)
    encoding = fit_encoding(df.filter(is_train()), COVERAGE.features)
    return encoding.transform(df, unseen="skip").select(
        ROW_ID, "split", LABEL, *ENCODED
    )


def encode_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build out-of-fold features for cross-validation, fitting each fold's encoding on the other two folds."""
    train_df = stage(
        read_training_rows(spark, data_dir).select(
            ROW_ID, "fold", LABEL, *COVERAGE.features
        )
    )
    return encode_out_of_fold(train_df, COVERAGE.features, FOLDS).select(
        ROW_ID, "fold", LABEL, *ENCODED
    )


def encode_new_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the training set's encoding to ``output/encoding`` and apply it to every filing, flagging unseen values."""
    encoding_dir = f"{output or scratch_folder(spark, 'encoding')}/encoding"
    with new_version(spark, encoding_dir) as pending_version:
        fit_encoding(read_training_rows(spark, data_dir), COVERAGE.features).save(
            spark, pending_version.folder
        )

    encoding = Encoding.load(spark, latest_version(spark, encoding_dir))
    filings_df = fill_constants(
        filings(spark, data_dir, [ROW_ID, *COVERAGE.features]), COVERAGE.feature_fills
    )
    return encoding.transform(filings_df).select(
        FILING_ID, ROW_ID, HAS_UNSEEN, *ENCODED
    )


def feature_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoding as an MLlib pipeline and return features for all test rows, even those with unseen values."""
    df = read_rows_with_splits(spark, data_dir)
    model = pipeline.build_feature_pipeline(COVERAGE).fit(df.filter(is_train()))
    encoded_df = model.transform(df.filter(is_test())).withColumn(
        "slots", vector_to_array(col(vectors.FEATURES))
    )
    feature_cols = [col("slots")[idx].alias(name) for idx, name in enumerate(ENCODED)]
    return encoded_df.select(ROW_ID, LABEL, HAS_UNSEEN, *feature_cols)


def unseen_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features have test values not seen in training, and how many test rows are dropped as a result."""
    return audits.unseen_value_audit(
        read_rows_with_splits(spark, data_dir), COVERAGE.features
    )
