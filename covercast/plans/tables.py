"""Schemas and readers for the benefit tables, and the study's target and feature definitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from covercast.functions.columns import snake_case
from covercast.functions.text import contains_word
from covercast.operators.cleaning import prepare
from covercast.operators.splitting import assign_splits, get_training_rows
from covercast.spec import TableSpec


def _schema(fields: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(snake_case(name), data_type) for name, data_type in fields.items()]
    )


ROW_ID = "row_id"
FILING_ID = "filing_id"
FILED_AT = "filed_at"
# The latest filing for a benefit line takes precedence, with ties broken by the highest filing ID.
FILING_ORDER = (FILED_AT, FILING_ID)

# Benefit line fields, named and ordered as in the CSV header.
CSV_FIELDS = {
    "BusinessYear": IntegerType(),
    "StateCode": StringType(),
    "IssuerId": LongType(),
    "SourceName": StringType(),
    "PlanId": StringType(),
    "BenefitName": StringType(),
    "Copay": StringType(),
    "Coinsurance": DoubleType(),
    "IsEHB": StringType(),
    "IsCovered": StringType(),
    "QuantLimitOnSvc": StringType(),
    "LimitQty": IntegerType(),
    "Exclusions": StringType(),
    "EHBVarReason": StringType(),
    "Explanation": StringType(),
}
CSV_HEADER = ",".join(CSV_FIELDS)
BENEFIT_LINE_SCHEMA = _schema(CSV_FIELDS)

SCHEMAS = {
    "benefits": _schema({ROW_ID: LongType(), **CSV_FIELDS}),
    "benefit_csv": _schema(
        {"file_id": LongType(), "record_no": LongType(), "record_text": StringType()}
    ),
    "benefit_feed": _schema(
        {
            FILING_ID: LongType(),
            ROW_ID: LongType(),
            FILED_AT: TimestampNTZType(),
            **CSV_FIELDS,
        }
    ),
    "score_log": _schema(
        {
            "case_id": LongType(),
            "model_name": StringType(),
            "scored_at": TimestampNTZType(),
            "issuer_id": LongType(),
            "raw_score": DoubleType(),
            "score": DoubleType(),
            "prediction": DoubleType(),
            "true_label": IntegerType(),
        }
    ),
}

# The target, the seven features in vector order, and the null fill value for each selected column.
COVERAGE = TableSpec(
    target="is_covered",
    positive="Covered",
    features=(
        "state_code",
        "business_year",
        "issuer_id",
        "source_name",
        "is_ehb",
        "quant_limit_on_svc",
        "ehb_var_reason",
    ),
    fills={
        "business_year": 0,
        "state_code": "",
        "issuer_id": 0,
        "source_name": "",
        "is_ehb": "Yes",
        "quant_limit_on_svc": "Yes",
        "exclusions": "in vitro fertilization and artificial insemination",
        "ehb_var_reason": "Using Alternate Benchmark",
    },
)
STUDY_COLUMNS = (*COVERAGE.columns, COVERAGE.target)
NUMERIC_COLUMNS = ("business_year", "issuer_id", "limit_qty", "coinsurance")
# String columns that are often null and are filled with a real category instead of the empty string.
SPARSE_COLUMNS = ("is_ehb", "quant_limit_on_svc", "exclusions", "ehb_var_reason")

# Cap the micro-batch size so that a backlog is committed incrementally. Raise maxFileAge because the default skips
# files modified over a week before the newest one, which could drop late-arriving copies.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 1024**3, "maxFileAge": "36500d"}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the Parquet file or directory ``<data_dir>/<table>.parquet``."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(**FILE_STREAM_OPTIONS)
    # A literal streaming source path must be a directory, so use a glob to also match a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def read_rows_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, labelled benefit rows with their ``split`` and ``fold`` assignments."""
    return assign_splits(
        prepare(read(spark, data_dir, "benefits"), COVERAGE, [ROW_ID]), ROW_ID
    )


def read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training subset of ``read_rows_with_splits``."""
    return get_training_rows(
        prepare(read(spark, data_dir, "benefits"), COVERAGE, [ROW_ID]), ROW_ID
    )


def filings(spark: SparkSession, data_dir: str, cols: Sequence[str]) -> DataFrame:
    """Return deduplicated feed filings with ``filing_id`` and the given columns. Redeliveries are exact duplicates."""
    return read(spark, data_dir, "benefit_feed").select(FILING_ID, *cols).distinct()


def to_feed_schema(benefits_df: DataFrame) -> DataFrame:
    """Add the feed's filing columns to benefit rows as nulls, so that any real filing supersedes them."""
    null_filing_cols = {
        name: lit(None).cast(SCHEMAS["benefit_feed"][name].dataType)
        for name in FILING_ORDER
    }
    return benefits_df.withColumns(null_filing_cols)


def is_dental() -> Column:
    """Match benefit names containing the whole word 'dental', ignoring case. 'Accidental' does not match."""
    return contains_word(col("benefit_name"), "dental")
