"""Read CSV files with an explicit or inferred schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace
from pyspark.sql.types import DataType, StringType, StructField, StructType

from covercast.functions.columns import explode_records, column
from covercast.functions.numbers import try_parse, type_name, infer_type_index
from covercast.operators.lookup import lookup, estimate_size_bytes
from covercast.sources.csv_parts import (
    split_into_parts,
    source_file_of_part,
    field_count_upper_bound,
)

# RFC 4180: quotes inside a quoted field are doubled, and quoted fields may span multiple lines.
# charToEscapeQuoteEscaping would default to NUL, which strips NUL characters from quoted fields.
STANDARD_QUOTING = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
}
SOURCE_FILE = "source_file"
LARGEST_FILE_BYTES = 1024**3
# Reader options that affect record boundaries. If any is set, Spark reads the files without preprocessing.
_OTHER_DIALECTS = {
    "quote",
    "escape",
    "multiline",
    "linesep",
    "comment",
    "encoding",
    "unescapedquotehandling",
}

Paths = str | Sequence[str]


def text_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as string."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def apply_types(text: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the schema's types. Unparseable values become null; no rows are dropped."""
    return text.withColumns(
        {field.name: try_parse(column(field.name), field.dataType) for field in schema}
    )


def scan_text(
    spark: SparkSession,
    path: Paths,
    header: bool = True,
    sep: str = ",",
    schema: StructType | None = None,
    with_source: bool = False,
    **options,
) -> DataFrame:
    """Read all CSV files under a path as string columns, named by ``schema`` if given, otherwise by the header.

    ``with_source`` adds each row's file path as ``source_file``. Multiline CSV is not splittable, so files larger
    than ``LARGEST_FILE_BYTES`` are first rewritten as parts that yield the same rows. Spark's reader also needs an
    upper bound on fields per record. Unless ``maxColumns`` is set, it is computed by counting separators.
    """
    listing_options = {"recursiveFileLookup": "true", **options}
    csv_options = {**STANDARD_QUOTING, "sep": sep, **listing_options}
    is_standard_dialect = _OTHER_DIALECTS.isdisjoint(map(str.lower, options))
    lines = spark.read.options(**listing_options).text(path, lineSep="\n")
    if is_standard_dialect and "maxColumns" not in options:
        csv_options["maxColumns"] = (
            max(field_count_upper_bound(lines, sep), len(schema or ())) + 1
        )

    df = spark.read.options(**csv_options).csv(
        path, schema=text_schema(schema) if schema else None, header=header
    )
    file_path = col("_metadata.file_path")
    is_oversized = col("_metadata.file_size") > LARGEST_FILE_BYTES
    source_cols = {SOURCE_FILE: file_path} if with_source else {}
    if not is_standard_dialect or lines.filter(is_oversized).isEmpty():
        return df.withColumns(source_cols)

    folder, files = split_into_parts(lines.filter(is_oversized), header, sep)
    parts = spark.read.options(**csv_options).csv(
        folder, schema=df.schema, header=True, pathGlobFilter="*"
    )
    if with_source:
        files = files.toDF("_file", SOURCE_FILE)
        parts = lookup(
            parts.withColumn("_file", source_file_of_part(file_path)),
            files,
            "_file",
            estimate_size_bytes(files),
        )
    return (
        df.filter(~is_oversized)
        .withColumns(source_cols)
        .unionByName(parts.drop("_file"))
    )


def scan_csv(
    spark: SparkSession,
    path: Paths,
    header: bool = True,
    sep: str = ",",
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Read CSV files of any size into a typed DataFrame, preserving quoted separators, quotes and line breaks.

    Fields map to ``schema`` by position: missing and empty fields are null, extra fields are ignored, and whitespace
    is preserved. Without a schema, type inference costs an extra pass. ``options`` are forwarded to ``scan_text``.
    """
    raw_df = scan_text(spark, path, header, sep, schema, **options)
    return apply_types(raw_df, schema or to_schema(infer_types(raw_df)))


def scan_csv_by_line(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read CSV files with Spark's default parsing: one row per physical line, backslash escapes, lenient inference.

    This misparses doubled quotes and quoted line breaks. Use it to reconcile with results produced by those defaults.
    """
    return spark.read.options(
        **{"header": True, "inferSchema": True, "recursiveFileLookup": True, **options}
    ).csv(path)


def stream_files(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream the ``path`` of each file that lands in a folder, glob-escaped for ``scan_csv``.

    Reading each micro-batch with ``scan_csv`` instead of a streaming CSV reader allows oversized files to be split.
    """
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    files = reader.load(folder, "binaryFile", recursiveFileLookup="true", **options)
    return files.select(regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0").alias("path"))


def infer_schema(spark: SparkSession, path: str, **options) -> DataFrame:
    """Report the name and inferred type of each CSV column, based on a full scan."""
    return infer_types(scan_text(spark, path, **options))


def infer_types(text: DataFrame) -> DataFrame:
    """Infer the narrowest type (int, bigint, double or string) that fits each column's values, in a single pass.

    Returns ``position, column_name, data_type, nullable``.
    """
    return type_report(text.agg(*type_inference_aggregates(text.columns)))


def type_inference_aggregates(column_names: Sequence[str]) -> list[Column]:
    """Build the aggregates used by ``infer_types``. Pass them to ``DataFrame.observe`` to avoid an extra scan."""
    return [F.max(infer_type_index(column(name))).alias(name) for name in column_names]


def type_report(widest: DataFrame) -> DataFrame:
    """Build the ``infer_types`` report from the single-row result of ``type_inference_aggregates``."""
    type_indices = widest.select(
        explode_records(
            {"position": lit(position), "column_name": lit(name), "width": column(name)}
            for position, name in enumerate(widest.columns, start=1)
        )
    )
    return type_indices.select(
        "position",
        "column_name",
        type_name(col("width")).alias("data_type"),
        lit(True).alias("nullable"),
    )


def to_schema(inferred_types: DataFrame) -> StructType:
    """Convert an ``infer_types`` report to a ``StructType``."""
    rows = sorted(inferred_types.collect())
    return StructType(
        [StructField(row.column_name, DataType.fromDDL(row.data_type)) for row in rows]
    )
