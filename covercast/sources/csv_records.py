"""Export and validate CSV files archived as a table of ``file_id, record_no, record_text``, with headers at record 0.

Known record boundaries make errors traceable to a specific record and prevent an unclosed quote from
corrupting subsequent records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    sequence,
    size,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType

from covercast.functions.columns import any_of, explode_records, column
from covercast.functions.numbers import try_parse, type_name, infer_type_index
from covercast.sources.csv_parts import QUOTED_BODY
from covercast.sources.storage import write_text
from covercast.sources.versions import write_table

RECORDS_PER_PART = 500_000

# Match a field and its trailing comma, anchored at the end of the previous match. Possessive quantifiers keep
# matching linear and avoid stack overflows on long records.
_QUOTED = f'"{QUOTED_BODY}"'
_NEXT_FIELD = rf'\G({_QUOTED}|[^",]*+),'
_NEXT_FIELD_OR_TEXT = rf"\G({_QUOTED}|[^,]*+),"


def export_records(
    archive: DataFrame, folder: str, header: str, verbatim: bool = False
) -> None:
    """Write the archive's records to a new folder as CSV files that each start with ``header``, without a shuffle.

    Multiline CSV is not splittable. Output files follow the archive's evenly sized partitions rather than the source
    files, so a very large filing can still be read in parallel. Unless ``verbatim`` is set, records are passed
    through ``quote_malformed_records`` first.
    """
    # The lower 33 bits of this ID are the zero-based row index within the partition.
    is_first_row = monotonically_increasing_id() % 2**33 == 0
    records = (
        _non_empty_records(archive)
        if verbatim
        else quote_malformed_records(_non_empty_records(archive), header)
    )
    _write_lines(records.select(_line(is_first_row, header)), folder, header)


def quote_malformed_records(records: DataFrame, header: str) -> DataFrame:
    """Quote fields that would break record boundaries or exceed the reader's column limit. No text is lost.

    Fields with a misplaced or unclosed quote, or an unquoted line break, are quoted as literal text. Fields beyond
    the header's column count are combined into one quoted field.
    """

    def quote(text: Column) -> Column:
        return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))

    def quote_if_malformed(field: Column) -> Column:
        return when(field.rlike(rf"\A{field_pattern}\z"), field).otherwise(quote(field))

    text = col("record_text")
    num_cols = header.count(",") + 1
    field_pattern = rf'(?:{_QUOTED}|[^",\r\n]*+)'
    fields = regexp_extract_all(concat(text, lit(",")), lit(_NEXT_FIELD_OR_TEXT))
    extra_fields = nullif(
        array_join(F.slice(fields, num_cols + 1, length(text)), ","), lit("")
    )
    requoted = concat_ws(
        ",",
        transform(F.slice(fields, 1, num_cols), quote_if_malformed),
        quote(extra_fields),
    )
    is_well_formed = text.rlike(
        rf"\A(?:{field_pattern},){{0,{num_cols - 1}}}+{field_pattern}\z"
    )
    return records.withColumn(
        "record_text", when(is_well_formed, text).otherwise(requoted)
    )


def restore_files(
    archive: DataFrame,
    folder: str,
    header: str,
    records_per_part: int = RECORDS_PER_PART,
) -> None:
    """Write CSV files like ``export_records``, but partitioned as ``file_id=N/part=M`` and in record order.

    Large files are split into parts to limit how much of one file a single task writes or later reads.
    """
    is_first_row = (
        row_number().over(Window.partitionBy("file_id", "part").orderBy("record_no"))
        == 1
    )
    records = quote_malformed_records(_non_empty_records(archive), header)
    parts = records.withColumn("part", floor(col("record_no") / records_per_part))
    lines = parts.select("file_id", "part", "record_no", _line(is_first_row, header))
    _write_lines(
        lines.sortWithinPartitions("file_id", "part", "record_no").drop("record_no"),
        folder,
        header,
    )


def restored_file_id(path: Column) -> Column:
    """Extract the source ``file_id`` from the path of a file written by ``restore_files``."""
    return regexp_extract(path, r"/file_id=(-?[0-9]+)/part=[0-9]+/[^/]+$", 1).try_cast(
        "bigint"
    )


def header_names(archive: DataFrame, schema: StructType) -> DataFrame:
    """Return the first file's header fields, with their original spelling, as ``position, column_name``."""
    header_df = archive.filter(col("record_no") == 0).agg(
        min_by("record_text", "file_id").alias("record_text")
    )
    positions = explode(sequence(lit(1), lit(len(schema)))).alias("position")
    fields_df = _split_fields(header_df, schema, []).select(positions, "_texts")
    return fields_df.select(
        "position", try_element_at("_texts", "position").alias("column_name")
    )


def check_types(archive: DataFrame, schema: StructType) -> DataFrame:
    """Report the inferred type and the number of mismatches with the declared type, per file and numeric column."""

    def build_column_stats(field: StructField) -> dict[str, Column]:
        raw_value = column(field.name)
        is_mismatch = column(f"_misfit_{field.name}")
        return {
            "column_name": lit(field.name),
            "inferred_type": type_name(F.max(infer_type_index(raw_value))),
            "value_count": count(raw_value),
            "misfit_count": count_if(is_mismatch),
            "first_misfit": F.min(when(is_mismatch, column("record_no"))),
        }

    numeric_fields = _numeric_fields(schema)
    records = _split_fields(
        _non_empty_records(archive), schema, [field.name for field in numeric_fields]
    )
    checked_df = records.withColumns(
        {f"_misfit_{field.name}": _is_type_mismatch(field) for field in numeric_fields}
    )
    return checked_df.groupBy("file_id").agg(
        explode_records(map(build_column_stats, numeric_fields))
    )


def validate_records(
    archive: DataFrame, schema: StructType, root: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid records as typed rows and quarantine invalid records with their first validation error.

    Both are written in one pass, to the ``outcome=sound`` and ``outcome=quarantine`` partitions of a new version at
    ``root``, so they always belong to the same run. Returns the valid rows and the quarantined records.
    """
    text = col("record_text")
    reason = (
        when(text == "", "empty")
        .when(array_join("_fields", ",") != text, "bad_quotes")
        .when(size("_fields") < len(schema), "too_few_fields")
        .when(size("_fields") > len(schema), "too_many_fields")
        .when(
            any_of(_is_type_mismatch(field) for field in _numeric_fields(schema)),
            "bad_number",
        )
    )
    checked_df = _split_fields(
        archive.filter(col("record_no") > 0), schema, schema.names
    ).withColumn("reason", reason)

    is_valid = col("reason").isNull()
    typed_cols = [
        when(is_valid, try_parse(column(field.name), field.dataType)).alias(field.name)
        for field in schema
    ]
    output_df = checked_df.select(
        "file_id",
        "record_no",
        *typed_cols,
        "reason",
        when(~is_valid, text).alias("record_text"),
        when(is_valid, "sound").otherwise("quarantine").alias("outcome"),
    )
    stored_df = write_table(output_df, root, partition_by=["outcome"])
    return (
        stored_df.filter(col("outcome") == "sound").select(
            "file_id", "record_no", *map(column, schema.names)
        ),
        stored_df.filter(col("outcome") == "quarantine").select(
            "file_id", "record_no", "reason", "record_text"
        ),
    )


def _non_empty_records(archive: DataFrame) -> DataFrame:
    return archive.filter((col("record_no") > 0) & (col("record_text") != ""))


def _line(is_first_row: Column, header: str) -> Column:
    return concat(when(is_first_row, header + "\n").otherwise(""), "record_text").alias(
        "line"
    )


def _write_lines(lines: DataFrame, folder: str, header: str) -> None:
    """Write one file per task and partition (the columns before ``line``), plus a header-only file for empty input."""
    lines.write.partitionBy(*lines.columns[:-1]).option("maxRecordsPerFile", 0).text(
        folder
    )
    write_text(lines.sparkSession, f"{folder}/header.txt", header + "\n")


def _split_fields(
    records: DataFrame, schema: StructType, column_names: Sequence[str]
) -> DataFrame:
    """Add the raw ``_fields`` up to the first misplaced quote, their unquoted ``_texts``, and the requested columns."""

    def unquote(raw: Column) -> Column:
        unescaped = replace(substring(raw, 2, length(raw) - 2), lit('""'), lit('"'))
        return when(
            ~raw.isin("", '""'), when(raw.startswith('"'), unescaped).otherwise(raw)
        )

    fields = regexp_extract_all(concat("record_text", lit(",")), lit(_NEXT_FIELD))
    return (
        records.withColumn("_fields", fields)
        .withColumn("_texts", transform("_fields", unquote))
        .withColumns(
            {name: get("_texts", schema.names.index(name)) for name in column_names}
        )
    )


def _numeric_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, NumericType)]


def _is_type_mismatch(field: StructField) -> Column:
    raw_value = column(field.name)
    return raw_value.isNotNull() & try_parse(raw_value, field.dataType).isNull()
