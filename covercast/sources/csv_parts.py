"""Analyze and split CSV files in parallel using their physical lines.

A multiline CSV reader must start at the beginning of a file. However, whether a line ends inside quotes depends only
on its content and initial quote state. Each block of lines is therefore summarized for both initial states, and the
summaries are chained to locate each block's first record. Files must use standard quoting, an ASCII-compatible
encoding, and LF or CRLF line endings.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    first,
    last,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    size,
    struct,
    when,
)

from covercast.sources.storage import scratch_folder, stage

LINES_PER_PART = 1_000_000
LINES_PER_TALLY = 4096
FILE = "file"
QUOTED_BODY = '[^"]*+(?:""[^"]*+)*+'


def field_count_upper_bound(lines: DataFrame, sep: str) -> int:
    """Return an upper bound on fields per record. ``lines`` holds the CSV files read as plain text.

    Every line of a record except the last ends inside a quoted field. Separators on such lines are summed per chunk
    of lines. A record overlaps at most two chunks that contain a definite record boundary.
    """
    value = col("value")
    separator_bytes = octet_length(value) - octet_length(replace(value, lit(sep)))
    has_lone_quote = value.contains('"') & ~value.rlike(rf"\A{QUOTED_BODY}\z")
    may_continue = when(
        has_lone_quote,
        _ends_in_quotes(value, sep) | _ends_in_quotes(_prepend_quote(value), sep),
    )
    chunk_id = expr(f"monotonically_increasing_id() div {LINES_PER_TALLY}")
    line_cols = {
        FILE: col("_metadata.file_path"),
        "stretch": chunk_id,
        "seps": separator_bytes,
        "open": may_continue,
    }
    chunk_stats = (
        lines.withColumns(line_cols)
        .groupBy(FILE, "stretch")
        .agg(
            F.max("seps").alias("widest"),
            F.sum(when(col("open"), col("seps")).otherwise(0)).alias("carried"),
            count_if(~col("open")).alias("ends"),
        )
    )
    inner_seps = F.sum(when(col("ends") == 0, col("carried")).otherwise(0))
    per_file = chunk_stats.groupBy(FILE).agg(
        (F.max("widest") + 2 * F.max("carried") + inner_seps + 1).alias("fields")
    )
    return per_file.agg(F.max("fields")).first()[0] or 1


def split_into_parts(lines: DataFrame, header: bool, sep: str) -> tuple[str, DataFrame]:
    """Split CSV files, read as plain text ``lines``, at record boundaries into parts of roughly one block each.

    Every part starts with a header line to skip. Returns the new output folder and a DataFrame that maps each
    ``file`` key (see ``source_file_of_part``) to its ``source`` path.
    """
    # Block boundaries depend on the cluster size at read time, so stage the lines to give both passes the same blocks.
    numbered_lines = lines.select(
        col("_metadata.file_path").alias("source"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("line"),
        "value",
    )
    # A compressed file is read as a single block, so subdivide long blocks.
    block = struct("offset", expr(f"line div {LINES_PER_PART}").alias("stretch"))
    staged_lines = stage(numbered_lines).withColumns(
        {FILE: md5("source"), "block": block}
    )

    record_starts = stage(_record_starts(staged_lines, sep))
    part = when(col("line") >= col("first_record"), col("first_record")).otherwise(
        col("earlier_record")
    )
    part_lines = (
        staged_lines.drop("source")
        .join(record_starts, [FILE, "block"])
        .withColumn("part", part)
    )

    # The reader detects the line ending from the first line, so a part's header must use that of its source file.
    needs_header = (col("line") == col("part")) & ~(
        lit(header) & col("earlier_record").isNull()
    )
    folder = scratch_folder(lines.sparkSession, "csv-parts")
    (
        part_lines.withColumn(
            "value", concat_ws("\n", when(needs_header, col("stand_in")), "value")
        )
        .repartition(FILE, "part")
        .sortWithinPartitions(FILE, "part", "block", "line")
        .select(FILE, "part", "value")
        .write.partitionBy(FILE, "part")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    return folder, record_starts.select(FILE, "source").distinct()


def source_file_of_part(path: Column) -> Column:
    """Extract the source file key from the path of a part written by ``split_into_parts``."""
    return regexp_extract(path, rf"/{FILE}=(\w+)/part=\d+/[^/]+$", 1)


def _ends_in_quotes(line: Column, sep: str) -> Column:
    """Check whether a record's first line ends inside quotes. As in Spark, only a field's leading quote opens them."""
    escaped_sep = re.escape(sep)
    text_pattern = (
        f"[^{escaped_sep}]*+" if len(sep) == 1 else f"(?s:(?!{escaped_sep}).)*+"
    )
    return line.rlike(
        rf'\A(?:(?:"{QUOTED_BODY}"|(?!")){text_pattern}{escaped_sep})*+"{QUOTED_BODY}\z'
    )


def _prepend_quote(line: Column) -> Column:
    return concat(lit('"'), line)


def _record_starts(lines: DataFrame, sep: str) -> DataFrame:
    """Find each block's ``first_record`` line, if any, and the latest one from preceding blocks (``earlier_record``).

    A line or block either resets the quote state to a known value, or propagates its initial state, possibly toggled.
    The state at any point is therefore the last reset state with all subsequent toggles applied.
    """
    value, line = col("value"), col("line")
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    states = {
        "from_outside": _ends_in_quotes(value, sep),
        "from_inside": _ends_in_quotes(_prepend_quote(value), sep),
    }
    state_reset = when(
        from_outside == from_inside,
        struct(line, from_outside.cast("int").alias("state")),
    )
    blocks = lines.withColumns(states).groupBy(FILE, "source", "block")
    summaries = blocks.agg(
        F.min(line).alias("first_line"),
        F.max(line).alias("last_line"),
        F.min(when(~from_inside, line)).alias("closing_line"),
        F.max(state_reset).alias("settled"),
        collect_list(when(from_outside & ~from_inside, line)).alias("flipping"),
        min_by(when(value.endswith("\r"), "part\r").otherwise("part"), line).alias(
            "stand_in"
        ),
    )

    running_window = (
        Window.partitionBy(FILE)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    block_toggles = size(
        F.filter(
            "flipping", lambda line_id: line_id > coalesce("settled.line", lit(-1))
        )
    )
    toggle_counts = summaries.withColumn("own_flips", block_toggles).drop("flipping")
    toggle_counts = toggle_counts.withColumn(
        "flips", coalesce(F.sum("own_flips").over(preceding_window), lit(0))
    )
    last_reset = last(col("settled.state") + col("flips"), ignorenulls=True).over(
        preceding_window
    )
    starts_inside = (coalesce(last_reset, lit(0)) + col("flips")) % 2 == 1
    next_record = when(col("closing_line") < col("last_line"), col("closing_line") + 1)
    starts = toggle_counts.withColumn(
        "first_record", when(starts_inside, next_record).otherwise(col("first_line"))
    )
    return starts.select(
        FILE,
        "source",
        "block",
        "first_record",
        last("first_record", ignorenulls=True)
        .over(preceding_window)
        .alias("earlier_record"),
        first("stand_in").over(running_window).alias("stand_in"),
    )
