"""Audit reports that expose silent data loss and distortion caused by cleaning and encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    when,
)

from covercast.functions.columns import column
from covercast.functions.numbers import parse_plain_decimal
from covercast.functions.text import is_blank_or_word
from covercast.operators.cleaning import (
    binarize_label,
    fill_constants,
    is_present,
    get_labelled_rows,
    prepare,
)
from covercast.operators.profiling import (
    distinct_counts,
    aggregate_per_column,
    value_counts,
)
from covercast.operators.projection import melt
from covercast.operators.splitting import is_test, is_train
from covercast.operators.vectors import MAX_CATEGORIES
from covercast.sources.storage import create_small_table
from covercast.spec import LABEL, TableSpec


def label_audit(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Report each raw target value, its ``row_count`` and whether it is dropped, positive or negative.

    ``suspect`` flags negatives that match a blank or the positive value when padding and case are ignored.
    """
    target = column(spec.target)
    outcome = (
        when(~is_present(df, spec.target, spec.blanks), "dropped")
        .when(target == spec.positive, "positive")
        .otherwise("negative")
    )
    is_suspect = (F.col("outcome") == "negative") & is_blank_or_word(
        target, str(spec.positive)
    )
    target_counts_df = df.groupBy(target).agg(count("*").alias("row_count"))
    return target_counts_df.withColumn("outcome", outcome).withColumn(
        "suspect", is_suspect
    )


def audit_imputation(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Report each text column's null count and its fill value, maximum and mode with their counts, over labelled rows."""
    fill_values_df = create_small_table(
        df.sparkSession,
        (
            {"column_name": col, "fill_value": spec.fills[col]}
            for col in spec.text_columns
        ),
        "column_name string, fill_value string",
    )
    value = F.col("value")
    row_count = F.col("row_count")
    counts_df = value_counts(get_labelled_rows(df, spec), spec.text_columns).join(
        broadcast(fill_values_df), "column_name"
    )
    # Add a placeholder row per column so every column appears in the report, even for empty input.
    counts_df = counts_df.unionByName(fill_values_df, allowMissingColumns=True)
    return counts_df.groupBy("column_name").agg(
        _total(row_count, value.isNull()).alias("null_count"),
        F.max("fill_value").alias("fill_value"),
        _total(row_count, value == F.col("fill_value")).alias("fill_count"),
        F.max(value).alias("max_value"),
        coalesce(max_by(row_count, value), lit(0)).alias("max_count"),
        min_by(value, when(value.isNotNull(), struct(-row_count, value))).alias(
            "mode_value"
        ),
        coalesce(F.max(when(value.isNotNull(), row_count)), lit(0)).alias("mode_count"),
    )


def audit_cleaning_by_group(
    df: DataFrame, spec: TableSpec, group_col: str
) -> DataFrame:
    """For each raw value of ``group_col``, count the dropped rows and the feature values imputed in the remaining rows."""
    null_count = sum(column(name).isNull().cast("int") for name in spec.features)
    filled_count = F.col("_filled")
    fill_counts_df = df.select(
        column(group_col),
        when(is_present(df, spec.target, spec.blanks), null_count).alias("_filled"),
    )
    return fill_counts_df.groupBy(column(group_col)).agg(
        count("*").alias("row_count"),
        count_if(filled_count.isNull()).alias("dropped_rows"),
        count_if(filled_count > 0).alias("filled_rows"),
        _total(filled_count, filled_count > 0).alias("filled_values"),
        (count_if(filled_count == 0) / count("*")).alias("intact_share"),
    )


def profile_cleaning(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile each prepared column: null count and maximum before cleaning; count, cardinality and statistics after.

    ``df`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    cols = [*spec.columns, LABEL]
    has_target = is_present(df, spec.target, spec.blanks)
    raw_names = {col: spec.target if col == LABEL else f"_raw_{col}" for col in cols}
    with_raw_df = df.withColumns({raw_names[col]: column(col) for col in spec.columns})
    cleaned_df = binarize_label(
        fill_constants(with_raw_df, spec.fills), spec.target, spec.positive
    )
    masked_df = cleaned_df.withColumns(
        {col: when(has_target, column(col)) for col in cols}
    ).withColumns(
        {
            f"_number_{col}": (
                parse_plain_decimal(column(col))
                if col in spec.text_columns
                else column(col)
            )
            for col in cols
        }
    )

    def build_aggregations(col: str) -> dict[str, Column]:
        raw_max = (
            lit(None)
            if col == LABEL
            else F.max(when(has_target, column(raw_names[col])))
        )
        return {
            "nulls_read": count_if(isnull(column(raw_names[col]))),
            "max_unfilled": raw_max.cast("string"),
            "nulls_left": count_if(has_target) - count(column(col)),
            "value_count": count(column(col)),
            "min_value": F.min(column(col)).cast("string"),
            "max_value": F.max(column(col)).cast("string"),
            "mean": avg(column(f"_number_{col}")),
            "stddev": stddev_samp(column(f"_number_{col}")),
        }

    # Compute distinct counts separately: combined with string min/max, they make Spark sort every row once per column.
    report_df = aggregate_per_column(masked_df, cols, build_aggregations).join(
        distinct_counts(prepare(df, spec), cols), "column_name"
    )
    return report_df.select(
        *report_df.columns[:5], "distinct_count", *report_df.columns[5:-1]
    )


def compute_positive_rates(
    prepared_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, ``positives`` and ``positive_rate`` for each ``feature`` and ``value``."""
    melted_df = melt(prepared_df, features, keep=[LABEL], name="feature")
    counts_df = melted_df.groupBy("feature", "value").agg(
        count("*").alias("row_count"), F.sum(LABEL).alias("positives")
    )
    return counts_df.withColumn(
        "positive_rate", F.col("positives") / F.col("row_count")
    )


def unseen_value_audit(
    split_df: DataFrame, features: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """For each feature, count the test values unseen in training and the test rows dropped by skipping those values."""
    counts_df = (
        melt(split_df, features, keep=["split"], name="feature")
        .groupBy("feature", "value")
        .agg(
            count_if(is_train()).alias("train_rows"),
            count_if(is_test()).alias("test_rows"),
        )
    )
    all_features_df = create_small_table(
        split_df.sparkSession,
        ({"feature": name} for name in features),
        "feature string",
    )
    train_cardinality = count_if(F.col("train_rows") > 0)
    is_unseen = F.col("train_rows") == 0
    report_df = (
        counts_df.unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            train_cardinality.alias("known_values"),
            (train_cardinality <= max_categories).alias("recoded"),
            count_if(is_unseen).alias("unseen_values"),
            _total(F.col("test_rows"), is_unseen).alias("unseen_rows"),
        )
    )
    return report_df.withColumn(
        "dropped_rows", when(F.col("recoded"), F.col("unseen_rows")).otherwise(0)
    )


def _total(amount: Column, condition: Column) -> Column:
    return F.sum(when(condition & amount.isNotNull(), amount).otherwise(0))
