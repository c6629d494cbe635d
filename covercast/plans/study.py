"""End-to-end pipeline from raw CSV files to a comparison of six tuned benefit coverage classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructField, StructType

from covercast.functions.columns import quote_identifier, snake_case
from covercast.learning.campaign import train_families, winners_table
from covercast.learning.evaluation import evaluate_models
from covercast.learning.experiment import build_cv_experiment
from covercast.learning.explain import feature_importance
from covercast.learning.families import (
    MODEL_FAMILIES,
    ModelFamily,
    gradient_boosted_trees,
)
from covercast.learning.parallel import PARALLELISM, parallel_map
from covercast.learning.tuning import EXACT, RocAucMetric
from covercast.operators.cleaning import prepare
from covercast.operators.comparison import MODEL, comparison_table
from covercast.operators.profiling import (
    describe_columns,
    distinct_counts,
    null_counters,
    null_profile,
)
from covercast.operators.splitting import (
    assign_splits,
    class_balance,
    is_test,
    is_train,
)
from covercast.plans.ingestion import EXPORTED, export_csv_archive
from covercast.plans.tables import (
    COVERAGE,
    CSV_FIELDS,
    BENEFIT_LINE_SCHEMA,
    STUDY_COLUMNS,
)
from covercast.session import create_observation_session
from covercast.sources.csv_files import (
    apply_types,
    scan_text,
    type_report,
    type_inference_aggregates,
)
from covercast.sources.storage import scratch_folder, create_small_table
from covercast.sources.versions import (
    has_version,
    latest_version,
    read_manifest,
    read_table,
    write_table,
)
from covercast.spec import LABEL

# Small report tables written to the study's output folder, in suggested reading order.
REPORTS = (
    "schema",
    "nulls_read",
    "nulls_left",
    "summary",
    "categories",
    "row_counts",
    "winners",
    "confusion",
    "comparison",
    "importances",
)


def coverage_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full study on the archived CSV filings and compare the six tuned model families on the test set."""
    return run_study(
        spark,
        export_csv_archive(spark, data_dir),
        output or scratch_folder(spark, "study"),
        **EXPORTED,
    )


def run_study(
    spark: SparkSession,
    path: str,
    output: str,
    families: Sequence[ModelFamily] = tuple(MODEL_FAMILIES.values()),
    parallelism: int = PARALLELISM,
    measure: RocAucMetric = EXACT,
    **dialect,
) -> DataFrame:
    """Load, clean, profile and split the CSV data at ``path``, then tune, evaluate and compare the model families.

    Returns one row per family. Under ``output``, writes the ``REPORTS`` tables, the split rows to ``prepared``, each
    trial's AUC to ``trials``, the scored test rows to ``predictions`` and each family's best model to ``models``.
    Rerunning on the same data reuses the saved split and resumes the previous run. ``dialect`` accepts ``sep``,
    ``header`` and the other ``scan_text`` options.
    """
    split_df = _load(spark, path, output, dialect)
    row_counts = _profile(split_df, output)

    experiment = build_cv_experiment(split_df.filter(is_train()), COVERAGE)
    best_by_family = train_families(experiment, families, output, parallelism, measure)
    metrics_df = evaluate_models(
        [best.model for best in best_by_family.values()],
        split_df.filter(is_test()),
        output,
    )

    results_df = winners_table(experiment, best_by_family.values()).join(
        metrics_df, MODEL
    )
    write_table(
        comparison_table(results_df, list(best_by_family)), f"{output}/comparison"
    )
    if gradient_boosted_trees.name in best_by_family:
        write_table(
            feature_importance(
                spark, best_by_family[gradient_boosted_trees.name].model
            ),
            f"{output}/importances",
        )
    return results_df.select(
        MODEL,
        "candidates",
        lit(row_counts["train"] + row_counts["test"])
        .cast("bigint")
        .alias("prepared_rows"),
        "train_rows",
        lit(row_counts["test"]).cast("bigint").alias("test_rows"),
        *metrics_df.drop(MODEL).columns,
    )


def _load(spark: SparkSession, path: str, output: str, dialect: dict) -> DataFrame:
    """Parse the files once and save the cleaned rows with their random split, so every step uses the same split.

    Columns are resolved by header name, or by position if there is no header. Inferred types are reported, but the
    study columns are cast to their declared types, since one non-numeric year would otherwise make the whole column
    a string.
    """
    positional_schema = StructType(
        [StructField(name, data_type) for name, data_type in CSV_FIELDS.items()]
    )
    schema = None if dialect.get("header", True) else positional_schema
    raw_df = scan_text(
        create_observation_session(spark), path, schema=schema, **dialect
    )
    prepared_path = f"{output}/prepared"
    type_obs = Observation()
    null_obs = Observation()
    checksum_obs = Observation()
    renamed_df = raw_df.observe(
        type_obs, *type_inference_aggregates(raw_df.columns)
    ).toDF(*map(snake_case, raw_df.columns))
    typed_df = apply_types(
        renamed_df, StructType([BENEFIT_LINE_SCHEMA[name] for name in STUDY_COLUMNS])
    )
    prepared_df = prepare(
        typed_df.observe(null_obs, *null_counters(STUDY_COLUMNS)), COVERAGE
    ).observe(checksum_obs, _checksum())

    # A random split depends on partitioning, which varies by cluster, so reuse the saved split unless the data changed.
    stored_checksum = (
        read_manifest(spark, latest_version(spark, prepared_path)).get("digest")
        if has_version(spark, prepared_path)
        else None
    )
    if stored_checksum:
        prepared_df.write.save(format="noop", mode="append")
    if not stored_checksum or stored_checksum != checksum_obs.get["digest"]:
        write_table(
            assign_splits(prepared_df), prepared_path, notes=lambda: checksum_obs.get
        )

    for name, observation, build_report in (
        ("schema", type_obs, type_report),
        ("nulls_read", null_obs, lambda df: df),
    ):
        metrics_df = create_small_table(
            spark,
            [observation.get],
            ", ".join(f"{quote_identifier(field)} bigint" for field in observation.get),
        )
        write_table(build_report(metrics_df), f"{output}/{name}")
    return read_table(spark, prepared_path)


def _checksum() -> Column:
    """Return an aggregate expression for an order-independent checksum of the prepared rows."""
    return (
        F.sum(xxhash64(*COVERAGE.columns, LABEL).cast("decimal(38, 0)"))
        .cast("string")
        .alias("digest")
    )


def _profile(rows: DataFrame, output: str) -> dict[str, int]:
    """Write profiling reports for the cleaned rows and return the row count of each subset."""
    spark = rows.sparkSession
    prepared_df = rows.drop("split", "fold")
    reports = {
        "nulls_left": null_profile(prepared_df),
        "summary": describe_columns(prepared_df),
        "categories": distinct_counts(prepared_df, COVERAGE.text_columns),
        "row_counts": class_balance(rows),
    }
    parallel_map(
        spark, lambda name: write_table(reports[name], f"{output}/{name}"), reports
    )
    return {
        row.subset: row.row_count
        for row in read_table(spark, f"{output}/row_counts").collect()
    }
