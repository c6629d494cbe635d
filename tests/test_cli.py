"""End-to-end tests for the CLI and the study pipeline."""

import csv
from dataclasses import replace

import pytest

from covercast import cli
from covercast.learning.families import MODEL_FAMILIES
from covercast.plans import ingestion_sql, profiles_sql, study
from covercast.plans.ingestion import export_csv_archive
from covercast.plans.tables import CSV_FIELDS
from covercast.sources.versions import read_appended, read_table, versions
from tests.support import assert_matches_sql, pairwise_auc, fetch_sql_rows


@pytest.fixture(scope="module")
def files(spark, sample_dir):
    return export_csv_archive(spark, sample_dir)


def test_study_prints_all_reports_and_saved_model_scores_filings(
    spark, sample_dir, files, tmp_path, capsys
):
    cli.main(["study", "--input", files, "--output", str(tmp_path), "--quick"])
    assert set(study.REPORTS) <= set(capsys.readouterr().out.splitlines())

    prepared_df = read_table(spark, f"{tmp_path}/prepared")
    assert_matches_sql(
        prepared_df.drop("split", "fold"), sample_dir, ingestion_sql.PREPARE_CSV
    )
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/schema"), sample_dir, ingestion_sql.INFER_SCHEMA
    )

    comparison = (
        read_table(spark, f"{tmp_path}/comparison").toPandas().set_index("metric")
    )
    predictions = read_table(spark, f"{tmp_path}/predictions").toPandas()
    assert (
        comparison.shape == (7, 6)
        and comparison.loc["Computation Time (min)"].is_unique
    )
    for model_name, group in predictions.groupby("model_name"):
        assert (
            0.70
            < comparison[model_name]["ROC"]
            == pytest.approx(pairwise_auc(group.true_label, group.score))
        )
        assert comparison[model_name]["Accuracy"] == pytest.approx(
            (group.prediction == group.true_label).mean()
        )

    cli.main(
        [
            "score",
            "--data",
            sample_dir,
            "--model",
            f"{tmp_path}/models/fm",
            "--output",
            f"{tmp_path}/new",
        ]
    )
    [(filing_count,)] = fetch_sql_rows(
        sample_dir, "SELECT count(DISTINCT filing_id) FROM benefit_feed"
    )
    assert (
        read_table(spark, f"{tmp_path}/new/predictions")
        .where("probability BETWEEN 0 AND 1")
        .count()
        == filing_count
    )


def test_study_resolves_columns_by_name_and_tolerates_non_numeric_value(
    spark, small_dir, tmp_path
):
    records = [
        list(record) for record in fetch_sql_rows(small_dir, ingestion_sql.SCAN_CSV)
    ]
    records[0][0] = "unknown"
    with open(tmp_path / "reordered.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [[*reversed(record), "Remark"] for record in [CSV_FIELDS, *records]]
        )

    family = replace(MODEL_FAMILIES["dt"], grid=dict(max_depth=(1, 2)))
    [row] = study.run_study(
        spark, str(tmp_path / "reordered.csv"), str(tmp_path / "output"), [family]
    ).collect()
    assert (row.model_name, row.candidates) == ("dt", 2)
    assert (
        row.prepared_rows
        == row.train_rows + row.test_rows
        == len(fetch_sql_rows(small_dir, ingestion_sql.PREPARE_CSV))
    )
    assert 0 < row.tp + row.fp + row.tn + row.fn <= row.test_rows


def test_study_parses_input_files_once(spark, small_dir, tmp_path, monkeypatch):
    parsed_row_count = spark.sparkContext.accumulator(0)
    original_scan_text = study.scan_text

    def count_rows(batches):
        for batch in batches:
            parsed_row_count.add(len(batch))
            yield batch

    def counting_scan(*args, **kwargs):
        text_df = original_scan_text(*args, **kwargs)
        return text_df.mapInArrow(count_rows, text_df.schema)

    monkeypatch.setattr(study, "scan_text", counting_scan)
    study.run_study(
        spark,
        export_csv_archive(spark, small_dir),
        str(tmp_path),
        [MODEL_FAMILIES["dt"].untuned()],
    )
    assert parsed_row_count.value == len(
        fetch_sql_rows(small_dir, ingestion_sql.SCAN_CSV)
    )


@pytest.mark.parametrize(
    "command, read", [("prepare", read_table), ("load", read_appended)]
)
def test_ingestion_commands_are_idempotent(
    spark, sample_dir, files, tmp_path, command, read
):
    for _ in range(2):
        cli.main([command, "--input", files, "--output", str(tmp_path)])
    assert_matches_sql(
        read(spark, f"{tmp_path}/prepared"), sample_dir, ingestion_sql.PREPARE_CSV
    )


def test_listed_job_runs_by_name(spark, small_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "label_audit" in capsys.readouterr().out.split()
    cli.main(["run", "label_audit", "--data", small_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/result"), small_dir, profiles_sql.LABEL_AUDIT
    )
