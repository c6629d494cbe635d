"""Tests for CSV reading, validation and versioned storage. All records, including malformed ones, are synthetic."""

import gzip
import logging
import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, count_if, length
from pyspark.sql.types import StructType

from covercast.learning.families import decision_tree
from covercast.plans import ingestion, ingestion_sql, streams, study
from covercast.plans.tables import BENEFIT_LINE_SCHEMA, read
from covercast.sources import csv_files, csv_parts, csv_records
from covercast.sources.storage import exists, shared_folder
from covercast.sources.versions import (
    BUNDLES,
    compact_appended,
    create_table_if_not_exists,
    new_version,
    read_appended,
    read_table,
    versions,
    write_version_if_absent,
    write_table,
)
from tests import made_up
from tests.support import assert_matches_sql, assert_same_rows, settings, fetch_sql_rows


def write_csv_file(folder: Path, text: str) -> str:
    (folder / "data.csv").write_bytes(text.encode())
    return str(folder / "data.csv")


def test_scan_preserves_whitespace_and_quoted_content(spark, tmp_path):
    path = write_csv_file(
        tmp_path, 'a,b,c,d,e,f.g\n,"", ,  ,"p, q","say ""hi""\nand\\"\n'
    )
    assert csv_files.scan_csv(spark, path).collect() == [
        (None, None, " ", "  ", "p, q", 'say "hi"\nand\\')
    ]


def test_scan_supports_custom_delimiter_and_crlf(spark, tmp_path):
    path = write_csv_file(tmp_path, "1;x\r\n2.5;y\r\n")
    schema = StructType.fromDDL("n int, t string")
    assert csv_files.scan_csv(
        spark, path, header=False, sep=";", schema=schema
    ).collect() == [(1, "x"), (None, "y")]


def test_single_value_widens_inferred_column_type(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "small,big,fraction,word,none\n1,1,1,1,\n-2,2147483648,1e3,1d,\n"
    )
    expected_types = ["int", "bigint", "double", "string", "string"]
    assert [
        row.data_type for row in csv_files.infer_schema(spark, path).collect()
    ] == expected_types
    assert [
        data_type for _, data_type in csv_files.scan_csv(spark, path).dtypes
    ] == expected_types


def test_scan_by_line_returns_one_row_per_physical_line(spark, small_dir):
    lines_sql = "SELECT unnest(string_split(record_text, chr(10))) AS line FROM benefit_csv WHERE record_no > 0"
    [(expected,)] = fetch_sql_rows(
        small_dir,
        f"SELECT count(*) FROM ({lines_sql}) WHERE trim(line, ' ' || chr(9)) <> ''",
    )
    by_line_df = ingestion.scan_csv_by_line(spark, small_dir)
    assert by_line_df.columns == BENEFIT_LINE_SCHEMA.names
    assert (
        len(by_line_df.collect())
        == expected
        > ingestion.scan_csv(spark, small_dir).count()
    )


def test_restoring_large_files_in_parts_preserves_rows(spark, odd_dir, tmp_path):
    folder = tmp_path / "files"
    csv_records.restore_files(
        read(spark, odd_dir, "benefit_csv"),
        str(folder),
        made_up.HEADER,
        records_per_part=40,
    )
    assert len(list(folder.glob("file_id=9/*/*.txt"))) == 7
    assert_matches_sql(
        csv_files.scan_csv(spark, str(folder), schema=BENEFIT_LINE_SCHEMA),
        odd_dir,
        ingestion_sql.SCAN_CSV,
    )


@pytest.mark.parametrize(
    "name, sep, line_end, header",
    [
        ("big.csv", ",", "\n", True),
        ("big.csv", ";", "\r\n", False),
        ("big.csv.gz", "|", "\r\n", True),
    ],
)
def test_split_file_scan_matches_unsplit_scan(
    spark, tmp_path, monkeypatch, name, sep, line_end, header
):
    rng = random.Random(5)
    texts = [
        *(text for text in made_up.EDGE_CASE_STRINGS if len(text) < 200),
        'many "quoted"\nlines\n' * 400,
        "cr\r\nlf",
    ]
    unescaped_fields = [
        '5" pipe',
        'a""b',
        ' "padded',
        '"closed"early',
        '"closed" late"r',
        "plain",
    ]
    fields = [
        *('"' + text.replace('"', '""') + '"' for text in texts),
        *unescaped_fields * 3,
    ]
    records = [
        sep.join([str(record_id), *rng.choices(fields, k=2)])
        for record_id in range(300)
    ]
    content = line_end.join([sep.join(["id", "a", "b"]), *records, ""]).encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    (tmp_path / "small.csv").write_text(f"id{sep}a{sep}b\n-1{sep}x{sep}y\n")

    def scan():
        return csv_files.scan_text(spark, str(tmp_path), header, sep, with_source=True)

    unsplit_df = scan()
    monkeypatch.setattr(csv_files, "LARGEST_FILE_BYTES", 1000)
    monkeypatch.setattr(csv_parts, "LINES_PER_PART", 500)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "6000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        split_df = scan()
    assert (
        unsplit_df.count() == 301 + 2 * (not header)
        and split_df.columns == unsplit_df.columns
    )
    assert_same_rows(split_df.collect(), unsplit_df.collect())
    part_files = [path for path in split_df.inputFiles() if "/part=" in path]
    assert (
        len(part_files) > 8
        and len({path.split("/part=")[0] for path in part_files}) == 1
    )


def test_large_landed_file_is_loaded_in_parts_with_original_source_name(
    spark, odd_dir, tmp_path, monkeypatch
):
    records = [
        row["record_text"]
        for row in made_up.generate_edge_case_tables()["benefit_csv"]
        if row["record_no"]
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "all[1].csv").write_bytes(
        "\n".join([made_up.HEADER, *records, ""]).encode()
    )
    monkeypatch.setattr(csv_files, "LARGEST_FILE_BYTES", 1000)
    monkeypatch.setattr(csv_parts, "LINES_PER_PART", 100)
    [report] = streams.load_landed_files(
        spark, f"{tmp_path}/landing", f"{tmp_path}/output"
    ).collect()
    assert report.source_file.endswith("/landing/all%5B1%5D.csv")
    assert_matches_sql(
        read_appended(spark, f"{tmp_path}/output/prepared"),
        odd_dir,
        ingestion_sql.PREPARE_CSV,
    )


def test_scan_handles_very_wide_records(spark, tmp_path):
    wide_record = "1,2" + "," * 15_000 + '"over\nlines"' + ",x" * 15_000
    assert csv_files.scan_csv(
        spark, write_csv_file(tmp_path, f"a,b\n{wide_record}\n3,4\n")
    ).collect() == [(1, 2), (3, 4)]


def test_field_count_bound_covers_widest_record_without_growing_with_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_parts, "LINES_PER_TALLY", 4)
    wide_record = ",".join(['"two\nlines"'] * 50)
    lines_df = spark.read.text(
        write_csv_file(tmp_path, '1,"","two\nlines",4\n' * 5000 + f"{wide_record}\n")
    )
    assert 50 <= csv_parts.field_count_upper_bound(lines_df, ",") < 100


@pytest.mark.parametrize("archive_files", [1, 4])
def test_malformed_records_do_not_affect_valid_records(spark, tmp_path, archive_files):
    def make_valid_record(issuer_id):
        return f'2024,QA,{issuer_id},PAPER,p,"Dental, basic",0,0.5,Yes,{"Not " * (issuer_id % 2)}Covered,No,n/a,,,'

    malformed = [
        '2024,"unclosed',
        '2024,5" pipe,"x',
        "2024,bare\nbreak",
        "2024" + ",x" * 8 + "," * 21_000,
    ]
    files = {
        1: [made_up.HEADER, *malformed, *map(make_valid_record, range(50))],
        2: [made_up.HEADER, *map(make_valid_record, range(50, 100))],
    }
    rows = [
        dict(file_id=n, record_no=i, record_text=text)
        for n in files
        for i, text in enumerate(files[n])
    ]
    for part in range(archive_files):
        made_up.append_parquet_file(tmp_path, "benefit_csv", rows[part::archive_files])
    data_dir = str(tmp_path)

    scanned_rows = ingestion.scan_csv(spark, data_dir).collect()
    assert sorted(
        row.issuer_id for row in scanned_rows if row.state_code == "QA"
    ) == list(range(100))
    malformed_state_codes = sorted(
        row.state_code for row in scanned_rows if not row.is_covered
    )
    assert malformed_state_codes == ['"unclosed', '5" pipe', "bare\nbreak", "x"]
    assert (
        ingestion.prepare_csv(spark, data_dir).count()
        == ingestion.split_random(spark, data_dir).count()
        == 100
    )
    assert (
        ingestion.infer_schema(spark, data_dir)
        .filter("position = 12")
        .first()
        .data_type
        == "string"
    )
    assert {
        row.value_count for row in ingestion.profile_csv(spark, data_dir).collect()
    } == {100}
    assert sorted(streams.stream_csv_load(spark, data_dir).collect()) == [
        (1, 54, 4, 25, 25),
        (2, 50, 0, 25, 25),
    ]
    export_dir = ingestion.export_csv_archive(spark, data_dir)
    families = [decision_tree.untuned()]
    assert (
        study.run_study(
            spark, export_dir, f"{tmp_path}/study", families, **ingestion.EXPORTED
        )
        .first()
        .prepared_rows
        == 100
    )


def test_scan_by_line_uses_backslash_as_escape_character(spark, tmp_path):
    records = [
        {"file_id": 1, "record_no": 1, "record_text": '2024,"say \\"hi\\", twice",7'}
    ]
    [row] = ingestion.scan_csv_by_line(
        spark, made_up.write_tables(tmp_path, benefit_csv=records)
    ).collect()
    assert row[:3] == (2024, 'say "hi", twice', 7)


def test_validation_quarantines_with_first_failure_reason_and_stores_valid_records(
    spark, tmp_path
):
    commas = "," * 14
    reasons = {
        "": "empty",
        '"open' + commas: "bad_quotes",
        'a"b' + commas: "bad_quotes",
        '"a"b': "bad_quotes",
        ' "a"' + commas: "bad_quotes",
        commas + '"x"\n': "bad_quotes",
        " ": "too_few_fields",
        '"' + commas + '"': "too_few_fields",
        "x" + commas * 3000: "too_many_fields",
        " 2024" + commas: "bad_number",
        '"2024\n"' + commas: "bad_number",
        ",,9223372036854775808" + commas[2:]: "bad_number",
        ",,,,,,,NaN" + commas[7:]: "bad_number",
        ",a\nb,x" + commas[2:]: "bad_number",
        ",a\rb,x" + commas[2:]: "bad_number",
        "," + chr(0xFFFF) + ",x" + commas[2:]: "bad_number",
        ",\0,x" + commas[2:]: "bad_number",
        '"+2024",two\nlines,7' + commas[2:]: None,
        commas + '"' + '""' * 50_000 + '"': None,
    }
    records = [
        {"file_id": 1, "record_no": i, "record_text": text}
        for i, text in enumerate(reasons, start=1)
    ]
    archive_df = read(
        spark, made_up.write_tables(tmp_path, benefit_csv=records), "benefit_csv"
    )

    valid_df, quarantine_df = csv_records.validate_records(
        archive_df, BENEFIT_LINE_SCHEMA, f"{tmp_path}/validated"
    )
    assert {row.record_text: row.reason for row in quarantine_df.collect()} == {
        k: v for k, v in reasons.items() if v
    }
    stored_rows = valid_df.select(
        "business_year", "state_code", "issuer_id", length("explanation")
    ).collect()
    assert_same_rows(
        stored_rows, [(2024, "two\nlines", 7, None), (None, None, None, 50_000)]
    )


def test_prepare_rerun_overwrites_table_and_logs_null_label_count(
    spark, odd_dir, small_dir, tmp_path, caplog
):
    ingestion.prepare_csv(spark, small_dir, str(tmp_path))
    with caplog.at_level(logging.INFO, "covercast"):
        ingestion.prepare_csv(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/prepared"), odd_dir, ingestion_sql.PREPARE_CSV
    )
    [(null_count,)] = fetch_sql_rows(
        odd_dir,
        f"SELECT count(*) FROM ({ingestion_sql.SCAN_CSV}) WHERE is_covered IS NULL",
    )
    assert f"{null_count} records had a null label" in caplog.text


def test_random_split_preserves_rows_and_train_ratio_per_group(spark, sample_dir):
    split_df = ingestion.split_random(spark, sample_dir)
    assert_matches_sql(split_df.drop("split"), sample_dir, ingestion_sql.PREPARE_CSV)
    assert split_df.collect() == split_df.collect()
    for group_cols in ([], ["label"], ["state_code"]):
        for *_, row_count, train_count in (
            split_df.groupBy(group_cols)
            .agg(count("*"), count_if(split_df.split == "train"))
            .collect()
        ):
            assert (
                abs(train_count - 0.7 * row_count)
                <= 5 * math.sqrt(0.21 * row_count) + 1
            )


def test_interrupted_write_keeps_last_committed_version(spark, tmp_path):
    root = str(tmp_path / "table")
    write_table(spark.range(3), root)
    with pytest.raises(InterruptedError), new_version(spark, root) as pending_version:
        spark.range(9).write.parquet(pending_version.folder)
        raise InterruptedError
    assert read_table(spark, root).count() == 3

    write_table(read_table(spark, root).filter("id > 0"), root)
    assert read_table(spark, root).count() == 2
    assert list(versions(spark, root)) == [0, 1]


def test_write_version_if_absent_is_idempotent(spark, tmp_path):
    for version in (1, 2, 2, 1):
        write_version_if_absent(spark.range(version), str(tmp_path), version)
    assert read_appended(spark, str(tmp_path)).count() == 3


def test_read_appended_skips_commit_checks_for_older_batches(
    spark, tmp_path, monkeypatch
):
    root, exists_calls = str(tmp_path), []
    for version in range(8):
        if version in (3, 7):
            with pytest.raises(InterruptedError), new_version(
                spark, root, version
            ) as pending_version:
                spark.range(99, numPartitions=1).write.parquet(pending_version.folder)
                raise InterruptedError
        if version < 7:
            write_version_if_absent(spark.range(1, numPartitions=1), root, version)
    monkeypatch.setattr(
        "covercast.sources.versions.exists",
        lambda *args: exists_calls.append(args) or exists(*args),
    )
    assert read_appended(spark, root).count() == 7 and len(exists_calls) <= 3


def test_compaction_keeps_rows_exactly_once_after_crash_and_replay(spark, tmp_path):
    root = str(tmp_path)

    def append_versions(*version_numbers):
        for version in version_numbers:
            write_table(
                spark.range(version, version + 1, numPartitions=1), root, version
            )

    def get_ids_and_file_count():
        stored_df = read_appended(spark, root)
        return sorted(row.id for row in stored_df.collect()), len(
            stored_df.inputFiles()
        )

    create_table_if_not_exists(spark, root, spark.range(0).schema)
    assert compact_appended(spark, root) == []
    append_versions(1, 2, 3, 4)
    with pytest.raises(InterruptedError), new_version(
        spark, f"{root}/{BUNDLES}"
    ) as pending_version:
        spark.range(99, numPartitions=1).write.parquet(pending_version.folder)
        raise InterruptedError
    assert get_ids_and_file_count() == ([1, 2, 3, 4], 4)

    compacted_dirs = compact_appended(spark, root)
    assert (
        get_ids_and_file_count() == ([1, 2, 3, 4], 2)
        and compact_appended(spark, root) == []
    )
    append_versions(4, 5, 6)
    compacted_dirs += compact_appended(spark, root)
    assert compacted_dirs == list(versions(spark, root).values())[:-1]
    assert get_ids_and_file_count() == ([1, 2, 3, 4, 5, 6], 3)
    assert not any(
        folder in file
        for folder in compacted_dirs
        for file in read_appended(spark, root).inputFiles()
    )


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been stored"):
        read_table(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
