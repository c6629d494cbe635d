"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and crash points."""

import os
import shutil
import time

import pytest
from pyspark.errors import StreamingQueryException

from covercast.learning.model import load_model, extract_raw_scores, score
from covercast.operators.cleaning import with_true_label
from covercast.plans import ingestion_sql, streams, streams_sql
from covercast.plans.tables import COVERAGE, filings, read, read_stream
from covercast.sources import versions
from covercast.sources.csv_records import restore_files
from covercast.streaming import monitors, sinks
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    pairwise_auc,
    fetch_sql_rows,
    table,
)


def run_with_crash_and_restart(run_stream, monkeypatch, committed: bool):
    """Crash a stream just before its next table version commit (just after, if `committed`), then restart it."""
    original_write_json = versions.write_json

    def simulate_crash(*args):
        if committed:
            original_write_json(*args)
        raise InterruptedError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(versions, "write_json", simulate_crash)
        run_stream()
    return run_stream()


def run_in_three_batches(spark, job, source, tmp_path, monkeypatch):
    tables = made_up.generate_edge_case_tables()
    data_dir = tmp_path / "data"
    made_up.append_parquet_file(data_dir, "benefits", tables["benefits"])

    def run_stream():
        return job(spark, str(data_dir), str(tmp_path / "output"))

    made_up.append_parquet_file(data_dir, source, tables[source][0::3])
    run_stream()
    for batch_index, committed in ((1, False), (2, True)):
        made_up.append_parquet_file(data_dir, source, tables[source][batch_index::3])
        result = run_with_crash_and_restart(run_stream, monkeypatch, committed)
    return result


@pytest.mark.parametrize(
    "job, statement, source",
    [
        (streams.stream_prepare, streams_sql.STREAM_PREPARE, "benefit_feed"),
        (
            streams.stream_merge_filings,
            streams_sql.STREAM_MERGE_FILINGS,
            "benefit_feed",
        ),
        (streams.stream_null_profile, streams_sql.STREAM_NULL_PROFILE, "benefit_feed"),
        (
            streams.stream_unseen_values,
            streams_sql.STREAM_UNSEEN_VALUES,
            "benefit_feed",
        ),
        (streams.stream_confusion, streams_sql.STREAM_CONFUSION, "score_log"),
    ],
    ids=["prepare", "merge", "null_profile", "unseen_values", "confusion"],
)
def test_output_is_unaffected_by_batching_and_crashes(
    spark, odd_dir, tmp_path, monkeypatch, job, statement, source
):
    assert_matches_sql(
        run_in_three_batches(spark, job, source, tmp_path, monkeypatch),
        odd_dir,
        statement,
    )


def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    streamed_df = run_in_three_batches(
        spark, streams.stream_score, "benefit_feed", tmp_path, monkeypatch
    )
    assert len(versions.versions(spark, f"{tmp_path}/output/model")) == 1
    filings_df = with_true_label(
        filings(spark, odd_dir, ["row_id", *COVERAGE.features, COVERAGE.target]),
        COVERAGE,
    )
    expected_df = extract_raw_scores(
        score(load_model(spark, f"{tmp_path}/output/model"), filings_df)
    )
    assert_same_rows(
        streamed_df.collect(), expected_df.select(streamed_df.columns).collect()
    )


def test_streaming_scores_predict_coverage(spark, sample_dir):
    scored_pdf = streams.stream_score(spark, sample_dir).toArrow().to_pandas()
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.35)).all()
    assert pairwise_auc(scored_pdf.true_label, scored_pdf.probability) > 0.70


def test_landed_files_are_loaded_exactly_once_regardless_of_age(
    spark, odd_dir, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()

    def run_stream():
        return streams.load_landed_files(spark, str(landing_dir), output_dir)

    assert run_stream().count() == 0
    restore_files(
        read(spark, odd_dir, "benefit_csv"), str(tmp_path / "files"), made_up.HEADER
    )
    for index, file in enumerate(tmp_path.glob("files/*/*/*.txt")):
        landed_path = shutil.copy(file, landing_dir / f"filing-{index}.csv")
        mtime = time.time() - index * 30 * 24 * 3600
        os.utime(landed_path, (mtime, mtime))
        report_df = run_with_crash_and_restart(
            run_stream, monkeypatch, committed=index % 2 == 1
        )

    assert_matches_sql(
        versions.read_appended(spark, f"{output_dir}/prepared"),
        odd_dir,
        ingestion_sql.PREPARE_CSV,
    )
    expected = fetch_sql_rows(odd_dir, streams_sql.STREAM_CSV_LOAD)
    assert_same_rows(
        [row[1:] for row in report_df.collect()], [row[1:] for row in expected]
    )


def test_processing_time_stream_stays_active_and_restores_session_config(
    spark, odd_dir, tmp_path
):
    score_stream = read_stream(spark, odd_dir, "score_log")
    query = monitors.monitor_predictions(
        score_stream, "scored_at", str(tmp_path), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert (
            "rocksdbCommitFlushLatency"
            in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert all(spark.conf.get(name, None) is None for name in sinks.STATE_SETTINGS)
    daily_metrics_df = monitors.daily_metrics_table(str(tmp_path)).read(spark)
    assert_same_rows(
        daily_metrics_df.collect(),
        fetch_sql_rows(odd_dir, streams_sql.STREAM_CONFUSION),
    )


def test_keyed_table_preserves_upserts_across_compaction(spark, tmp_path):
    keyed_table = sinks.KeyedTable(str(tmp_path), ["key"], compact_every=3)
    expected = {None: -1, 0: -1, 9: -1}
    keyed_table.create(table(spark, "key int, value int", expected.items()))
    for batch_id, key in enumerate([0, None, 1, 0, 0]):
        keyed_table.upsert(
            table(spark, "key int, value int", [(key, batch_id)]), batch_id
        )
        expected[key] = batch_id
        assert_same_rows(keyed_table.read(spark).collect(), expected.items())
    assert list(versions.versions(spark, f"{tmp_path}/snapshots")) == [0, 3]
