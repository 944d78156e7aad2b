"""Streaming jobs write the same rows regardless of micro-batch boundaries and restarts."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from batchguard.operators.batching import assign_batches
from batchguard.operators.readings import flag_readings
from batchguard.operators.walk_forward import validate_with_accepted_history
from batchguard.plans import streams, streams_sql
from batchguard.settings import ForestSettings
from batchguard.sources import folders, incremental, tables
from batchguard.sources.feed_csv import read_feed_csv
from batchguard.sources.feeds import COMPRESSOR, HOUSEHOLD, RETAIL
from batchguard.sources.tables import read_table, stream_table
from batchguard.streaming.batches import BatchAssignmentJob
from batchguard.streaming.ingest import CsvIngestJob, stream_files
from batchguard.streaming.monitors import ReadingAlertJob, RunQualityJob
from batchguard.streaming.profiles import DeliveryProfileJob, HourlyProfileJob
from batchguard.streaming.validation import DeliveryValidationJob
from tests.compare import assert_same_rows, sorted_records, run_sql
from tests.stops import fail_after_write, fail_before_write

FIRST_N_DELIVERIES_SQL = (
    "FROM incoming_lines QUALIFY dense_rank() OVER (ORDER BY delivery_id) <= {}"
)


def split_query_rows_into_thirds(sql, data_dir):
    rows = run_sql(sql, data_dir)
    return [
        rows[start:end] for start, end in pairwise(len(rows) * i // 3 for i in range(4))
    ]


def run_stream_with_restarts(job, table, chunks, tmp_path):
    """Stream three chunks, restarting before the second is written and after the third is."""
    (tmp_path / f"{table}.parquet").mkdir()
    stream = stream_table(job.spark, str(tmp_path), table)
    for index, (chunk, inject_failure) in enumerate(
        zip(chunks, [None, fail_before_write, fail_after_write], strict=True)
    ):
        pq.write_table(chunk, tmp_path / f"{table}.parquet" / f"piece-{index}.parquet")
        if inject_failure:
            with inject_failure(job.OUTPUT), pytest.raises(
                StreamingQueryException, match="stopped by the test"
            ):
                job.catch_up(stream)
        job.catch_up(stream)
    return job.read()


@pytest.fixture(autouse=True)
def early_compaction(monkeypatch):
    """Compact on the third load so that failure recovery is also tested against a snapshot."""
    monkeypatch.setattr(incremental, "LOADS_PER_GENERATION", 2)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table run_logs"):
        stream_table(spark, str(tmp_path), "run_logs")


def test_incomplete_batches_carry_over_between_micro_batches(
    spark, odd_dir, folder, tmp_path
):
    chunks = split_query_rows_into_thirds(
        "FROM compressor_readings ORDER BY row_id", odd_dir
    )
    output_df = run_stream_with_restarts(
        BatchAssignmentJob(spark, folder, "unit_id", "reading_time"),
        COMPRESSOR.table,
        chunks,
        tmp_path,
    )
    assert_same_rows(output_df, run_sql(streams_sql.STREAM_BATCHES, odd_dir))


def test_unordered_backlog_replays_in_bounded_micro_batches(
    spark, odd_dir, folder, monkeypatch
):
    size_bytes = folders.get_size_bytes(spark, f"{odd_dir}/{COMPRESSOR.table}.parquet")
    monkeypatch.setattr(tables, "MAX_BYTES_PER_TRIGGER", size_bytes // 2)
    monkeypatch.setattr(tables, "FILES_PER_REPLAYED_PIECE", 2)
    job = BatchAssignmentJob(spark, folder, "unit_id", "reading_time")
    for _ in range(2):
        job.catch_up(
            tables.replay_in_order(spark, odd_dir, COMPRESSOR.table, "row_id", folder)
        )
    assert job.table(job.OUTPUT).last_load() >= 2
    assert_same_rows(job.read(), run_sql(streams_sql.STREAM_BATCHES, odd_dir))


def test_long_running_stream_reads_few_folders_and_is_stateless(
    spark, odd_dir, folder, tmp_path, monkeypatch
):
    paths_per_read = []
    original_read = incremental.IncrementalTable._read

    def read_spy(table, paths):
        paths_per_read.append(paths)
        return original_read(table, paths)

    monkeypatch.setattr(incremental.IncrementalTable, "_read", read_spy)
    readings_df = read_table(spark, odd_dir, COMPRESSOR.table)
    readings_df.repartition(10).write.parquet(f"{tmp_path}/{COMPRESSOR.table}.parquet")
    job = HourlyProfileJob(spark, folder, "unit_id", "reading_time", COMPRESSOR.columns)
    stream = stream_table(spark, str(tmp_path), COMPRESSOR.table, maxFilesPerTrigger=1)
    output_df = job.catch_up(stream)
    assert job.table(job.OUTPUT).last_load() == 9 and max(map(len, paths_per_read)) <= 4
    assert not folders.matching_paths(spark, f"{folder}/progress/state")
    assert_same_rows(output_df, run_sql(streams_sql.STREAM_HOURLY_PROFILES, odd_dir))


def test_profiles_handle_split_deliveries_and_duplicate_lines(
    spark, odd_dir, folder, tmp_path
):
    chunks = split_query_rows_into_thirds("FROM incoming_lines", odd_dir)
    output_df = run_stream_with_restarts(
        DeliveryProfileJob(spark, folder, RETAIL), "incoming_lines", chunks, tmp_path
    )
    assert_same_rows(output_df, run_sql(streams_sql.STREAM_DELIVERY_PROFILES, odd_dir))


def test_late_readings_update_hourly_profiles(spark, odd_dir, folder, tmp_path):
    job = HourlyProfileJob(spark, folder, "unit_id", "reading_time", COMPRESSOR.columns)
    output_df = run_stream_with_restarts(
        job,
        COMPRESSOR.table,
        split_query_rows_into_thirds("FROM compressor_readings", odd_dir),
        tmp_path,
    )
    assert_same_rows(output_df, run_sql(streams_sql.STREAM_HOURLY_PROFILES, odd_dir))


def test_run_quality_counts_every_line_once(spark, odd_dir, folder, tmp_path):
    output_df = run_stream_with_restarts(
        RunQualityJob(spark, folder),
        "run_logs",
        split_query_rows_into_thirds("FROM run_logs", odd_dir),
        tmp_path,
    )
    assert_same_rows(output_df, run_sql(streams_sql.STREAM_RUN_QUALITY, odd_dir))


def test_each_outlier_reading_raises_one_alert(spark, odd_dir, folder, tmp_path):
    detector, verdicts_df = flag_readings(
        read_table(spark, odd_dir, COMPRESSOR.table), COMPRESSOR.columns
    )
    chunks = split_query_rows_into_thirds("FROM compressor_readings", odd_dir)
    output_df = run_stream_with_restarts(
        ReadingAlertJob(spark, folder, detector), COMPRESSOR.table, chunks, tmp_path
    )
    assert_same_rows(
        output_df, verdicts_df.where("prediction = 1").select(output_df.columns)
    )


def test_flagged_deliveries_can_be_excluded_from_history(
    spark, small_dir, folder, tmp_path
):
    settings = ForestSettings(contamination=0.1)
    job = DeliveryValidationJob(
        spark, folder, RETAIL, settings=settings, admit_flagged=False
    )
    (tmp_path / "incoming_lines.parquet").mkdir()
    for n_deliveries in (30, 40):
        chunk = run_sql(FIRST_N_DELIVERIES_SQL.format(n_deliveries), small_dir)
        pq.write_table(
            chunk, tmp_path / "incoming_lines.parquet" / f"{n_deliveries}.parquet"
        )
        output_df = job.catch_up(stream_table(spark, str(tmp_path), "incoming_lines"))
    vectors_df = job.table("history").read().select("position", "features")
    expected_df = validate_with_accepted_history(vectors_df, job.history, settings)
    columns = ["position", "n_history", "outlier_score", "threshold", "admitted"]
    assert output_df.where("position < 30 AND NOT admitted").count() > 0
    assert_same_rows(
        output_df.select(columns), expected_df.select(columns), tolerance=0
    )


def test_backtest_matches_validation_for_uncorrupted_deliveries(spark, small_dir):
    verdicts = sorted_records(streams.stream_validate(spark, small_dir), "delivery_id")
    backtest_results = sorted_records(
        streams.stream_backtest(spark, small_dir), "delivery_id"
    )
    assert {verdict["prediction"] for verdict in verdicts[:11]} == {None}
    for verdict, result in zip(verdicts[11:], backtest_results, strict=True):
        assert verdict["threshold"] == result["threshold"]
        assert (
            result["ground_truth"]
            or verdict["outlier_score"] == result["outlier_score"]
        )


def test_latency_log_records_timings_for_every_scored_delivery(spark, odd_dir):
    log = streams.stream_latency_log(spark, odd_dir).collect()
    assert (
        len(log)
        == len(run_sql("SELECT DISTINCT delivery_id FROM incoming_lines", odd_dir)) - 11
    )
    for entry in log:
        assert (
            0
            < entry.train_time
            < entry.total_time
            == entry.train_time + entry.test_time
        )
        assert entry.elapsed_time > entry.train_time
        assert entry.keeps_up == (
            None if entry.batch_time is None else entry.elapsed_time <= entry.batch_time
        )


def test_csv_lines_are_ingested_exactly_once(spark, folder, tmp_path):
    landing_dir = tmp_path / "landing"
    job = CsvIngestJob(spark, folder, HOUSEHOLD)
    landing_dir.mkdir()
    # Synthetic data with duplicate lines, a blank line and unparseable values.
    csv_text = "Date,Time\n1/2/2024,0:05:00,1.5\n\n1/2/2024,0:05:00,1.5\n?,?,?\n"
    stream = stream_files(spark, str(landing_dir), maxFilesPerTrigger=1)
    (landing_dir / "b.csv").write_text(csv_text)
    with fail_after_write(job.OUTPUT), pytest.raises(StreamingQueryException):
        job.catch_up(stream)
    (landing_dir / "a.csv").write_text(csv_text)
    output_df = job.catch_up(stream)
    assert output_df.count() == 6
    assert_same_rows(output_df, read_feed_csv(spark, str(landing_dir), HOUSEHOLD))
