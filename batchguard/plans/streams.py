"""Queries that run a streaming job over a table's files and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.operators.backtest import TIMINGS, as_results
from batchguard.operators.latency import keeps_up
from batchguard.operators.readings import flag_readings
from batchguard.runtime import scratch_folder, repartition_small_scan
from batchguard.settings import CorruptionSettings
from batchguard.sources.feeds import COMPRESSOR, RETAIL
from batchguard.sources.models import load_detector, save_detector
from batchguard.sources.tables import read_table, replay_in_order, stream_table
from batchguard.streaming.batches import BatchAssignmentJob
from batchguard.streaming.monitors import ReadingAlertJob, RunQualityJob
from batchguard.streaming.profiles import DeliveryProfileJob, HourlyProfileJob
from batchguard.streaming.validation import DeliveryValidationJob


def stream_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each compressor's batches of 100 readings, including the trailing partial batch."""
    job = BatchAssignmentJob(
        spark, scratch_folder(spark, "batches"), "unit_id", "reading_time"
    )
    backlog_dir = f"{job.folder}/backlog"
    return job.catch_up(
        replay_in_order(spark, data_dir, COMPRESSOR.table, "row_id", backlog_dir)
    )


def stream_delivery_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming equivalent of ``profile_deliveries`` and return the stored profiles."""
    job = DeliveryProfileJob(spark, scratch_folder(spark, "profiles"), RETAIL)
    return job.catch_up(stream_table(spark, data_dir, "incoming_lines"))


def stream_hourly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and numeric statistics per compressor, clock hour and signal."""
    job_dir = scratch_folder(spark, "hours")
    job = HourlyProfileJob(
        spark, job_dir, "unit_id", "reading_time", COMPRESSOR.columns
    )
    return job.catch_up(stream_table(spark, data_dir, COMPRESSOR.table))


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivery against up to 199 prior deliveries; the first 11 get null predictions."""
    return _validate_live(spark, data_dir).select(
        "delivery_id", "n_rows", "n_history", "outlier_score", "threshold", "prediction"
    )


def stream_latency_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured timings and event-time span of each delivery scored by the stream.

    ``keeps_up`` is true if the ``elapsed_time`` of the whole micro-batch is within that span.
    """
    scored_df = _validate_live(spark, data_dir).where(F.col("prediction").isNotNull())
    timing_columns = *TIMINGS, "elapsed_time", "batch_time"
    return scored_df.select(
        "delivery_id", "n_rows", *timing_columns, keeps_up("elapsed_time")
    )


def stream_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backtest on the deliveries using the streaming validation job."""
    predictions_df = _validate_live(spark, data_dir, CorruptionSettings())
    return as_results(
        predictions_df, "delivery_id", DeliveryValidationJob.history
    ).drop("n_rows", *TIMINGS)


def stream_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the compressor stream, using a saved model fitted on all readings."""
    model_dir = scratch_folder(spark, "model")
    signals = COMPRESSOR.columns
    fitted_detector, _ = flag_readings(
        repartition_small_scan(read_table(spark, data_dir, COMPRESSOR.table)), signals
    )
    save_detector(fitted_detector, model_dir)
    loaded_detector = load_detector(spark, model_dir, signals)
    job = ReadingAlertJob(
        spark,
        scratch_folder(spark, "alerts"),
        loaded_detector,
        ["unit_id", "reading_time"],
    )
    return job.catch_up(stream_table(spark, data_dir, COMPRESSOR.table))


def stream_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running confusion matrix, ROC AUC and maximum step time of each logged run."""
    job = RunQualityJob(spark, scratch_folder(spark, "runs"))
    return job.catch_up(stream_table(spark, data_dir, "run_logs"))


def _validate_live(
    spark: SparkSession, data_dir: str, corruption: CorruptionSettings | None = None
) -> DataFrame:
    job = DeliveryValidationJob(
        spark, scratch_folder(spark, "validation"), RETAIL, corruption
    )
    backlog_dir = f"{job.folder}/backlog"
    return job.catch_up(
        replay_in_order(spark, data_dir, "incoming_lines", "delivery_id", backlog_dir)
    )
