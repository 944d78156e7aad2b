"""Queries that inject errors into feeds, in batches of 100 rows, and measure the effects.

Queries for a single error kind return every row of the feed. They sample between one row and 10%
of the rows in each batch, and list the sampled cells in ``chosen_columns``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.jobs.datasets import write_test_set
from batchguard.operators import corruption
from batchguard.operators.damage_effects import audit_corruption, measure_profile_shifts
from batchguard.runtime import scratch_folder
from batchguard.settings import CorruptionSettings, ErrorKind
from batchguard.sources.feeds import COMPRESSOR, HOUSEHOLD, RETAIL, Feed
from batchguard.sources.tables import read_table


def plan_corruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground-truth label of each retail batch without modifying any rows.

    About 40% of batches are marked for corruption and assigned an error kind and a row count.
    """
    rows = RETAIL.load_batches(spark, data_dir)
    batches = rows.groupBy("batch_id").agg(F.count("*").alias("n_rows"))
    return corruption.plan_damage(batches, CorruptionSettings())


def choose_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell that would be sampled if every delivery were corrupted."""
    rows = RETAIL.shape_deliveries(read_table(spark, data_dir, "incoming_lines"))
    settings = CorruptionSettings([ErrorKind.NULLS], probability=1.0)
    sampled = corruption.sample_cells(rows, RETAIL.columns, settings, "delivery_id")
    return sampled.select(
        "delivery_id", "row_id", F.explode("chosen_columns").alias("column_name")
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retail rows with the sampled cells set to null."""
    return _inject_errors(spark, data_dir, RETAIL, ErrorKind.NULLS)


def inject_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retail rows with sampled cells set to ``NONE`` or 99999, simulating a bad export."""
    return _inject_errors(spark, data_dir, RETAIL, ErrorKind.PLACEHOLDERS)


def inject_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return power readings with sampled cells replaced by noise at 2-5x the batch's spread."""
    return _inject_errors(spark, data_dir, HOUSEHOLD, ErrorKind.NOISE).drop(
        "event_time"
    )


def swap_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compressor readings with two signal values swapped in the sampled rows."""
    swapped = _inject_errors(spark, data_dir, COMPRESSOR, ErrorKind.NUMERIC_SWAP)
    reading_time = F.col("event_time").alias("reading_time")
    return swapped.select(
        "row_id", "batch_id", "chosen_columns", reading_time, *COMPRESSOR.columns
    )


def swap_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retail rows with two text values swapped in the sampled rows."""
    return _inject_errors(spark, data_dir, RETAIL, ErrorKind.TEXT_SWAP)


def inject_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retail rows with a lowercase letter in sampled cells mistyped as an adjacent key."""
    return _inject_errors(spark, data_dir, RETAIL, ErrorKind.TYPOS)


def corrupt_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt retail rows per ``plan_corruption``, then write and return them with their labels."""
    batched = RETAIL.load_batches(spark, data_dir).drop("row_position")
    test_set = write_test_set(
        batched, RETAIL.columns, CorruptionSettings(), scratch_folder(spark, "test-set")
    )
    label_columns = ("ground_truth", "error_kind", "chosen_columns")
    return test_set.select(
        "row_id", "batch_id", *label_columns, *RETAIL.columns, "event_time"
    )


def corruption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and cells per batch in ``corrupt_batches`` that differ from the original.

    Corruption can be a no-op, for example when a typo targets an uppercase letter. Batches left
    unchanged are undetectable and are marked ``is_silent``.
    """
    return audit_corruption(
        RETAIL.load_batches(spark, data_dir), RETAIL.columns, CorruptionSettings()
    )


def corruption_profile_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much each error kind changes each feature.

    An error that changes no feature cannot be detected by any profile-based model.
    """
    return measure_profile_shifts(
        RETAIL.load_batches(spark, data_dir), RETAIL.columns, CorruptionSettings()
    )


def _inject_errors(
    spark: SparkSession, data_dir: str, feed: Feed, kind: ErrorKind
) -> DataFrame:
    corrupted = corruption.inject_errors(
        feed.load_batches(spark, data_dir), feed.columns, kind
    )
    return corrupted.select(
        "row_id", "batch_id", "chosen_columns", *feed.columns, "event_time"
    )
