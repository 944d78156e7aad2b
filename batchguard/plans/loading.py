"""Queries that load the feeds and split them into batches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.jobs.datasets import write_batches
from batchguard.operators import batching
from batchguard.runtime import run_concurrently, scratch_folder, repartition_small_scan
from batchguard.sources.feed_csv import count_malformed_cells
from batchguard.sources.feeds import COMPRESSOR, FEEDS, HOUSEHOLD, RETAIL, Feed
from batchguard.sources.tables import read_table


def load_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the retail table in the detector's input schema, with one row per invoice line.

    The invoice number is cast to a number, so it is null for cancellations such as ``C123``. The
    invoice date becomes ``event_time``, and the customer column is dropped.
    """
    return RETAIL.load(spark, data_dir)


def load_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the power table in the detector's input schema, with one row per reading.

    ``event_time`` is parsed from the date and time strings, and is null unless both are valid.
    """
    return HOUSEHOLD.load(spark, data_dir)


def load_compressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the compressor table in the detector's input schema, with one row per reading.

    NaN and infinite signal values become null, and the logger's counter column is dropped.
    """
    return COMPRESSOR.load(spark, data_dir, "unit_id")


def malformed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the nulls in each parsed CSV file's numeric columns by cause.

    A cell is absent if it is empty or its line is truncated, and malformed if it is non-numeric.
    ``first_bad_line`` is the line number of the first malformed cell.
    """
    lines = read_table(spark, data_dir, "csv_lines")

    def count_for_feed(feed: Feed) -> DataFrame:
        counts = count_malformed_cells(
            repartition_small_scan(lines.where(F.col("dataset") == feed.name)), feed
        )
        return counts.select(F.lit(feed.name).alias("dataset"), "*")

    return reduce(DataFrame.unionByName, map(count_for_feed, FEEDS.values()))


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three feeds in batches of 1,000 and return batch sizes, row ID and time ranges."""
    out_dir = scratch_folder(spark, "batches")

    def write_dataset(dataset: str) -> DataFrame:
        return write_batches(spark, data_dir, out_dir, dataset, batch_size=1_000)

    return reduce(DataFrame.unionByName, run_concurrently(spark, write_dataset, FEEDS))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the retail rows in arrival order and assign them to batches of 100."""
    return batching.assign_batches(
        read_table(spark, data_dir, RETAIL.table).select("row_id")
    )


def first_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20,000 raw retail rows as 200 batches.

    This keeps the length of an experiment independent of the size of the feed.
    """
    lines = read_table(spark, data_dir, RETAIL.table).drop("customer_id")
    batched = batching.assign_batches(lines, max_batches=200)
    return batched.select("row_id", "batch_id", *lines.drop("row_id").columns)


def assign_batches_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign compressor readings to batches of 1,000 by event time rather than arrival order.

    ``row_id`` breaks ties, and null timestamps sort last.
    """
    readings = read_table(spark, data_dir, COMPRESSOR.table).select(
        "row_id", "reading_time"
    )
    sort_keys = [F.col("reading_time").isNull(), "reading_time", "row_id"]
    return batching.assign_batches(readings, sort_keys, batch_size=1_000)


def assign_batches_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row positions and batches of 100 independently for each stock code.

    Codes are matched exactly, and rows with a null code form their own group.
    """
    lines = read_table(spark, data_dir, RETAIL.table).select("row_id", "stock_code")
    return batching.assign_batches(lines, per=["stock_code"])


def batch_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed time span in seconds from the first to the last row of each retail batch.

    To keep up with the feed, validating a batch must take less time than this.
    """
    return batching.batch_time_spans(RETAIL.load_batches(spark, data_dir))


def late_rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of late-arriving rows and their maximum delay for each retail batch.

    A row is late if its event time precedes that of a row in an earlier batch. Late rows can make
    a batch's time span negative or several days long.
    """
    return batching.count_late_rows(RETAIL.load_batches(spark, data_dir))
