"""Fixed-schema CSV reader for feeds. Malformed values become null without affecting the row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.functions.cells import parse_number
from batchguard.sources.feeds import Feed
from batchguard.sources.text_files import read_lines, split_cells

LINE_ID_COLUMNS = ("file_name", "line_no")


def read_feed_csv(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Read a directory of CSVs with headers into typed rows with ``file_name`` and ``line_no``."""
    return parse_feed_lines(read_lines(spark, input_dir), feed)


def parse_feed_lines(
    lines_df: DataFrame, feed: Feed, id_columns: Sequence[str] = LINE_ID_COLUMNS
) -> DataFrame:
    """Parse numbered lines into typed rows. A repeated header is treated as a data row."""
    return feed.shape(split_cells(lines_df, feed.csv_cells), *id_columns)


def empty_feed_df(spark: SparkSession, feed: Feed) -> DataFrame:
    """Return an empty DataFrame with the output schema of ``read_feed_csv``."""
    empty_lines_df = spark.createDataFrame(
        [], "file_name string, line_no long, line_text string"
    )
    return parse_feed_lines(empty_lines_df, feed)


def count_malformed_cells(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Count missing and malformed values per file and numeric column."""
    cell = F.col("cell")
    malformed_line_no = F.when(
        cell.isNotNull() & parse_number(cell).isNull(), F.col("line_no")
    )
    return (
        split_cells(lines_df, feed.csv_cells)
        .unpivot(["file_name", "line_no"], feed.numeric_columns, "column_name", "cell")
        .withColumn("bad_line", malformed_line_no)
        .groupBy("file_name", "column_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(cell.isNull()).alias("n_absent"),
            F.count("bad_line").alias("n_malformed"),
            F.min("bad_line").alias("first_bad_line"),
        )
    )
