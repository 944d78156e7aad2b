"""Read folders of CSV files with headers as numbered lines.

Batching depends on file order, which Spark's CSV source does not expose. That source also skips
blank lines, which would shift all later line numbers. Files are therefore read as text with the
usual input splits, and their lines are numbered and parsed afterwards.
"""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from batchguard.operators.batch_sizes import TOTAL_ROWS
from batchguard.operators.joins import broadcast_if_few_bytes
from batchguard.operators.ordering import running_sum, with_running_aggregates
from batchguard.runtime import materialize, task_slots
from batchguard.sources.folders import folder_depth, matching_paths

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {"escape": '"'}

# Defaults to the number of cores, which makes the split size depend on the core count.
MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ID_BITS = 33


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and number the data lines of all files in a folder; see ``number_lines``."""
    return number_lines(scan_lines(spark, spark.read, folder))


def scan_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Scan a folder's lines into a batch or streaming DataFrame for ``number_lines``.

    Spark treats files whose names start with ``_`` or ``.`` as hidden and skips them,
    so a warning is issued for any such CSV files.
    """
    if hidden := matching_paths(spark, f"{folder}/{{,*/}}[_.]*.csv"):
        warnings.warn(
            f"Spark skips {len(hidden)} hidden file(s) such as {hidden[0]}",
            stacklevel=2,
        )
    if spark.conf.get(MIN_SPLITS_SETTING, None) is None:
        spark.conf.set(MIN_SPLITS_SETTING, task_slots(spark))
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.lit(folder_depth(spark, folder)).alias("folder_depth"),
        "value",
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Number the non-header, non-blank lines without copying or shuffling them.

    Returns ``file_name`` relative to the folder, a one-based ``line_no`` per file, ``line_text``,
    and a zero-based ``row_position`` across all files in file name order.
    ``file_position`` is the ``row_position`` of the file's first data line.

    A task reads its splits in order, so increasing IDs give a line's index within its split. One
    scan counts the lines per split, and a second adds each split's offset. Both must use the same
    splits: ``scan_lines`` pins the setting that could drift, and any other change raises an error.
    """
    value, line_id = F.col("value"), F.col("id")
    line_text = F.when(
        value.endswith("\r"), F.left(value, F.length(value) - 1)
    ).otherwise(value)
    lines = raw_lines.withColumns(
        {
            "id": F.monotonically_increasing_id(),
            "split": F.xxhash64("path", "offset"),
            "line_text": line_text,
        }
    )
    splits = broadcast_if_few_bytes(materialize(_compute_split_offsets(lines)))
    n_lines = (
        splits.agg(F.sum(F.col("last_id") - F.col("first_id") + 1)).first()[0] or 0
    )
    position = F.col("filled_id") + F.col("to_position")
    in_split_range = line_id.between(F.col("first_id"), F.col("last_id"))
    mismatch_error = F.raise_error("the files were split differently in two scans")
    line_no = F.when(in_split_range, line_id + F.col("to_line_no")).otherwise(
        mismatch_error
    )
    return (
        lines.where(_is_non_blank())
        .select(
            "id",
            "split",
            "line_text",
            F.monotonically_increasing_id().alias("filled_id"),
        )
        .join(splits, "split", "left")
        .select(
            "file_name",
            line_no.alias("line_no"),
            "line_text",
            position.alias("row_position", metadata={TOTAL_ROWS: n_lines}),
            "file_position",
        )
        .where(F.col("line_no") != 1)
    )


def split_cells(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Replace ``line_text`` with parsed string columns, dropping header and blank lines.

    Fields are matched by position. Empty and missing fields are null, and extra fields are ignored.
    """
    schema = ", ".join(f"{name} string" for name in column_names)
    return (
        lines.where((F.col("line_no") != 1) & _is_non_blank())
        .withColumn("_cells", F.from_csv("line_text", schema, CSV_DIALECT))
        .select("*", "_cells.*")
        .drop("_cells", "line_text")
    )


def name_below(path: Column | str, depth: Column | int) -> Column:
    """Convert a file URI to a decoded relative path by stripping its first ``depth`` folders."""
    prefix = F.concat(
        F.lit("^[^:/]+:(?://[^/]*)?(?:/[^/]+){"), F.lit(depth), F.lit("}/")
    )
    return F.url_decode(
        F.replace(F.regexp_replace(path, prefix, ""), F.lit("+"), F.lit("%2B"))
    )


def _is_non_blank() -> Column:
    return F.trim("line_text") != ""


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's file name, ID range, and offsets to ``line_no`` and ``row_position``."""
    starts_non_blank = F.min(F.when(_is_non_blank(), F.col("id"))).eqNullSafe(
        F.min("id")
    )
    stats = lines.groupBy("path", "offset", "split", "folder_depth").agg(
        name_below("path", F.col("folder_depth")).alias("file_name"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count_if(_is_non_blank()).alias("n_filled"),
        ((F.col("offset") == 0) & starts_non_blank).cast("long").alias("n_headers"),
    )
    first_id, n_non_blank, n_headers = map(F.col, ("first_id", "n_filled", "n_headers"))
    task_base_id = F.shiftleft(F.shiftright(first_id, _ID_BITS), _ID_BITS)

    def sum_preceding(
        value: Column, partition_by: Column | str, order_by: str
    ) -> Column:
        return (
            F.sum(value).over(Window.partitionBy(partition_by).orderBy(order_by))
            - value
        )

    lines_before = sum_preceding(F.col("last_id") - first_id + 1, "file_name", "offset")
    first_data_id = (
        task_base_id + sum_preceding(n_non_blank, task_base_id, "first_id") + n_headers
    )
    running_aggs = {"rows_before": running_sum(n_non_blank - n_headers)}
    return with_running_aggregates(
        materialize(stats), ["file_name", "offset"], running_aggs
    ).select(
        "split",
        "file_name",
        "first_id",
        "last_id",
        (lines_before + 1 - first_id).alias("to_line_no"),
        (F.col("rows_before") - first_data_id).alias("to_position"),
        F.min("rows_before")
        .over(Window.partitionBy("file_name"))
        .alias("file_position"),
    )
