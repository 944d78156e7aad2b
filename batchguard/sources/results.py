"""Read and write run results: CSV files with a header and one line per step, in step order.

A run is identified by dataset and batch size, and is stored as ``results_<dataset>_<size>.csv``.
Dataset names that are unsafe in a file name are percent-encoded and stored under ``escaped``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.operators.latency import RUN_KEYS
from batchguard.operators.ordering import number_rows
from batchguard.sources.folders import get_folder_uri, folder_depth
from batchguard.sources.named_files import write_named_files
from batchguard.sources.text_files import (
    CSV_DIALECT,
    name_below,
    number_lines,
    scan_lines,
    split_cells,
)

# Column names and types of a result file, in order.
RESULT_CELLS = {
    "ground_truth": "int",
    "predictions": "double",
    "train_time": "double",
    "test_time": "double",
    "total_time": "double",
    "batch_time": "long",
}

RUN_FILE = r"results_([^_]+)_([1-9]\d{0,8})\.csv"

_ESCAPED = "escaped/"
_STORED_FILE = rf"(?:{_ESCAPED})?(?![^/]*/){RUN_FILE}"
_PLAIN_DATASET = r"^[^_/:\\\p{Cntrl}]+\z"


def filter_run_lines(lines: DataFrame, pattern: str = RUN_FILE) -> DataFrame:
    """Keep lines whose ``file_name`` fully matches, and extract the dataset and batch size."""
    file_name = F.col("file_name")
    anchored_pattern = rf"^{pattern}\z"
    dataset, size = (
        F.regexp_extract(file_name, anchored_pattern, group) for group in (1, 2)
    )
    return lines.where(file_name.rlike(anchored_pattern)).withColumns(
        {"dataset": dataset, "batch_size": size.try_cast("int")}
    )


def number_steps(lines: DataFrame) -> DataFrame:
    """Return the results with a zero-based ``step`` index per run, in file order."""
    return number_rows(lines, ["line_no"], "step", RUN_KEYS).select(
        *RUN_KEYS, "step", *RESULT_CELLS
    )


def read_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all runs in a folder as typed, unordered rows. Other files are not opened."""
    schema = ", ".join(f"{name} string" for name in RESULT_CELLS)
    raw_df = spark.read.csv(
        folder, schema, header=True, recursiveFileLookup=True, **CSV_DIALECT
    )
    path = F.col("_metadata.file_path")
    name = F.col("_metadata.file_name")
    # Spark evaluates the relative path twice per row, so only parse nested or encoded URIs.
    is_plain = (
        path == F.concat(F.lit(get_folder_uri(spark, folder)), name)
    ) & ~name.contains("%")
    relative_path = F.when(is_plain, name).otherwise(
        name_below(path, folder_depth(spark, folder))
    )
    return _cast_run_columns(raw_df.withColumn("file_name", relative_path))


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the results of all runs in a folder, keyed by dataset, batch size and step."""
    is_run_file = name_below("path", F.col("folder_depth")).rlike(rf"^{_STORED_FILE}\z")
    lines = number_lines(scan_lines(spark, spark.read, folder).where(is_run_file))
    step = F.col("row_position") - F.col("file_position")
    results = _cast_run_columns(split_cells(lines, list(RESULT_CELLS)))
    return results.select(*RUN_KEYS, step.alias("step"), *RESULT_CELLS)


def write_results(results: DataFrame, folder: str) -> None:
    """Write each run by atomically replacing its file, leaving other files unchanged."""
    path = run_path(F.col("dataset"), F.col("batch_size")).alias("path")
    lines = results.select(path, F.col("step").alias("place"), result_line())
    write_named_files(lines, folder, ",".join(RESULT_CELLS))


def write_run(results: DataFrame, folder: str, dataset: str, batch_size: int) -> None:
    """Write one run. An empty run overwrites its previous results with a header-only file.

    ``results`` is counted first; materialize it if it is expensive to recompute.
    """
    path = run_path(F.lit(dataset), F.lit(batch_size)).alias("path")
    lines = results.select(path, F.col("step").alias("place"), result_line())
    header = ",".join(RESULT_CELLS)
    write_named_files(
        lines, folder, header, even_if_empty=path, n_lines=results.count()
    )


def run_path(dataset: Column, batch_size: Column) -> Column:
    """Build a run's file path, relative to the results folder."""
    is_safe_name = dataset.rlike(_PLAIN_DATASET)
    encoded = F.replace(F.url_encode(dataset), F.lit("_"), F.lit("%5F"))
    name = F.when(is_safe_name, dataset).otherwise(encoded)
    prefix = F.when(is_safe_name, "results_").otherwise(f"{_ESCAPED}results_")
    return F.concat(prefix, name, F.lit("_"), batch_size, F.lit(".csv"))


def result_line() -> Column:
    """Format a step as a CSV ``line_text``, writing nulls as empty fields."""
    fields = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in RESULT_CELLS
    )
    return F.concat_ws(",", *fields).alias("line_text")


def _cast_run_columns(raw_df: DataFrame) -> DataFrame:
    decoded = F.when(
        F.col("file_name").startswith(_ESCAPED), F.try_url_decode("dataset")
    )
    typed_cols = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in RESULT_CELLS.items()
    }
    runs = filter_run_lines(raw_df, _STORED_FILE)
    return runs.withColumns({"dataset": F.coalesce(decoded, "dataset"), **typed_cols})
