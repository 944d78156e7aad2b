"""Read, stream and write the Parquet tables in a data directory."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from batchguard.sources import folders

# Cap the total input size of a micro-batch to limit reprocessing after a failure.
MAX_BYTES_PER_TRIGGER = 8 * 2**30
FILES_PER_REPLAYED_PIECE = 32

# A task that shuffles to more than 200 partitions buffers all its rows, at about 20x this size.
MAX_SPLIT_BYTES = 16 * 2**20

_INVOICE_COLUMNS = (
    "invoice_no string, stock_code string, description string, quantity double, "
    "invoice_date timestamp_ntz, unit_price double, customer_id string, country string"
)

MEASURES = (
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)

# Compressor sensor and switch columns. Spelling matches the source data logger.
SIGNALS = (
    "tp2",
    "tp3",
    "h1",
    "dv_pressure",
    "reservoirs",
    "oil_temperature",
    "motor_current",
    "comp",
    "dv_eletric",
    "towers",
    "mpg",
    "lps",
    "pressure_switch",
    "oil_level",
    "caudal_impulses",
)

# Explicit schemas for the feed tables. ``row_id`` increases in arrival order and may have gaps.
SCHEMAS = {
    "invoice_lines": f"row_id long, {_INVOICE_COLUMNS}",
    "incoming_lines": f"row_id long, delivery_id long, {_INVOICE_COLUMNS}",
    "power_readings": "row_id long, meter_id long, date_text string, time_text string, "
    + ", ".join(f"{name} double" for name in MEASURES),
    "compressor_readings": "row_id long, unit_id long, sample_index int, "
    "reading_time timestamp_ntz, " + ", ".join(f"{name} double" for name in SIGNALS),
    "csv_lines": "file_name string, line_no long, dataset string, line_text string",
    "run_logs": "file_name string, line_no long, ground_truth int, predictions double, "
    "train_time double, test_time double, total_time double, batch_time long",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, using its explicit schema if it is a feed table."""
    if name not in SCHEMAS:
        return read_with_inferred_schema(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_in_small_splits(
    spark: SparkSession,
    data_dir: str,
    name: str,
    read: Callable[[SparkSession, str, str], DataFrame] = read_table,
) -> DataFrame:
    """Call ``read`` with input partitions capped at about ``MAX_SPLIT_BYTES``, or one row group.

    Split size is a session-level setting that CSV line numbering depends on. Large tables are
    therefore opened in a separate session, leaving the caller's configuration unchanged.
    """
    df = read(spark, data_dir, name)
    paths = folders.matching_paths(spark, f"{data_dir}/{name}.parquet")
    n_splits = (
        sum(folders.get_size_bytes(spark, path) for path in paths) / MAX_SPLIT_BYTES
    )
    if n_splits <= 1 or n_splits <= df.rdd.getNumPartitions():
        return df
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", MAX_SPLIT_BYTES)
    # A union inherits its left side's session, so downstream work runs in the caller's session.
    return df.limit(0).union(read(scan_session, data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, so that it can be validated."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bounded_reader(spark: SparkSession, **options: str | int) -> DataStreamReader:
    """Create a file stream reader with the given options and a bounded micro-batch size."""
    if "maxFilesPerTrigger" not in options:
        options = {"maxBytesPerTrigger": MAX_BYTES_PER_TRIGGER} | options
    return spark.readStream.options(**options)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Stream a feed table's files, oldest first. ``options`` are passed to the file source."""
    if not folders.matching_paths(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    # The file source only accepts a single-file table if its path is a glob pattern.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return bounded_reader(spark, **options).schema(SCHEMAS[name]).parquet(pattern)


def replay_in_order(
    spark: SparkSession, data_dir: str, name: str, key: str, folder: str
) -> DataFrame:
    """Stream an unsorted table by ascending ``key``, keeping each key within one micro-batch.

    A table that is too large for one micro-batch is first range-partitioned into files in
    ``folder``, which are reused on restart.
    """
    n_triggers = (
        folders.get_size_bytes(spark, f"{data_dir}/{name}.parquet")
        / MAX_BYTES_PER_TRIGGER
    )
    if n_triggers <= 1:
        return stream_table(spark, data_dir, name)
    if not folders.list_committed_versions(spark, folder):
        n_files = math.ceil(n_triggers * FILES_PER_REPLAYED_PIECE)
        store_table(
            read_table(spark, data_dir, name).repartitionByRange(n_files, key), folder
        )
    version_path = folders.get_latest_version(spark, folder)
    files = folders.matching_paths(spark, f"{version_path}/part-*")
    folders.set_ascending_mtimes(
        spark, sorted(files, key=lambda path: (len(path), path))
    )
    return bounded_reader(spark).schema(SCHEMAS[name]).parquet(version_path)


def store_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as the latest version of a folder's Parquet table, and read it back."""
    version_path = folders.new_version_path(folder)
    df.write.parquet(version_path)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_latest_version(spark: SparkSession, folder: str, part: str = "") -> DataFrame:
    """Read the latest committed version; ``part`` selects one table of a multi-table version."""
    return spark.read.parquet(f"{folders.get_latest_version(spark, folder)}/{part}")
