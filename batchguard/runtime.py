"""Spark runtime helpers for shared storage, checkpointing and parallelism."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import PurePosixPath
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
JOBS_AT_ONCE = 3

# Sized to fit in memory: a task that corrupts and profiles rows holds several sort buffers at once.
ROWS_PER_TASK = 200_000

# The first setting lets Spark clean up unreferenced checkpoints, which long-running streams
# require. The others reduce startup time for queries over many columns.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and _uri_path(current_dir).is_relative_to(_uri_path(configured_dir))
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="batchguard-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Checkpoint a small result with many partitions and coalesce it so fewer tasks read it."""
    spark = df.sparkSession
    checkpointed_df = materialize(df)
    return checkpointed_df.coalesce(
        max(task_slots(spark), compute_num_tasks(spark, checkpointed_df.count()))
    )


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table so Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, and joins multiply those estimates. In a loop
    that joins with its own earlier results, the number of digits in the estimate doubles on each
    iteration until query planning stalls.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits to use all cores; return larger scans unchanged."""
    slots = task_slots(df.sparkSession)
    return df.repartition(slots) if df.rdd.getNumPartitions() <= slots else df


def compute_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the task count needed for at most ``ROWS_PER_TASK`` rows per task.

    A count above the number of slots is rounded up so no slots are idle in the last wave.
    """
    required_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    slots = task_slots(spark)
    return (
        required_tasks
        if required_tasks <= slots
        else math.ceil(required_tasks / slots) * slots
    )


def partition_for_work(df: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Repartition by key for processing that is expensive relative to the data size.

    Adaptive query execution coalesces small partitions by size. If the session has only a few
    shuffle partitions per core, that would leave cores idle, so the count is set explicitly.
    When ``n_rows`` is given, the count scales with it to keep the rows per task bounded.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_tasks = compute_num_tasks(spark, n_rows)
    slots = task_slots(spark)
    if shuffle_partitions <= 4 * slots:
        return df.repartition(max(shuffle_partitions, required_tasks), *keys)
    return (
        df.repartition(required_tasks, *keys)
        if required_tasks > slots
        else df.repartition(*keys)
    )


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, overlapping small stages to keep cores busy.

    An exception is raised only after the other jobs have finished.
    """
    shared_folder(spark)
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def _uri_path(uri: str) -> PurePosixPath:
    return PurePosixPath(urlparse(uri).path)
