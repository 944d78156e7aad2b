"""Write a feed in batches, either unchanged or as a labelled test set for validators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.operators.batching import list_batches
from batchguard.operators.corruption import corrupt_batches
from batchguard.settings import CorruptionSettings
from batchguard.sources.feeds import get_feed
from batchguard.sources.folders import atomic_version
from batchguard.sources.tables import store_table


def write_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    dataset: str,
    batch_size: int = 100,
    max_batches: int | None = None,
) -> DataFrame:
    """Write a feed's rows with ``batch_id`` to ``<out_dir>/<dataset>``; return the batch list."""
    feed = get_feed(dataset)
    batched_df = feed.load_batches(
        spark, data_dir, batch_size, max_batches, with_position=False
    )
    stored_df = store_table(batched_df, f"{out_dir}/{feed.name}")
    return list_batches(stored_df).select(F.lit(feed.name).alias("dataset"), "*")


def write_test_set(
    batched_df: DataFrame,
    columns: Sequence[str],
    corruption: CorruptionSettings,
    out_dir: str,
    key: str = "batch_id",
) -> DataFrame:
    """Write the corrupted ``rows`` and per-batch ``labels`` to ``out_dir`` and return the rows.

    Together, the two tables atomically replace any existing test set.
    """
    spark = batched_df.sparkSession
    corrupted_df = corrupt_batches(batched_df, columns, corruption, key)
    n_corrupt = F.count_if(F.size("chosen_columns") > 0).alias("n_corrupt")
    with atomic_version(spark, out_dir) as version_dir:
        corrupted_df.write.parquet(f"{version_dir}/rows")
        rows_df = spark.read.schema(corrupted_df.schema).parquet(f"{version_dir}/rows")
        batch_groups = rows_df.groupBy(key, "ground_truth", "error_kind")
        batch_groups.agg(F.count("*").alias("n_rows"), n_corrupt).write.parquet(
            f"{version_dir}/labels"
        )
    return rows_df
