"""Queries that compute batch profiles and incrementally update stored profiles."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.jobs.history import BatchHistory, IncrementalProfiles
from batchguard.operators.batching import assign_batches, with_event_day
from batchguard.operators.cardinality import cumulative_distinct_counts
from batchguard.operators.columns import data_columns
from batchguard.operators.ordering import number_rows
from batchguard.operators.profiling import (
    profile_at_sizes,
    profile_batches,
    profile_colocated_batches,
    stack_profiles,
)
from batchguard.runtime import run_concurrently, scratch_folder
from batchguard.settings import BATCH_SIZES
from batchguard.sources.feeds import COMPRESSOR, HOUSEHOLD, RETAIL
from batchguard.sources.incremental import LOAD
from batchguard.sources.tables import read_table


def profile_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 27 statistics for each batch of 100 retail invoice lines."""
    return profile_colocated_batches(
        RETAIL.load_for_profiling(spark, data_dir), RETAIL.columns
    )


def profile_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 42 statistics for each batch of 100 power readings.

    A measure that is entirely null in a batch has completeness 0 and null numeric statistics.
    """
    return profile_batches(
        HOUSEHOLD.load_for_profiling(spark, data_dir), HOUSEHOLD.columns
    )


def profile_compressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90 statistics for each batch of 100 compressor readings."""
    return profile_colocated_batches(
        COMPRESSOR.load_for_profiling(spark, data_dir), COMPRESSOR.columns
    )


def profile_large_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile retail batches of 10,000 rows using approximate distinct counts.

    The sketch has about 5% error, so a distinct ratio may exceed 1. All other statistics are exact.
    """
    batched_df = RETAIL.load_for_profiling(spark, data_dir, batch_size=10_000)
    return profile_batches(batched_df, RETAIL.columns, exact_distinct=False)


def profile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each retail delivery after deduplicating on ``row_id``."""
    return RETAIL.profile_deliveries(read_table(spark, data_dir, "incoming_lines"))


def profile_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile retail rows by invoice day, excluding rows with a null date."""
    return profile_batches(
        with_event_day(RETAIL.load(spark, data_dir)), RETAIL.columns, ["event_day"]
    )


def profile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group retail rows by stock code and profile the other five columns.

    This helps trace an issue to specific products. Group sizes are heavily skewed, which does not
    affect accuracy.
    """
    value_columns = [name for name in RETAIL.columns if name != "stock_code"]
    return profile_batches(RETAIL.load(spark, data_dir), value_columns, ["stock_code"])


def profile_all_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile power readings in batches of 100, 1,000 and 10,000, one row per batch and measure."""
    readings_df = HOUSEHOLD.load(spark, data_dir)
    profiles_df = profile_at_sizes(readings_df, HOUSEHOLD.columns, BATCH_SIZES)
    return stack_profiles(profiles_df, readings_df.schema, HOUSEHOLD.columns).drop(
        "column_role", "pcidx"
    )


def profile_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ``orders``, ``part`` and ``embeddings`` tables, which have no feed definition.

    Each table is ordered by its first column and split into batches of 1,000. The result has one
    row per batch and non-key, non-timestamp column, with the statistics for that column's type.
    """

    def profile_table(table_name: str) -> DataFrame:
        table_df = read_table(spark, data_dir, table_name)
        key_columns = table_df.columns[:1]
        columns = data_columns(table_df.schema, ids=key_columns)
        profiles_df = profile_batches(
            assign_batches(table_df, key_columns, batch_size=1_000), columns
        )
        stacked_df = stack_profiles(profiles_df, table_df.schema, columns)
        return stacked_df.select(F.lit(table_name).alias("table_name"), "*")

    profile_dfs = run_concurrently(
        spark, profile_table, ["orders", "part", "embeddings"]
    )
    return reduce(DataFrame.unionByName, profile_dfs)


def running_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts for each raw retail text column.

    A jump in the cumulative count means that many previously unseen values arrived at once.
    """
    lines_df = with_event_day(read_table(spark, data_dir, RETAIL.table), "invoice_date")
    return cumulative_distinct_counts(lines_df, ["invoice_no", *RETAIL.text_columns])


def update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the power readings in two halves, replay the second, and return the profile history.

    ``written_in_load`` shows that the second load profiles only new and incomplete batches.
    """
    readings_df = HOUSEHOLD.load(spark, data_dir)
    positions_df = number_rows(readings_df.select("row_id"), ["row_id"], "position")
    midpoint_df = positions_df.where(F.col("position") == readings_df.count() // 2)
    is_first_half = F.col("row_id") < F.lit(midpoint_df.agg(F.min("row_id")).first()[0])

    history = BatchHistory(spark, scratch_folder(spark, "history"), HOUSEHOLD.columns)
    for load_filter in (is_first_half, ~is_first_half, ~is_first_half):
        history.add(readings_df.where(load_filter))
    written_in_load = F.col(LOAD).alias("written_in_load")
    return history.read().select(
        "batch_id", written_in_load, "n_rows", *HOUSEHOLD.features
    )


def restate_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into the stored daily retail profiles and return the result.

    ``merge_action`` is ``kept`` for a day with only base rows, ``inserted`` for a day with only
    delivered rows, and ``updated`` for a day that was recomputed because it has both.
    """
    base_df = with_event_day(RETAIL.load(spark, data_dir))
    daily_profiles = IncrementalProfiles(
        spark, scratch_folder(spark, "days"), "event_day", RETAIL.columns, base_df
    )
    daily_profiles.store_base()
    daily_profiles.merge(
        with_event_day(
            RETAIL.shape_deliveries(read_table(spark, data_dir, "incoming_lines"))
        )
    )
    return daily_profiles.read().select(
        "event_day", "merge_action", "n_rows", *RETAIL.features
    )
