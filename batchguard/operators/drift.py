"""Detect drift by comparing each feature of a batch with its range in preceding batches.

These checks explain predictions and catch changes that a forest cannot detect. They take one row
per batch and feature, with ``batch_id`` (contiguous from 0), ``feature`` and ``raw_value``.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchguard.functions.arithmetic import integer_divide
from batchguard.functions.features import CHANGE_TOLERANCE, is_constant, min_max_scale
from batchguard.operators.batch_sizes import (
    MAX_ROWS,
    STRETCH,
    declared_row_count,
    grouping_keys,
)
from batchguard.operators.ordering import (
    running_max,
    running_min,
    compute_chunk_size,
    with_running_aggregates,
)
from batchguard.runtime import task_slots, compute_num_tasks
from batchguard.settings import HistoryWindow

# Column metadata key for the number of batches per chunk, excluding replicated history.
_OWN_BATCHES = "own_batches"


def partition_with_history(profiles_df: DataFrame, history: HistoryWindow) -> DataFrame:
    """Partition profiles into contiguous chunks, each with a copy of its preceding history.

    Once unpivoted, features can be compared with that ``history`` without another shuffle. The
    input is returned unchanged if batch counts are unknown or the history is too long for one task.
    """
    spark = profiles_df.sparkSession
    n_rows = declared_row_count(profiles_df, ["batch_id"])
    rows_per_profile = 2 * len(profiles_df.columns)
    if (
        not (n_rows and history.limit)
        or compute_num_tasks(spark, history.limit * rows_per_profile) > 1
    ):
        return profiles_df
    n_batches = math.ceil(n_rows / profiles_df.schema["batch_id"].metadata[MAX_ROWS])
    n_tasks = max(
        task_slots(spark), compute_num_tasks(spark, n_batches * rows_per_profile)
    )
    chunk_size = compute_chunk_size(n_batches, n_tasks, history.limit)
    first_chunk, last_chunk = (
        integer_divide(F.col("batch_id") + offset, chunk_size)
        for offset in (0, history.limit)
    )
    return (
        profiles_df.withColumn(
            STRETCH,
            F.explode(F.sequence(first_chunk.cast("int"), last_chunk.cast("int"))),
        )
        .withMetadata(STRETCH, {_OWN_BATCHES: chunk_size})
        .repartitionById(n_tasks, STRETCH)
    )


def with_history_bounds(df: DataFrame, history: HistoryWindow) -> DataFrame:
    """Add each feature's historical min ``lo`` and max ``hi``, and drop the warm-up batches."""
    if history.limit is None:
        value = F.col("raw_value")
        bounds = {"lo": running_min(value), "hi": running_max(value)}
        bounds_df = with_running_aggregates(
            df, ["batch_id"], bounds, partition_by=["feature"]
        )
    else:
        bounds_df = _with_sliding_bounds(df, history.limit)
    return bounds_df.where(F.col("batch_id") >= history.warm_up)


def scale_by_history(df: DataFrame, history: HistoryWindow) -> DataFrame:
    """Min-max scale each feature with bounds from earlier batches only, to avoid data leakage."""
    scaled = min_max_scale(F.col("raw_value"), F.col("lo"), F.col("hi")).alias(
        "scaled_value"
    )
    return with_history_bounds(df, history).select(
        "batch_id", "feature", "lo", "hi", scaled
    )


def find_changed_constants(df: DataFrame, history: HistoryWindow) -> DataFrame:
    """Find changes in historically constant features, which no tree can split on."""
    has_changed = F.abs(F.col("raw_value") - F.col("lo")) > CHANGE_TOLERANCE
    return (
        with_history_bounds(df, history)
        .where(is_constant(F.col("lo"), F.col("hi")) & has_changed)
        .selectExpr(
            "batch_id", "feature", "lo AS history_value", "raw_value AS new_value"
        )
    )


def top_out_of_range_features(
    df: DataFrame, history: HistoryWindow, top_n: int = 3
) -> DataFrame:
    """Return each batch's ``top_n`` out-of-range features, ranked by ``excess``.

    ``excess`` is the distance outside the historical range, divided by the width of that range.
    """
    value = F.col("raw_value")
    low = F.col("lo")
    high = F.col("hi")
    rank_window = Window.partitionBy("batch_id").orderBy(
        F.round("excess", 6).desc(), "feature"
    )
    return (
        with_history_bounds(df, history)
        .withColumn(
            "excess", F.try_divide(F.greatest(value - high, low - value), high - low)
        )
        .where(~is_constant(low, high) & (F.col("excess") > CHANGE_TOLERANCE))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("batch_id", "place", "feature", "raw_value", "lo", "hi", "excess")
    )


def _with_sliding_bounds(df: DataFrame, window_size: int) -> DataFrame:
    """Add the min and max over the preceding ``window_size`` batches, in constant time per row.

    With batches grouped into blocks of that size, each sliding window is a suffix of the previous
    block plus a prefix of the current one. Each row is therefore replicated into the next block,
    and one running window in each direction covers the two parts.
    """
    is_replica = F.col("is_lent")
    value = F.col("raw_value")
    replicated_df = df.withColumn(
        "is_lent", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "block": integer_divide(F.col("batch_id"), window_size)
            + is_replica.cast("int"),
            "offset": F.col("batch_id") % window_size,
        }
    )
    if STRETCH in df.columns:
        blocks_per_chunk = df.schema[STRETCH].metadata[_OWN_BATCHES] // window_size
        replicated_df = replicated_df.where(
            integer_divide(F.col("block"), blocks_per_chunk) == F.col(STRETCH)
        )
    block_window = Window.partitionBy("block", *grouping_keys(df, ["feature"]))
    prefix_window = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def aggregate_windows(
        agg_func: Callable[[Column], Column],
    ) -> tuple[Column, Column]:
        prefix_agg = agg_func(F.when(~is_replica, value))
        suffix_agg = agg_func(F.when(is_replica, value))
        return prefix_agg.over(prefix_window), suffix_agg.over(suffix_window)

    bounds = {
        "lo": F.least(*aggregate_windows(F.min)),
        "hi": F.greatest(*aggregate_windows(F.max)),
    }
    return (
        replicated_df.withColumns(bounds)
        .where(~is_replica)
        .drop("is_lent", "block", "offset", STRETCH)
    )
