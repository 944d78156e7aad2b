"""Measure how injected corruption affects cell values and batch profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.functions.cells import quoted_col, quote_identifier
from batchguard.functions.features import (
    CHANGE_TOLERANCE,
    feature_name_at,
    feature_vector,
)
from batchguard.operators.batch_sizes import dispatch_by_batch_size, grouping_keys
from batchguard.operators.batching import batch_time
from batchguard.operators.corruption import corrupt_batches, should_corrupt
from batchguard.operators.profiling import feature_names, profile_batches
from batchguard.operators.task_time import earliest_start, with_task_start
from batchguard.settings import CorruptionSettings


def profile_with_corruption(
    df: DataFrame,
    columns: Sequence[str],
    settings: CorruptionSettings,
    key: str = "batch_id",
    exact_distinct: bool = True,
) -> DataFrame:
    """Profile every batch before and after corruption in one pass. Requires ``event_time``.

    Returns ``n_rows``, ``batch_time``, ``ground_truth``, ``error_kind`` and two vectors per batch:
    ``features`` for the original rows and ``tested_features`` for the rows after any corruption.
    The result can be passed to ``materialize_timed``.
    """
    vector = feature_vector(feature_names(df.schema, columns))
    label_columns = ("ground_truth", "error_kind")

    def corrupt_and_profile(batches_df: DataFrame, _: bool) -> DataFrame:
        combined_df = corrupt_batches(
            with_task_start(batches_df), columns, settings, key, keep_originals=True
        )
        aggregates = [
            batch_time(),
            earliest_start(),
            *(F.max(name).alias(name) for name in label_columns),
        ]
        return (
            profile_batches(
                combined_df,
                columns,
                [key, "is_original"],
                exact_distinct,
                also=aggregates,
            )
            .withColumn("vector", vector)
            .groupBy(
                *grouping_keys(batches_df, [key]),
                "n_rows",
                "batch_time",
                *label_columns
            )
            .agg(
                F.max_by("vector", "is_original").alias("features"),
                F.min_by("vector", "is_original").alias("tested_features"),
                earliest_start(),
            )
        )

    # Corruption and profiling both handle small and large batches differently, so dispatch once.
    return dispatch_by_batch_size(df, [key], corrupt_and_profile)


def audit_corruption(
    df: DataFrame,
    columns: Sequence[str],
    settings: CorruptionSettings,
    key: str = "batch_id",
) -> DataFrame:
    """Count changed rows and cells per batch, marking no-op corruption as ``is_silent``."""
    snapshot_df = df.withColumn("_before", F.struct(*map(quote_identifier, columns)))
    n_cells_changed = sum(
        (~quoted_col(name).eqNullSafe(F.col("_before")[name])).cast("int")
        for name in columns
    )
    return (
        corrupt_batches(snapshot_df, columns, settings, key)
        .withColumn("_differing", n_cells_changed)
        .groupBy(quote_identifier(key))
        .agg(
            F.count("*").alias("n_rows"),
            F.max("ground_truth").alias("ground_truth"),
            F.max("error_kind").alias("error_kind"),
            F.count_if(F.size("chosen_columns") > 0).alias("n_chosen"),
            F.count_if(F.col("_differing") > 0).alias("n_rows_changed"),
            F.sum("_differing").alias("n_cells_changed"),
        )
        .withColumn(
            "is_silent", (F.col("ground_truth") == 1) & (F.col("n_cells_changed") == 0)
        )
    )


def measure_profile_shifts(
    df: DataFrame,
    columns: Sequence[str],
    settings: CorruptionSettings,
    key: str = "batch_id",
) -> DataFrame:
    """Measure the frequency and size of feature shifts in corrupted batches, per error kind."""
    shifts = F.zip_with(
        "features", "tested_features", lambda before, after: F.abs(after - before)
    )
    feature = feature_name_at(feature_names(df.schema, columns), F.col("place"))
    return (
        profile_with_corruption(
            df.where(should_corrupt(settings, key)), columns, settings, key
        )
        .select("error_kind", F.posexplode(shifts).alias("place", "shift"))
        .groupBy("error_kind", feature.alias("feature"))
        .agg(
            F.count("*").alias("n_batches"),
            F.count_if(F.col("shift") > CHANGE_TOLERANCE).alias("n_moved"),
            F.avg("shift").alias("mean_abs_shift"),
        )
    )
