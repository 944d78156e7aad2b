"""Random ranking of rows within each batch, for batches of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchguard.operators.batch_sizes import dispatch_by_batch_size, grouping_keys
from batchguard.operators.joins import broadcast_if_few_bytes
from batchguard.runtime import (
    materialize,
    partition_for_work,
    task_slots,
    compute_num_tasks,
)

MAX_SLICES = 32_768
# Slices are hash-partitioned, so several per task are needed to balance the load.
SLICES_PER_TASK = 8

BATCH = "_batch"
DRAW = "_draw"
SLICE = "_slice"
BEFORE = "_before"


def rank_randomly(
    df: DataFrame, key: str, random_value: Column, facts: Mapping[str, Column]
) -> DataFrame:
    """Add a 1-based ``draw_rank``, ``n_rows`` and the aggregates in ``facts``, all per batch.

    ``random_value`` must be uniform between 0 and 1; ``row_id`` breaks ties. A small batch uses a
    single window. A large one is bucketed by ``random_value`` into evenly sized, ordered slices.
    """

    def rank_batches(batches: DataFrame, are_small: bool) -> DataFrame:
        rank_fn = _rank_in_windows if are_small else _rank_in_slices
        ranked = rank_fn(
            batches.withColumn(DRAW, random_value),
            key,
            {"n_rows": F.count("*"), **facts},
        )
        return ranked.drop(DRAW)

    return dispatch_by_batch_size(df, [key], rank_batches)


def _rank_in_windows(
    drawn: DataFrame, key: str, facts: Mapping[str, Column]
) -> DataFrame:
    rank_window = Window.partitionBy(*grouping_keys(drawn, [key])).orderBy(
        DRAW, "row_id"
    )
    batch_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_cols = {name: agg.over(batch_window) for name, agg in facts.items()}
    return drawn.withColumns(
        {"draw_rank": F.row_number().over(rank_window), **agg_cols}
    )


def _rank_in_slices(
    drawn: DataFrame, key: str, facts: Mapping[str, Column]
) -> DataFrame:
    # Wrap the join key in a struct to make the joins null-safe.
    keyed = drawn.withColumn(BATCH, F.struct(*grouping_keys(drawn, [key])))
    aggregated = keyed.groupBy(BATCH).agg(
        *(agg.alias(name) for name, agg in facts.items())
    )
    spark = drawn.sparkSession
    batch_stats = materialize(aggregated)
    n_rows = batch_stats.agg(F.sum("n_rows")).first()[0] or 1
    total_slices = SLICES_PER_TASK * max(
        task_slots(spark), compute_num_tasks(spark, n_rows)
    )
    n_slices = F.ceil(F.col("n_rows") / n_rows * total_slices)
    with_stats = keyed.join(broadcast_if_few_bytes(batch_stats), BATCH)
    sliced = with_stats.withColumn(
        SLICE, F.floor(F.col(DRAW) * F.least(n_slices, F.lit(MAX_SLICES)))
    )
    offset_window = (
        Window.partitionBy(BATCH)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offset = F.zeroifnull(F.sum("count").over(offset_window)).alias(BEFORE)
    offsets = sliced.groupBy(BATCH, SLICE).count().select(BATCH, SLICE, slice_offset)
    rank_window = Window.partitionBy(BATCH, SLICE).orderBy(DRAW, "row_id")
    return (
        partition_for_work(sliced, BATCH, SLICE, n_rows=n_rows)
        .withColumn("draw_rank", F.row_number().over(rank_window))
        .join(broadcast_if_few_bytes(materialize(offsets)), [BATCH, SLICE])
        .withColumn("draw_rank", F.col("draw_rank") + F.col(BEFORE))
        .drop(BATCH, SLICE, BEFORE)
    )
