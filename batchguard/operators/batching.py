"""Split tables into batches and measure the event-time span of each batch."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchguard.functions.arithmetic import integer_divide
from batchguard.functions.cells import seconds_between
from batchguard.operators.batch_sizes import (
    CUT,
    MAX_ROWS,
    SMALL_BATCH_ROWS,
    STRETCH,
    TOTAL_ROWS,
    declared_row_count,
)
from batchguard.operators.ordering import (
    number_and_count,
    number_rows_rounded,
    number_rows_in_chunks,
    running_max,
    compute_chunk_size,
    with_running_aggregates,
)
from batchguard.runtime import materialize, task_slots, compute_num_tasks


def assign_batches(
    df: DataFrame,
    order_by: Sequence[str | Column] = ("row_id",),
    batch_size: int = 100,
    per: Sequence[str] = (),
    max_batches: int | None = None,
    with_position: bool = True,
) -> DataFrame:
    """Add zero-based ``row_position`` and ``batch_id`` columns; only the last batch may be partial.

    ``order_by`` must be unique. With ``per``, each group is batched separately, and null is treated
    as a regular group key. ``max_batches`` keeps only that many leading batches.
    With ``with_position=False``, batching a whole table by one integer key sorts only that key.
    """
    validate_batch_size(batch_size)
    limit = None if max_batches is None else max_batches * batch_size
    key, *other_keys = order_by
    if (
        with_position
        or per
        or limit is not None
        or other_keys
        or not isinstance(key, str)
    ):
        numbered, n_rows = number_and_count(df, order_by, "row_position", per, limit)
    else:
        numbered, n_rows = number_rows_rounded(df, key, "row_position", batch_size)
    batched = numbered.select(
        "*", position_to_batch_id(F.col("row_position"), batch_size, n_rows)
    )
    return batched if with_position else batched.drop("row_position")


def batch_for_profiling(
    df: DataFrame, batch_size: int = 100, copies: int = 1
) -> DataFrame:
    """Assign batches by ``row_id`` like ``assign_batches``, in preparation for profiling.

    Batching and profiling share a single shuffle, regardless of the row ids. This may add a helper
    column, which profiling drops. ``copies`` is the number of times each row will be profiled.
    """
    if batch_size > SMALL_BATCH_ROWS:
        return assign_batches(df, batch_size=batch_size)
    validate_batch_size(batch_size)
    position = "row_position"
    numbered, n_rows = number_rows_in_chunks(
        df, "row_id", position, STRETCH, batch_size, copies
    )
    return numbered.select(
        "*", position_to_batch_id(F.col(position), batch_size, n_rows)
    )


def batch_at_sizes(
    df: DataFrame, batch_sizes: Sequence[int], max_batches: int | None = None
) -> DataFrame:
    """Replicate rows once per batch size for profiling, storing the size in the ``CUT`` column.

    Rows are numbered once and shuffled once, in chunks that hold whole batches of every size.
    """
    if min(batch_sizes) < 1:
        raise ValueError(f"every batch_size must be at least 1: {batch_sizes}")
    position = F.col("row_position")
    lcm_size = math.lcm(*batch_sizes)
    max_size = max(batch_sizes)
    spark = df.sparkSession
    sizes = sorted(set(batch_sizes))
    if max_batches is None:
        numbered = batch_for_profiling(df, lcm_size, len(sizes))
    else:
        numbered = assign_batches(df, batch_size=max_size, max_batches=max_batches)
    n_rows = declared_row_count(numbered, ["batch_id"])
    if STRETCH not in numbered.columns and lcm_size <= SMALL_BATCH_ROWS:
        n_tasks = max(task_slots(spark), compute_num_tasks(spark, n_rows * len(sizes)))
        chunk_id = integer_divide(
            position, compute_chunk_size(n_rows, n_tasks, lcm_size)
        ).cast("int")
        numbered = numbered.withColumn(STRETCH, chunk_id).repartitionById(
            n_tasks, STRETCH
        )
    metadata = {MAX_ROWS: max_size, TOTAL_ROWS: n_rows * len(sizes)}
    batch_id = integer_divide(position, F.col(CUT)).alias("batch_id", metadata=metadata)
    exploded = numbered.drop("batch_id").withColumn(CUT, F.explode(F.lit(sizes)))
    batched = exploded.select("*", batch_id)
    return (
        batched
        if max_batches is None
        else batched.where(F.col("batch_id") < max_batches)
    )


def position_to_batch_id(position: Column, batch_size: int, n_rows: int = 0) -> Column:
    """Convert a row position to a ``batch_id``, with the batch size and row count as metadata."""
    validate_batch_size(batch_size)
    metadata = {MAX_ROWS: batch_size, TOTAL_ROWS: n_rows}
    return integer_divide(position, batch_size).alias("batch_id", metadata=metadata)


def with_event_day(df: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Add the event date as the batch key ``event_day``, dropping rows with a null event time."""
    time = F.col(time_column)
    return df.where(time.isNotNull()).withColumn("event_day", time.cast("date"))


def first_event_time(time_column: str = "event_time") -> Column:
    """Return an aggregate for the event time of the first row by ``row_id``, even if null."""
    return F.min_by(time_column, "row_id")


def last_event_time(time_column: str = "event_time") -> Column:
    """Return an aggregate for the event time of the last row by ``row_id``, even if null."""
    return F.max_by(time_column, "row_id")


def batch_time(time_column: str = "event_time") -> Column:
    """Return an aggregate for the signed seconds from the first to the last row's event time."""
    return seconds_between(
        first_event_time(time_column), last_event_time(time_column)
    ).alias("batch_time")


def batch_time_spans(batched: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Return each batch's event-time span, which is the time budget for validating it."""
    return batched.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        first_event_time(time_column).alias("first_time"),
        last_event_time(time_column).alias("last_time"),
        batch_time(time_column),
    )


def list_batches(batched: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Return each batch's row count, row id range and event-time range."""
    return batched.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.min(time_column).alias("min_time"),
        F.max(time_column).alias("max_time"),
    )


def count_late_rows(batched: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Count the rows in each batch that are older than the latest event time of earlier batches."""
    time = F.col(time_column)
    watermark = F.col("newest_before")
    time_counts = materialize(batched.groupBy("batch_id", time).count())
    max_times = time_counts.groupBy("batch_id").agg(F.max(time).alias("newest"))
    watermarks_df = with_running_aggregates(
        materialize(max_times),
        ["batch_id"],
        {"newest_before": running_max(F.col("newest"))},
    )
    is_late = time < watermark

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        time_counts.join(watermarks_df, "batch_id")
        .groupBy("batch_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.max(watermark).alias("newest_before"),
            count_where(is_late).alias("n_late"),
            F.max(F.when(is_late, seconds_between(time, watermark))).alias(
                "max_late_seconds"
            ),
            count_where(time.isNull()).alias("n_untimed"),
        )
    )


def validate_batch_size(batch_size: int) -> None:
    """Raise ``ValueError`` if ``batch_size`` is less than 1."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
