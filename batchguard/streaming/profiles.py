"""Streaming jobs that update profiles incrementally and support late-arriving data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.jobs.history import IncrementalProfiles
from batchguard.operators.profiling import (
    STACKED_NAMES,
    profile_batches,
    stack_profiles,
)
from batchguard.runtime import materialize
from batchguard.sources.feeds import Feed
from batchguard.streaming.job import StreamingJob

# Statistics that can be updated incrementally with constant-size state.
RUNNING_STATISTICS = ("completeness", "max", "mean", "min", "stddev")


@dataclass(frozen=True)
class DeliveryProfileJob(StreamingJob):
    """Maintains one exact profile per delivery, handling out-of-order and duplicate rows.

    Previously seen rows are stored in a table rather than in streaming state. A duplicate can
    arrive at any time, so that state could never be evicted.
    """

    OUTPUT = "profiles"

    feed: Feed

    def store(self, batch_df: DataFrame, load_id: int) -> None:
        """Recompute the profiles of deliveries that have new rows in this micro-batch."""
        self._profiles().merge(self.feed.shape_deliveries(batch_df), load_id)

    def read(self) -> DataFrame:
        """Return the current profile of each delivery."""
        return self._profiles().read().drop("merge_action")

    def _profiles(self) -> IncrementalProfiles:
        return IncrementalProfiles(
            self.spark, self.folder, "delivery_id", self.feed.columns
        )


@dataclass(frozen=True)
class HourlyProfileJob(StreamingJob):
    """Maintains statistics per sender, hourly event-time window and numeric column.

    Uses no watermark or streaming state. New readings are merged directly into the stored hourly
    aggregates, so they can arrive arbitrarily late.
    """

    OUTPUT = "hours"

    sender: str
    time_column: str
    columns: Sequence[str]

    @property
    def keys(self) -> Sequence[str]:
        """Upsert keys used to replace an hour's statistics when new readings arrive."""
        return self.sender, "hour_start", "column_name"

    def store(self, batch_df: DataFrame, load_id: int) -> None:
        """Aggregate readings with a non-null event time and upsert the hourly statistics."""
        windowed_df = batch_df.withColumn(
            "hour_start", F.window(self.time_column, "1 hour")["start"]
        )
        profiles_df = profile_batches(
            windowed_df,
            self.columns,
            [self.sender, "hour_start"],
            statistics=RUNNING_STATISTICS,
        )
        stacked_df = stack_profiles(profiles_df, batch_df.schema, self.columns)
        hourly_df = stacked_df.select(
            *self.keys, "n_rows", *map(STACKED_NAMES.get, RUNNING_STATISTICS)
        )
        super().store(
            self._merged_with_stored(materialize(hourly_df)) if load_id else hourly_df,
            load_id,
        )

    def _merged_with_stored(self, hourly_df: DataFrame) -> DataFrame:
        event_date = F.col("hour_start").cast("date")
        min_date, max_date = map(
            F.lit, hourly_df.agg(F.min(event_date), F.max(event_date)).first()
        )
        stored_df = self.read().where(event_date.between(min_date, max_date))
        incoming_df = hourly_df.withColumn("is_new", F.lit(True))
        partial_aggs_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)

        n = F.round(F.col("completeness") * F.col("n_rows"))
        mean = F.col("mean_value")
        n_total = F.sum(n)
        min_value = F.min("min_value")
        max_value = F.max("max_value")
        # Sums of squared deviations within and between the two partial aggregates.
        ss_within = F.zeroifnull(F.sum(F.col("stddev_value") ** 2 * (n - 1)))
        ss_between = F.try_divide(
            (F.max(mean) - F.min(mean)) ** 2 * F.min(n) * F.max(n), n_total
        )
        overall_mean = F.when(min_value == max_value, min_value).otherwise(
            F.try_divide(F.sum(n * mean), n_total)
        )
        merged_df = partial_aggs_df.groupBy(*self.keys).agg(
            F.sum("n_rows").alias("n_rows"),
            (n_total / F.sum("n_rows")).alias("completeness"),
            max_value.alias("max_value"),
            overall_mean.alias("mean_value"),
            min_value.alias("min_value"),
            F.when(n_total > 1, F.sqrt((ss_within + ss_between) / (n_total - 1))).alias(
                "stddev_value"
            ),
            F.bool_or("is_new").alias("is_new"),
        )
        return merged_df.where("is_new").drop("is_new")
