"""Streaming validation of incoming deliveries against the accumulated history."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.operators.batching import batch_time
from batchguard.operators.corruption import validate_corruption
from batchguard.operators.damage_effects import profile_with_corruption
from batchguard.operators.joins import semi_join_on_key
from batchguard.operators.ordering import number_rows
from batchguard.operators.profiling import profile_batches
from batchguard.operators.scaling import assemble_features
from batchguard.operators.task_time import (
    earliest_start,
    materialize_timed,
    with_task_start,
)
from batchguard.operators.walk_forward import (
    validate_with_accepted_history,
    validate_walk_forward,
)
from batchguard.runtime import materialize
from batchguard.settings import CorruptionSettings, ForestSettings, HistoryWindow
from batchguard.sources.feeds import Feed
from batchguard.streaming.job import StreamingJob

DELIVERY_KEY = "delivery_id"
HISTORY_COLUMNS = (DELIVERY_KEY, "position", "features", "admitted")


@dataclass(frozen=True)
class DeliveryValidationJob(StreamingJob):
    """Appends one validation result, with timings, per delivery.

    Deliveries must arrive complete and in id order. Duplicate deliveries are ignored, and results
    do not depend on micro-batch boundaries. In addition to its own timings, each result records the
    ``elapsed_time`` of its micro-batch, which is its actual latency.

    Attributes:
        damage: Corruption settings that run the job as a live backtest. The job validates a
            possibly corrupted copy of each delivery, trains on the original, and records the
            ground truth with the result.
        admit_flagged: Whether flagged deliveries are included in the history for later ones. If
            False, a flagged delivery leaves a gap in the history window.
        exact_distinct: Whether distinct counts are exact or approximate.
    """

    OUTPUT = "verdicts"

    feed: Feed
    damage: CorruptionSettings | None = None
    history: HistoryWindow = HistoryWindow()
    settings: ForestSettings = ForestSettings()
    admit_flagged: bool = True
    exact_distinct: bool = True

    def __post_init__(self) -> None:
        if self.damage is not None:
            validate_corruption(self.feed.schema, self.feed.columns, self.damage)

    def store(self, batch_df: DataFrame, load_id: int) -> None:
        """Validate each new delivery against earlier ones and append it to the history."""
        start_time = time.perf_counter()
        incoming_df = materialize_timed(self.feed.per_delivery(batch_df, self._profile))
        if load_id == 0:
            vectors_df = _assign_positions(incoming_df, 0)
            start_position = 0
        else:
            vectors_df, start_position = self._after_recent(incoming_df, load_id)
        validate = (
            validate_walk_forward
            if self.admit_flagged
            else validate_with_accepted_history
        )
        results_df = materialize(
            validate(vectors_df, self.history, self.settings, start_position)
        )

        new_history_df = results_df.select(*HISTORY_COLUMNS)
        prior_history_df = vectors_df.where(F.col("position") < start_position).select(
            *HISTORY_COLUMNS
        )
        self.table("history").write(new_history_df, load_id)
        self.table("recent").write(
            self._still_needed(prior_history_df.unionByName(new_history_df)), load_id
        )
        timed_df = results_df.withColumn(
            "elapsed_time", F.lit(time.perf_counter() - start_time)
        )
        super().store(
            timed_df.drop("features", "tested_features", "profile_time"), load_id
        )

    def _after_recent(
        self, incoming_df: DataFrame, load_id: int
    ) -> tuple[DataFrame, int]:
        """Return the union of recent and new deliveries, and the position of the first new one."""
        recent_df = self.table("recent").read_load(load_id - 1)
        start_position, max_id = recent_df.agg(
            F.zeroifnull(F.max("position") + 1), F.max(DELIVERY_KEY)
        ).first()
        if not incoming_df.where(F.col(DELIVERY_KEY) <= F.lit(max_id)).isEmpty():
            duplicates_df = semi_join_on_key(
                self.table("history").read(before=load_id), incoming_df, DELIVERY_KEY
            )
            incoming_df = incoming_df.join(duplicates_df, DELIVERY_KEY, "left_anti")
        return (
            _assign_positions(incoming_df, start_position).unionByName(
                recent_df, allowMissingColumns=True
            ),
            start_position,
        )

    def _still_needed(self, history_df: DataFrame) -> DataFrame:
        """Retain the history window and the max id so the next load avoids a full history scan."""
        if self.history.limit is None:
            return history_df
        last_position, max_id = history_df.agg(
            F.max("position"), F.max(DELIVERY_KEY)
        ).first()
        in_window = F.col("position") > F.lit(last_position) - self.history.limit
        return history_df.where(in_window | (F.col(DELIVERY_KEY) == F.lit(max_id)))

    def _profile(self, df: DataFrame) -> DataFrame:
        columns = self.feed.columns
        exact = self.exact_distinct
        if self.damage is not None:
            return profile_with_corruption(
                df, columns, self.damage, DELIVERY_KEY, exact
            )
        extra_aggs = [batch_time(), earliest_start()]
        profiles_df = profile_batches(
            with_task_start(df), columns, [DELIVERY_KEY], exact, also=extra_aggs
        )
        return assemble_features(profiles_df, self.feed.features)


def _assign_positions(df: DataFrame, start_position: int) -> DataFrame:
    column_exprs = {
        "position": F.col("position") + start_position,
        "admitted": F.lit(True),
    }
    return materialize(
        number_rows(df, [DELIVERY_KEY], "position").withColumns(column_exprs)
    )
