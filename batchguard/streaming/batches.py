"""Assign streaming rows to fixed-size batches per sender."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.functions.cells import seconds_between
from batchguard.operators.batching import position_to_batch_id
from batchguard.operators.ordering import running_sum, with_running_aggregates
from batchguard.runtime import materialize
from batchguard.streaming.job import StreamingJob


@dataclass(frozen=True)
class BatchAssignmentJob(StreamingJob):
    """Summarizes each sender's batches from rows in ``row_id`` order, at any micro-batch size.

    Keyed streaming state would send all rows of a hot sender through one task. Instead, each
    sender's last batch is persisted and carried into the next micro-batch as one summary row.
    """

    OUTPUT = "batches"

    sender: str
    time_column: str
    batch_size: int = 100

    @property
    def keys(self) -> Sequence[str]:
        """The upsert keys; a partial batch is updated as more of its rows arrive."""
        return self.sender, "batch_id"

    def store(self, micro_batch: DataFrame, load_id: int) -> None:
        """Continue batching from each sender's last batch, and upsert the affected batches."""
        state_table = self.table("last_batches")
        batch_size = self.batch_size
        row_ranges = micro_batch.select(
            self.sender,
            F.lit(1).cast("long").alias("n_rows"),
            *(F.col("row_id").alias(name) for name in ("first_row_id", "last_row_id")),
            *(
                F.col(self.time_column).alias(name)
                for name in ("first_time", "last_time")
            ),
            F.lit(0).cast("long").alias("batch_id"),
            F.lit(True).alias("is_new"),
        )
        if load_id > 0:
            previous_state = state_table.read_load(load_id - 1).withColumn(
                "is_new", F.lit(False)
            )
            row_ranges = row_ranges.unionByName(
                previous_state.select(*row_ranges.columns)
            )

        row_offset = F.col("batch_id") * batch_size
        running_aggs = {"n_before": running_sum(row_offset + F.col("n_rows"))}
        batches = materialize(
            with_running_aggregates(
                row_ranges, ["first_row_id"], running_aggs, [self.sender]
            )
            .groupBy(
                self.sender,
                position_to_batch_id(F.col("n_before") + row_offset, batch_size),
            )
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.min("first_row_id").alias("first_row_id"),
                F.max("last_row_id").alias("last_row_id"),
                F.min_by("first_time", "first_row_id").alias("first_time"),
                F.max_by("last_time", "last_row_id").alias("last_time"),
                F.bool_or("is_new").alias("is_new"),
            )
        )
        latest = batches.groupBy(self.sender).agg(
            F.max_by(F.struct("*"), "batch_id").alias("last")
        )
        state_table.write(latest.select("last.*").drop("is_new"), load_id)
        updated_batches = batches.where("is_new").select(
            *self.keys,
            "n_rows",
            (F.col("n_rows") == batch_size).alias("is_full"),
            "first_row_id",
            "last_row_id",
            seconds_between(F.col("first_time"), F.col("last_time")).alias(
                "batch_time"
            ),
        )
        super().store(updated_batches, load_id)
