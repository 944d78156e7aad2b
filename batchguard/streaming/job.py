"""Base class for streaming jobs that write micro-batches as loads of incremental tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchguard.sources.incremental import LOAD, IncrementalTable


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that stores its tables and checkpoint in ``folder``.

    Spark replays a micro-batch if the query stops before committing it. To stay idempotent, a job
    writes its ``OUTPUT`` table last and skips any load that is already committed there.
    """

    OUTPUT: ClassVar[str]

    spark: SparkSession
    folder: str

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from this folder's checkpoint if there is one.

        The query processes the available data and stops, unless ``interval`` sets a
        processing-time trigger such as ``"1 minute"``.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_once)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the stored output."""
        self.start(stream).awaitTermination()
        return self.read()

    def table(self, name: str) -> IncrementalTable:
        """Return the job's incremental table with the given name."""
        keys = self.keys if name == self.OUTPUT else ()
        return IncrementalTable(self.spark, f"{self.folder}/{name}", keys)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations, including stateful ones, before ``foreachBatch``."""
        return stream

    def store(self, micro_batch: DataFrame, load_id: int) -> None:
        """Write one micro-batch of the prepared stream to the output table."""
        self.table(self.OUTPUT).write(micro_batch, load_id)

    def read(self) -> DataFrame:
        """Read the current state of the output table."""
        return self.table(self.OUTPUT).current().drop(LOAD)

    @property
    def keys(self) -> Sequence[str]:
        """The upsert keys of the output table; empty if it is append-only."""
        return ()

    def _store_once(self, micro_batch: DataFrame, load_id: int) -> None:
        if self.table(self.OUTPUT).has_load(load_id):
            # A streaming aggregation commits its state only if the micro-batch is consumed.
            micro_batch.write.format("noop").mode("append").save()
        else:
            self.store(micro_batch, load_id)
