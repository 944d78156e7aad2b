"""Streaming monitors for outlier readings and the quality of running experiments."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.operators.detector import Detector
from batchguard.operators.evaluation import run_progress
from batchguard.operators.latency import RUN_KEYS
from batchguard.operators.readings import is_usable
from batchguard.sources.results import filter_run_lines
from batchguard.streaming.job import StreamingJob


@dataclass(frozen=True)
class ReadingAlertJob(StreamingJob):
    """Appends one alert per reading flagged by a fitted detector, which is never retrained.

    Attributes:
        context: Columns copied from the reading to its alert, in addition to ``row_id``.
    """

    OUTPUT = "alerts"

    detector: Detector
    context: Sequence[str] = ()

    def store(self, micro_batch: DataFrame, load_id: int) -> None:
        """Score the readings with no missing features, and write the outliers."""
        valid_df = micro_batch.where(is_usable(self.detector.forest.features))
        outliers = self.detector.judge(valid_df).where(F.col("prediction") == 1)
        super().store(
            outliers.select("row_id", *self.context, "outlier_score"), load_id
        )


@dataclass(frozen=True)
class RunQualityJob(StreamingJob):
    """Tracks each run's outcome counts and slowest step from a stream of result file lines."""

    OUTPUT = "runs"

    @property
    def keys(self) -> Sequence[str]:
        """The upsert keys; a run's row is updated whenever new lines arrive for it."""
        return RUN_KEYS

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Aggregate the lines whose file name matches the run file pattern."""
        return run_progress(filter_run_lines(stream))
