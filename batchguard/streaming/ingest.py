"""Continuous ingestion of a feed's CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from batchguard.sources.feed_csv import empty_feed_df, parse_feed_lines
from batchguard.sources.feeds import Feed
from batchguard.sources.tables import bounded_reader
from batchguard.sources.text_files import number_lines, scan_lines
from batchguard.streaming.job import StreamingJob


def stream_files(
    spark: SparkSession, landing_dir: str, **options: str | int
) -> DataFrame:
    """Stream lines from a landing directory. ``options`` are passed to Spark's file source."""
    return scan_lines(spark, bounded_reader(spark, **options), landing_dir)


@dataclass(frozen=True)
class CsvIngestJob(StreamingJob):
    """Appends ``stream_files`` lines to a typed table exactly once, regardless of event time."""

    OUTPUT = "rows"

    feed: Feed

    def store(self, lines: DataFrame, load_id: int) -> None:
        """Number, parse and append the lines. A file never spans multiple micro-batches."""
        super().store(parse_feed_lines(number_lines(lines), self.feed), load_id)

    def read(self) -> DataFrame:
        """Read the ingested rows, or return an empty DataFrame if nothing has been ingested."""
        if self.table(self.OUTPUT).last_load() is None:
            return empty_feed_df(self.spark, self.feed)
        return super().read()
