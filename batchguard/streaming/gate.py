"""Streaming data quality gate that routes a CSV feed to a published table or to quarantine."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.operators.batching import position_to_batch_id
from batchguard.operators.joins import join_group_stats
from batchguard.operators.profiling import profile_batches
from batchguard.operators.scaling import assemble_features
from batchguard.operators.walk_forward import validate_walk_forward
from batchguard.runtime import materialize
from batchguard.settings import ForestSettings, HistoryWindow
from batchguard.sources.feed_csv import LINE_ID_COLUMNS, empty_feed_df, parse_feed_lines
from batchguard.sources.feeds import Feed
from batchguard.sources.incremental import LOAD
from batchguard.sources.text_files import number_lines
from batchguard.streaming.job import StreamingJob

VERDICT_COLUMNS = {"batch_id": "long", "outlier_score": "double", "threshold": "double"}


@dataclass(frozen=True)
class CsvQualityGateJob(StreamingJob):
    """Batches the lines from ``stream_files``, and accepts or quarantines each full batch.

    Batches span files, which must arrive in name order. Each batch is validated against earlier
    ones, or accepted unscored during warm-up. A trailing partial batch is buffered in the
    ``pending`` table. Output is independent of restarts and of the number of files per micro-batch.
    """

    OUTPUT = "accepted"

    feed: Feed
    batch_size: int = 100
    history: HistoryWindow = HistoryWindow()
    settings: ForestSettings = ForestSettings()
    exact_distinct: bool = True

    def store(self, lines: DataFrame, load_id: int) -> None:
        """Combine pending and new rows, validate the full batches and route their rows."""
        position = F.col("row_position")
        df = parse_feed_lines(
            number_lines(lines), self.feed, [*LINE_ID_COLUMNS, "row_position"]
        )
        start_batch, recent_dfs = 0, []
        if load_id > 0:
            recent_dfs = [self.table("recent").read_load(load_id - 1)]
            start_batch = (
                recent_dfs[0].agg(F.zeroifnull(F.max("position") + 1)).first()[0]
            )
            pending_df = self.table("pending").read_load(load_id - 1).drop("batch_id")
            row_offset = start_batch * self.batch_size + pending_df.count()
            df = df.withColumn("row_position", position + row_offset).unionByName(
                pending_df
            )
        df = materialize(
            df.select("*", position_to_batch_id(position, self.batch_size))
        )
        end_batch = start_batch + df.count() // self.batch_size
        full_df = df.where(F.col("batch_id") < end_batch).drop("row_position")

        profiles = profile_batches(
            full_df, self.feed.columns, exact_distinct=self.exact_distinct
        )
        vectors = assemble_features(profiles, self.feed.features)
        self.table("history").write(
            vectors.withColumnRenamed("batch_id", "position"), load_id
        )
        history_df = reduce(
            DataFrame.unionByName, recent_dfs, self.table("history").read_load(load_id)
        )
        in_window = F.col("position") >= end_batch - (self.history.limit or end_batch)
        self.table("recent").write(history_df.where(in_window), load_id)

        scores = (
            validate_walk_forward(history_df, self.history, self.settings, start_batch)
            .withColumnRenamed("position", "batch_id")
            .select(*VERDICT_COLUMNS, "prediction", "n_rows")
        )
        scored_df = join_group_stats(
            full_df, materialize(scores), ["batch_id"], "n_rows"
        ).drop("n_rows")
        is_flagged = F.col("prediction").eqNullSafe(1)
        self.table("pending").write(df.where(F.col("batch_id") >= end_batch), load_id)
        self.table("quarantine").write(
            scored_df.where(is_flagged).drop("prediction"), load_id
        )
        super().store(scored_df.where(~is_flagged).drop("prediction"), load_id)

    def read(self) -> DataFrame:
        """Read all rows so far, each with its batch's validation result and its ``destination``."""
        last_load_id = self.table(self.OUTPUT).last_load()
        if last_load_id is None:
            extra_cols = VERDICT_COLUMNS | {"destination": "string"}
            nulls = {
                name: F.lit(None).cast(data_type)
                for name, data_type in extra_cols.items()
            }
            return empty_feed_df(self.spark, self.feed).withColumns(nulls)
        tables = {
            "accepted": super().read(),
            "quarantine": self.table("quarantine")
            .read(before=last_load_id + 1)
            .drop(LOAD),
            "pending": self.table("pending")
            .read_load(last_load_id)
            .drop("row_position"),
        }
        tagged_dfs = (
            df.withColumn("destination", F.lit(name)) for name, df in tables.items()
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )
