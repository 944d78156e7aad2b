"""Trigram-based peculiarity scoring for text columns."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from batchguard.functions.trigrams import SMOOTHING, peculiarity, score_pooled
from batchguard.operators.batch_sizes import dispatch_by_batch_size, has_small_batches
from batchguard.operators.joins import aggregate_for_join
from batchguard.runtime import materialize

# Scores within this tolerance are treated as equal.
SCORE_TOLERANCE = 1e-9


def max_peculiarity_per_batch(batched: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the maximum peculiarity per batch and column, and the first row with that score."""
    keys = ["batch_id", "column_name"]
    scores = (
        batched.select(
            "batch_id", "row_id", *(peculiarity(batched[c]).alias(c) for c in columns)
        )
        .unpivot(["batch_id", "row_id"], list(columns), "column_name", "score")
        .groupBy(*keys, "score")
        .agg(F.min("row_id").alias("row_id"), F.count("score").alias("n_values"))
    )
    aggregates = F.sum("n_values").alias("n_values"), F.max("score").alias("pcidx")
    if has_small_batches(batched, ["batch_id"]):
        row_scores = F.collect_list(F.struct("row_id", "score"))
        top_rows = F.filter(
            "scored", lambda row: row["score"] >= F.col("pcidx") - SCORE_TOLERANCE
        )
        aggregated = scores.groupBy(*keys).agg(*aggregates, row_scores.alias("scored"))
        return aggregated.withColumn(
            "worst_row_id", F.array_min(top_rows["row_id"])
        ).drop("scored")
    # A large batch may have too many distinct scores for collect_list, so join the maximum back.
    scores = materialize(scores.withColumn("_group", F.struct(*keys)))
    max_scores = aggregate_for_join(scores, ["_group"], F.max("score").alias("_peak"))
    top_row_id = F.when(
        F.col("score") >= F.col("_peak") - SCORE_TOLERANCE, F.col("row_id")
    )
    grouped = scores.join(max_scores, "_group").groupBy(*keys)
    return grouped.agg(*aggregates, F.min(top_row_id).alias("worst_row_id"))


def pooled_peculiarity(batched: DataFrame, column: str) -> DataFrame:
    """Score each value against its batch's trigram frequencies, so that typos stand out as rare."""
    id_cols = ["row_id", "batch_id"]
    schema = StructType(
        [
            *(batched.schema[name] for name in id_cols),
            StructField("pcidx", DoubleType()),
        ]
    )

    def score_arrow_batch(batch: pa.Table) -> pa.Table:
        scores = score_pooled(batch["text"].combine_chunks())
        return batch.select(id_cols).append_column("pcidx", scores)

    def score_batches(batches: DataFrame, are_small: bool) -> DataFrame:
        if are_small:
            return batches.groupBy("batch_id").applyInArrow(score_arrow_batch, schema)
        return _pooled_peculiarity_distributed(batches)

    return dispatch_by_batch_size(
        batched.select(*id_cols, batched[column].alias("text")),
        ["batch_id"],
        score_batches,
    )


def top_peculiar_values(
    df: DataFrame, columns: Sequence[str], key: str, top_n: int = 50
) -> DataFrame:
    """Return the ``top_n`` most peculiar values per column, with their row and batch counts.

    Values are ranked by score (rounded to six decimals), then by text; ``place`` is 1-based.
    """
    rank_window = Window.partitionBy("column_name").orderBy(
        F.round("pcidx", 6).desc(), "text_value"
    )
    return (
        df.unpivot([key], list(columns), "column_name", "text_value")
        .where(F.col("text_value").isNotNull())
        .groupBy("column_name", "text_value")
        .agg(F.count("*").alias("n_rows"), F.count_distinct(key).alias("n_batches"))
        .withColumn("pcidx", peculiarity(F.col("text_value")))
        # Spark applies this limit in every task before the shuffle, so the window stays small.
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("column_name", "place", "text_value", "pcidx", "n_rows", "n_batches")
    )


def _pooled_peculiarity_distributed(texts: DataFrame) -> DataFrame:
    """Compute pooled scores from trigram and bigram counts for batches too large for one task."""
    # Wrap the batch id in a struct to make it a null-safe join key.
    keyed = texts.withColumn("batch", F.struct("batch_id"))
    trigrams = F.regexp_extract_all("text", F.lit("(?s)(?=(.{3}))."), 1)
    occurrences = keyed.select("batch", F.explode(trigrams).alias("trigram"))
    trigram_counts = materialize(occurrences.groupBy("batch", "trigram").count())
    bigrams = F.array(F.substring("trigram", 1, 2), F.substring("trigram", 2, 2))
    with_bigrams = trigram_counts.withColumn("bigram", F.explode(bigrams))
    bigram_counts = with_bigrams.groupBy("batch", "bigram").agg(
        F.sum("count").alias("bigram_count")
    )
    trigram_scores = (
        with_bigrams.join(bigram_counts, ["batch", "bigram"])
        .groupBy("batch", "trigram")
        .agg(F.avg(F.log(F.col("bigram_count") / F.col("count"))).alias("index"))
    )
    row_trigrams = keyed.select(
        "row_id",
        "batch",
        F.isnotnull("text").alias("has_text"),
        F.explode_outer(F.array_distinct(trigrams)).alias("trigram"),
    )
    mean_square = F.zeroifnull(F.sum(F.col("index") ** 2)) / (
        F.count("index") + SMOOTHING
    )
    return (
        row_trigrams.join(materialize(trigram_scores), ["batch", "trigram"], "left")
        .groupBy("row_id", F.col("batch.batch_id").alias("batch_id"))
        .agg(F.when(F.bool_or("has_text"), F.sqrt(mean_square)).alias("pcidx"))
    )
