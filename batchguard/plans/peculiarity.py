"""Queries that compute text peculiarity scores from character trigrams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.functions.trigrams import peculiarity, peculiarity_with_count
from batchguard.operators import text
from batchguard.runtime import repartition_small_scan
from batchguard.sources.feeds import RETAIL, deduplicate_deliveries
from batchguard.sources.tables import read_table


def value_peculiarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each retail row's description using only its own trigrams."""
    lines = read_table(spark, data_dir, RETAIL.table)
    return lines.select("row_id", peculiarity(F.col("description")).alias("pcidx"))


def long_text_peculiarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text peculiarity score and distinct trigram count."""
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    scored = documents.withColumn("score", peculiarity_with_count(F.col("text")))
    return scored.select("doc_id", "score.n_trigrams", "score.pcidx")


def batch_peculiarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum score of each text column in each retail batch of 1,000 rows.

    ``worst_row_id`` identifies the first row with that score.
    """
    return text.max_peculiarity_per_batch(
        RETAIL.load_batches(spark, data_dir, 1_000), RETAIL.text_columns
    )


def pooled_peculiarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each description using trigram counts pooled over its batch of 1,000 rows.

    A typo rarely changes a value's own score, but it adds trigrams that the batch's other values
    do not contain.
    """
    return text.pooled_peculiarity(
        RETAIL.load_batches(spark, data_dir, 1_000), "description"
    )


def most_peculiar_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 top-scoring values per incoming text column, with row and delivery counts."""
    lines = deduplicate_deliveries(read_table(spark, data_dir, "incoming_lines"))
    top_values = text.top_peculiar_values(lines, RETAIL.text_columns, "delivery_id")
    return top_values.withColumnRenamed("n_batches", "n_deliveries")
