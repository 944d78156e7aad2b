"""Exact deduplication by deterministic block naming, in built-in expressions only.

Texts are cut into blocks of a fixed size, and sorting gives equal blocks equal integer names. Pairs
of neighbouring names are then named in the same way, level by level, until each text has a single
name. Hashes only spread the sorting over the cluster; equality is always decided on the values.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchguard.llm.documents import document_key, filter_documents, text_or_empty
from batchguard.operators.joins import aggregate_for_join, materialize_lookup_table
from batchguard.runtime import materialize_as_table

BLOCK_BYTES = 2048
HOT_BUCKET_ROWS = 256
MAX_HOT_BUCKETS = 100_000
# Stands beside the last name of an odd sequence. Ranks start at 1, so it is nobody's name.
_NO_NAME = 0


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group rows whose texts are equal byte for byte; null equals the empty text.

    Returns per row ``doc_id``, the group's largest id ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, which is for audits and decides nothing. Repeated rows each count and share
    their verdict. A row without an id is kept only if no row of its group has one.
    """
    return _verdicts(docs, block_bytes).drop("doc_key")


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row of ``docs`` for each distinct text, the one with the largest ``doc_id``."""
    return filter_documents(docs, _verdicts(docs, block_bytes))


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """A ``level`` and a ``name`` per ``doc_key``, both equal if and only if the texts are."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    levels = [
        materialize_as_table(_assign_block_ids(_split_into_blocks(docs, block_bytes)))
    ]
    last_place = levels[0].agg(F.max("last_place")).first()[0] or 0
    for _ in range(last_place.bit_length()):
        levels.append(
            materialize_as_table(_assign_pair_ids(levels[-1].where("last_place > 0")))
        )
    finished = (
        names.where("last_place = 0").select(
            "doc_key", F.lit(level).alias("level"), "name"
        )
        for level, names in enumerate(levels)
    )
    return reduce(DataFrame.union, finished).distinct()


def _verdicts(docs: DataFrame, block_bytes: int) -> DataFrame:
    digests = docs.select(
        document_key(), "doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    rows = materialize_as_table(
        digests.join(assign_content_ids(docs, block_bytes), "doc_key")
    )
    groups = aggregate_for_join(
        rows,
        ["level", "name"],
        F.max("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return rows.join(groups, ["level", "name"]).select(
        "doc_key", "doc_id", "keep_id", "group_size", kept, "text_sha256"
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """One row per block; the empty text has one empty block."""
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("content"))
    last_place = F.floor(
        F.greatest(F.length("content") - 1, F.lit(0)) / block_bytes
    ).cast("int")
    places = texts.withColumn("last_place", last_place).select(
        "*", F.explode(F.sequence(F.lit(0), last_place)).alias("place")
    )
    block = F.substring("content", F.col("place") * block_bytes + 1, block_bytes).alias(
        "block"
    )
    return places.select("doc_key", "place", "last_place", block).withColumn(
        "bucket", F.hash("block")
    )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Name most blocks in a single shuffle, and those of crowded buckets once per value."""
    hot = materialize_lookup_table(
        blocks.groupBy("bucket")
        .count()
        .where(F.col("count") > HOT_BUCKET_ROWS)
        .orderBy(F.desc("count"), "bucket")
        .limit(MAX_HOT_BUCKETS)
        .select("bucket")
    )
    named = blocks.join(hot, "bucket", "left_anti").withColumn(
        "name", _bucket_rank_id("block")
    )
    if not hot.isEmpty():
        common = materialize_as_table(blocks.join(hot, "bucket", "left_semi"))
        named = named.unionByName(_assign_distinct_value_ids(common, "block"))
    return named.select("doc_key", "place", "last_place", "name")


def _assign_pair_ids(names: DataFrame) -> DataFrame:
    halved = [
        F.shiftright(column, 1).alias(column) for column in ("place", "last_place")
    ]
    is_left = F.col("place") % 2 == 0
    pairs = names.groupBy("doc_key", *halved).agg(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(~is_left, F.col("name"))), F.lit(_NO_NAME)).alias(
            "right"
        ),
    )
    named = _assign_distinct_value_ids(pairs, "left", "right")
    return named.select("doc_key", "place", "last_place", "name")


def _assign_distinct_value_ids(rows: DataFrame, *value: str) -> DataFrame:
    values = rows.select(*value).distinct().withColumn("bucket", F.hash(*value))
    return rows.join(
        values.select(*value, _bucket_rank_id(*value).alias("name")), list(value)
    )


def _bucket_rank_id(*value: str) -> Column:
    """The 32 bits of a value's bucket, followed by its rank among that bucket's values."""
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy(*value))
    return F.shiftleft(F.col("bucket").cast("long"), 32) + rank
