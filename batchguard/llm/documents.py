"""Helpers for document join keys, filtering by verdict, and sampling labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchguard.operators.joins import materialize_lookup_table


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a non-null join key, using a text hash to disambiguate null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("version")).alias(
        "doc_key"
    )


def filter_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept``, deduplicated by document key.

    ``verdicts`` has a ``doc_key`` for each row of ``docs``. Only the keys of dropped and duplicate
    rows are joined, so the texts are not shuffled unless there are too many keys to broadcast.
    """
    dropped_or_duplicate_keys = materialize_lookup_table(
        verdicts.groupBy("doc_key")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .where(~F.col("kept") | (F.col("n_rows") > 1))
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    filtered = keyed_docs.join(dropped_or_duplicate_keys, "doc_key", "left_anti")
    duplicate_keys = dropped_or_duplicate_keys.where("kept")
    if not duplicate_keys.isEmpty():
        filtered = filtered.union(
            keyed_docs.join(duplicate_keys, "doc_key", "left_semi").dropDuplicates(
                ["doc_key"]
            )
        )
    return filtered.select("row.*")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int, seed: int
) -> DataFrame:
    """Deterministically sample up to ``max_examples`` rows of ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1 are ignored, and 1 takes precedence if a document has both.
    """
    sampled_labels = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        materialize_lookup_table(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
