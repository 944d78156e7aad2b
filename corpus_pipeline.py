"""Prepare training data: remove toxic, duplicate and contaminated documents, then tokenize.

Each stage takes a SparkSession, the previous stage's output and the table directory. Filter stages
return the retained rows unchanged, including any extra columns. Null text is treated as empty,
duplicate rows are reduced to one, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from batchguard.llm import queries
from batchguard.llm.bpe import encode_documents, load_bpe_tokenizer
from batchguard.llm.decontamination import drop_contaminated
from batchguard.llm.exact_dedup import drop_exact_duplicates
from batchguard.llm.jaccard_join import drop_near_duplicates
from batchguard.llm.toxicity import drop_toxic
from batchguard.runtime import materialize_as_table, repartition_small_scan
from batchguard.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. Texts without words are kept."""
    model = queries.toxicity_model(spark, sf_dir)
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.8 and keep the smallest id in each cluster."""
    return drop_near_duplicates(repartition_small_scan(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    tokenizer = load_bpe_tokenizer(queries.tokenizer_path(queries.BPE_FILE))
    encoded_df = encode_documents(repartition_small_scan(docs), tokenizer, decode=True)
    return encoded_df.select("doc_id", *queries.token_digests(), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
