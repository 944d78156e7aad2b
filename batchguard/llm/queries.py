"""Predefined queries that apply each corpus operator to the full ``documents`` table.

Each takes a Spark session and a directory of ``<table>.parquet`` tables. The classifiers train on
a subset of the documents and flag the rest as ``held_out`` for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.llm.bpe import encode_documents, load_bpe_tokenizer
from batchguard.llm.decontamination import flag_contaminated
from batchguard.llm.exact_dedup import find_exact_duplicates
from batchguard.llm.jaccard_join import find_near_duplicates
from batchguard.llm.language_id import fit_language_model, identify_languages
from batchguard.llm.pii import detect_pii, fit_pii_model
from batchguard.llm.pii_patterns import PII_KINDS
from batchguard.llm.quality import fit_quality_rules, score_quality
from batchguard.llm.substring_dedup import remove_repeated_passages
from batchguard.llm.token_counts import count_tokens, load_piece_scores
from batchguard.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from batchguard.runtime import repartition_small_scan
from batchguard.sources.tables import read_table

BPE_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
# Holdout splits as (n_folds, fold): a document is held out if crc32(doc_id) % n_folds == fold.
LANGUAGE_FOLD = (3, 1)
LABEL_FOLD = (4, 2)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted language and confidence score for each document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(
        repartition_small_scan(docs.where(~_is_held_out(*LANGUAGE_FOLD)))
    )
    predictions_df = identify_languages(repartition_small_scan(docs), model)
    return predictions_df.select(
        "doc_id", _is_held_out(*LANGUAGE_FOLD), "lang_pred", "score"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item and report the best match."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark_df)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    tokenizer = load_bpe_tokenizer(tokenizer_path(BPE_FILE, tokenizer_dir))
    encoded_df = encode_documents(
        _read_documents(spark, data_dir), tokenizer, decode=True
    )
    return encoded_df.select("doc_id", *token_digests())


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_rules(docs, _read_training_labels(spark, data_dir))
    return _with_prediction(
        score_quality(repartition_small_scan(docs), model), QUALITY_THRESHOLD
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate passages from the documents, keeping the first occurrence."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the pattern matches."""
    docs = _read_documents(spark, data_dir)
    pii_df = detect_pii(docs, fit_pii_model(docs))
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_matches(kind: str) -> Column:
        matches = F.filter(pattern_spans, lambda span: span["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("long").alias("n_learned"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on ``labels``."""
    scores_df = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _with_prediction(scores_df, TOXICITY_THRESHOLD)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Count the tokens in each document using a 32,000-piece unigram model."""
    piece_scores = load_piece_scores(tokenizer_path(PIECES_FILE, tokenizer_dir))
    return count_tokens(_read_documents(spark, data_dir), piece_scores)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the member to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the training split of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    return fit_toxicity_model(docs, _read_training_labels(spark, data_dir))


def tokenizer_path(file_name: str, tokenizer_dir: str = "") -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name))


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 of ``token_ids`` and ``decoded``."""
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~_is_held_out(*LABEL_FOLD))


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def _with_prediction(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select("doc_id", _is_held_out(*LABEL_FOLD), "score", predicted)
