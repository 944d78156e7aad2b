"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.llm.text_arrays import (
    SLICE_BYTES,
    Ragged,
    characters,
    map_texts,
    sanitize_utf8,
    iter_slices,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
# Caps the model matrix at 128 MiB, given 2^17 four-byte buckets per language.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors and per-language log-probabilities of each n-gram bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(examples: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit the model on n-gram counts by ``lang``, using the full ``text`` of each row.

    Rows with a null language or no letters are ignored; duplicate rows are counted individually.
    Counts are pre-aggregated per task before the shuffle, so common languages do not cause skew.
    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    valid_examples = examples.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    example_counts = dict(
        valid_examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(example_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(example_counts)
    totals = (
        valid_examples.select("lang", sanitize_utf8("text").alias("text"))
        .mapInArrow(_count_ngrams, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((len(languages), 2**BUCKET_BITS), smoothing)
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts[lang_indices, totals["bucket"].to_numpy()] += totals["n"].to_numpy()
    n_texts = np.array([example_counts[language] for language in languages], float)
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        tuple(languages), np.log(n_texts / n_texts.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its posterior ``score`` per row.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model
    has no languages. Ties are broken alphabetically.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = np.array(model.languages, object)
    log_priors = model.log_priors

    def classify(texts: pa.Array) -> dict:
        if not len(languages):
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        log_joint = np.tile(log_priors, (len(texts), 1))
        has_letters = np.zeros(len(texts), bool)
        for ngrams in ngram_buckets(texts):
            log_likelihoods = [
                ngrams.reduce(np.add, row.take(ngrams.values), float)
                for row in broadcast_log_probs.value
            ]
            log_joint += np.column_stack(log_likelihoods)
            has_letters |= ngrams.lengths > 0
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        return {
            "lang_pred": np.where(
                has_letters, languages[log_joint.argmax(axis=1)], UNDETERMINED
            ),
            "score": posterior * has_letters,
        }

    prediction = map_texts("text", classify, "lang_pred string, score double")
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def ngram_buckets(texts: pa.Array) -> Iterator[Ragged]:
    """Yield the sparse text-by-bucket matrix in bounded chunks, one entry per n-gram occurrence.

    Texts are lowercased and non-letters are treated as spaces. An n-gram starts at a letter or at
    the space before one.
    """
    chars = characters(pc.utf8_lower(texts), padding=MAX_NGRAM_LENGTH)
    is_letter = np.strings.isalpha(chars.values)
    code_points = np.where(is_letter, chars.values.view(np.uint32), np.uint32(ord(" ")))
    is_start = is_letter[:-1] | is_letter[1:]
    for chunk_start in range(0, len(is_start), SLICE_BYTES):
        starts = chunk_start + np.flatnonzero(
            is_start[chunk_start : chunk_start + SLICE_BYTES]
        )
        buckets = np.empty((len(starts), MAX_NGRAM_LENGTH), np.intp)
        hashes = np.zeros(len(starts), np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ hashes >> 15) + code_points[offset:].take(starts)
            ) * np.uint32(0x9E3779B1)
            buckets[:, offset] = hashes >> 32 - BUCKET_BITS
        yield Ragged(
            buckets.ravel(), np.searchsorted(starts, chars.offsets) * MAX_NGRAM_LENGTH
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            counts = counts_by_language.setdefault(
                language, np.zeros(2**BUCKET_BITS, np.int64)
            )
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for ngrams in chain.from_iterable(map(ngram_buckets, iter_slices(texts))):
                counts += np.bincount(ngrams.values, minlength=len(counts))
    for language, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts).astype(np.int32)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch({"lang": labels, "bucket": buckets, "n": counts[buckets]})
