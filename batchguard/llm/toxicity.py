"""Score toxicity by comparing Kneser-Ney language models of toxic and non-toxic texts.

Only a few percent of a text's words make it toxic. With a full vocabulary, incidental differences
in the language and topic of the examples would outweigh that signal. The models therefore keep only
discriminative words and bigrams, and map the rest to a single out-of-vocabulary (OOV) symbol.
Word forms too rare to be significant individually are grouped by stem. Each distinct form in a text
adds to the stem's count, so a few examples per language can be enough.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchguard.llm.documents import sample_labelled_documents
from batchguard.llm.kneser_ney import TrigramModel, fit_class_models
from batchguard.llm.text_arrays import (
    Ragged,
    characters,
    lookup_sorted,
    hash_ngrams,
    hash_runs,
    map_texts,
    mix64,
)
from batchguard.operators.joins import materialize_lookup_table
from batchguard.runtime import materialize_as_table

# Minimum G statistic for a term to enter the vocabulary. It is higher for stems, whose occurrences
# within a text are correlated, and for bigrams, which are far more numerous.
EVIDENCE_THRESHOLDS = {"words": 15.0, "stems": 22.0, "pairs": 30.0}
# Minimum ratio between a term's occurrence rates in the two classes.
MIN_RATE_RATIO = 3.0
# Stems are fixed-length word prefixes, which keeps stemming language-agnostic.
STEM_LENGTH = 5
# Each distinct word form in a text counts once towards its stem, up to this limit.
MAX_FORMS_PER_TEXT = 8
N_MINHASHES = 3


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the words, stems and bigrams that are assigned their own symbol."""

    words: np.ndarray
    stems: np.ndarray
    pairs: np.ndarray

    @property
    def n_symbols(self) -> int:
        return 1 + len(self.words) + len(self.stems) + len(self.pairs)

    def symbols(self, words: Ragged, stems: Ragged) -> Ragged:
        """Encode each word by the bigram it ends, falling back to the word, stem, then 0 (OOV)."""
        pairs = hash_ngrams(words, 2)
        symbols = np.zeros(len(words.values), np.int64)
        offset = 0
        for table, keys in (
            (self.stems, stems),
            (self.words, words),
            (self.pairs, pairs),
        ):
            indices = lookup_sorted(table, keys.values)
            symbols = np.where(indices, indices + offset, symbols)
            offset += len(table)
        return Ragged(symbols, words.offsets)

    def trigrams(self, texts: pa.Array) -> Ragged:
        """Encode each word's symbol and the two preceding symbols as a single integer."""
        symbols = self.symbols(*_words_and_stems(texts))
        context = symbols.lag(2) * self.n_symbols + symbols.lag(1)
        return Ragged(context * self.n_symbols + symbols.values, symbols.offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models with a linear calibration from log-likelihood ratio to log-odds."""

    vocabulary: Vocabulary
    ordinary: TrigramModel
    toxic: TrigramModel
    intercept: float = 0.0
    slope: float = 1.0

    def judge(self, text: Column | str) -> Column:
        """Return a struct of ``score`` and ``log_ratio``, the per-word log-likelihood ratio."""

        def score_batch(texts: pa.Array) -> dict:
            trigrams = self.vocabulary.trigrams(texts)
            distinct = np.unique(trigrams.values)
            log_ratios = self.toxic.log_probabilities(distinct)
            log_ratios -= self.ordinary.log_probabilities(distinct)
            total = trigrams.reduce(
                np.add, log_ratios[np.searchsorted(distinct, trigrams.values)]
            )
            mean_ratio = total / np.maximum(trigrams.lengths, 1)
            is_empty = trigrams.lengths == 0
            score = np.exp(-np.logaddexp(0, -self.intercept - self.slope * mean_ratio))
            return {
                "score": score * ~is_empty,
                "log_ratio": pa.array(mean_ratio, mask=is_empty),
            }

        return map_texts(text, score_batch, "score double, log_ratio double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_expressions: int = 50_000,
    seed: int = 1,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents whose ``toxic`` label is 1 or 0.

    The vocabulary has at most ``max_expressions`` each of words, stems and bigrams. Null labels are
    ignored, and examples are approximately deduplicated. With one class or no examples, every text
    with words scores the smoothed fraction of toxic examples, which is 0.25 for an empty sample.
    """
    if not 0 < max_expressions < 2**19:
        raise ValueError("max_expressions must be positive and below 2^19")
    sample = materialize_as_table(
        sample_labelled_documents(docs, labels, "toxic", max_examples, seed)
    )
    examples = sample.join(_deduplicate_examples(sample), "doc_id")
    vocabulary = _select_vocabulary(examples, max_expressions)
    counts = (
        _explode_keys(examples, vocabulary.trigrams)
        .groupBy("label", "key")
        .count()
        .toArrow()
        .sort_by("key")
    )
    label, trigram, n = (counts[name].to_numpy() for name in ("label", "key", "count"))
    by_class = [
        (trigram[label == class_id], n[label == class_id]) for class_id in (0, 1)
    ]
    model = ToxicityModel(vocabulary, *fit_class_models(by_class, vocabulary.n_symbols))
    scored_df = examples.select(
        "doc_id", "label", model.judge("text")["log_ratio"].alias("ratio")
    )
    table = scored_df.toArrow().drop_null().sort_by("doc_id")
    intercept, slope = _calibrate(table["ratio"].to_numpy(), table["label"].to_numpy())
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and the underlying ``log_ratio``.

    Null texts and texts without words get a score of 0 and a null ratio.
    """
    return docs.select("doc_id", model.judge("text").alias("judged")).select(
        "doc_id", "judged.*"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, without a shuffle."""
    return docs.where(model.judge("text")["score"] < threshold)


def _words_and_stems(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return hashes of the lowercased words and of their first ``STEM_LENGTH`` characters."""
    chars = characters(pc.utf8_lower(texts), padding=STEM_LENGTH)
    is_alnum = np.strings.isalnum(chars.values)
    code_points = chars.values.view(np.uint32)
    words, lengths = hash_runs(chars, is_alnum)
    starts = np.flatnonzero(is_alnum[1:] & ~is_alnum[:-1]) + 1
    stems = np.zeros(len(starts), np.uint64)
    for position in range(STEM_LENGTH):
        stems = mix64(
            stems + code_points[position:].take(starts) * (position < lengths)
        )
    return words, Ragged(stems, words.offsets)


def _explode_keys(examples: DataFrame, key_fn) -> DataFrame:
    """Return one row per key that ``key_fn`` extracts from each example's text."""
    result = map_texts(
        "text", lambda texts: {"keys": key_fn(texts).to_arrow()}, "keys array<long>"
    )
    return examples.select("doc_id", "label", F.explode(result["keys"]).alias("key"))


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that is the lowest in its class for all of its MinHash values.

    Without deduplication, the wording of a frequently copied text would look typical of its class.
    """

    def compute_minhashes(texts: pa.Array) -> Ragged:
        shingles = hash_ngrams(_words_and_stems(texts)[0], 4)
        minhashes = [
            shingles.reduce(np.minimum, mix64(shingles.values + i))
            for i in range(N_MINHASHES)
        ]
        return Ragged(
            np.column_stack(minhashes).ravel(), np.arange(len(texts) + 1) * N_MINHASHES
        )

    min_ids = (
        _explode_keys(sample, compute_minhashes)
        .groupBy("label", "key")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    counts = min_ids.groupBy("doc_id").count()
    return materialize_lookup_table(
        counts.where(F.col("count") == N_MINHASHES).select("doc_id")
    )


def _select_vocabulary(examples: DataFrame, limit: int) -> Vocabulary:
    """Select discriminative words, then stems, then bigrams, each from the remaining OOV words."""
    class_sizes = dict(examples.groupBy("label").count().collect())
    empty = np.empty(0, np.uint64)
    vocabulary = Vocabulary(empty, empty, empty)
    if len(class_sizes) < 2:
        return vocabulary
    for kind, threshold in EVIDENCE_THRESHOLDS.items():
        keys_df = _explode_keys(
            examples, partial(_out_of_vocabulary_keys, vocabulary, kind)
        )
        max_per_text = MAX_FORMS_PER_TEXT if kind == "stems" else 1
        totals = {label: size * max_per_text for label, size in class_sizes.items()}
        vocabulary = replace(
            vocabulary,
            **{kind: _select_discriminative_keys(keys_df, totals, threshold, limit)},
        )
    return vocabulary


def _out_of_vocabulary_keys(
    vocabulary: Vocabulary, kind: str, texts: pa.Array
) -> Ragged:
    """Extract word, stem or bigram hashes from each text's out-of-vocabulary words."""
    words, stems = _words_and_stems(texts)
    is_oov = Ragged(vocabulary.symbols(words, stems).values == 0, words.offsets)
    if kind == "pairs":
        return hash_ngrams(words, 2).where(is_oov.values & is_oov.lag(1)).distinct()
    if kind == "stems":
        return _capped_stems(stems.where(is_oov.values), words.where(is_oov.values))
    return words.where(is_oov.values).distinct()


def _capped_stems(stems: Ragged, words: Ragged) -> Ragged:
    """Return the stems of each text's distinct words, each at most ``MAX_FORMS_PER_TEXT`` times."""
    order = np.lexsort((words.values, words.owners))
    is_first = Ragged(words.values[order], words.offsets).run_starts()
    sorted_stems = Ragged(stems.values[order], stems.offsets).where(is_first).sorted()
    return sorted_stems.where(
        sorted_stems.values != sorted_stems.lag(MAX_FORMS_PER_TEXT)
    )


def _select_discriminative_keys(
    keys_df: DataFrame, totals: dict[int, int], threshold: float, limit: int
) -> np.ndarray:
    """Select keys whose occurrence rates differ between classes, by rate ratio and G-test.

    ``totals`` holds the maximum possible number of occurrences of a key in each class.
    """
    counts = keys_df.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("label").alias("n_toxic")
    )
    class_counts = {0: F.col("n") - F.col("n_toxic"), 1: F.col("n_toxic")}
    pooled_rate = F.col("n") / sum(totals.values())
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / (total * expected))).otherwise(
            0
        )
        for label, total in sorted(totals.items())
        for observed, expected in (
            (class_counts[label], pooled_rate),
            (total - class_counts[label], 1 - pooled_rate),
        )
    )
    rates = [class_counts[label] / total for label, total in totals.items()]
    selected_df = (
        counts.where(F.greatest(*rates) >= MIN_RATE_RATIO * F.least(*rates))
        .select("key", g_statistic.alias("evidence"))
        .where(F.col("evidence") >= threshold)
        .orderBy(F.desc("evidence"), "key")
        .limit(limit)
    )
    return np.sort(selected_df.toArrow()["key"].to_numpy().view(np.uint64))


def _calibrate(ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression and return its intercept and slope.

    Uses damped Newton steps with a small L2 penalty.
    """
    if not 0 < labels.sum() < len(labels) or np.ptp(ratios) < 1e-12:
        return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 3))), 0.0
    median, stddev = np.median(ratios), ratios.std()
    features = np.column_stack([np.ones(len(ratios)), (ratios - median) / stddev])
    weights, l2_penalty = np.zeros(2), 1e-3
    for _ in range(200):
        predicted = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = (predicted - labels) @ features + l2_penalty * weights
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return float(weights[0] - weights[1] * median / stddev), float(weights[1] / stddev)
