"""The index of peculiarity: how unusual a string's character trigrams are, given its bigrams.

``T(xyz)`` counts the overlapping windows of three code points, and every window adds one to
``B(xy)`` and to ``B(yz)``. A trigram's index is ``(ln B(xy) + ln B(yz)) / 2 - ln T(xyz)``, and a
string's score is the root mean square of this index over its distinct trigrams.

With built-in expressions, per-value counts require either quadratic time or a shuffle of every
trigram, so they are computed by sorting one Arrow batch at a time instead.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

# Added to the distinct trigram count so that a string with no trigrams scores 0.
SMOOTHING = 1e-6

# Strings are scored in chunks of about this many characters to keep the sorts in CPU cache.
CHARACTERS_PER_CHUNK = 1 << 16

# A task clears its score cache once the cached strings exceed this many characters in total.
MAX_CACHED_CHARACTERS = 1 << 20

CODE_POINT_BITS = 21
BIGRAM_BITS = 2 * CODE_POINT_BITS

SCORE_TYPE = StructType().add("n_trigrams", LongType()).add("pcidx", DoubleType())


def peculiarity(text: Column) -> Column:
    """Score each value against its own trigrams: 0 if under three code points, null if null."""
    remembered: dict[str, float] = {}

    def score_values(texts: pa.Array) -> pa.Array:
        return _score_with_cache(texts, remembered)

    return F.arrow_udf(score_values, DoubleType())(text)


def max_peculiarity(texts: Column) -> Column:
    """Return the maximum ``peculiarity`` in an array of non-null values, or null if it is empty."""
    remembered: dict[str, float] = {}

    def score_arrays(arrays: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(arrays).to_numpy()
        max_scores = np.zeros(len(arrays))
        scores = _score_with_cache(arrays.flatten(), remembered).to_numpy()
        np.maximum.at(max_scores, np.arange(len(arrays)).repeat(sizes), scores)
        return pa.array(max_scores, mask=sizes == 0)

    return F.arrow_udf(score_arrays, DoubleType())(texts)


def peculiarity_with_count(text: Column) -> Column:
    """Return a struct of the distinct trigram count (``n_trigrams``) and the score (``pcidx``)."""

    def score_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        scores = pa.StructArray.from_arrays(
            _score_in_chunks(encoded.dictionary), SCORE_TYPE.names
        )
        return scores.take(encoded.indices)

    return F.arrow_udf(score_texts, SCORE_TYPE)(text)


def peculiarity_scorer() -> Callable[[pa.Array], pa.Array]:
    """Return a function that computes ``peculiarity`` directly on Arrow arrays within a task."""
    return partial(_score_with_cache, remembered={})


def score_pooled(texts: pa.Array) -> pa.Array:
    """Score each string against the trigram and bigram counts pooled across all strings."""
    encoded = texts.dictionary_encode()
    value_counts = np.bincount(encoded.indices.drop_null().to_numpy())
    _, scores = _score(encoded.dictionary, pooled_copies=value_counts)
    return pa.array(scores).take(encoded.indices)


def _score_with_cache(texts: pa.Array, remembered: dict[str, float]) -> pa.Array:
    """Score strings using a per-task cache, since codes and names repeat throughout a column."""
    if sum(map(len, remembered)) > MAX_CACHED_CHARACTERS:
        remembered.clear()
    encoded = texts.dictionary_encode()
    values = encoded.dictionary.to_numpy(zero_copy_only=False)
    cache_misses = [value for value in values if value not in remembered]
    _, scores = _score_in_chunks(pa.array(cache_misses, texts.type))
    remembered.update(zip(cache_misses, scores.tolist()))
    return pa.array([remembered[value] for value in values], pa.float64()).take(
        encoded.indices
    )


def _score_in_chunks(texts: pa.Array) -> list[np.ndarray]:
    chunk_ids = np.cumsum(pc.utf8_length(texts).to_numpy()) // CHARACTERS_PER_CHUNK
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    chunk_results = [_score(texts[start:end]) for start, end in pairwise(boundaries)]
    return [np.concatenate(field) for field in zip(*chunk_results)]


def _score(
    texts: pa.Array, pooled_copies: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigram count and the score of each string.

    If ``pooled_copies`` gives each string's frequency, n-gram counts are pooled across strings.
    """
    text_idx, trigram, occurrences = _distinct_trigrams(texts)
    bigrams = np.stack([trigram >> CODE_POINT_BITS, trigram & ((1 << BIGRAM_BITS) - 1)])
    if pooled_copies is None:
        bigrams += text_idx << BIGRAM_BITS
        trigram_counts = occurrences
    else:
        occurrences = occurrences * pooled_copies[text_idx]
        trigram_counts = _sum_weights_by_key(trigram, occurrences)
    prefix_counts, suffix_counts = _sum_weights_by_key(
        bigrams.ravel(), np.tile(occurrences, 2)
    ).reshape(2, -1)
    trigram_scores = np.log(prefix_counts * suffix_counts / trigram_counts**2) / 2
    n_trigrams = np.bincount(text_idx, minlength=len(texts))
    return n_trigrams, np.sqrt(
        np.bincount(text_idx, trigram_scores**2, len(texts)) / (n_trigrams + SMOOTHING)
    )


def _distinct_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, 63-bit packed trigram and count of each (string, trigram) pair."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    text_idx = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    trigrams = (
        code_points[:-2] << BIGRAM_BITS
        | code_points[1:-1] << CODE_POINT_BITS
        | code_points[2:]
    )
    encoded = pa.array(trigrams).dictionary_encode()
    pairs = text_idx[:-2] << 32 | encoded.indices.to_numpy()
    distinct, occurrences = np.unique(
        pairs[text_idx[:-2] == text_idx[2:]], return_counts=True
    )
    return (
        distinct >> 32,
        encoded.dictionary.to_numpy()[distinct & 0xFFFFFFFF],
        occurrences,
    )


def _sum_weights_by_key(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return, for each entry, the total weight of all entries with the same key."""
    group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(group_ids, weights)[group_ids]
