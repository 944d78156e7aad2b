"""Language-agnostic text statistics for distinguishing prose from low-quality content."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from batchguard.llm.text_arrays import (
    Ragged,
    characters,
    hash_ngrams,
    hash_runs,
    map_texts,
)

STATISTICS = (
    "n_words",
    "mean_word_length",
    "short_word_share",
    "words_per_line",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "sentence_ends_per_word",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)
SHORT_WORD_CHARS = 3
SENTENCE_ENDS = ".!?。"
OTHER_PUNCTUATION = ",;:'\"()-"


def text_statistics(text: Column | str) -> Column:
    """Return a struct with one double per name in ``STATISTICS``, all 0 for null or blank text."""
    return map_texts(
        text, _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    chars = characters(texts)
    code_points = chars.values.view(np.uint32)
    words, word_lengths = hash_runs(chars, ~np.strings.isspace(chars.values))
    in_line = code_points != ord("\n")
    in_line[chars.offsets[:-1]] = in_line[chars.offsets[1:] - 1] = False
    lines, _ = hash_runs(chars, in_line)

    def count(items: Ragged, weights: np.ndarray) -> np.ndarray:
        return items.reduce(np.add, weights, np.int64)

    def count_chars(charset: str) -> np.ndarray:
        return count(
            chars, np.logical_or.reduce([code_points == ord(char) for char in charset])
        )

    n_words = words.lengths
    n_non_space = count(words, word_lengths)
    n_letters = count(chars, np.strings.isalpha(chars.values))
    n_digits = count(chars, np.strings.isdigit(chars.values))
    n_terminators = count_chars(SENTENCE_ENDS)
    n_symbols = (
        n_non_space
        - n_letters
        - n_digits
        - n_terminators
        - count_chars(OTHER_PUNCTUATION)
    )
    sorted_words = words.sorted()
    is_first = sorted_words.run_starts()
    distinct_words = sorted_words.where(is_first)
    word_counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
    fractions = {
        "n_words": (n_words, 1),
        "mean_word_length": (n_non_space, n_words),
        "short_word_share": (count(words, word_lengths <= SHORT_WORD_CHARS), n_words),
        "words_per_line": (n_words, lines.lengths),
        "letter_share": (n_letters, n_non_space),
        "upper_case_share": (
            count(chars, np.strings.isupper(chars.values)),
            n_non_space,
        ),
        "digit_share": (n_digits, n_non_space),
        "symbol_share": (n_symbols, n_non_space),
        "sentence_ends_per_word": (n_terminators, n_words),
        "distinct_word_share": (distinct_words.lengths, n_words),
        "top_word_share": (distinct_words.reduce(np.maximum, word_counts), n_words),
        "doubled_word_share": (count(words, ~words.run_starts()), n_words),
        "repeated_trigram_share": (
            n_words - hash_ngrams(words, 3).distinct().lengths,
            n_words,
        ),
        "repeated_line_share": (
            lines.lengths - lines.distinct().lengths,
            lines.lengths,
        ),
    }
    has_words = n_words > 0
    return {
        name: has_words * num / np.maximum(den, 1)
        for name, (num, den) in fractions.items()
    }
