"""Per-class interpolated Kneser-Ney trigram models that back off to shared counts.

Each n-gram is encoded as a single integer in base ``n_symbols``, with one digit per symbol.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from batchguard.llm.text_arrays import lookup_sorted

DISCOUNT = 0.75


class _Level:
    """Discounted probabilities and per-context backoff weights for one n-gram order."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, order: int, n_symbols: int
    ):
        self.ngrams = ngrams
        self.order = order
        self.n_symbols = n_symbols
        self.contexts, context_indices = np.unique(
            ngrams // n_symbols, return_inverse=True
        )
        context_totals = np.bincount(context_indices, counts)
        self.own_share = np.append(
            0, (counts - DISCOUNT) / context_totals[context_indices]
        )
        self.backoff = np.append(
            1, DISCOUNT * np.bincount(context_indices) / context_totals
        )

    def interpolate(
        self, trigrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        ngrams = trigrams % self.n_symbols**self.order
        backoff = self.backoff[lookup_sorted(self.contexts, ngrams // self.n_symbols)]
        return (
            self.own_share[lookup_sorted(self.ngrams, ngrams)]
            + backoff * lower_order_probs
        )

    def continuations(self) -> "_Level":
        """Build the next lower order from continuation counts (distinct preceding symbols)."""
        suffixes = self.ngrams % self.n_symbols ** (self.order - 1)
        return _Level(
            *np.unique(suffixes, return_counts=True), self.order - 1, self.n_symbols
        )


@dataclass(frozen=True)
class TrigramModel:
    """Interpolated trigram model, with levels ordered from most general to most specific."""

    n_symbols: int
    levels: tuple[_Level, ...]

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the log-probability of each trigram's last symbol given its first two."""
        probabilities = np.full(len(trigrams), 1 / self.n_symbols)
        for level in self.levels:
            probabilities = level.interpolate(trigrams, probabilities)
        return np.log(probabilities)


def fit_class_models(
    class_counts: Sequence[tuple[np.ndarray, np.ndarray]], n_symbols: int
) -> list[TrigramModel]:
    """Fit one model per class from its sorted trigrams and their counts.

    Each model backs off from its own trigrams and bigrams to bigrams and unigrams pooled over all
    classes, so n-grams that are rare or unseen in one class are estimated from the pooled counts.
    """
    all_trigrams = np.unique(np.concatenate([trigrams for trigrams, _ in class_counts]))
    pooled_bigrams = _Level(
        all_trigrams, np.ones(len(all_trigrams)), 3, n_symbols
    ).continuations()
    shared_levels = (pooled_bigrams.continuations(), pooled_bigrams)
    class_levels = [
        _Level(trigrams, counts, 3, n_symbols) for trigrams, counts in class_counts
    ]
    return [
        TrigramModel(n_symbols, (*shared_levels, level.continuations(), level))
        for level in class_levels
    ]
