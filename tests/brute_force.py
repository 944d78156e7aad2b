"""Brute-force reference implementations that follow the mathematical definitions directly."""

import math

import numpy as np


def peculiarity(
    text: str | None, corpus: list[str | None] | None = None
) -> float | None:
    """Compute a text's index of peculiarity against its own trigrams or those of ``corpus``."""
    if text is None:
        return None
    trigrams = [trigram for doc in corpus or [text] for trigram in _trigrams(doc or "")]
    bigrams = [trigram[:2] for trigram in trigrams] + [
        trigram[1:] for trigram in trigrams
    ]
    trigram_scores = [
        math.log(
            math.sqrt(bigrams.count(t[:2]) * bigrams.count(t[1:])) / trigrams.count(t)
        )
        for t in set(_trigrams(text))
    ]
    return math.hypot(*trigram_scores) / math.sqrt(len(trigram_scores) + 0.000001)


def expected_path_length(n_samples: int) -> float:
    """Return the average path length in an isolation tree built on ``n_samples`` points."""
    if n_samples <= 2:
        return n_samples - 1
    return (
        2 * (math.log(n_samples - 1) + 0.5772156649) - 2 * (n_samples - 1) / n_samples
    )


def reference_scores(
    history: np.ndarray,
    points: np.ndarray,
    n_trees: int = 800,
    max_samples: float = math.inf,
) -> np.ndarray:
    """Compute isolation forest scores, using many independent trees to keep the variance low."""
    rng = np.random.default_rng(0)
    sample_size = min(max(2, len(history) // 5), max_samples)
    path_length_sums = np.zeros(len(points))

    def accumulate_path_lengths(
        sample: np.ndarray, point_indices: np.ndarray, depth: int
    ) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-9)
        if (
            not len(point_indices)
            or not len(splittable_features)
            or 2**depth >= sample_size
        ):
            path_length_sums[point_indices] += depth + expected_path_length(len(sample))
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less, np.greater_equal):
            child_sample = sample[op(sample[:, feature], split)]
            accumulate_path_lengths(
                child_sample,
                point_indices[op(points[point_indices, feature], split)],
                depth + 1,
            )

    for _ in range(n_trees):
        accumulate_path_lengths(
            rng.permutation(history)[:sample_size], np.arange(len(points)), 0
        )
    return 2 ** (-path_length_sums / n_trees / expected_path_length(sample_size))


def assert_scores_close(actual, expected) -> None:
    """Assert that scores match the reference within the sampling error of a 100-tree forest."""
    abs_errors = abs(np.subtract(actual, expected))
    assert abs_errors.max() < 0.12 and abs_errors.mean() < 0.02


def percentile_threshold(scores: list[float], percentile: int = 99) -> float:
    """Return the nearest-rank percentile of the scores."""
    return sorted(scores)[-(-len(scores) * percentile // 100) - 1]


def _trigrams(text: str) -> list[tuple[str, str, str]]:
    return list(zip(text, text[1:], text[2:]))
