"""Refit an isolation forest on each of several consecutive history windows within one task.

Adjacent windows differ by only a profile or two, so most trees draw the same sample from both.
A tree's splits are seeded by its sample, so such a tree is identical in both forests and is built
and traversed only once. Each forest still depends only on the seed and its own history window.
"""

import math
import time
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from batchguard.functions import trees
from batchguard.functions.arithmetic import as_fraction
from batchguard.functions.draws import extend_hash, hash_members, hash_trees
from batchguard.settings import ForestSettings


class RefitResult(NamedTuple):
    """Scores and thresholds from one refit, with training and scoring times in seconds."""

    outlier_score: float
    threshold: float
    train_time: float
    test_time: float
    other_scores: list[float]
    other_thresholds: list[float]


def refit_and_score(
    points: np.ndarray,
    ids: np.ndarray,
    slots: np.ndarray,
    histories: list[slice],
    tested: np.ndarray,
    settings: ForestSettings,
    other_contaminations: Sequence[float] = (),
) -> list[RefitResult]:
    """Score ``tested[i]`` with a forest fitted on ``points[histories[i]]``.

    ``ids`` identify the points. ``slots`` determine which trees sample them and must be unique
    within a history window; reusing an evicted point's slot minimizes the number of rebuilt trees.
    A step's ``train_time`` is extrapolated to its full forest from timings of the shared trees.
    ``tested[i]`` may hold several points; scores after the first are returned in ``other_scores``.
    """
    started_at = time.perf_counter()
    forests, samples, sample_hashes = _draw_samples(ids, slots, histories, settings)
    sampled_at = time.perf_counter()
    sizes = np.concatenate([np.full(*sample.shape) for sample in samples])
    members = np.concatenate([sample.ravel() for sample in samples])
    max_depths = trees.depth_limit(sizes)
    layout = trees.build_tree_layout(
        trees.grow(points, members, sizes, sample_hashes, max_depths)
    )
    built_at = time.perf_counter()
    train_paths = trees.path_lengths(layout, points, layout.roots)
    secs_per_path = (time.perf_counter() - built_at) / train_paths.size
    secs_per_member = (built_at - sampled_at) / len(members)
    secs_per_point = (sampled_at - started_at) / sum(
        history.stop - history.start for history in histories
    )

    quantiles = [
        1 - as_fraction(rate)
        for rate in (settings.contamination, *other_contaminations)
    ]
    results = []
    for history, forest, new_samples, test_points in zip(
        histories, forests, samples, tested
    ):
        started_at = time.perf_counter()
        expected_length = trees.expected_path_length(new_samples.shape[1])
        history_paths = train_paths[history].take(forest, axis=1, mode="wrap")
        train_scores = np.sort(_scores(history_paths, expected_length))
        ranks = (math.ceil(len(train_scores) * quantile) for quantile in quantiles)
        threshold, *other_thresholds = (train_scores[rank - 1] for rank in ranks)
        fitted_at = time.perf_counter()
        test_paths = trees.path_lengths(
            layout, np.atleast_2d(test_points), layout.roots[forest]
        )
        score, *other_scores = _scores(test_paths, expected_length)
        sampling_secs = len(history_paths) * secs_per_point
        traversal_secs = history_paths.size * secs_per_path
        build_secs = len(forest) * new_samples.shape[1] * secs_per_member
        timings = (
            sampling_secs + build_secs + traversal_secs + fitted_at - started_at,
            time.perf_counter() - fitted_at,
        )
        results.append(
            RefitResult(score, threshold, *timings, other_scores, other_thresholds)
        )
    return results


def _draw_samples(
    ids: np.ndarray, slots: np.ndarray, histories: list[slice], settings: ForestSettings
) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Return each window's tree indices and new samples, plus the hashes of all new samples."""
    tree_hashes = hash_trees(settings.seed, settings.num_trees)
    sampling_keys = extend_hash(tree_hashes[:, None], slots)
    point_hashes = hash_members(ids)
    forests, samples, sample_hashes = [], [], []
    forest = np.zeros(settings.num_trees, np.intp)
    previous_hashes = tree_hashes
    n_trees = 0
    for history in histories:
        history_keys = sampling_keys[:, history]
        size = settings.sample_size(history_keys.shape[1])
        is_sampled = (
            history_keys <= np.partition(history_keys, size - 1)[:, size - 1, None]
        )
        hashes = tree_hashes ^ np.bitwise_xor.reduce(
            is_sampled * point_hashes[history], axis=1
        )
        changed_trees = np.flatnonzero(hashes != previous_hashes)
        forest, previous_hashes = forest.copy(), hashes
        forest[changed_trees] = n_trees + np.arange(len(changed_trees))
        n_trees += len(changed_trees)
        forests.append(forest)
        samples.append(
            history.start + is_sampled[changed_trees].nonzero()[1].reshape(-1, size)
        )
        sample_hashes.append(hashes[changed_trees])
    return forests, samples, np.concatenate(sample_hashes)


def _scores(paths: np.ndarray, expected_length: float) -> np.ndarray:
    return np.exp2(-paths.mean(axis=1) / expected_length).round(trees.SCORE_DECIMALS)
