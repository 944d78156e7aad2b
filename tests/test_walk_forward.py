"""Walk-forward validation is accurate, deterministic and free of look-ahead bias."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchguard.functions import refits, trees
from batchguard.functions.refits import refit_and_score
from batchguard.operators import walk_forward
from batchguard.operators.walk_forward import (
    validate_with_accepted_history,
    validate_walk_forward,
    validate_latest_batches,
)
from batchguard.runtime import materialize
from batchguard.settings import ForestSettings, HistoryWindow
from tests import brute_force
from tests.compare import sorted_records

N_BATCHES, SPOILED = 150, (40, 41, 90, 149)
HISTORY_WINDOW = HistoryWindow(limit=60)


@pytest.fixture(scope="module")
def points():
    points = np.random.default_rng(3).normal(size=(N_BATCHES, 6)) * [
        1,
        10,
        0.01,
        1e6,
        1,
        0,
    ]
    points[list(SPOILED), :5] += [9, 90, 0.09, 9e6, 9]
    return points


@pytest.fixture(scope="module")
def vectors(spark, points):
    rows = list(enumerate(points.tolist()))
    return materialize(
        spark.createDataFrame(rows, "position long, features array<double>")
    )


@pytest.fixture(scope="module")
def verdicts(vectors):
    return sorted_records(validate_walk_forward(vectors, HISTORY_WINDOW), "position")


def get_score_and_threshold(verdict):
    return verdict["outlier_score"], verdict["threshold"]


def score_step_from_scratch(points, history, position, period=N_BATCHES):
    """Fit a new forest for a single step and return the outlier score and threshold."""
    ids = np.array(history)
    (verdict,) = refit_and_score(
        points[ids],
        ids,
        ids % period,
        [slice(0, len(ids))],
        points[[position]],
        ForestSettings(),
    )
    return verdict.outlier_score, verdict.threshold


def test_warm_up_is_not_scored_and_history_is_capped(verdicts):
    assert [v["n_history"] for v in verdicts] == [
        min(position, 60) for position in range(N_BATCHES)
    ]
    assert {
        (v["outlier_score"], v["prediction"], v["total_time"]) for v in verdicts[:11]
    } == {(None,) * 3}
    assert {
        (*get_score_and_threshold(v), v["prediction"]) for v in verdicts[11:15]
    } == {(0.5, 0.5, 0)}


def test_flags_first_corrupted_batch_with_few_false_positives(verdicts):
    flagged = {v["position"] for v in verdicts if v["prediction"] == 1}
    assert flagged == {
        v["position"] for v in verdicts[11:] if v["outlier_score"] > v["threshold"]
    }
    assert SPOILED[0] in flagged and len(flagged) < 12


def test_every_scored_step_is_timed(verdicts):
    for verdict in verdicts[11:]:
        assert verdict["train_time"] > 0 and verdict["test_time"] > 0
        assert verdict["total_time"] == verdict["train_time"] + verdict["test_time"]


def test_reusing_trees_across_steps_matches_full_refit(verdicts, points):
    for position in range(11, N_BATCHES):
        history = range(max(0, position - 60), position)
        assert get_score_and_threshold(verdicts[position]) == score_step_from_scratch(
            points, history, position, period=60
        )


def test_scores_and_thresholds_are_close_to_larger_reference_forest(verdicts, points):
    abs_errors = []
    for position in range(15, N_BATCHES, 7):
        window = points[max(0, position - 60) : position + 1]
        *train_scores, score = brute_force.reference_scores(
            window[:-1], window, n_trees=500
        )
        abs_errors.append(
            abs(
                np.subtract(
                    get_score_and_threshold(verdicts[position]),
                    (score, brute_force.percentile_threshold(train_scores)),
                )
            )
        )
    assert np.max(abs_errors) < 0.12 and (np.mean(abs_errors, axis=0) < 0.02).all()


def test_verdicts_are_independent_of_later_batches_and_partitioning(vectors, verdicts):
    truncated_df = vectors.where("position < 100").repartition(5)
    rerun = sorted_records(
        validate_walk_forward(truncated_df, HISTORY_WINDOW, start=70), "position"
    )
    assert list(map(get_score_and_threshold, rerun)) == list(
        map(get_score_and_threshold, verdicts[70:100])
    )


def test_tested_features_are_scored_but_excluded_from_training(
    vectors, verdicts, points
):
    corrupted_df = vectors.withColumn(
        "tested_features", F.transform("features", lambda _: F.lit(-1e9))
    )
    results = sorted_records(
        validate_walk_forward(corrupted_df, HISTORY_WINDOW), "position"
    )
    assert [v["threshold"] for v in results] == [v["threshold"] for v in verdicts]
    for position in range(11, N_BATCHES, 9):
        points_with_outlier = np.vstack([points[:position], np.full(6, -1e9)])
        history = range(max(0, position - 60), position)
        assert get_score_and_threshold(results[position]) == score_step_from_scratch(
            points_with_outlier, history, position, period=60
        )


def test_flagged_batches_are_excluded_from_history(vectors, points):
    admitted = list(range(11))
    results = sorted_records(validate_with_accepted_history(vectors), "position")
    for position in range(11, N_BATCHES):
        score, threshold = score_step_from_scratch(points, admitted, position)
        assert (
            *get_score_and_threshold(results[position]),
            results[position]["n_history"],
        ) == (score, threshold, len(admitted))
        if score <= threshold:
            admitted.append(position)
    assert [v["position"] for v in results if v["admitted"]] == admitted
    assert not set(SPOILED) & set(admitted)


def test_each_group_is_scored_against_its_own_full_history(
    vectors, points, monkeypatch
):
    features = [f"feature_{i}" for i in range(6)]
    profiles_df = vectors.select(
        F.explode(F.lit([5, 41, 150])).alias("meter"),
        F.col("position").alias("batch_id"),
        *(F.get("features", i).alias(name) for i, name in enumerate(features)),
    ).where("batch_id < meter")
    monkeypatch.setattr(walk_forward, "MAX_HISTORY", 100)
    warm_up_group, short_group, long_group = sorted_records(
        validate_latest_batches(profiles_df, features, "meter"), "meter"
    )
    assert (
        warm_up_group["batch_id"],
        warm_up_group["n_history"],
        warm_up_group["prediction"],
    ) == (4, 4, None)
    assert get_score_and_threshold(short_group) == score_step_from_scratch(
        points, range(40), 40
    )
    assert (long_group["batch_id"], long_group["n_history"]) == (149, 149)
    assert get_score_and_threshold(long_group) == score_step_from_scratch(
        points, range(149), 149
    )


@pytest.mark.parametrize("steps_per_run", [1, 7, 48])
def test_step_train_time_covers_entire_forest(vectors, monkeypatch, steps_per_run):
    clock = SimpleNamespace(now=0)
    original_grow = trees.grow

    def grow_and_advance_clock(points, members, *args):
        clock.now += len(members)
        return original_grow(points, members, *args)

    monkeypatch.setattr(trees, "grow", grow_and_advance_clock)
    monkeypatch.setattr(refits, "time", SimpleNamespace(perf_counter=lambda: clock.now))
    monkeypatch.setattr(walk_forward, "STEPS_PER_RUN", steps_per_run)
    steps = walk_forward._validate_from_position(
        vectors.toArrow(), 11, HISTORY_WINDOW, ForestSettings()
    ).to_pylist()
    assert [step["train_time"] for step in steps] == [
        100 * (s["n_history"] // 5) for s in steps
    ]
