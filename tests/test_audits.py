"""Tests for the queries that audit a whole feed by batch, meter, day and reading."""

import math
from collections import Counter

import numpy as np
import pytest
from batchguard.operators.batching import assign_batches
from batchguard.operators.profiling import profile_batches
from batchguard.plans import detection, profiles, streams
from batchguard.sources.feeds import COMPRESSOR, HOUSEHOLD, RETAIL
from batchguard.sources.tables import SIGNALS
from tests import brute_force
from tests.brute_force import assert_scores_close, reference_scores
from tests.compare import as_matrix, sorted_records, run_sql
from tests.tables import copy_tables


def get_outlier_scores(results):
    return [result["outlier_score"] for result in results]


def assert_flags_at_most_one_percent(results):
    threshold = brute_force.percentile_threshold(
        [result["outlier_score"] for result in results]
    )
    assert {result["threshold"] for result in results} == {threshold}
    assert all(
        result["prediction"] == (result["outlier_score"] > threshold)
        for result in results
    )
    assert 0 < sum(result["prediction"] for result in results) <= len(results) // 100


def test_flags_outlier_batches(spark, small_dir):
    results = sorted_records(
        detection.flag_outlier_batches(spark, small_dir), "batch_id"
    )
    assert_flags_at_most_one_percent(results)
    profiles_df = profiles.profile_compressor(spark, small_dir)
    features = as_matrix(profiles_df, "batch_id", COMPRESSOR.features)
    assert_scores_close(
        get_outlier_scores(results), reference_scores(features, features)
    )


def test_batch_and_streaming_flag_same_outlier_readings(spark, odd_dir):
    readings = sorted_records(run_sql("FROM compressor_readings", odd_dir), "row_id")
    results = sorted_records(detection.outlier_readings(spark, odd_dir), "row_id")
    expected_alerts = []
    for reading, result in zip(readings, results, strict=True):
        assert result["usable"] == all(
            reading[s] is not None and math.isfinite(reading[s]) for s in SIGNALS
        )
        if not result["usable"]:
            assert {result[name] for name in detection.VERDICT_COLUMNS} == {None}
        elif result["prediction"]:
            expected_alerts.append(
                (
                    reading["row_id"],
                    reading["unit_id"],
                    reading["reading_time"],
                    result["outlier_score"],
                )
            )
    usable_results = [result for result in results if result["usable"]]
    assert_flags_at_most_one_percent(usable_results)
    signals = np.array(
        [
            [reading[s] for s in SIGNALS]
            for reading, result in zip(readings, results)
            if result["usable"]
        ]
    )
    assert_scores_close(
        get_outlier_scores(usable_results),
        reference_scores(signals, signals, max_samples=256),
    )
    assert (
        sorted(streams.stream_outlier_readings(spark, odd_dir).collect())
        == expected_alerts
    )


def test_validates_last_full_batch_per_meter(spark, small_dir, tmp_path):
    setup_sql = """
        UPDATE power_readings SET meter_id = 1 WHERE rowid < 99;
        UPDATE power_readings SET meter_id = 2 WHERE rowid BETWEEN 100 AND 1299;
        UPDATE power_readings SET meter_id = 3 WHERE rowid BETWEEN 1300 AND 2498;"""
    data_dir = copy_tables(small_dir, tmp_path, "FROM {0}", setup_sql)
    row_counts = Counter(
        run_sql("FROM power_readings", data_dir)["meter_id"].drop_null().to_pylist()
    )
    results = detection.validate_per_meter(spark, data_dir).collect()
    assert sorted(result.meter_id for result in results) == sorted(row_counts)
    for result in results:
        last_full_batch = row_counts[result.meter_id] // 100 - 1
        assert result[1:3] == (
            (last_full_batch, last_full_batch) if last_full_batch >= 0 else (None, 0)
        )
        assert (result.prediction is None) == (last_full_batch < 11)

    batched_df = assign_batches(
        HOUSEHOLD.load(spark, data_dir, "meter_id"), per=["meter_id"]
    )
    batch_profiles = profile_batches(
        batched_df, HOUSEHOLD.columns, ["meter_id", "batch_id"]
    ).toArrow()
    actual, expected = [], []
    for result in (result for result in results if result.prediction is not None):
        meter_profiles = batch_profiles.filter(
            batch_profiles["meter_id"].to_numpy() == result.meter_id
        )
        features = as_matrix(meter_profiles, "batch_id", HOUSEHOLD.features)[
            : result.batch_id + 1
        ]
        *train_scores, score = reference_scores(features[:-1], features)
        actual += [result.outlier_score, result.threshold]
        expected += [score, brute_force.percentile_threshold(train_scores)]
    assert_scores_close(actual, expected)


def test_stored_forest_routes_retail_profiles_to_their_leaves(spark, tiny_dir):
    features = as_matrix(
        profiles.profile_retail(spark, tiny_dir), "batch_id", RETAIL.features
    )
    scaled = (features - features.min(axis=0)) / np.maximum(
        np.ptp(features, axis=0), 1e-9
    )
    nodes = {node[:2]: node for node in detection.fit_forest(spark, tiny_dir).collect()}
    leaf_assignments = [
        (*key, batch_id)
        for key, node in nodes.items()
        for batch_id in node.members or ()
    ]
    assert Counter(tree_id for tree_id, *_ in leaf_assignments) == dict.fromkeys(
        range(100), len(features) // 5
    )
    for tree_id, leaf_id, batch_id in leaf_assignments:
        node = nodes[tree_id, 1]
        while node.feature:
            goes_right = (
                scaled[batch_id, RETAIL.features.index(node.feature)]
                >= node.split_value
            )
            node = nodes[tree_id, 2 * node.node_id + goes_right]
        assert node.node_id == leaf_id


def test_trim_history_refits_on_remaining_batches(spark, small_dir):
    results = sorted_records(detection.trim_history(spark, small_dir), "batch_id")
    features = as_matrix(
        profiles.profile_household(spark, small_dir), "batch_id", HOUSEHOLD.features
    )
    final_round = max(result["last_round"] for result in results)
    remaining = [result for result in results if result["last_round"] == final_round]
    assert len(results) == len(features)
    assert all(r["removed"] == (r["outlier_score"] > r["threshold"]) for r in results)
    assert remaining[0]["threshold"] == brute_force.percentile_threshold(
        get_outlier_scores(remaining)
    )
    train_features = features[[result["batch_id"] for result in remaining]]
    assert_scores_close(
        get_outlier_scores(remaining), reference_scores(train_features, train_features)
    )


@pytest.fixture(scope="module")
def forty_days(tiny_dir, tmp_path_factory):
    setup_sql = (
        "UPDATE invoice_lines SET invoice_date = DATE '2023-03-01' + (rowid % 40)::INT"
    )
    return copy_tables(tiny_dir, tmp_path_factory.mktemp("days"), "FROM {0}", setup_sql)
