"""Tests for validating and routing deliveries with a saved model."""

from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchguard.jobs import deliveries
from batchguard.plans import detection, profiles
from batchguard.runtime import materialize
from batchguard.settings import ForestSettings
from batchguard.sources.feeds import RETAIL
from batchguard.sources.tables import read_table
from tests import brute_force
from tests.compare import as_matrix, assert_same_rows, sorted_records
from tests.plans import explain_plan


@pytest.fixture(scope="module")
def model_dir(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    deliveries.train_model(read_table(spark, odd_dir, RETAIL.table), RETAIL, path)
    return path


@pytest.fixture(scope="module")
def delivered(spark, odd_dir):
    return read_table(spark, odd_dir, "incoming_lines")


@pytest.fixture(scope="module")
def verdicts(delivered, model_dir):
    return materialize(deliveries.validate_deliveries(delivered, RETAIL, model_dir))


@pytest.fixture(scope="module")
def history_scores(spark, odd_dir):
    return [
        batch.outlier_score
        for batch in detection.score_forest(spark, odd_dir).collect()
    ]


def test_deliveries_are_scored_against_history_only(
    spark, odd_dir, verdicts, history_scores
):
    history = as_matrix(
        profiles.profile_retail(spark, odd_dir), "batch_id", RETAIL.features
    )
    incoming = as_matrix(
        profiles.profile_deliveries(spark, odd_dir), "delivery_id", RETAIL.features
    )
    scores, thresholds, predictions = as_matrix(
        verdicts, "delivery_id", list(detection.VERDICT_COLUMNS)
    ).T
    abs_errors = abs(
        scores - brute_force.reference_scores(history, incoming, n_trees=3000)
    )
    assert abs_errors.max() < 0.12 and abs_errors.mean() < 0.02
    assert set(thresholds) == {brute_force.percentile_threshold(history_scores)}
    assert (predictions == (scores > thresholds)).all()


def test_deliveries_are_validated_independently(delivered, model_dir, verdicts):
    in_subset = F.xxhash64("delivery_id") > 0
    duplicated_df = delivered.union(delivered).where(in_subset)
    assert_same_rows(
        deliveries.validate_deliveries(duplicated_df, RETAIL, model_dir),
        verdicts.where(in_subset),
    )


def test_rejects_deliveries_with_schema_mismatch(delivered, model_dir):
    wrong_type_df = delivered.withColumn("quantity", F.col("quantity").cast("string"))
    for invalid_df in (
        delivered.drop("country"),
        delivered.withColumn("colour", F.lit("red")),
        wrong_type_df,
    ):
        with pytest.raises(ValueError, match="columns differ"):
            deliveries.validate_deliveries(invalid_df, RETAIL, model_dir)


def test_routing_writes_each_row_exactly_once_after_retry(
    spark, delivered, model_dir, verdicts, tmp_path
):
    out_dir = str(tmp_path)
    original_append = deliveries._append_missing

    def fail_after_partial_write(df, path, key):
        original_append(
            df.where(F.xxhash64(key) > 0) if key == "row_id" else df, path, key
        )
        if key == "row_id":
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "_append_missing", fail_after_partial_write)
        deliveries.route_deliveries(delivered, RETAIL, model_dir, out_dir)
    deliveries.route_deliveries(delivered, RETAIL, model_dir, out_dir)

    routed_df = deliveries.read_routed_rows(spark, out_dir)
    assert_same_rows(routed_df.select(delivered.columns), delivered.distinct())
    assert_same_rows(spark.read.parquet(f"{out_dir}/verdicts"), verdicts)
    routes = defaultdict(set)
    for row in routed_df.collect():
        routes[row.delivery_id].add((row.destination, row.outlier_score))
    assert {verdict.prediction for verdict in verdicts.collect()} == {0, 1}
    for verdict in verdicts.collect():
        route = (
            ("quarantine", verdict.outlier_score)
            if verdict.prediction
            else ("accepted", None)
        )
        assert routes[verdict.delivery_id] == {route}


def test_contamination_sweep_counts_quarantined_deliveries_and_rows(
    spark, odd_dir, verdicts, history_scores
):
    scored, expected = verdicts.collect(), []
    for percent in (1, 2, 5, 10, 20):
        threshold = brute_force.percentile_threshold(history_scores, 100 - percent)
        quarantined_sizes = [
            row.n_rows for row in scored if row.outlier_score > threshold
        ]
        expected.append(
            (
                percent,
                threshold,
                len(scored),
                len(quarantined_sizes),
                sum(quarantined_sizes),
            )
        )
    assert sorted(detection.contamination_sweep(spark, odd_dir).collect()) == expected


def test_validation_and_routing_queries_use_retail_model(
    spark, odd_dir, delivered, verdicts
):
    assert_same_rows(detection.validate_deliveries(spark, odd_dir), verdicts)
    actual_df = detection.gate_deliveries(spark, odd_dir)
    destination = F.expr("if(prediction = 1, 'quarantine', 'accepted')")
    routes_df = verdicts.withColumn("destination", destination)
    expected_df = delivered.distinct().join(routes_df, "delivery_id")
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_feature_contributions_reconstruct_outlier_score(
    spark, odd_dir, verdicts, history_scores
):
    explanations = defaultdict(dict)
    for row in detection.explain_verdicts(spark, odd_dir).collect():
        explanations[row.delivery_id][row.feature] = row
    expected_path_length = brute_force.expected_path_length(len(history_scores) // 5)
    profiles_df = profiles.profile_deliveries(spark, odd_dir)
    for delivery in verdicts.join(profiles_df, "delivery_id").collect():
        rows = [
            explanations[delivery.delivery_id][feature] for feature in RETAIL.features
        ]
        assert [row.raw_value for row in rows] == pytest.approx(
            [delivery[feature] or 0 for feature in RETAIL.features]
        )
        assert {row[-2:] for row in rows} == {
            (delivery.outlier_score, delivery.prediction)
        }
        total_contribution = sum(row.contribution for row in rows)
        assert 2 ** (total_contribution / expected_path_length - 1) == pytest.approx(
            delivery.outlier_score
        )


def test_model_refresh_trains_on_history_and_accepted_deliveries(
    spark, odd_dir, verdicts
):
    baseline = as_matrix(
        profiles.profile_retail(spark, odd_dir), "batch_id", RETAIL.features
    )
    incoming = as_matrix(
        profiles.profile_deliveries(spark, odd_dir), "delivery_id", RETAIL.features
    )
    predictions = as_matrix(verdicts, "delivery_id", ["prediction"]).ravel()
    history = np.vstack([baseline, incoming[predictions == 0]])
    refreshed = sorted_records(detection.refresh_model(spark, odd_dir), "delivery_id")
    scores = [row["outlier_score"] for row in refreshed]
    brute_force.assert_scores_close(
        scores, brute_force.reference_scores(history, incoming, n_trees=3000)
    )
    for row, prediction in zip(refreshed, predictions):
        is_quarantined = bool(prediction) and row["outlier_score"] > row["threshold"]
        assert (row["old_prediction"], row["n_history"]) == (prediction, len(history))
        assert row["status"] == (
            "held" if is_quarantined else "released" if prediction else "accepted"
        )
        assert (
            row["n_rows"] - row["n_published"]
            == row["n_quarantined"]
            == is_quarantined * row["n_rows"]
        )


def test_released_rows_move_exactly_once_after_retry_and_stay_accepted(
    spark, odd_dir, delivered, tmp_path
):
    history_df = read_table(spark, odd_dir, RETAIL.table)
    dirs = (f"{tmp_path}/model", str(tmp_path))
    strict_settings = ForestSettings(contamination=0.9)
    deliveries.train_model(
        history_df, RETAIL, dirs[0], settings=strict_settings, exact_distinct=False
    )
    deliveries.route_deliveries(delivered, RETAIL, *dirs)

    def fail_write(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "store_table", fail_write)
        deliveries.refresh_model(history_df, RETAIL, *dirs)
    refreshed_df = deliveries.refresh_model(history_df, RETAIL, *dirs)
    deliveries.route_deliveries(delivered, RETAIL, *dirs)

    routed_df = deliveries.read_routed_rows(spark, dirs[1])
    assert_same_rows(routed_df.select(delivered.columns), delivered.distinct())
    routes = set(
        routed_df.join(refreshed_df, "delivery_id")
        .select("status", "destination")
        .collect()
    )
    assert routes - {("accepted", "accepted")} == {
        ("released", "accepted"),
        ("held", "quarantine"),
    }


@pytest.mark.parametrize(
    "job", [deliveries.explain_deliveries, deliveries.validate_deliveries]
)
def test_forest_traversal_uses_one_python_worker_per_task(delivered, model_dir, job):
    assert explain_plan(job(delivered, RETAIL, model_dir)).count("ArrowEvalPython") == 1


def test_history_is_profiled_once_across_training_and_refresh(
    spark, tiny_dir, monkeypatch
):
    profile_spy = Mock(wraps=deliveries.profile_batches)
    monkeypatch.setattr(deliveries, "profile_batches", profile_spy)
    assert not detection.refresh_model(spark, tiny_dir).isEmpty()
    assert profile_spy.call_count == 1
