"""Tests for comparing features with their history over range-partitioned profiles."""

import pytest
from pyspark.sql import functions as F

from batchguard import runtime
from batchguard.operators import drift, scaling
from batchguard.operators.batching import position_to_batch_id
from batchguard.plans import features
from batchguard.settings import HistoryWindow
from tests.plans import count_shuffles_with_column

FEATURES = ["level", "switch"]
HISTORY_WINDOW = HistoryWindow(warm_up=2, limit=7)


def create_profiles(spark, ids):
    rows = [
        (id_, float(n * n % 31), None if n % 11 else 1.0) for n, id_ in enumerate(ids)
    ]
    df = spark.createDataFrame(rows, "id long, level double, switch double")
    return df.select(position_to_batch_id(F.col("id"), 1, len(ids)), *FEATURES)


def compute_history_bounds(profiles_df, history):
    vectors_df = scaling.assemble_features(profiles_df, FEATURES)
    values_df = scaling.explode_features(
        vectors_df, "batch_id", FEATURES, raw_value="features"
    )
    return drift.with_history_bounds(values_df, history)


def test_features_are_exploded_only_after_shuffle(spark, tiny_dir):
    assert (
        count_shuffles_with_column(
            features.changed_constant_features(spark, tiny_dir), "feature"
        )
        == 0
    )


@pytest.mark.parametrize(
    ("ids", "history"),
    [
        (range(336), HISTORY_WINDOW),
        ([None, *range(150), *range(0, 150, 7), None], HISTORY_WINDOW),
        (range(5), HISTORY_WINDOW),
        ([], HISTORY_WINDOW),
        (range(30), HistoryWindow(limit=None)),
    ],
)
def test_partitioning_preserves_history_bounds(spark, ids, history):
    profiles_df = create_profiles(spark, ids)
    actual = compute_history_bounds(
        drift.partition_with_history(profiles_df, history), history
    ).collect()
    assert sorted(map(str, actual)) == sorted(
        map(str, compute_history_bounds(profiles_df, history).collect())
    )


@pytest.mark.parametrize("n_batches", [500, 2_000])
def test_partition_size_stays_bounded_as_profile_count_grows(
    spark, monkeypatch, n_batches
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 300)
    partitioned_df = drift.partition_with_history(
        create_profiles(spark, range(n_batches)), HISTORY_WINDOW
    )
    partition_sizes = partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        max(n_profiles for _, n_profiles in partition_sizes)
        <= 50 + 3 * HISTORY_WINDOW.limit
    )
