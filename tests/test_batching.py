"""Tests for row numbering and batch assignment across many range partitions."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from batchguard.jobs.datasets import write_batches
from batchguard.operators.batching import (
    assign_batches,
    batch_at_sizes,
    batch_for_profiling,
)
from batchguard.operators.damage_effects import profile_with_corruption
from batchguard.operators.ordering import (
    BLOCK_BITS,
    number_rows,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from batchguard.operators.profiling import profile_batches
from batchguard.settings import CorruptionSettings
from batchguard.sources.tables import read_latest_version
from tests.compare import assert_same_rows, sorted_records
from tests.plans import count_shuffles_with_column

pytestmark = pytest.mark.usefixtures("many_ranges")

ROW_IDS = sorted(
    [-(2**63), 2**63 - 1, *random.Random(0).sample(range(-(10**15), 10**15), 398)]
)

# One hot key holds half of the rows, so it spans many range partitions; others fit in just one.
GROUPS = random.Random(1).choices(
    ["hot", None, "a", "A", "a ", "é"], [10, 5, 1, 1, 1, 2], k=400
)

BLOCK_BOUNDARY = 5 << BLOCK_BITS


@pytest.fixture(scope="module")
def rows(spark):
    unordered_rows = random.Random(2).sample(list(zip(ROW_IDS, GROUPS)), len(ROW_IDS))
    return spark.createDataFrame(unordered_rows, "row_id long, product string")


def test_batches_follow_sort_key_regardless_of_gaps(rows):
    actual = sorted_records(assign_batches(rows, batch_size=30), "row_id")
    assert [row["row_position"] for row in actual] == list(range(400))
    assert [row["batch_id"] for row in actual] == [
        position // 30 for position in range(400)
    ]


@pytest.mark.parametrize(
    ("missing_id", "is_sorted"), [(None, False), (BLOCK_BOUNDARY + 5, True)]
)
def test_contiguous_ids_are_numbered_without_sorting(
    spark, capsys, missing_id, is_sorted
):
    starts = (-(2**63), -40, BLOCK_BOUNDARY - 30, 10**12, 2**63 - 70)
    ids = [i for start in starts for i in range(start, start + 70) if i != missing_id]
    df = spark.createDataFrame(list(zip(reversed(ids))), "row_id long")
    numbered_df = number_rows(df, ["row_id"], "position")
    numbered_df.explain()
    assert ("Sort" in capsys.readouterr().out) == is_sorted
    assert sorted(numbered_df.collect()) == list(zip(ids, count()))
    limited_df = number_rows(df, ["row_id"], "position", limit=150)
    assert sorted(limited_df.collect()) == list(zip(ids, range(150)))


def test_batching_and_profiling_sparse_ids_shuffles_once(rows):
    profiles_df = profile_batches(batch_for_profiling(rows, 7), ["product"])
    assert count_shuffles_with_column(profiles_df, "product") == 1
    assert_same_rows(
        profiles_df, profile_batches(assign_batches(rows, batch_size=7), ["product"])
    )


@pytest.mark.parametrize("row_id", ["id", "id * id"])
def test_corruption_profiling_shuffles_once_for_all_batch_sizes(spark, row_id):
    columns = (
        f"{row_id} AS row_id",
        "double(id % 13) AS level",
        "timestamp(id) AS event_time",
    )
    df = spark.range(400).selectExpr(*columns)
    settings = CorruptionSettings([0, 2])
    combined_df = profile_with_corruption(
        batch_at_sizes(df, [4, 10]), ["level"], settings
    )
    assert count_shuffles_with_column(combined_df, "level") == 1
    for size in (4, 10):
        expected_df = profile_with_corruption(
            assign_batches(df, batch_size=size), ["level"], settings
        )
        actual_df = combined_df.where(F.col("_cut") == size).drop("_cut", "_task_start")
        assert_same_rows(actual_df, expected_df.drop("_task_start"))


def test_rerun_replaces_stored_batches(spark, tiny_dir, tmp_path):
    for max_batches in (3, 2):
        write_batches(spark, tiny_dir, str(tmp_path), "retail", max_batches=max_batches)
        assert (
            read_latest_version(spark, f"{tmp_path}/retail").count()
            == 100 * max_batches
        )


def test_groups_are_numbered_independently(rows):
    actual = sorted_records(
        assign_batches(rows, batch_size=7, per=["product"]), "row_id"
    )
    assert [row["row_position"] for row in actual] == [
        GROUPS[:i].count(g) for i, g in enumerate(GROUPS)
    ]


def test_hot_key_is_spread_across_partitions(rows):
    numbered_df = number_rows(rows, ["row_id"], "position", ["product"])
    partition_sizes = Counter(
        row.task
        for row in numbered_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < GROUPS.count("hot") / 4


@pytest.mark.parametrize("per", [[], ["product"]])
def test_max_batches_keeps_only_first_batches(rows, per):
    actual_df = assign_batches(rows, batch_size=20, per=per, max_batches=3)
    expected_df = assign_batches(rows, batch_size=20, per=per).where("batch_id < 3")
    assert sorted_records(actual_df, "row_id") == sorted_records(expected_df, "row_id")


def test_timestamps_are_ordered_with_microsecond_precision(spark):
    start = datetime(2024, 3, 10, 2, 30)
    timestamps = [
        None if i % 9 == 0 else start + timedelta(microseconds=i * 37 % 50 * 90)
        for i in range(300)
    ]
    readings_df = spark.createDataFrame(
        list(enumerate(timestamps)), "row_id long, time timestamp_ntz"
    )
    actual = sorted_records(
        number_rows(readings_df, ["time", "row_id"], "position"), "position"
    )
    expected = sorted(range(300), key=lambda i: (timestamps[i] or datetime.min, i))
    assert [(row["position"], row["row_id"]) for row in actual] == list(
        enumerate(expected)
    )


def test_running_aggregates_include_only_preceding_rows(spark):
    values = [
        None if 40 < i < 120 or i == 0 else i * 7919 % 101 - i for i in range(200)
    ]
    df = spark.createDataFrame(list(enumerate(values)), "step long, value long")
    value_col = F.col("value")
    aggregates = {
        "sum": running_sum(value_col),
        "min": running_min(value_col),
        "max": running_max(value_col),
    }
    actual = sorted_records(with_running_aggregates(df, ["step"], aggregates), "step")
    prefixes = [[v for v in values[:step] if v is not None] for step in range(200)]
    assert [row["sum"] for row in actual] == [
        0,
        *accumulate(v or 0 for v in values[:-1]),
    ]
    assert [row["min"] for row in actual] == [
        min(prefix, default=None) for prefix in prefixes
    ]
    assert [row["max"] for row in actual] == [
        max(prefix, default=None) for prefix in prefixes
    ]


def test_empty_input_produces_no_batches(rows):
    assert assign_batches(rows.limit(0)).count() == 0


def test_batch_size_must_be_positive(rows):
    with pytest.raises(ValueError, match="batch_size"):
        assign_batches(rows, batch_size=0)


@pytest.mark.parametrize("batch_size", [1, 7, 150])
def test_batching_without_positions_shuffles_only_ids(rows, batch_size):
    batched_df = assign_batches(rows, batch_size=batch_size, with_position=False)
    assert count_shuffles_with_column(batched_df, "product") == 0
    batch_ids = [position // batch_size for position in range(400)]
    assert sorted(batched_df.collect()) == list(zip(ROW_IDS, GROUPS, batch_ids))


@pytest.mark.parametrize("row_id", ["id DIV 3 * 10", "if(id < 9, NULL, id * 10)"])
def test_batching_without_positions_keeps_batch_size_with_duplicate_ids(spark, row_id):
    df = spark.range(70).selectExpr(f"{row_id} AS row_id")
    batched_df = assign_batches(df, batch_size=7, with_position=False)
    assert Counter(row.batch_id for row in batched_df.collect()) == dict.fromkeys(
        range(10), 7
    )
