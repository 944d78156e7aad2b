"""Profiling colocated batches matches ``profile_batches`` and shuffles few rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from batchguard import runtime
from batchguard.operators import batch_sizes
from batchguard.operators.batching import batch_for_profiling, position_to_batch_id
from batchguard.operators.profiling import profile_batches, profile_colocated_batches
from batchguard.plans import features
from batchguard.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.plans import count_shuffles_with_column

COLUMNS = ["x", "a.b", "s"]
SCHEMA = "row_id long, x double, `a.b` double, s string"

# Synthetic values covering numeric and string edge cases.
DOUBLE_VALUES = [None, math.nan, 0.0, -0.0, 0.1, -7.5, 20200400.1, 5e-324]
STRING_VALUES = [None, "", "ab", "banana", "Banana", "a😀cd"]


@pytest.fixture
def shuffled_rows(monkeypatch):
    """Record the input row count of each shuffle by ``batch_id``."""

    def count_and_partition(df, *keys, n_rows):
        if "batch_id" in df.columns:
            counts.append(df.count())
        return runtime.partition_for_work(df, *keys, n_rows=n_rows)

    counts = []
    monkeypatch.setattr(batch_sizes, "partition_for_work", count_and_partition)
    return counts


def create_edge_case_df(spark, ids):
    choice = random.Random(1).choice
    values = (
        [(None, 20200400.1, None)] * 5 + [(1.0, -0.0, "")] + [(None, None, None)] * 4
    )
    values += [(x, 1.0, "ab") for x in (1e308, -1e308, 1e160, math.inf, 2.0)]
    values += [
        (choice(DOUBLE_VALUES), choice(DOUBLE_VALUES), choice(STRING_VALUES))
        for _ in ids
    ]
    rows = [(row_id, *row) for row_id, row in zip(ids, values)]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), SCHEMA)


@pytest.mark.parametrize(
    "ids",
    [
        pytest.param(range(203), id="in order"),
        pytest.param(random.Random(1).sample(range(203), 203), id="unordered"),
        pytest.param([n * n for n in range(50)], id="gaps"),
        pytest.param([None, *range(50)], id="null"),
        pytest.param([*range(30), *range(31, 50), 2], id="a repeat hides a gap"),
        pytest.param([], id="empty"),
    ],
)
def test_colocated_profiles_match_shuffled_profiles_on_edge_cases(spark, ids):
    batched_df = batch_for_profiling(create_edge_case_df(spark, ids), 5)
    assert_same_rows(
        profile_colocated_batches(batched_df, COLUMNS),
        profile_batches(batched_df, COLUMNS),
    )


@pytest.mark.parametrize("columns", [["x"], ["s"]])
def test_null_batch_id_is_profiled_as_regular_batch(spark, columns):
    df = create_edge_case_df(spark, [*range(20), *[None] * 5, *range(20, 70)])
    batched_df = df.select("*", position_to_batch_id(F.col("row_id"), 5))
    assert_same_rows(
        profile_colocated_batches(batched_df, columns),
        profile_batches(batched_df, columns),
    )


def test_colocated_and_shuffled_profiles_round_identically(spark, shuffled_rows):
    df = spark.range(0, 3_000, 1, 1).selectExpr("id AS row_id", "1e9 + sin(id) AS x")
    batched_df = batch_for_profiling(df)
    assert_same_rows(
        profile_colocated_batches(batched_df, ["x"]),
        profile_batches(batched_df, ["x"]),
        tolerance=0,
    )
    assert shuffled_rows == [30, 3_000]


def test_unordered_table_falls_back_to_single_shuffle(spark):
    df = spark.range(30_000).selectExpr("id * 7919 % 30000 AS row_id", "sin(id) AS x")
    assert (
        count_shuffles_with_column(
            profile_colocated_batches(batch_for_profiling(df), ["x"]), "x"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (features.changed_constant_features, "compressor_readings"),
        (features.apply_minmax, "invoice_lines"),
    ],
)
def test_stored_feed_queries_shuffle_few_rows(
    spark, small_dir, shuffled_rows, query, table
):
    query(spark, small_dir)
    assert 0 < sum(shuffled_rows) < read_table(spark, small_dir, table).count() / 10
