"""Tests for exact and approximate profiling across batch sizes and column types."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from batchguard.operators.batch_sizes import dispatch_by_batch_size
from batchguard.operators.columns import data_columns
from batchguard.operators.profiling import (
    feature_names,
    profile_batches,
    stack_profiles,
)
from batchguard.plans import peculiarity, peculiarity_sql, profiles, profiles_sql
from batchguard.plans.shared_sql import RETAIL_ROWS, with_batch_ids, profile_query
from batchguard.sources.feeds import RETAIL
from tests.compare import assert_same_rows, is_close, sorted_records, run_sql


def test_profiles_match_known_values(spark):
    rows = [
        (0, 1.0, "abcd"),
        (0, 2.0, "banana"),
        (0, 2.0, "ab"),
        (0, None, None),
        (1, 5.0, None),
    ]
    batches_df = spark.createDataFrame(rows, "batch_id long, x double, s string")
    first, second = (
        list(row.values())
        for row in sorted_records(profile_batches(batches_df, ["x", "s"]), "batch_id")
    )
    assert is_close(
        first, [0, 4, 0.75, 0.5, 2.0, 5 / 3, 1.0, 3**-0.5, 0.75, 0.75, 0.880507381]
    )
    assert second == [1, 1, 1.0, 1.0, 5.0, 5.0, 5.0, None, 0.0, 0.0, None]


def test_large_constant_has_zero_stddev_regardless_of_partitioning(spark):
    df = spark.range(0, 5000, numPartitions=7).selectExpr(
        "pmod(hash(id), 50) AS batch_id", "20200400.1D AS x"
    )
    stats_df = profile_batches(df, ["x"], exact_distinct=False).select(
        "x_mean", "x_stddev"
    )
    assert stats_df.distinct().collect() == [(20200400.1, 0.0)]


def test_statistics_are_selected_by_column_type_only(spark):
    schema = "batch_id long, `a.b` tinyint, `p``q` decimal(5,2), f float, day date, t timestamp_ntz"
    rows = [
        (0, 127, Decimal("1.50"), float("nan"), date(2024, 1, 1), datetime(2024, 1, 1)),
        (0, -128, None, -0.0, None, None),
        (0, 127, Decimal("2.50"), 0.0, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    columns = data_columns(df.schema, ids=["batch_id"])
    wide_df = profile_batches(df, columns)
    assert wide_df.columns == ["batch_id", "n_rows", *feature_names(df.schema, columns)]
    stats = {
        row["column_name"]: row
        for row in sorted_records(stack_profiles(wide_df, df.schema, columns))
    }
    assert stats.keys() == {"a.b", "p`q", "f", "day"}
    assert (stats["a.b"]["mean_value"], stats["p`q"]["mean_value"]) == (42.0, 2.0)
    assert (stats["f"]["completeness"], stats["f"]["distinct_ratio"]) == (2 / 3, 1 / 3)
    assert (stats["day"]["column_role"], stats["day"]["distinct_ratio"]) == (
        "other",
        None,
    )


@pytest.mark.usefixtures("large_batches")
def test_large_and_small_batch_paths_produce_same_profiles(spark, odd_dir):
    expected = run_sql(profiles_sql.PROFILE_PRODUCTS, odd_dir)
    assert_same_rows(profiles.profile_products(spark, odd_dir), expected)


def test_batch_with_one_third_of_rows_is_classified_as_large(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id % 100) AS batch_id")
    classified_df = dispatch_by_batch_size(
        df,
        ["batch_id"],
        lambda subset_df, small: subset_df.withColumn("small", F.lit(small)),
    )
    assert classified_df.columns == ["batch_id", "small"]
    assert classified_df.where("NOT small").distinct().collect() == [(None, False)]
    assert classified_df.count() == 30_000


@pytest.mark.usefixtures("large_batches")
def test_dispatch_supports_any_number_of_large_batches(spark, monkeypatch):
    monkeypatch.setattr("batchguard.operators.batch_sizes.MAX_LISTED_BATCHES", 2)
    df = spark.range(300).selectExpr("if(id < 200, id % 5, id) AS batch_id")
    classified_df = dispatch_by_batch_size(
        df,
        ["batch_id"],
        lambda subset_df, small: subset_df.withColumn("small", F.lit(small)),
    )
    assert sorted(classified_df.collect()) == sorted(
        (key, key >= 200) for (key,) in df.collect()
    )


@pytest.mark.usefixtures("large_batches")
@pytest.mark.parametrize("name", ["pooled_peculiarity", "batch_peculiarity"])
def test_peculiarity_matches_reference_sql_for_large_batches(spark, odd_dir, name):
    expected = run_sql(getattr(peculiarity_sql, name.upper()), odd_dir)
    assert_same_rows(getattr(peculiarity, name)(spark, odd_dir), expected)


def test_approximate_profiles_differ_only_in_distinct_counts(spark, small_dir):
    exact = run_sql(
        profile_query(with_batch_ids(RETAIL_ROWS, 10_000), "batch_id", RETAIL),
        small_dir,
    )
    estimated = profiles.profile_large_batches(spark, small_dir).toArrow()
    count_columns = [
        name for name in RETAIL.features if name.endswith("distinct_count")
    ]
    assert_same_rows(
        estimated.drop_columns(count_columns), exact.drop_columns(count_columns)
    )
    for actual, expected in zip(
        sorted_records(estimated, "batch_id"), sorted_records(exact, "batch_id")
    ):
        assert [actual[name] for name in count_columns] == pytest.approx(
            [expected[n] for n in count_columns], rel=0.2
        )


def test_cumulative_distinct_estimates_are_close_to_exact_counts(spark, odd_dir):
    lines = sorted_records(
        run_sql("FROM invoice_lines WHERE invoice_date IS NOT NULL", odd_dir)
    )
    estimates = profiles.running_distinct_approx(spark, odd_dir).collect()
    assert len(estimates) == 4 * len({line["invoice_date"].date() for line in lines})
    for day, column, n_values, daily_distinct, cumulative_distinct in estimates:
        dated_values = [
            (line["invoice_date"].date(), line[column])
            for line in lines
            if line[column] is not None
        ]
        daily_values = [
            value for invoice_day, value in dated_values if invoice_day == day
        ]
        assert n_values == len(daily_values)
        assert daily_distinct == pytest.approx(len(set(daily_values)), rel=0.05)
        assert cumulative_distinct == pytest.approx(
            len({v for invoice_day, v in dated_values if invoice_day <= day}), rel=0.05
        )
