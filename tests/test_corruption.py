"""Tests for error injection: which cells may change and whether sampling is uniform."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchguard.functions.typos import KEYBOARD_NEIGHBOURS
from batchguard.jobs.datasets import write_test_set
from batchguard.operators.corruption import (
    validate_corruption,
    corrupt_batches,
    inject_errors,
    plan_damage,
)
from batchguard.operators.profiling import profile_batches
from batchguard.plans import damage as queries
from batchguard.settings import CorruptionSettings, ErrorKind
from batchguard.sources.feeds import COMPRESSOR, HOUSEHOLD, RETAIL
from batchguard.sources.tables import read_latest_version
from tests.compare import (
    assert_same_rows,
    assert_proportion_close,
    sorted_records,
    run_sql,
)

NUMERIC = ["price", "units", "weight"]
TEXT = ["code", "note"]
COLUMNS = ["price", "note", "units", "code", "weight"]
NEIGHBOURS_BY_KEY = dict(entry.split(":") for entry in KEYBOARD_NEIGHBOURS.split())


@pytest.fixture(scope="module")
def table(spark):
    """Return synthetic data with 600 batches of 30 rows and one single-row batch."""
    return spark.range(18_001).selectExpr(
        "id * 7 AS row_id",
        "id div 30 AS batch_id",
        "if(id % 11 = 0, NULL, double(id % 97)) AS price",
        "elt(int(id % 4 + 1), 'mug😀', 'JUG', '', NULL) AS note",
        "int(1000 + id % 13) AS units",
        "'asdf' AS code",
        "if(id % 30 = 5, 2.5D, NULL) AS weight",
    )


@pytest.fixture(scope="module")
def originals(table):
    return {row["row_id"]: row for row in sorted_records(table)}


def get_corrupted_row_pairs(corrupted_df, originals, columns=COLUMNS):
    """Assert only sampled cells changed and return (corrupted, original) pairs for their rows."""
    rows = sorted_records(corrupted_df, "row_id")
    assert [row["row_id"] for row in rows] == sorted(originals)
    for row in rows:
        unchanged_columns = {"batch_id", *columns} - set(row["chosen_columns"])
        assert all(
            row[name] == originals[row["row_id"]][name] for name in unchanged_columns
        )
        assert row["chosen_columns"] == sorted(set(row["chosen_columns"]))
    return [(row, originals[row["row_id"]]) for row in rows if row["chosen_columns"]]


def assert_uniform(values, categories):
    counts = Counter(values)
    assert counts.keys() == set(categories)
    for count in counts.values():
        assert_proportion_close(count, counts.total(), 1 / len(categories))


def test_corruption_plans_match_configured_probabilities(spark):
    batches_df = spark.range(6000).selectExpr("id AS batch_id", "41L AS n_rows")
    plans = sorted_records(plan_damage(batches_df, CorruptionSettings([0, "noise", 5])))
    corrupted = [plan for plan in plans if plan["ground_truth"] == 1]
    assert_proportion_close(len(corrupted), 6000, 0.4)
    pairs = [(kind, count) for kind in (0, 2, 5) for count in range(1, 6)]
    assert_uniform(
        [(plan["error_kind"], plan["n_corrupt"]) for plan in corrupted], pairs
    )
    assert {
        (p["error_kind"], p["n_corrupt"]) for p in plans if p["ground_truth"] == 0
    } == {(None, 0)}


def test_null_injection_samples_rows_and_cells_uniformly(table, originals):
    rows = [
        row
        for row, _ in get_corrupted_row_pairs(
            inject_errors(table, COLUMNS, "nulls"), originals
        )
    ]
    assert all(row[name] is None for row in rows for name in row["chosen_columns"])
    counts_by_batch = Counter(row["batch_id"] for row in rows)
    assert len(counts_by_batch) == 601 and counts_by_batch.pop(600) == 1
    assert_uniform(counts_by_batch.values(), [1, 2, 3])
    assert_uniform([row["row_id"] // 7 % 30 for row in rows], range(30))
    assert_uniform([len(row["chosen_columns"]) for row in rows], range(1, 6))
    assert_uniform([name for row in rows for name in row["chosen_columns"]], COLUMNS)


def test_placeholders_match_column_types(table, originals):
    for row, _ in get_corrupted_row_pairs(
        inject_errors(table, COLUMNS, "placeholders"), originals
    ):
        assert all(
            row[c] == ("NONE" if c in TEXT else 99999) for c in row["chosen_columns"]
        )


def test_noise_has_higher_variance_than_its_batch(table, originals):
    prices_by_batch = defaultdict(list)
    for row in originals.values():
        if row["price"] is not None:
            prices_by_batch[row["batch_id"]].append(row["price"])
    z_scores = []
    for row, original in get_corrupted_row_pairs(
        inject_errors(table, COLUMNS, "noise"), originals
    ):
        assert all(row[name] == original[name] for name in [*TEXT, "weight"])
        prices = prices_by_batch[row["batch_id"]]
        if "price" in row["chosen_columns"] and len(prices) > 1:
            z_scores.append(
                (row["price"] - statistics.mean(prices)) / statistics.stdev(prices)
            )
    tolerance_factor = 5 / math.sqrt(len(z_scores))
    assert statistics.mean(z_scores) == pytest.approx(0, abs=tolerance_factor * 3.7)
    assert statistics.variance(z_scores) == pytest.approx(
        13.5, abs=tolerance_factor * 23.5
    )


@pytest.mark.parametrize(
    ("kind", "eligible"), [("numeric_swap", NUMERIC), ("text_swap", TEXT)]
)
def test_swaps_exchange_two_values(table, originals, kind, eligible):
    pairs = get_corrupted_row_pairs(inject_errors(table, COLUMNS, kind), originals)
    for row, original in pairs:
        for name, other in zip(
            row["chosen_columns"], reversed(row["chosen_columns"]), strict=True
        ):
            value = original[other]
            assert row[name] == (
                int(value) if name == "units" and value is not None else value
            )
    assert_uniform(
        [name for row, _ in pairs for name in row["chosen_columns"]], eligible
    )


def test_typos_replace_one_lowercase_letter_with_adjacent_key(table, originals):
    typos = []
    for row, original in get_corrupted_row_pairs(
        inject_errors(table, COLUMNS, "typos"), originals
    ):
        (name,) = row["chosen_columns"]
        char_pairs = zip(original[name] or "", row[name] or "", strict=True)
        changed = [(before, after) for before, after in char_pairs if before != after]
        assert (row[name] is None) == (original[name] is None) and len(changed) <= 1
        assert all(after in NEIGHBOURS_BY_KEY[before] for before, after in changed)
        if name == "code":
            typos.append(changed[0])
    assert_uniform([before for before, _ in typos], "asdf")
    assert_uniform(
        [after for before, after in typos if before == "s"], NEIGHBOURS_BY_KEY["s"]
    )


def test_write_test_set_replaces_previous_version_and_matches_plan(
    spark, table, tmp_path
):
    write_test_set(table.limit(5), COLUMNS, CorruptionSettings(seed=2), str(tmp_path))
    stored_df = write_test_set(table, COLUMNS, CorruptionSettings(), str(tmp_path))
    assert stored_df.dtypes[: len(table.columns)] == table.dtypes
    plan_df = plan_damage(
        table.groupBy("batch_id").count().toDF("batch_id", "n_rows"),
        CorruptionSettings(),
    )
    assert_same_rows(
        read_latest_version(spark, str(tmp_path), "labels").select(plan_df.columns),
        plan_df,
    )


def test_corruption_is_independent_of_partitioning_and_later_batches(table, request):
    skewed_df = table.where("batch_id < 90").withColumn(
        "batch_id",
        F.expr("if(batch_id < 30, NULL, if(batch_id < 70, batch_id div 4, batch_id))"),
    )
    settings = CorruptionSettings(probability=1.0)
    expected = (
        corrupt_batches(skewed_df, COLUMNS, settings)
        .where("row_id < 7 * 2400")
        .toArrow()
    )
    request.getfixturevalue("large_batches")
    actual_df = corrupt_batches(
        skewed_df.where("row_id < 7 * 2400").repartition(5), COLUMNS, settings
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    ("schema", "kind"),
    [
        ("a double, b double", "typos"),
        ("a double, b string", "text_swap"),
        ("a double, b string", "numeric_swap"),
        ("a string", "noise"),
        ("a smallint", "placeholders"),
        ("a decimal(6,2)", "placeholders"),
        ("a boolean", "placeholders"),
    ],
)
def test_rejects_error_kinds_incompatible_with_schema(spark, schema, kind):
    parsed_schema = StructType.fromDDL(schema)
    with pytest.raises(ValueError):
        validate_corruption(
            parsed_schema, parsed_schema.names, CorruptionSettings([kind])
        )


@pytest.mark.parametrize(
    "arguments", [{"kinds": [6]}, {"kinds": []}, {"probability": 1.5}]
)
def test_rejects_invalid_corruption_settings(arguments):
    with pytest.raises(ValueError):
        CorruptionSettings(**arguments)


@pytest.mark.parametrize(
    ("query", "feed"),
    [
        (queries.inject_nulls, RETAIL),
        (queries.inject_placeholders, RETAIL),
        (queries.inject_noise, HOUSEHOLD),
        (queries.swap_numeric, COMPRESSOR),
        (queries.swap_text, RETAIL),
        (queries.inject_typos, RETAIL),
    ],
)
def test_every_feed_batch_is_corrupted_only_in_sampled_cells(
    spark, odd_dir, query, feed
):
    before = {
        row["row_id"]: row for row in sorted_records(feed.load_batches(spark, odd_dir))
    }
    pairs = get_corrupted_row_pairs(query(spark, odd_dir), before, feed.columns)
    assert {row["batch_id"] for row, _ in pairs} == {
        row["batch_id"] for row in before.values()
    }
    assert any(
        row[name] != original[name] for row, original in pairs for name in feed.columns
    )


def test_cells_are_sampled_without_replacement_from_every_delivery(spark, odd_dir):
    sql = "SELECT delivery_id, count(DISTINCT row_id) AS n FROM incoming_lines GROUP BY ALL"
    sizes = {
        row["delivery_id"]: row["n"] for row in sorted_records(run_sql(sql, odd_dir))
    }
    cells = queries.choose_cells(spark, odd_dir).collect()
    sample_sizes = Counter(delivery for delivery, _ in {cell[:2] for cell in cells})
    assert len(set(cells)) == len(cells) and sample_sizes.keys() == sizes.keys()
    assert all(
        count <= math.ceil(sizes[delivery] / 10)
        for delivery, count in sample_sizes.items()
    )


@pytest.fixture(scope="module")
def retail_test_set(spark, odd_dir):
    return RETAIL.load_batches(spark, odd_dir), queries.corrupt_batches(spark, odd_dir)


def test_audit_counts_changed_rows_and_cells(spark, odd_dir, retail_test_set):
    changes = defaultdict(list)
    for before, after in zip(*(sorted_records(df, "row_id") for df in retail_test_set)):
        if after["chosen_columns"]:
            changes[after["batch_id"]].append(
                sum(before[c] != after[c] for c in RETAIL.columns)
            )
    for batch in queries.corruption_audit(spark, odd_dir).collect():
        counts = changes[batch.batch_id]
        assert batch.ground_truth == bool(counts)
        assert batch[4:] == (
            len(counts),
            sum(map(bool, counts)),
            sum(counts),
            bool(counts) and not any(counts),
        )


def test_profile_shift_compares_clean_and_corrupted_profiles(
    spark, odd_dir, retail_test_set
):
    clean_df, corrupted_df = retail_test_set
    before = sorted_records(profile_batches(clean_df, RETAIL.columns), "batch_id")
    after = sorted_records(
        profile_batches(corrupted_df, RETAIL.columns, ["batch_id", "error_kind"]),
        "batch_id",
    )
    actual = queries.corruption_profile_shift(spark, odd_dir).collect()
    assert len(actual) == 27 * len(
        {profile["error_kind"] for profile in after} - {None}
    )
    for kind, feature, n_batches, n_shifted, mean_shift in actual:
        pairs = [
            (a[feature], b[feature])
            for a, b in zip(before, after)
            if b["error_kind"] == kind
        ]
        shifts = [abs((a or 0) - (b or 0)) for a, b in pairs]
        assert (n_batches, n_shifted) == (
            len(shifts),
            sum(shift > 1e-6 for shift in shifts),
        )
        assert mean_shift == pytest.approx(statistics.mean(shifts), abs=1e-6)
        if kind == ErrorKind.TYPOS and feature.startswith(
            tuple(RETAIL.numeric_columns)
        ):
            assert n_shifted == 0
