"""Tests for incremental profile storage, including interrupted and duplicate loads."""

import pytest
from pyspark.sql import functions as F

from batchguard.jobs.history import (
    BatchHistory,
    IncrementalProfiles,
    build_accepted_history,
    trim_history,
)
from batchguard.operators.batching import assign_batches
from batchguard.operators.profiling import profile_batches
from batchguard.sources import folders, incremental
from batchguard.sources.folders import new_version_path
from batchguard.sources.incremental import IncrementalTable
from batchguard.sources.tables import read_latest_version
from tests.compare import assert_same_rows, sorted_records
from tests.stops import fail_before_write

COLUMNS = ["level", "note"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(95).selectExpr(
        "id * 3 AS row_id",
        "id div 20 AS day",
        "double(id * id % 17) AS level",
        "hex(id % 7 * 4099) AS note",
    )


def test_uncommitted_load_is_ignored(spark, rows, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ["row_id"])
    table.write(rows, 1)
    table.write(rows.where("day = 0").withColumn("level", F.lit(-1.0)), 2)
    no_marker_writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(new_version_path(f"{tmp_path}/generation=1/load=3"))
    assert (table.has_load(3), table.next_load(), table.read().count()) == (
        False,
        3,
        115,
    )
    current = sorted_records(table.current(), "row_id")
    assert [row["load"] for row in current] == [2] * 20 + [1] * 75


def test_many_loads_are_read_from_few_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "LOADS_PER_GENERATION", 3)
    listings = []
    original_matching_paths = folders.matching_paths

    def record_matching_paths(*args):
        listings.append(original_matching_paths(*args))
        return listings[-1]

    monkeypatch.setattr(folders, "matching_paths", record_matching_paths)
    table = IncrementalTable(spark, str(tmp_path), ["id"])
    for load in range(26):
        table.write(spark.range(load, load + 2, 1, 1), 2 * load)
        assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 6
    assert max(map(len, listings)) == 3
    assert sorted(table.current().collect()) == [(i, 2 * min(i, 25)) for i in range(27)]
    assert (table.has_load(4), table.has_load(5), table.last_load(before=48)) == (
        True,
        False,
        46,
    )
    assert sorted(table.read_load(4).collect()) == [(2,), (3,)]


def test_batches_span_multiple_loads(spark, rows, tmp_path):
    history = BatchHistory(spark, str(tmp_path), COLUMNS, batch_size=10)
    history.add(rows.where("row_id < 3 * 25"))
    with fail_before_write("profiles"), pytest.raises(InterruptedError):
        history.add(rows.where("row_id < 3 * 47"))
    for n_rows in (40, 95, 95):
        history.add(rows.where(F.col("row_id") < 3 * n_rows))
    stored_df = history.read()
    assert [batch["load"] for batch in sorted_records(stored_df, "batch_id")] == [
        1,
        1,
        2,
        2,
    ] + [3] * 6
    assert_same_rows(
        stored_df.drop("load"),
        profile_batches(assign_batches(rows, batch_size=10), COLUMNS),
    )


def test_merge_upserts_only_affected_keys(spark, rows, tmp_path):
    base_df = rows.where("day < 3")
    incoming_df = rows.where("day >= 2")
    daily_profiles = IncrementalProfiles(spark, str(tmp_path), "day", COLUMNS, base_df)
    daily_profiles.store_base()
    daily_profiles.merge(incoming_df.where("row_id < 3 * 70"))
    with fail_before_write("profiles"), pytest.raises(InterruptedError):
        daily_profiles.merge(incoming_df)
    daily_profiles.merge(incoming_df)
    daily_profiles.merge(incoming_df)
    written = sorted(daily_profiles.profiles.read().select("load", "day").collect())
    assert written == [(0, 0), (0, 1), (0, 2), (1, 2), (1, 3), (2, 3), (2, 4)]
    actions = [
        row["merge_action"] for row in sorted_records(daily_profiles.read(), "day")
    ]
    assert actions == ["kept", "kept", "updated", "inserted", "inserted"]
    assert_same_rows(
        daily_profiles.read().drop("merge_action"),
        profile_batches(base_df.union(incoming_df), COLUMNS, ["day"]),
    )


@pytest.mark.parametrize(
    ("vet", "is_kept"),
    [(trim_history, "NOT removed"), (build_accepted_history, "admitted")],
)
def test_filtered_history_contains_only_accepted_profiles(
    spark, tmp_path, vet, is_kept
):
    features = list("abcdefgh")
    feature_exprs = (
        f"if(id = 60, 500D, hash(id, '{name}') / 2e9) AS {name}" for name in features
    )
    profiles_df = spark.range(100).selectExpr("id AS batch_id", *feature_exprs)
    verdicts_df = vet(profiles_df, features, f"{tmp_path}/history", "batch_id")
    accepted_ids = [
        verdict.batch_id for verdict in verdicts_df.where(is_kept).collect()
    ]
    assert (
        verdicts_df.count() == 100 and 60 not in accepted_ids and len(accepted_ids) > 85
    )
    stored_df = read_latest_version(spark, f"{tmp_path}/history")
    assert_same_rows(stored_df, profiles_df.where(F.col("batch_id").isin(accepted_ids)))
