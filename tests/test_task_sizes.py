"""Task count must scale with input size so that rows per task stay bounded."""

import pytest
from pyspark.sql import functions as F

from batchguard import runtime
from batchguard.functions.draws import uniform
from batchguard.jobs.comparisons import compare_distinct_modes, tune_experiment
from batchguard.operators.batching import (
    assign_batches,
    batch_at_sizes,
    batch_for_profiling,
)
from batchguard.operators.ordering import BLOCK_BITS, number_rows
from batchguard.operators.profiling import profile_batches
from batchguard.operators.shuffling import rank_randomly
from batchguard.sources import folders, named_files, tables
from batchguard.sources.results import write_run
from tests.compare import assert_same_rows

N_ROWS, ROWS_PER_TASK = 6_000, 150

parametrize_dense_and_sparse_ids = pytest.mark.parametrize("row_id", ["id", "id * id"])


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


def get_max_rows_per_task(df, weight_expr="1"):
    partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.expr(weight_expr))
    )
    return max(n_rows for _, n_rows in partition_sizes_df.collect())


@parametrize_dense_and_sparse_ids
def test_batch_at_sizes_bounds_task_size(spark, row_id):
    batched_df = batch_at_sizes(
        spark.range(N_ROWS).selectExpr(f"{row_id} AS row_id"), [2, 5, 10]
    )
    assert batched_df.count() == 3 * N_ROWS
    assert get_max_rows_per_task(batched_df) <= ROWS_PER_TASK


@pytest.mark.usefixtures("large_batches")
@pytest.mark.parametrize("day_size", [20, 1_000])
def test_rank_randomly_bounds_task_size_for_any_day_size(spark, day_size):
    df = spark.range(N_ROWS).selectExpr("id AS row_id", f"id DIV {day_size} AS day")
    draw = uniform(1, F.col("row_id"))
    ranked_df = runtime.materialize(rank_randomly(df, "day", draw, {}))
    ranks = [row.draw_rank for row in ranked_df.orderBy("day", draw).collect()]
    assert ranks == [index % day_size + 1 for index in range(N_ROWS)]
    assert get_max_rows_per_task(ranked_df) <= 3 * ROWS_PER_TASK


@parametrize_dense_and_sparse_ids
def test_profiling_fixed_size_batches_bounds_task_size(spark, row_id):
    df = spark.range(N_ROWS).selectExpr(
        f"{row_id} AS row_id", "double(id % 13) AS level"
    )
    profiles_df = profile_batches(batch_for_profiling(df, 5), ["level"])
    assert get_max_rows_per_task(profiles_df, "n_rows") <= 2 * ROWS_PER_TASK
    assert_same_rows(
        profiles_df, profile_batches(assign_batches(df, batch_size=5), ["level"])
    )


def generate_ids_in_blocks(*blocks):
    """Generate ``size`` ids in a separate block for each ``(size, has_gap)`` pair."""
    return [
        ((block - 2) << BLOCK_BITS) + offset + (has_gap and offset > 0)
        for block, (size, has_gap) in enumerate(blocks)
        for offset in range(size)
    ]


@pytest.mark.parametrize("limit", [None, 4_000, 5_500, 11_500])
def test_large_id_block_with_gap_is_sorted_across_tasks(spark, limit):
    ids = generate_ids_in_blocks(
        (5_000, False), (1_200, True), (5_000, False), (900, True), (3, True)
    )
    df = spark.createDataFrame(list(zip(reversed(ids))), "row_id long")
    numbered_df = runtime.materialize(
        number_rows(df, ["row_id"], "position", limit=limit)
    )
    assert sorted(numbered_df.select("position", "row_id").collect()) == list(
        enumerate(ids[:limit])
    )
    needs_sort_expr = f"int(shiftright(row_id, {BLOCK_BITS}) NOT IN (-2, 0))"
    assert get_max_rows_per_task(numbered_df, needs_sort_expr) <= 2 * ROWS_PER_TASK


def test_approximate_and_exact_verdicts_are_joined_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    readings_df = spark.range(320).selectExpr(
        "id AS row_id", "double(id % 13) AS voltage"
    )
    readings_df.write.parquet(f"{tmp_path}/power_readings.parquet")
    comparison_df = compare_distinct_modes(
        spark, str(tmp_path), f"{tmp_path}/results", "household", 1
    )
    materialized_df = runtime.materialize(comparison_df)
    assert sorted(row.batch_id for row in materialized_df.collect()) == list(range(320))
    assert get_max_rows_per_task(materialized_df) <= 25


def write_small_files(spark, folder, monkeypatch):
    """Write ids to 100-row Parquet files and cap the split size at the largest file's size."""
    spark.range(0, N_ROWS, 1, N_ROWS // 100).toDF("row_id").write.parquet(str(folder))
    max_file_bytes = max(file.stat().st_size for file in folder.glob("part-*"))
    monkeypatch.setattr(tables, "MAX_SPLIT_BYTES", max_file_bytes, raising=False)


@pytest.mark.parametrize("read", [tables.read_table, tables.read_with_inferred_schema])
def test_read_in_small_splits_uses_and_preserves_session_config(
    spark, tmp_path, monkeypatch, read
):
    folder = tmp_path / "power_readings.parquet"
    conf_key = "spark.sql.files.ignoreCorruptFiles"
    write_small_files(spark, folder, monkeypatch)
    # Synthetic corrupt file: the scan skips it only if the caller's config is applied.
    (folder / "unreadable.parquet").write_text("not a table")
    spark.conf.set(conf_key, "true")
    try:
        original_conf = spark.conf.getAll
        df = tables.read_in_small_splits(spark, str(tmp_path), "power_readings", read)
        assert df.sparkSession is spark and spark.conf.getAll == original_conf
        assert get_max_rows_per_task(df) <= ROWS_PER_TASK
        assert_same_rows(df, read(spark, str(tmp_path), "power_readings"))
    finally:
        spark.conf.unset(conf_key)


def test_write_run_does_not_shuffle_full_text_to_one_task(spark, tmp_path, monkeypatch):
    def measure_and_partition(chunks_df, *keys):
        payload_sizes.append(
            chunks_df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]
        )
        assert get_max_rows_per_task(chunks_df) == 1
        return runtime.partition_for_work(chunks_df, *keys)

    payload_sizes = []
    monkeypatch.setattr(named_files, "LINES_PER_PIECE", 700)
    monkeypatch.setattr(named_files, "partition_for_work", measure_and_partition)
    columns = (
        "ground_truth",
        "predictions",
        "train_time",
        "test_time",
        "total_time",
        "batch_time",
    )
    steps_df = (
        spark.range(N_ROWS)
        .toDF("step")
        .withColumns(dict.fromkeys(columns, F.col("step")))
    )
    write_run(steps_df.repartition(3), str(tmp_path), "household", 100)
    (file,) = tmp_path.iterdir()
    expected = [",".join([str(step)] * len(columns)) for step in range(N_ROWS)]
    assert file.read_text().splitlines() == [",".join(columns), *expected]
    assert 0 < sum(payload_sizes) < file.stat().st_size / 20


def test_staging_folder_cleans_up_only_itself_on_failure(spark, tmp_path):
    (tmp_path / "_working-of-another-job").mkdir()
    with pytest.raises(InterruptedError), folders.staging_folder(
        spark, str(tmp_path)
    ) as name:
        (tmp_path / name / "piece").touch()
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["_working-of-another-job"]


def test_tuning_runs_are_written_with_one_task_per_chunk(spark, tmp_path, monkeypatch):
    def check_and_partition(chunks_df, *keys):
        assert get_max_rows_per_task(chunks_df) == 1
        return runtime.partition_for_work(chunks_df, *keys)

    monkeypatch.setattr(named_files, "LINES_PER_PIECE", 7)
    monkeypatch.setattr(named_files, "partition_for_work", check_and_partition)
    readings_df = spark.range(50).selectExpr(
        "id AS row_id", "double(id % 13) AS voltage"
    )
    readings_df.write.parquet(f"{tmp_path}/power_readings.parquet")
    tune_experiment(
        spark, str(tmp_path), f"{tmp_path}/runs", "household", 1, warm_ups=(10, 30)
    )
    files = sorted(path for path in tmp_path.glob("runs/**/*") if path.is_file())
    assert [len(file.read_text().splitlines()) for file in files] == [40, 20]
