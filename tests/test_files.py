"""Tests for reading and writing directories of CSV files."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from batchguard.sources import results
from batchguard.sources.feed_csv import read_feed_csv
from batchguard.sources.feeds import COMPRESSOR, HOUSEHOLD, RETAIL, get_feed
from batchguard.sources.text_files import read_lines
from tests.compare import is_close
from tests.plans import explain_plan, count_shuffles_with_column

# Synthetic data covering every kind of malformed line.
RETAIL_CSV = r"""InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
700001,A100,"teapot, ""blue"" \",6,2024-03-01 09:00:00,2.5,501, Norland

C700002,"",LAMP,?,2024-02-30 09:05:00," 9.75 "
InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
700003,C300,,NaN,,0,,Norland,extra,cells
"""

RESULTS_HEADER = "ground_truth,predictions,train_time,test_time,total_time,batch_time"


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def create_run_results(spark, dataset, batch_size, n_steps):
    return spark.range(n_steps).select(
        F.lit(dataset).alias("dataset"),
        F.lit(batch_size).alias("batch_size"),
        F.col("id").alias("step"),
        *(
            F.col("id").cast(data_type).alias(name)
            for name, data_type in results.RESULT_CELLS.items()
        ),
    )


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    (tmp_path / "day 1+é%41.csv").write_text(RETAIL_CSV, newline="\r\n")
    rows = read_feed_csv(spark, str(tmp_path), RETAIL).orderBy("line_no").collect()
    assert {row.file_name for row in rows} == {"day 1+é%41.csv"}
    assert [row[1:] for row in rows] == [
        (
            2,
            700001.0,
            "A100",
            'teapot, "blue" \\',
            6.0,
            2.5,
            " Norland",
            datetime(2024, 3, 1, 9),
        ),
        (4, None, None, "LAMP", None, 9.75, None, None),
        (5, None, "StockCode", "Description", None, None, "Country", None),
        (6, 700003.0, "C300", None, None, 0.0, "Norland", None),
    ]


@pytest.mark.parametrize(
    ("feed", "leading_cells"),
    [(HOUSEHOLD, "1/2/2024,0:05:00"), (COMPRESSOR, "x,2024-02-01 00:05:00")],
)
def test_sensor_fields_are_mapped_by_position(spark, tmp_path, feed, leading_cells):
    values = [float(index) for index, _ in enumerate(feed.columns)]
    (tmp_path / "a.csv").write_text(
        f"any header\n{leading_cells},{','.join(map(str, values))}"
    )
    rows = read_feed_csv(spark, str(tmp_path), feed).collect()
    assert rows == [("a.csv", 2, *values, datetime(2024, 2, 1, 0, 5))]


@pytest.mark.usefixtures("tiny_splits")
def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    for name in ("a.csv", "nested/a.csv"):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, 401))
        )
    lines_df = read_lines(spark, f"{tmp_path}/")
    assert lines_df.rdd.getNumPartitions() > 10
    actual = sorted(
        lines_df.select("row_position", "file_name", "line_no", "line_text").collect()
    )
    line_keys = [
        (name, line_no)
        for name in ("a.csv", "nested/a.csv")
        for line_no in range(2, 401)
    ]
    assert actual == [
        (i, name, n, f"{name} {n}") for i, (name, n) in enumerate(line_keys)
    ]


@pytest.mark.usefixtures("tiny_splits")
def test_positions_skip_headers_and_blank_lines_without_a_copy_or_shuffle(
    spark, tmp_path
):
    (tmp_path / "d").mkdir()
    files = {
        "B.csv": ["", "1", " ", "2"],
        "a.csv": ["header", *[" " * 9] * 200, *["3", ""] * 400],
        "d/part-1.csv": ["header"],
        "d/part-2.csv": ["header", "4"],
    }
    for name, content in files.items():
        (tmp_path / name).write_text("\n".join(content))
    lines_df = read_lines(spark, str(tmp_path))
    assert (
        "FileScan text" in explain_plan(lines_df)
        and count_shuffles_with_column(lines_df, "line_text") == 0
    )
    assert [row[:3] for row in lines_df.orderBy("row_position").collect()] == [
        (name, line_no, text)
        for name, content in files.items()
        for line_no, text in enumerate(content[1:], 2)
        if text.strip()
    ]
    assert sorted(row.row_position for row in lines_df.collect()) == list(range(403))


def test_raises_when_file_splits_change_between_scans(spark, tmp_path, request):
    (tmp_path / "a.csv").write_text("line\n" * 1000)
    lines_df = read_lines(spark, str(tmp_path))
    request.getfixturevalue("tiny_splits")
    with pytest.raises(Exception, match="split differently"):
        lines_df.collect()


def test_warns_when_spark_skips_hidden_files(spark, tmp_path):
    (tmp_path / "_b.csv").write_text("header\n1\n")
    with pytest.warns(UserWarning, match="_b.csv"):
        read_lines(spark, str(tmp_path))


def test_get_feed_looks_up_by_name():
    assert (get_feed("household"), get_feed("metropt3")) == (HOUSEHOLD, COMPRESSOR)
    with pytest.raises(ValueError, match="unknown dataset"):
        get_feed("stocktake")


def test_reads_only_files_matching_result_name_pattern(spark, tmp_path):
    (tmp_path / "rerun").mkdir()
    invalid_names = [
        "results.csv",
        "Results_a_1.csv",
        "results_a_b_1.csv",
        "results_a_01.csv",
    ]
    for name in [
        "results_shop_100.csv",
        "results_a_1.csv.bak",
        "rerun/results_a_1.csv",
        *invalid_names,
    ]:
        (tmp_path / name).write_text(
            f"{RESULTS_HEADER}\n1,0.0,0.5,NaN,inf,60\n\n0,1.0\n"
        )
    actual = [
        list(row)
        for row in results.read_results(spark, str(tmp_path)).orderBy("step").collect()
    ]
    assert is_close(actual[0], ["shop", 100, 0, 1, 0.0, 0.5, math.nan, math.inf, 60])
    assert actual[1:] == [["shop", 100, 1, 0, 1.0, None, None, None, None]]


@pytest.mark.parametrize("read", [results.read_results, results.read_result_lines])
def test_non_result_files_are_never_opened(spark, tmp_path, read):
    (tmp_path / "results_shop_100.csv").write_text(f"{RESULTS_HEADER}\n1,1\n")
    # Deliberately invalid archive: the read would fail if it opened this file.
    (tmp_path / "results_shop_100.csv.gz").write_text("not an archive")
    assert len(read(spark, str(tmp_path)).collect()) == 1


def test_rerun_overwrites_only_its_own_results(spark, tmp_path):
    (tmp_path / "results_shop_100.csv").write_text(f"{RESULTS_HEADER}\n" + "1,1\n" * 9)
    initial_df = create_run_results(spark, "shop", 100, 5).union(
        create_run_results(spark, "shop", 10, 4)
    )
    results.write_results(initial_df, str(tmp_path))
    other_run_path = tmp_path / "results_shop_10.csv"
    results.write_results(
        create_run_results(spark, "shop", 100, 2).union(
            create_run_results(spark, "a/b", 1, 3)
        ),
        str(tmp_path),
    )
    counts_df = (
        results.read_results(spark, str(tmp_path))
        .groupBy("dataset", "batch_size")
        .count()
    )
    assert set(counts_df.collect()) == {
        ("shop", 100, 2),
        ("shop", 10, 4),
        ("a/b", 1, 3),
    }
    assert other_run_path.read_text().splitlines()[:2] == [
        RESULTS_HEADER,
        "0,0.0,0.0,0.0,0.0,0",
    ]


def test_failed_rerun_preserves_existing_results(spark, tmp_path):
    results.write_results(create_run_results(spark, "shop", 100, 5), str(tmp_path))
    failing_expr = F.when(F.col("step") < 7, F.col("step")).otherwise(
        F.raise_error("stopped by the test")
    )
    rerun_df = create_run_results(spark, "shop", 100, 9).withColumn(
        "batch_time", failing_expr
    )
    with pytest.raises(Exception, match="stopped by the test"):
        results.write_results(rerun_df, str(tmp_path))
    assert results.read_results(spark, str(tmp_path)).count() == 5


def test_large_run_writes_single_file_with_header_in_step_order(spark, tmp_path):
    results.write_results(
        create_run_results(spark, "shop", 100, 250_000).repartition(3), str(tmp_path)
    )
    (file,) = tmp_path.iterdir()
    header, *lines = file.read_text().splitlines()
    assert (file.name, header) == ("results_shop_100.csv", RESULTS_HEADER)
    assert [int(line.rpartition(",")[2]) for line in lines] == list(range(250_000))
