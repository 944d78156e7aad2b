"""End-to-end tests for backtesting, from feed input to saved results and reports."""

import csv
from datetime import datetime, timedelta

import numpy as np
import pytest

from batchguard.__main__ import main
from batchguard.operators.batching import batch_time_spans
from batchguard.operators.profiling import profile_batches
from batchguard.plans import damage, profiles
from batchguard.sources.feeds import COMPRESSOR, HOUSEHOLD
from batchguard.sources.results import read_results
from tests.tables import copy_tables


def read_partition_csv(base_dir, partition):
    (path,) = base_dir.glob(f"*/{partition}/*.csv")
    return list(csv.DictReader(path.read_text().splitlines()))


@pytest.fixture(scope="module")
def long_feeds(small_dir, tmp_path_factory):
    """Create sensor feeds with more batches than the history window limit."""
    insert_sql = ";".join(
        f"INSERT INTO {table} SELECT * REPLACE (-1 - row_id AS row_id) FROM {table} LIMIT 6000"
        for table in (HOUSEHOLD.table, COMPRESSOR.table)
    )
    return copy_tables(
        small_dir, tmp_path_factory.mktemp("long"), "FROM {0}", insert_sql
    )


def test_cli_generates_results_and_reports_from_csv(spark, tmp_path):
    feed_dir, results_dir, report_dir = (
        tmp_path / name for name in ("feed", "results", "report")
    )
    times = [
        datetime(2024, 1, 31, 23) + timedelta(minutes=minute) for minute in range(295)
    ]
    lines = [
        f"{time:%d/%m/%Y,%H:%M:%S},{i % 7},1,{230 + i % 9},4,0,0,{i % 2}"
        for i, time in enumerate(times)
    ]
    feed_dir.mkdir()
    for name, file_lines in {"B.csv": lines[:155], "a.csv": lines[155:]}.items():
        (feed_dir / name).write_text("\n".join(["header", *file_lines]))

    main(
        [
            "experiment",
            "household",
            str(feed_dir),
            str(results_dir),
            "--batch-size=10",
            "--error-kinds",
            "1",
        ]
    )
    main(["report", str(results_dir), str(report_dir)])

    steps = list(
        csv.DictReader(
            (results_dir / "results_household_10.csv").read_text().splitlines()
        )
    )
    assert [step["batch_time"] for step in steps] == ["540"] * 18 + ["240"]
    assert all(
        float(step["total_time"]) > float(step["train_time"]) > 0 for step in steps
    )
    (summary,) = read_partition_csv(
        report_dir / "runs", "dataset=household/batch_size=10"
    )
    true_positives = sum(
        step["ground_truth"] == step["predictions"] == "1" for step in steps
    )
    assert len(summary) == 13 and float(summary["tp"]) == round(true_positives / 19, 2)
    assert read_partition_csv(report_dir / "datasets", "dataset=household") == [
        summary | {"batch_size": "10"}
    ]
    (quality,) = read_partition_csv(report_dir / "quality", "dataset=household")
    assert list(quality) == ["roc", "tn", "fp", "fn", "tp", "batch_size"]
