"""Tests for summarizing a results directory into one small file per run and per dataset."""

import string

import pytest
from pyspark.sql import functions as F
from batchguard.sources import results
from batchguard.sources.folders import list_committed_versions

# Synthetic dataset names, including ones that must be escaped in paths.
EDGE_CASE_DATASET_NAMES = [
    "shop",
    string.punctuation,
    " a\tb\n\x7f",
    "größe🌿",
    "..",
    None,
]


def read_output_files(output_dir):
    files = output_dir.rglob("*.csv")
    return sorted(
        (file.relative_to(output_dir).parts[2:-1], file.read_bytes()) for file in files
    )


@pytest.fixture(scope="module")
def hadoop_only(spark, tmp_path_factory):
    """Return a function that maps a temp directory to a ViewFS URI only Hadoop can open."""
    root = tmp_path_factory.getbasetemp()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.reports.link./all", root.as_uri()
    )
    return lambda path: f"viewfs://reports/all/{path.relative_to(root)}"


@pytest.mark.parametrize("name", ["results", "größe + 100%"])
def test_skips_uri_parsing_for_simple_result_file_names(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(results, "name_below", lambda path, _: F.raise_error(path))
    (tmp_path / name).mkdir()
    (tmp_path / name / "results_shop_100.csv").write_text("header\n1,1\n")
    lines_df = results.read_result_lines(spark, f"{tmp_path / name}/")
    assert lines_df.select("dataset", "batch_size").collect() == [("shop", 100)]
