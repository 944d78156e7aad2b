"""Save fitted models as Parquet tables so that other jobs can load them.

A model consists of the tables ``bounds``, ``nodes`` and, for a detector, ``thresholds``. Each save
adds a version to its folder, and the previous model stays current until that version is committed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from batchguard.operators.detector import Detector, Forest
from batchguard.runtime import run_concurrently
from batchguard.sources.folders import get_latest_version, atomic_version


def save_forest(forest: Forest, folder: str, **extra_tables: DataFrame) -> None:
    """Atomically save a forest, its scaling bounds and any extra tables."""
    spark = forest.nodes.sparkSession
    tables = {
        "bounds": forest.bounds,
        "nodes": forest.described_nodes(),
        **extra_tables,
    }
    with atomic_version(spark, folder) as path:
        run_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{path}/{name}"), tables
        )


def save_detector(detector: Detector, folder: str, **extra_tables: DataFrame) -> None:
    """Save a detector's forest and thresholds; see ``save_forest``."""
    save_forest(detector.forest, folder, thresholds=detector.thresholds, **extra_tables)


def load_forest(
    spark: SparkSession, folder: str, features: Sequence[str], by: Sequence[str] = ()
) -> Forest:
    """Load the latest forest; raise ``ValueError`` if it was fitted on different features."""
    return _read_forest(spark, get_latest_version(spark, folder), features, by)


def load_detector(
    spark: SparkSession, folder: str, features: Sequence[str], by: Sequence[str] = ()
) -> Detector:
    """Load a detector's forest and thresholds; see ``load_forest``."""
    version_path = get_latest_version(spark, folder)
    forest = _read_forest(spark, version_path, features, by)
    return Detector(forest, spark.read.parquet(f"{version_path}/thresholds"))


def _read_forest(
    spark: SparkSession, path: str, features: Sequence[str], by: Sequence[str]
) -> Forest:
    bounds = spark.read.parquet(f"{path}/bounds")
    fitted_features = [
        name
        for _, name in sorted(
            bounds.select("feature_index", "feature").distinct().collect()
        )
    ]
    if fitted_features and fitted_features != list(features):
        raise ValueError(
            f"the model in {path} was fitted to other features: {fitted_features}"
        )
    nodes = spark.read.parquet(f"{path}/nodes").drop("feature", "split_value")
    return Forest(features, bounds, nodes, by)
