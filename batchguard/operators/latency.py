"""Validation latency metrics, computed from per-step timings in seconds.

Null, NaN and infinite timings are treated as missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchguard.functions.cells import finite_or_null

# The columns that identify a run.
RUN_KEYS = ("dataset", "batch_size")

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def keeps_up(duration_col: str = "total_time") -> Column:
    """Return whether a step's duration is at most the event-time span of its batch."""
    return (finite_or_null(F.col(duration_col)) <= F.col("batch_time")).alias(
        "keeps_up"
    )


def latency_series(results: DataFrame) -> DataFrame:
    """Return one ``duration`` per run, step and ``phase`` (train or test)."""
    return _unpivot_phases(results, [*RUN_KEYS, "step"], ["train", "test"])


def latency_vs_span(results: DataFrame) -> DataFrame:
    """Return each step's total time, its batch's event-time span and the ``keeps_up`` flag."""
    total_time = finite_or_null(F.col("total_time")).alias("total_time")
    return results.select(*RUN_KEYS, "step", total_time, "batch_time", keeps_up())


def latency_by_batch_size(results: DataFrame, batch_sizes: Sequence[int]) -> DataFrame:
    """Pivot total time into one column per given batch size, grouped by dataset and step."""
    size = F.col("batch_size")
    total_time = finite_or_null(F.col("total_time"))
    pivot_cols = (
        F.max(F.when(size == s, total_time)).alias(f"total_time_{s}")
        for s in batch_sizes
    )
    return (
        results.where(size.isin(*batch_sizes))
        .groupBy("dataset", "step")
        .agg(*pivot_cols)
    )


def latency_percentiles(results: DataFrame) -> DataFrame:
    """Return approximate median and tail latency per batch size and phase, across all datasets."""
    estimates = F.percentile_approx(
        "duration", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        _unpivot_phases(results, ["batch_size"], ["train", "test", "total"])
        .where(F.col("duration").isNotNull())
        .groupBy("batch_size", "phase")
        .agg(
            F.count("*").alias("n_values"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def latency_growth(results: DataFrame) -> DataFrame:
    """Fit a linear regression of train time on step per run; null with fewer than two points."""
    train_time = finite_or_null(F.col("train_time"))
    return results.groupBy(*RUN_KEYS).agg(
        F.count(train_time).alias("n_points"),
        F.regr_slope(train_time, "step").alias("slope"),
        F.regr_intercept(train_time, "step").alias("intercept"),
    )


def _unpivot_phases(
    results: DataFrame, keys: list[str], phases: list[str]
) -> DataFrame:
    durations = (
        finite_or_null(F.col(f"{phase}_time")).alias(phase) for phase in phases
    )
    return results.select(*keys, *durations).unpivot(keys, phases, "phase", "duration")
