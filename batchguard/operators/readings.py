"""Outlier detection on individual readings instead of batch profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchguard.functions.cells import quote_identifier
from batchguard.operators.detector import Detector, fit_detector
from batchguard.settings import ForestSettings

# A fixed sample size keeps the forest small, so any number of readings is scored in one pass.
READING_SETTINGS = ForestSettings(max_samples=256)


def is_usable(signal_cols: Sequence[str]) -> Column:
    """Return whether all of a reading's signals are non-null and finite."""
    all_finite = " AND ".join(
        f"abs({quote_identifier(name)}) < double('inf')" for name in signal_cols
    )
    return F.expr(all_finite).eqNullSafe(True)


def flag_readings(
    readings: DataFrame,
    signal_cols: Sequence[str],
    settings: ForestSettings = READING_SETTINGS,
) -> tuple[Detector, DataFrame]:
    """Fit a detector on the usable readings and return it with a prediction for each ``row_id``.

    Readings that are not ``usable`` have a null score, threshold and prediction.
    """
    validated = readings.select(
        "row_id", is_usable(signal_cols).alias("usable"), *signal_cols
    )
    detector, scored = fit_detector(
        validated.where("usable"), signal_cols, "row_id", settings
    )
    predictions = detector.flag(scored).select(
        "row_id", "usable", "outlier_score", "threshold", "prediction"
    )
    unusable = validated.where(~F.col("usable")).drop(*signal_cols)
    return detector, predictions.unionByName(unusable, allowMissingColumns=True)
