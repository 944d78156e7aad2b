"""Feature vector assembly and min-max scaling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchguard.functions.cells import finite_or_null_sql, quote_identifier

# A feature is treated as constant if its range (max - min) is at most this value.
CONSTANT_RANGE_TOLERANCE = 1e-9

# Feature changes smaller than this are not reported.
CHANGE_TOLERANCE = 1e-6


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the named columns, in order, into an array of doubles with 0 for missing values."""
    entries = (
        f"coalesce(double({finite_or_null_sql(quote_identifier(name))}), 0D)"
        for name in features
    )
    return F.expr(f"array({', '.join(entries)})")


def count_missing_features(features: Sequence[str]) -> Column:
    """Count the named columns that are null, NaN or infinite in each row."""
    return F.expr(
        " + ".join(
            f"int({finite_or_null_sql(quote_identifier(name))} IS NULL)"
            for name in features
        )
    )


def feature_name_at(features: Sequence[str], index: Column) -> Column:
    """Return the feature name at a zero-based vector index, or null if it is out of range."""
    return F.get(F.lit(list(features)), index)


def is_constant(low: Column, high: Column) -> Column:
    """Check whether a feature's range is within ``CONSTANT_RANGE_TOLERANCE``."""
    return high - low <= CONSTANT_RANGE_TOLERANCE


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Apply min-max scaling without clipping; return 0.5 for any value of a constant feature."""
    return F.when(is_constant(low, high), 0.5).otherwise(
        F.try_divide(value - low, high - low)
    )
