"""Min-max scaling of feature vectors with bounds fitted on historical data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.functions.features import (
    feature_name_at,
    feature_vector,
    is_constant,
    min_max_scale,
)
from batchguard.operators.batch_sizes import grouping_keys
from batchguard.operators.joins import join_group_stats


def assemble_features(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns with a ``features`` vector, filling missing values with 0."""
    return profiles.withColumn("features", feature_vector(features)).drop(*features)


def fit_bounds(
    vectors: DataFrame, features: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's historical minimum and maximum per group."""
    return (
        vectors.select(
            *group_by, F.posexplode("features").alias("feature_index", "value")
        )
        .groupBy(*group_by, "feature_index")
        .agg(
            feature_name_at(features, F.col("feature_index")).alias("feature"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
            is_constant(F.min("value"), F.max("value")).alias("is_constant"),
            F.count("*").alias("n_history"),
        )
    )


def apply_bounds(
    vectors: DataFrame, bounds: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``scaled`` vector and the bounds' ``n_history``; both are null if there is no history."""
    bounds_per_group = bounds.groupBy(*group_by, "n_history").agg(
        F.sort_array(F.collect_list(F.struct("feature_index", "lo", "hi"))).alias(
            "_bounds"
        )
    )
    scaled = F.zip_with(
        "features", "_bounds", lambda x, b: min_max_scale(x, b["lo"], b["hi"])
    )
    with_bounds = join_group_stats(vectors, bounds_per_group, group_by, "n_history")
    return with_bounds.withColumn("scaled", scaled).drop("_bounds")


def explode_features(
    vectors: DataFrame, key: str, features: Sequence[str], **vector_cols: str
) -> DataFrame:
    """Explode vectors to one row per ``feature``; ``vector_cols`` maps output to input columns."""
    keys = grouping_keys(vectors, [key])
    arrays = (F.col(vector).alias(name) for name, vector in vector_cols.items())
    exploded = vectors.select(*keys, *arrays, F.posexplode(F.lit(list(features))))
    value_cols = (F.get(name, "pos").alias(name) for name in vector_cols)
    return exploded.select(*keys, F.col("col").alias("feature"), *value_cols)
