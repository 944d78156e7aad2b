"""Queries that convert profiles to model input and compare features with their history."""

from pyspark.sql import DataFrame, SparkSession

from batchguard.functions.features import feature_vector, count_missing_features
from batchguard.operators import drift, scaling
from batchguard.plans import profiles
from batchguard.runtime import materialize, scratch_folder
from batchguard.settings import HistoryWindow
from batchguard.sources.feeds import COMPRESSOR, HOUSEHOLD, RETAIL, Feed
from batchguard.sources.tables import store_table


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retail profile's unscaled 27-feature vector and count of zero-filled nulls."""
    return profiles.profile_retail(spark, data_dir).select(
        "batch_id",
        feature_vector(RETAIL.features).alias("features"),
        count_missing_features(RETAIL.features).alias("n_filled"),
    )


def fit_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the retail history's min-max scaling bounds, one row per feature."""
    return _stored_retail_bounds(spark, data_dir).drop("feature_index")


def apply_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's feature values, raw and min-max scaled by the retail history's bounds.

    A scaled value below 0 or above 1 is outside the historical range.
    """
    vectors = scaling.assemble_features(
        profiles.profile_deliveries(spark, data_dir), RETAIL.features
    )
    scaled = scaling.apply_bounds(vectors, _stored_retail_bounds(spark, data_dir))
    return scaling.explode_features(
        scaled,
        "delivery_id",
        RETAIL.features,
        raw_value="features",
        scaled_value="scaled",
    )


def walk_forward_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each household batch's features using the bounds of all prior batches.

    The first 11 batches are used only to compute bounds.
    """
    batch_profiles = materialize(profiles.profile_household(spark, data_dir))
    return drift.scale_by_history(
        _feature_values(batch_profiles, HOUSEHOLD), HistoryWindow(limit=None)
    )


def changed_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compressor features that changed after being constant over up to 199 prior batches.

    A typical case is the first null in a column. Such changes do not affect the outlier score,
    because no tree splits on a constant feature.
    """
    history = HistoryWindow()
    partitioned = drift.partition_with_history(
        profiles.profile_compressor(spark, data_dir), history
    )
    return drift.find_changed_constants(
        _feature_values(partitioned, COMPRESSOR), history
    )


def out_of_range_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three features per household batch that are furthest out of range.

    Ranges come from the previous 199 batches. Check these features first when a batch is flagged.
    """
    values = _feature_values(profiles.profile_household(spark, data_dir), HOUSEHOLD)
    return drift.top_out_of_range_features(values, HistoryWindow())


def _stored_retail_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = scaling.assemble_features(
        profiles.profile_retail(spark, data_dir), RETAIL.features
    )
    return store_table(
        scaling.fit_bounds(vectors, RETAIL.features), scratch_folder(spark, "bounds")
    )


def _feature_values(batch_profiles: DataFrame, feed: Feed) -> DataFrame:
    vectors = scaling.assemble_features(batch_profiles, feed.features)
    return scaling.explode_features(
        vectors, "batch_id", feed.features, raw_value="features"
    )
