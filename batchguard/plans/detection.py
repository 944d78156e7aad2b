"""Queries that fit the detector on a feed and validate batches, deliveries and readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.jobs import deliveries, history
from batchguard.operators import detector
from batchguard.operators.batching import assign_batches
from batchguard.operators.profiling import profile_batches
from batchguard.operators.readings import flag_readings
from batchguard.operators.walk_forward import validate_latest_batches
from batchguard.plans import profiles
from batchguard.runtime import materialize, scratch_folder, repartition_small_scan
from batchguard.sources.feeds import COMPRESSOR, HOUSEHOLD, RETAIL
from batchguard.sources.models import load_forest, save_detector, save_forest
from batchguard.sources.tables import (
    read_with_inferred_schema,
    read_in_small_splits,
    read_table,
)

VERDICT_COLUMNS = ("outlier_score", "threshold", "prediction")
SWEPT_CONTAMINATIONS = (0.01, 0.02, 0.05, 0.1, 0.2)


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on all retail profiles, save it and return its nodes.

    ``split_value`` is min-max scaled to [0, 1] by the training bounds. Each leaf lists its batches.
    """
    train_profiles = materialize(profiles.profile_retail(spark, data_dir))
    forest = detector.fit_forest(train_profiles, RETAIL.features, list_members=True)
    save_forest(forest, scratch_folder(spark, "model"))
    return forest.described_nodes().select(
        "tree_id", "node_id", "depth", "feature", "split_value", "node_size", "members"
    )


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retail batch's mean path length and score from a saved and reloaded forest."""
    train_profiles = materialize(profiles.profile_retail(spark, data_dir))
    model_dir = scratch_folder(spark, "model")
    save_forest(detector.fit_forest(train_profiles, RETAIL.features), model_dir)
    scored = load_forest(spark, model_dir, RETAIL.features).score(train_profiles)
    return scored.select("batch_id", "mean_path", "outlier_score")


def flag_outlier_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers among all compressor batches using one forest fitted on those same batches.

    This is a retrospective check of the whole feed and flags at most 1% of batches.
    """
    batch_profiles = materialize(profiles.profile_compressor(spark, data_dir))
    model, scored = detector.fit_detector(batch_profiles, COMPRESSOR.features)
    return model.flag(scored).select("batch_id", "n_rows", *VERDICT_COLUMNS)


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers among individual compressor readings using a forest fitted on raw signals.

    At most 1% of usable readings are flagged. The model is also saved.
    """
    readings = repartition_small_scan(read_table(spark, data_dir, COMPRESSOR.table))
    model, results = flag_readings(readings, COMPRESSOR.columns)
    save_detector(model, scratch_folder(spark, "model"))
    return results


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return one validation result per delivery, using a saved retail model."""
    incoming_rows = read_with_inferred_schema(spark, data_dir, "incoming_lines")
    model_dir = _fit_and_save_retail_model(spark, data_dir)
    return deliveries.record_validation_results(
        incoming_rows, RETAIL, model_dir, scratch_folder(spark, "gate")
    )


def gate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the incoming deliveries, then read back each row with its ``destination``."""
    incoming_rows = read_with_inferred_schema(spark, data_dir, "incoming_lines")
    out_dir = scratch_folder(spark, "gate")
    deliveries.route_deliveries(
        incoming_rows, RETAIL, _fit_and_save_retail_model(spark, data_dir), out_dir
    )
    return deliveries.read_routed_rows(spark, out_dir).select(
        "row_id", "delivery_id", "stock_code", "description", "quantity", "destination"
    )


def explain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile statistic's contribution to each delivery's outlier score.

    For a flagged delivery, the largest contributions identify the column and statistic to inspect.
    """
    incoming_rows = read_with_inferred_schema(spark, data_dir, "incoming_lines")
    return deliveries.explain_deliveries(
        incoming_rows, RETAIL, _fit_and_save_retail_model(spark, data_dir)
    )


def refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model with the accepted deliveries added and return each delivery's status.

    As a feed drifts, a stale model quarantines valid data. ``n_published`` and ``n_quarantined``
    count each delivery's rows after newly accepted deliveries are released from quarantine.
    """
    model_dir = scratch_folder(spark, "model")
    out_dir = scratch_folder(spark, "gate")
    train_rows = read_in_small_splits(
        spark, data_dir, RETAIL.table, read_with_inferred_schema
    )
    incoming_rows = read_with_inferred_schema(spark, data_dir, "incoming_lines")
    train_profiles = deliveries.train_model(train_rows, RETAIL, model_dir)
    deliveries.route_deliveries(incoming_rows, RETAIL, model_dir, out_dir)
    results = deliveries.refresh_model(
        train_rows, RETAIL, model_dir, out_dir, past_profiles=train_profiles
    )
    is_quarantined = F.col("destination") == deliveries.QUARANTINE
    count_aggs = F.count_if(~is_quarantined).alias("n_published"), F.count_if(
        is_quarantined
    ).alias("n_quarantined")
    row_counts = (
        deliveries.read_routed_rows(spark, out_dir)
        .groupBy("delivery_id")
        .agg(*count_aggs)
    )
    return results.join(row_counts, "delivery_id")


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold and would-be quarantine counts at 1, 2, 5, 10 and 20% contamination."""
    train_profiles = materialize(profiles.profile_retail(spark, data_dir))
    forest = detector.fit_forest(train_profiles, RETAIL.features)
    train_scores = materialize(forest.score(train_profiles))
    delivery_scores = forest.score(profiles.profile_deliveries(spark, data_dir))
    return detector.sweep_contamination(
        train_scores, delivery_scores, SWEPT_CONTAMINATIONS
    ).select(
        F.round(F.col("contamination") * 100).cast("int").alias("contamination_pct"),
        "threshold",
        F.col("n_batches").alias("n_deliveries"),
        "n_flagged",
        "n_rows_flagged",
    )


def validate_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each meter's latest full batch of 100 readings, returning one row per meter.

    Households differ too much to share a model. A meter needs 11 prior batches to be scored.
    """
    batch_size = 100
    readings = HOUSEHOLD.load(spark, data_dir, "meter_id").where(
        F.col("meter_id").isNotNull()
    )
    batched = assign_batches(readings, batch_size=batch_size, per=["meter_id"])
    batch_profiles = materialize(
        profile_batches(batched, HOUSEHOLD.columns, ["meter_id", "batch_id"])
    )
    results = validate_latest_batches(
        batch_profiles.where(F.col("n_rows") == batch_size),
        HOUSEHOLD.features,
        "meter_id",
    )
    meters = batch_profiles.where(F.col("batch_id") == 0).select("meter_id")
    return meters.join(results, "meter_id", "left").fillna({"n_history": 0})


def trim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which household profiles are retained after iterative outlier removal.

    Each of up to five refits drops the top 1% of scores. Refitting is needed because extreme
    outliers widen the feature ranges and mask milder ones. The retained profiles are written as a
    new history.
    """
    unfiltered_profiles = profiles.profile_household(spark, data_dir)
    return history.trim_history(
        unfiltered_profiles, HOUSEHOLD.features, scratch_folder(spark, "history")
    )


def validate_accepted_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate daily retail profiles in date order, each against the previously accepted days.

    The first 11 days are accepted without scoring. Accepted days are written as a new history.
    """
    daily_profiles = profiles.profile_days(spark, data_dir)
    history_path = scratch_folder(spark, "history")
    results = history.build_accepted_history(
        daily_profiles, RETAIL.features, history_path, "event_day"
    )
    return results.select(
        "event_day", "n_rows", "n_history", *VERDICT_COLUMNS, "admitted"
    )


def _fit_and_save_retail_model(spark: SparkSession, data_dir: str) -> str:
    model_dir = scratch_folder(spark, "model")
    train_rows = read_in_small_splits(
        spark, data_dir, RETAIL.table, read_with_inferred_schema
    )
    deliveries.train_model(train_rows, RETAIL, model_dir)
    return model_dir
