"""Validate new deliveries against a model of the feed's history, and route them by the result.

Delivered rows have the feed table's columns plus a ``delivery_id``. Resent rows keep their
``row_id`` and are deduplicated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.operators.detector import Detector, fit_detector
from batchguard.operators.joins import join_group_stats
from batchguard.operators.ordering import number_rows
from batchguard.operators.profiling import profile_batches
from batchguard.runtime import materialize, materialize_compacted
from batchguard.settings import ForestSettings
from batchguard.sources.feeds import Feed, deduplicate_deliveries
from batchguard.sources.folders import (
    list_committed_versions,
    matching_paths,
    new_version_path,
    get_latest_version,
)
from batchguard.sources.models import load_detector, save_detector
from batchguard.sources.tables import store_table

KEY = "delivery_id"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"
VERDICTS = "verdicts"
RELEASES = "releases"


def train_model(
    past_rows: DataFrame,
    feed: Feed,
    model_dir: str,
    batch_size: int = 100,
    settings: ForestSettings = ForestSettings(),
    exact_distinct: bool = True,
) -> DataFrame:
    """Fit a detector on batches of a feed's raw rows and save it as the latest model version.

    The input schema and profiling settings are saved with the model. Returns the batch profiles,
    which ``refresh_model`` can reuse.
    """
    recipe = _Recipe(feed, batch_size, exact_distinct)
    profiles = recipe.profile_past(past_rows)
    recipe.train(past_rows, profiles, model_dir, settings)
    return profiles


def validate_deliveries(delivered: DataFrame, feed: Feed, model_dir: str) -> DataFrame:
    """Return one validation result per delivery from a saved model, without updating the model.

    Raises ``ValueError`` if the delivered columns do not match the training schema.
    """
    profiles = _Recipe.for_rows(delivered, feed, model_dir).profile_deliveries(
        delivered
    )
    results = load_detector(delivered.sparkSession, model_dir, feed.features).judge(
        profiles
    )
    return results.select(KEY, "n_rows", "outlier_score", "threshold", "prediction")


def explain_deliveries(delivered: DataFrame, feed: Feed, model_dir: str) -> DataFrame:
    """Break the results of ``validate_deliveries`` down into one ``contribution`` per feature."""
    profiles = _Recipe.for_rows(delivered, feed, model_dir).profile_deliveries(
        delivered
    )
    explained = load_detector(delivered.sparkSession, model_dir, feed.features).explain(
        profiles
    )
    output_columns = (
        "feature",
        "raw_value",
        "contribution",
        "outlier_score",
        "prediction",
    )
    return explained.select(KEY, *output_columns)


def record_validation_results(
    delivered: DataFrame, feed: Feed, model_dir: str, out_dir: str
) -> DataFrame:
    """Append results for new deliveries to the ``verdicts`` table in ``out_dir`` and return it.

    Idempotent: a delivery keeps its first result, and revalidating it never adds another.
    """
    results = validate_deliveries(delivered, feed, model_dir)
    path = f"{out_dir}/{VERDICTS}"
    _append_missing(results, path, KEY)
    return delivered.sparkSession.read.schema(results.schema).parquet(path)


def route_deliveries(
    delivered: DataFrame, feed: Feed, model_dir: str, out_dir: str
) -> None:
    """Append each row once to ``accepted`` or, with its delivery's score, to ``quarantine``.

    Validation results are recorded first and drive the routing, so a delivery is never split and a
    released one is not quarantined again. Rerunning after a failure appends only the missing rows.
    """
    spark = delivered.sparkSession
    releases_path = f"{out_dir}/{RELEASES}"
    flagged = record_validation_results(delivered, feed, model_dir, out_dir).where(
        "prediction = 1"
    )
    if matching_paths(spark, f"{releases_path}/*.parquet"):
        flagged = flagged.join(spark.read.parquet(releases_path), KEY, "left_anti")
    routed = materialize(
        join_group_stats(deduplicate_deliveries(delivered), flagged, [KEY], "n_rows")
    )
    is_flagged = F.col("prediction").isNotNull()
    accepted = routed.where(~is_flagged).select(*delivered.columns)
    quarantined = routed.where(is_flagged).select(
        *delivered.columns, "outlier_score", "threshold"
    )
    _append_missing(accepted, f"{out_dir}/{ACCEPTED}", "row_id")
    _append_missing(quarantined, _quarantine_path(spark, out_dir), "row_id")


def read_routed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return all accepted and quarantined rows, labelled with their ``destination``."""
    paths = {
        ACCEPTED: f"{out_dir}/{ACCEPTED}",
        QUARANTINE: _quarantine_path(spark, out_dir),
    }
    accepted, quarantined = (
        spark.read.parquet(path).withColumn("destination", F.lit(name))
        for name, path in paths.items()
    )
    return accepted.unionByName(quarantined, allowMissingColumns=True)


def refresh_model(
    past_rows: DataFrame,
    feed: Feed,
    model_dir: str,
    out_dir: str,
    settings: ForestSettings = ForestSettings(),
    past_profiles: DataFrame | None = None,
) -> DataFrame:
    """Retrain on the history plus accepted deliveries, and release quarantined ones that now pass.

    Only deliveries that passed their first validation are added to the history, so a rerun fits the
    same model and just finishes any interrupted release. Returns each delivery's
    ``old_prediction``, its new result, and its ``status``: ``accepted``, ``released`` or ``held``.

    To skip reprofiling ``past_rows``, pass their ``train_model`` output as ``past_profiles``.
    """
    spark = past_rows.sparkSession
    recipe = _Recipe.for_rows(past_rows, feed, model_dir)
    recorded = spark.read.parquet(f"{out_dir}/{VERDICTS}")
    old_predictions = recorded.select(KEY, F.col("prediction").alias("old_prediction"))
    delivery_profiles = recipe.profile_deliveries(read_routed_rows(spark, out_dir))
    profiles = materialize(delivery_profiles.join(old_predictions, KEY))
    was_flagged = F.col("old_prediction").eqNullSafe(1)
    # Give deliveries negative batch ids to avoid collisions with historical batches.
    accepted = number_rows(profiles.where(~was_flagged), [KEY], "place")
    new_batches = accepted.select(
        (-1 - F.col("place")).alias("batch_id"), "n_rows", *feed.features
    )
    if past_profiles is None:
        past_profiles = recipe.profile_past(past_rows)
    history = materialize_compacted(past_profiles.unionByName(new_batches))
    detector = recipe.train(past_rows, history, model_dir, settings)
    status = F.when(~was_flagged, "accepted").when(F.col("prediction") == 1, "held")
    results = materialize(
        detector.judge(profiles).select(
            KEY,
            "n_rows",
            "old_prediction",
            F.coalesce("n_history", history.agg(F.count("*")).scalar()).alias(
                "n_history"
            ),
            "outlier_score",
            "threshold",
            status.otherwise("released").alias("status"),
        )
    )
    _release_from_quarantine(results.where("status = 'released'").select(KEY), out_dir)
    return results


@dataclass(frozen=True)
class _Recipe:
    """Profiling settings used to train a model, which must also be applied to deliveries."""

    feed: Feed
    batch_size: int
    exact_distinct: bool

    @classmethod
    def for_rows(cls, rows: DataFrame, feed: Feed, model_dir: str) -> "_Recipe":
        """Load a saved model's profiling settings, validating ``rows`` against its schema."""
        spark = rows.sparkSession
        stored = spark.read.parquet(f"{get_latest_version(spark, model_dir)}/recipe")
        expected = set(stored.select("columns.*").dtypes)
        actual = set(rows.drop(KEY).dtypes)
        if actual != expected:
            missing = sorted(expected - actual)
            unexpected = sorted(actual - expected)
            raise ValueError(
                f"columns differ from the history's: {missing=}, {unexpected=}"
            )
        return cls(feed, *stored.select("batch_size", "exact_distinct").first())

    def profile_past(self, past_rows: DataFrame) -> DataFrame:
        batched = self.feed.shape_for_profiling(past_rows, self.batch_size)
        profiles = profile_batches(
            batched, self.feed.columns, exact_distinct=self.exact_distinct
        )
        return materialize_compacted(profiles)

    def profile_deliveries(self, delivered: DataFrame) -> DataFrame:
        return materialize_compacted(
            self.feed.profile_deliveries(delivered, self.exact_distinct)
        )

    def train(
        self,
        past_rows: DataFrame,
        history: DataFrame,
        model_dir: str,
        settings: ForestSettings,
    ) -> Detector:
        detector, _ = fit_detector(history, self.feed.features, settings=settings)
        recipe = past_rows.sparkSession.range(0, 1, 1, 1).select(
            F.lit(None).cast(past_rows.schema.toNullable()).alias("columns"),
            F.lit(self.batch_size).alias("batch_size"),
            F.lit(self.exact_distinct).alias("exact_distinct"),
        )
        save_detector(detector, model_dir, recipe=recipe)
        return detector


def _release_from_quarantine(delivery_ids: DataFrame, out_dir: str) -> None:
    """Append these deliveries' rows to ``accepted`` first, then rewrite quarantine without them."""
    spark = delivery_ids.sparkSession
    quarantined = spark.read.parquet(_quarantine_path(spark, out_dir))
    released = quarantined.join(delivery_ids, KEY, "left_semi").select(
        *quarantined.columns
    )
    if not released.isEmpty():
        _append_missing(
            released.drop("outlier_score", "threshold"),
            f"{out_dir}/{ACCEPTED}",
            "row_id",
        )
        _append_missing(delivery_ids, f"{out_dir}/{RELEASES}", KEY)
        remaining = quarantined.join(delivery_ids, KEY, "left_anti").select(
            *quarantined.columns
        )
        store_table(remaining, f"{out_dir}/{QUARANTINE}")


def _quarantine_path(spark: SparkSession, out_dir: str) -> str:
    folder = f"{out_dir}/{QUARANTINE}"
    return (list_committed_versions(spark, folder) or [new_version_path(folder)])[-1]


def _append_missing(rows: DataFrame, path: str, key: str) -> None:
    """Append rows whose unique key is not in the table, scanning only the incoming key range."""
    spark, new_rows = rows.sparkSession, rows
    if matching_paths(spark, f"{path}/*.parquet"):
        rows = materialize(rows)
        min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
        stored = spark.read.parquet(path).where(
            F.col(key).between(F.lit(min_key), F.lit(max_key))
        )
        new_rows = rows.join(stored, key, "left_anti").select(*rows.columns)
    new_rows.write.parquet(path, mode="append")
