"""The outlier detector: scaling bounds, an isolation forest, and a score threshold."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchguard.functions.features import feature_name_at, min_max_scale
from batchguard.operators.forest_growth import grow_forest
from batchguard.operators.forest_scoring import ForestScorer
from batchguard.operators.joins import join_group_stats, broadcast_if_few_rows
from batchguard.operators.scaling import assemble_features, fit_bounds
from batchguard.operators.thresholds import fit_thresholds
from batchguard.runtime import materialize
from batchguard.settings import ForestSettings


@dataclass(frozen=True)
class Forest:
    """A fitted isolation forest and its training feature bounds, for each ``by`` group."""

    features: Sequence[str]
    bounds: DataFrame
    nodes: DataFrame
    by: Sequence[str] = ()

    @cached_property
    def walker(self) -> ForestScorer:
        """The scorer for this forest, built once and reused across calls."""
        return ForestScorer(self.nodes, self.by)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``mean_path`` and ``outlier_score``."""
        return self.walker.score(assemble_features(df, self.features)).drop("features")

    def described_nodes(self) -> DataFrame:
        """Return the nodes with their ``feature`` name and min-max scaled ``split_value``."""
        join_keys = [*self.by, "feature_index"]
        bounds_df = self.bounds.select(*join_keys, "feature", "lo", "hi")
        return (
            self.nodes.join(
                broadcast_if_few_rows(bounds_df, bounds_df.count()), join_keys, "left"
            )
            .withColumn(
                "split_value", min_max_scale(F.col("cut"), F.col("lo"), F.col("hi"))
            )
            .drop("lo", "hi")
        )


@dataclass(frozen=True)
class Detector:
    """A forest and a per-group ``threshold`` above which scores are flagged as outliers."""

    forest: Forest
    thresholds: DataFrame

    def flag(self, scored_df: DataFrame) -> DataFrame:
        """Add ``n_history``, ``threshold`` and the 0/1 ``prediction`` to scored rows."""
        thresholds_df = self.thresholds.select(
            *self.forest.by, "n_history", "threshold"
        )
        joined_df = join_group_stats(
            scored_df, thresholds_df, self.forest.by, "n_history"
        )
        return joined_df.withColumn("prediction", is_outlier().cast("int"))

    def judge(self, df: DataFrame) -> DataFrame:
        """Score rows from their feature columns and flag the outliers."""
        return self.flag(self.forest.score(df))

    def explain(self, df: DataFrame) -> DataFrame:
        """Score and flag rows, then explode to one row per ``feature`` with its ``raw_value``.

        A feature's ``contribution`` is how much its splits reduce the row's mean path length
        relative to a typical point. Positive values push the row towards being flagged.
        """
        features = self.forest.features
        scorer = self.forest.walker
        # Materialize first: in one stage, each traversal would hold a Python worker with its own
        # copy of the forest.
        scored_df = materialize(scorer.score(assemble_features(df, features)))
        predictions_df = self.flag(scorer.explain(scored_df))
        feature_index = F.col("place")
        return (
            predictions_df.select(
                "*", F.posexplode("features").alias("place", "raw_value")
            )
            .withColumn("feature", feature_name_at(features, feature_index))
            .withColumn("contribution", F.get("contributions", feature_index))
            .drop("place", "features", "contributions")
        )


def is_outlier() -> Column:
    """Return whether ``outlier_score`` exceeds ``threshold``. Ties are not outliers."""
    return F.col("outlier_score") > F.col("threshold")


def fit_forest(
    history_df: DataFrame,
    features: Sequence[str],
    id_column: str = "batch_id",
    settings: ForestSettings = ForestSettings(),
    by: Sequence[str] = (),
    list_members: bool = False,
) -> Forest:
    """Fit a forest on ``history_df``, which is read several times. Missing features count as 0."""
    vectors_df = assemble_features(history_df, features).select(
        *by, id_column, "features"
    )
    nodes_df = materialize(
        grow_forest(vectors_df, id_column, settings, by, list_members)
    )
    return Forest(
        features, materialize(fit_bounds(vectors_df, features, by)), nodes_df, by
    )


def fit_detector(
    history_df: DataFrame,
    features: Sequence[str],
    id_column: str = "batch_id",
    settings: ForestSettings = ForestSettings(),
    by: Sequence[str] = (),
) -> tuple[Detector, DataFrame]:
    """Fit a forest and its threshold, and return the detector with the scored history."""
    forest = fit_forest(history_df, features, id_column, settings, by)
    scored_df = materialize(forest.score(history_df))
    thresholds_df = fit_thresholds(scored_df, [settings.contamination], by)
    return Detector(forest, materialize(thresholds_df)), scored_df


def sweep_contamination(
    history_df: DataFrame, incoming_df: DataFrame, contaminations: Sequence[float]
) -> DataFrame:
    """Count the incoming batches and rows that would be flagged at each contamination level.

    Thresholds are fitted on ``history_df``. Both inputs must be scored by the same forest.
    """
    thresholds_df = fit_thresholds(history_df, contaminations)
    thresholds = dict(thresholds_df.select("contamination", "threshold").collect())

    def build_metrics(contamination: float) -> Column:
        threshold = F.lit(thresholds.get(contamination)).cast("double")
        is_flagged = F.col("outlier_score") > threshold
        return F.struct(
            F.lit(contamination).alias("contamination"),
            threshold.alias("threshold"),
            F.count("*").alias("n_batches"),
            F.count_if(is_flagged).alias("n_flagged"),
            F.zeroifnull(F.sum(F.when(is_flagged, F.col("n_rows")))).alias(
                "n_rows_flagged"
            ),
        )

    metrics = F.array(*map(build_metrics, contaminations))
    return incoming_df.agg(metrics.alias("outcomes")).select(F.inline("outcomes"))


def trim_outliers(
    history_df: DataFrame,
    features: Sequence[str],
    id_column: str = "batch_id",
    settings: ForestSettings = ForestSettings(),
    max_refits: int = 5,
) -> DataFrame:
    """Refit and drop the outliers until none are left or ``max_refits`` is reached.

    Returns each row's final result: ``last_round`` (the iteration that produced it, or 0 if no
    forest could be fitted), ``outlier_score``, ``threshold`` and ``removed``.
    """
    remaining_df = materialize(
        assemble_features(history_df, features).select(id_column, "features")
    )
    removed_dfs = []
    for iteration in count(1):
        refit_settings = replace(settings, seed=settings.seed + iteration - 1)
        nodes_df = materialize(grow_forest(remaining_df, id_column, refit_settings))
        scored_df = materialize(ForestScorer(nodes_df).score(remaining_df))
        threshold_row = fit_thresholds(scored_df, [settings.contamination]).first()
        threshold = F.lit(threshold_row.threshold if threshold_row else None).cast(
            "double"
        )
        is_removed = (F.col("outlier_score") > threshold).eqNullSafe(True)
        results_df = scored_df.select(
            id_column,
            F.lit(iteration if threshold_row else 0).alias("last_round"),
            "outlier_score",
            threshold.alias("threshold"),
            is_removed.alias("removed"),
        )
        if iteration >= max_refits or results_df.where("removed").count() == 0:
            return reduce(DataFrame.unionByName, removed_dfs, results_df)
        removed_dfs.append(results_df.where("removed"))
        remaining_df = scored_df.where(~is_removed).select(id_column, "features")
