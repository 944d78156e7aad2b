"""Run an experiment under multiple configurations and compare the results."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchguard.jobs.experiments import damage_for, judge_run, profile_run
from batchguard.operators.corruption import should_corrupt
from batchguard.operators.detector import is_outlier
from batchguard.operators.evaluation import outcome_counts, roc_of_counts
from batchguard.operators.profiling import DISTINCT_STATISTIC
from batchguard.operators.walk_forward import OTHER_OUTCOMES
from batchguard.runtime import partition_for_work, run_concurrently
from batchguard.settings import ScoringVariants, CorruptionSettings, ExperimentSettings
from batchguard.sources.feeds import get_feed
from batchguard.sources.results import write_run

TUNED_PARAMS = ("warm_up", "probability", "contamination")


def tune_experiment(
    spark: SparkSession,
    data_dir: str,
    results_dir: str,
    dataset: str,
    batch_size: int = 100,
    error_kinds: Sequence[int | str] | None = None,
    warm_ups: Sequence[int] = (ExperimentSettings.warm_up,),
    probabilities: Sequence[float] = (ExperimentSettings.probability,),
    contaminations: Sequence[float] = (ExperimentSettings.contamination,),
    settings: ExperimentSettings = ExperimentSettings(),
) -> DataFrame:
    """Backtest a feed's table over a parameter grid and return the steps of every run.

    Each step includes its run's ``roc`` and an ``is_best`` flag for the best contamination, with
    ties going to the lowest. Runs are written to ``warm_up=.../probability=.../contamination=...``.

    Rows are profiled once, and each step fits one forest shared by all runs, each of which reports
    its full timings. None of the three parameters affects the forest: a longer warm-up skips steps,
    a lower probability corrupts fewer batches, and contamination only sets the threshold.
    """
    feed = get_feed(dataset)
    contamination_rates = sorted(set(contaminations))
    trials = [
        replace(
            settings,
            warm_up=warm_up,
            probability=float(probability),
            contamination=float(rate),
        )
        for warm_up, probability, rate in product(
            set(warm_ups), set(probabilities), contamination_rates
        )
    ]
    base_settings = replace(
        settings, warm_up=min(warm_ups), probability=max(probabilities)
    )
    corruption = damage_for(feed, error_kinds, base_settings)
    batched_df = feed.load_for_profiling(spark, data_dir, batch_size)
    vectors_df = profile_run(batched_df, feed, corruption, base_settings)
    scored_df = judge_run(
        vectors_df, base_settings, ScoringVariants(["features"], contamination_rates)
    )

    def run_trial(trial: ExperimentSettings) -> DataFrame:
        threshold = F.get(
            "other_thresholds", contamination_rates.index(trial.contamination)
        )
        trial_corruption = replace(corruption, probability=trial.probability)
        steps_df = _derive_run_steps(
            scored_df, trial.warm_up, trial_corruption, threshold
        )
        params = {name: getattr(trial, name) for name in TUNED_PARAMS}
        partition_path = "/".join(f"{name}={value}" for name, value in params.items())
        write_run(steps_df, f"{results_dir}/{partition_path}", feed.name, batch_size)
        return steps_df.withColumns(
            {name: F.lit(value) for name, value in params.items()}
        )

    steps_df = reduce(DataFrame.unionByName, run_concurrently(spark, run_trial, trials))
    rank_window = Window.partitionBy("warm_up", "probability").orderBy(
        F.desc("roc"), "contamination"
    )
    run_metrics_df = (
        steps_df.groupBy(*TUNED_PARAMS)
        .agg(*outcome_counts())
        .select(*TUNED_PARAMS, roc_of_counts().alias("roc"))
        .withColumn(
            "is_best",
            (F.row_number().over(rank_window) == 1) & F.col("roc").isNotNull(),
        )
    )
    # Small enough to broadcast: one row per parameter combination.
    return steps_df.join(F.broadcast(run_metrics_df), list(TUNED_PARAMS))


def compare_distinct_modes(
    spark: SparkSession,
    data_dir: str,
    results_dir: str,
    dataset: str,
    batch_size: int = 100,
    settings: ExperimentSettings = ExperimentSettings(),
) -> DataFrame:
    """Backtest a feed with estimated and exact distinct counts and compare the predictions.

    The runs are written to the ``estimated`` and ``exact`` subdirectories. Return one row per batch
    with the estimated distinct counts of its data columns before and after corruption, the
    prediction from each mode, and whether they differ. Warm-up batches only have ``clean_counts``.
    """
    feed = get_feed(dataset)
    corruption = damage_for(feed, None, settings)
    batched_df = feed.load_for_profiling(spark, data_dir, batch_size)

    def run_mode(mode: str) -> tuple[DataFrame, DataFrame]:
        mode_settings = replace(settings, exact_distinct=mode == "exact")
        vectors_df = profile_run(batched_df, feed, corruption, mode_settings)
        results_df = judge_run(vectors_df, mode_settings)
        write_run(results_df, f"{results_dir}/{mode}", feed.name, batch_size)
        return vectors_df, results_df

    def extract_distinct_counts(vector_col: str) -> Column:
        ratios = (
            F.get(vector_col, feed.features.index(f"{c}_{DISTINCT_STATISTIC}"))
            for c in feed.columns
        )
        return F.array(
            *(F.round(ratio * F.col("n_rows")).cast("long") for ratio in ratios)
        )

    (vectors_df, estimated_df), (_, exact_df) = run_concurrently(
        spark, run_mode, ["estimated", "exact"]
    )
    exact_df = exact_df.select(
        "batch_id", F.col("predictions").alias("exact_predictions")
    )
    counts_df = vectors_df.select(
        "batch_id",
        "n_rows",
        extract_distinct_counts("features").alias("clean_counts"),
        extract_distinct_counts("tested_features").alias("tested_counts"),
    )
    n_batches = vectors_df.count()

    def partition_by_batch(df: DataFrame) -> DataFrame:
        return partition_for_work(df, "batch_id", n_rows=n_batches)

    predictions_df = partition_by_batch(estimated_df).join(
        partition_by_batch(exact_df), "batch_id"
    )
    comparison_df = partition_by_batch(counts_df).join(
        predictions_df, "batch_id", "left"
    )
    return comparison_df.select(
        "batch_id",
        "n_rows",
        "clean_counts",
        F.when(F.isnotnull("step"), F.col("tested_counts")).alias("tested_counts"),
        "ground_truth",
        "outlier_score",
        "threshold",
        "predictions",
        "exact_predictions",
        (F.col("predictions") != F.col("exact_predictions")).alias("verdict_changed"),
    )


def _derive_run_steps(
    scored_df: DataFrame,
    warm_up: int,
    corruption: CorruptionSettings,
    threshold: Column,
) -> DataFrame:
    """Derive one run's steps from the results of a shared base run.

    The base run must use an equal or higher corruption probability and also score the clean data.
    """
    is_corrupted = should_corrupt(corruption)
    clean_score = F.get("other_scores", 0)
    steps_df = scored_df.withColumns(
        {
            "step": F.col("batch_id") - warm_up - 1,
            "ground_truth": is_corrupted.cast("int"),
            "error_kind": F.when(is_corrupted, F.col("error_kind")),
            "outlier_score": F.when(is_corrupted, F.col("outlier_score")).otherwise(
                clean_score
            ),
            "threshold": threshold,
        }
    )
    predictions_df = steps_df.withColumn("predictions", is_outlier().cast("int"))
    return predictions_df.where("step >= 0").drop(*OTHER_OUTCOMES)
