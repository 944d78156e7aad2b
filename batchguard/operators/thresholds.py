"""Outlier thresholds, computed as exact quantiles of historical scores without a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchguard.functions.arithmetic import ceil_fraction_of
from batchguard.operators.joins import broadcast_if_few_rows
from batchguard.runtime import materialize

# Scores are between 0 and 1 with nine decimal places, so this bounds both the number of buckets
# and the number of distinct scores per bucket.
SCORE_BUCKETS = 2**15


def fit_thresholds(
    scored: DataFrame, contaminations: Sequence[float], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``1 - contamination`` quantile of historical scores per group and contamination.

    The first pass builds a histogram of the scores, and the second counts the values in the bucket
    containing the target rank. This is exact, whereas an approximation would vary with partitioning.
    """
    score = F.col("outlier_score")
    bucketed = scored.where(score.isNotNull()).select(
        *group_by,
        score.alias("threshold"),
        F.floor(score * SCORE_BUCKETS).alias("bucket")
    )
    target_ranks = (
        F.struct(
            F.lit(contamination).cast("double").alias("contamination"),
            ceil_fraction_of(F.col("n_history"), 1 - contamination).alias("rank"),
        )
        for contamination in dict.fromkeys(contaminations)
    )
    bucket_counts = bucketed.groupBy(*group_by, "bucket").count()
    histograms = bucket_counts.groupBy(*group_by).agg(
        F.sum("count").alias("n_history"),
        F.collect_list(F.struct("bucket", "count")).alias("bins"),
    )
    candidate_buckets = histograms.select("*", F.inline(F.array(*target_ranks))).select(
        "*", F.inline("bins")
    )
    target_buckets = materialize(
        _find_row_at_rank(candidate_buckets.drop("bins"), "bucket", group_by)
    )
    n_buckets = target_buckets.count() if group_by else len(contaminations)
    candidate_scores = bucketed.join(
        broadcast_if_few_rows(target_buckets, n_buckets), [*group_by, "bucket"]
    )
    score_counts = candidate_scores.groupBy(
        *group_by, "contamination", "n_history", "rank", "threshold"
    ).count()
    return _find_row_at_rank(score_counts, "threshold", group_by).drop("rank")


def _find_row_at_rank(
    counts: DataFrame, order_by: str, group_by: Sequence[str]
) -> DataFrame:
    """Return the row where the running count reaches ``rank``, with ``rank`` relative to that row."""
    running_count = F.sum("count").over(
        Window.partitionBy(*group_by, "contamination").orderBy(order_by)
    )
    with_relative_rank = counts.withColumn(
        "rank", F.col("rank") - running_count + F.col("count")
    )
    return with_relative_rank.where(F.col("rank").between(1, F.col("count"))).drop(
        "count"
    )
