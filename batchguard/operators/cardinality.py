"""Track daily growth in column cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchguard.functions.cells import quoted_col


def cumulative_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null, daily distinct and cumulative distinct counts per ``event_day`` and column.

    Distinct counts are estimated from one HyperLogLog sketch per day and column, with a standard
    error under 2%. The running union reads one small sketch per day, regardless of the row count.
    """

    def summarize_column(name: str) -> Column:
        # Hash first so the sketch accepts any type and does not skip empty strings.
        hashed = F.when(quoted_col(name).isNotNull(), F.xxhash64(quoted_col(name)))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted_col(name)).alias("n_values"),
            F.hll_sketch_agg(hashed).alias("sketch"),
        )

    window = Window.partitionBy("column_name").orderBy("event_day")
    return (
        df.groupBy("event_day")
        .agg(F.array(*map(summarize_column, columns)).alias("summaries"))
        .select("event_day", F.inline("summaries"))
        .withColumns(
            {
                "day_distinct": F.hll_sketch_estimate("sketch"),
                "running_distinct": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(window)
                ),
            }
        )
        .drop("sketch")
    )
