"""Batch profiling: aggregate each batch into one row of per-column statistics.

Completeness is computed for every column. Numeric and text columns also get a distinct ratio.
Numeric columns add the maximum, mean, minimum and sample standard deviation; text columns add the
maximum peculiarity. Null, NaN and infinite values are treated as missing.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType, StructType

from batchguard.functions.cells import finite_or_null_sql, quote_identifier
from batchguard.functions.trigrams import max_peculiarity, peculiarity
from batchguard.functions.whole_batches import (
    DISTINCT_STATISTIC,
    PROFILE_COLUMN,
    profile_complete_batches,
)
from batchguard.operators.batch_sizes import (
    CUT,
    MAX_ROWS,
    NEGLIGIBLE_ROWS,
    STRETCH,
    dispatch_by_batch_size,
    grouping_keys,
)
from batchguard.operators.batching import batch_at_sizes
from batchguard.operators.columns import ColumnRole, infer_role
from batchguard.runtime import materialize

# Rows sampled to check whether a table is stored in arrival order (one Arrow batch by default).
LOCALITY_SAMPLE_ROWS = 10_000

# Statistics for each column role, in feature vector order.
STATISTICS = {
    ColumnRole.NUMERIC: (
        "completeness",
        DISTINCT_STATISTIC,
        "max",
        "mean",
        "min",
        "stddev",
    ),
    ColumnRole.TEXT: ("completeness", DISTINCT_STATISTIC, "pcidx"),
    ColumnRole.OTHER: ("completeness",),
}

# Output column name for each statistic in a stacked (long-format) profile.
STACKED_NAMES = {
    "completeness": "completeness",
    DISTINCT_STATISTIC: "distinct_ratio",
    "max": "max_value",
    "mean": "mean_value",
    "min": "min_value",
    "stddev": "stddev_value",
    "pcidx": "pcidx",
}

# Special-case constant columns so that rounding error on large values does not look like variance.
_AGGREGATES = {
    "completeness": "count({0}) / count(*)",
    "max": "double(max({0}))",
    "mean": "if(min({0}) = max({0}), double(min({0})), avg(double({0})))",
    "min": "double(min({0}))",
    "stddev": "if(min({0}) = max({0}) AND count({0}) > 1, 0D, stddev_samp({0}))",
}


def profile_batches(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("batch_id",),
    exact_distinct: bool = True,
    statistics: Sequence[str] = tuple(STACKED_NAMES),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per batch with ``n_rows`` and a double ``<column>_<statistic>`` per feature.

    Every statistic uses partial aggregation, so batches can be any size. ``statistics`` selects
    which ones to compute, and ``also`` lists extra aggregates to compute in the same pass.
    """
    features = [
        pair
        for pair in _column_statistic_pairs(rows.schema, columns)
        if pair[1] in statistics
    ]
    # Adding zero normalizes -0.0 to 0.0, so that they count as one distinct value.
    normalized_floats = {
        column: F.expr(f"{finite_or_null_sql(quote_identifier(column))} + 0D")
        for column in columns
        if isinstance(rows.schema[column].dataType, FloatType | DoubleType)
    }

    def compute_profiles(batches: DataFrame, are_small: bool) -> DataFrame:
        aggregates = (
            _statistic_expr(*pair, exact_distinct, are_small) for pair in features
        )
        grouped = batches.withColumns(normalized_floats).groupBy(
            *grouping_keys(batches, keys)
        )
        return grouped.agg(F.count("*").alias("n_rows"), *also, *aggregates)

    if (exact_distinct and DISTINCT_STATISTIC in statistics) or STRETCH in rows.columns:
        return dispatch_by_batch_size(rows, keys, compute_profiles)
    return compute_profiles(rows, are_small=False)


def profile_colocated_batches(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like ``profile_batches``, but avoid shuffling the rows of colocated batches.

    If the table is stored in arrival order, small fixed-size batches whose rows are all colocated
    are profiled map-side, and the profiles are materialized. All other rows are shuffled as usual.
    """
    batch_size = rows.schema["batch_id"].metadata.get(MAX_ROWS, 0)
    has_supported_types = all(
        rows.schema[c].dataType in (DoubleType(), StringType()) for c in columns
    )
    has_source_layout = {STRETCH, CUT}.isdisjoint(rows.columns)
    if not (
        has_supported_types
        and has_source_layout
        and 1 < batch_size <= NEGLIGIBLE_ROWS
        and _are_batches_colocated(rows, batch_size)
    ):
        return profile_batches(rows, columns)
    projected = rows.select("batch_id", *map(quote_identifier, columns))
    # ``mapInArrow`` does not support column names that contain dots.
    preaggregated = projected.toDF(
        *(f"_{i}" for i in range(len(projected.columns)))
    ).mapInArrow(
        partial(
            profile_complete_batches,
            batch_size,
            _column_statistic_pairs(rows.schema, columns),
        ),
        projected.schema.toNullable().add(PROFILE_COLUMN, ArrayType(DoubleType())),
    )
    complete_batch_aggs = [
        F.first(PROFILE_COLUMN).alias(PROFILE_COLUMN),
        F.count(PROFILE_COLUMN).alias("_n_whole"),
    ]
    feature_exprs = (
        f"if(_n_whole > 0, {PROFILE_COLUMN}[{i}], {quote_identifier(name)}) AS {quote_identifier(name)}"
        for i, name in enumerate(feature_names(rows.schema, columns))
    )
    n_rows_expr = f"n_rows + _n_whole * {batch_size - 1} AS n_rows"
    merged = profile_batches(preaggregated, columns, also=complete_batch_aggs)
    profiles = materialize(merged.selectExpr("batch_id", n_rows_expr, *feature_exprs))
    # Duplicate row ids can make a batch oversized, so a partial batch may have looked complete.
    has_oversized_batch = profiles.where(F.col("n_rows") > batch_size).count() > 0
    return profile_batches(rows, columns) if has_oversized_batch else profiles


def profile_at_sizes(
    rows: DataFrame, columns: Sequence[str], batch_sizes: Sequence[int]
) -> DataFrame:
    """Profile each ``batch_size`` and ``batch_id`` in one shuffle, batching in ``row_id`` order."""
    profiles = profile_batches(batch_at_sizes(rows, batch_sizes), columns)
    return profiles.withColumnRenamed(CUT, "batch_size")


def feature_names(schema: StructType, columns: Sequence[str]) -> list[str]:
    """Return the profile column names for the given data columns, in feature vector order."""
    return [
        f"{column}_{statistic}"
        for column, statistic in _column_statistic_pairs(schema, columns)
    ]


def stack_profiles(
    profiles: DataFrame, schema: StructType, columns: Sequence[str]
) -> DataFrame:
    """Unpivot profiles to one row per batch and data column; ``schema`` is the source data schema.

    All stacked profiles have the same statistic columns, which are null where they do not apply.
    """
    profile_cols = set(profiles.columns)

    def build_stats_struct(column: str) -> Column:
        role = infer_role(schema[column].dataType)
        statistics = []
        for statistic, stacked_name in STACKED_NAMES.items():
            feature = f"{column}_{statistic}"
            is_applicable = statistic in STATISTICS[role] and feature in profile_cols
            source = quote_identifier(feature) if is_applicable else "double(NULL)"
            statistics.append(F.expr(f"{source} AS {stacked_name}"))
        labels = F.lit(column).alias("column_name"), F.lit(role.value).alias(
            "column_role"
        )
        return F.struct(*labels, "n_rows", *statistics)

    keys = profiles.drop("n_rows", *feature_names(schema, columns)).columns
    return profiles.select(
        *map(quote_identifier, keys),
        F.inline(F.array(*map(build_stats_struct, columns))),
    )


def _are_batches_colocated(rows: DataFrame, batch_size: int) -> bool:
    """Check whether most leading rows form complete batches. This only affects performance."""
    sizes = Counter(rows.select("batch_id").take(LOCALITY_SAMPLE_ROWS))
    return (
        2 * sum(size for size in sizes.values() if size == batch_size) > sizes.total()
    )


def _statistic_expr(
    column: str, statistic: str, exact_distinct: bool, are_small: bool
) -> Column:
    """Build an aggregate. Distinct values use a set in small batches and a shuffle in large ones."""
    name = f"{column}_{statistic}"
    quoted = quote_identifier(column)
    if statistic == "pcidx" and are_small:
        return max_peculiarity(F.collect_set(quoted)).alias(name)
    if statistic == "pcidx":
        return F.max(peculiarity(F.col(quoted))).alias(name)
    if statistic == DISTINCT_STATISTIC:
        exact_count = (
            f"size(collect_set({quoted}))" if are_small else f"count(DISTINCT {quoted})"
        )
        distinct_count = (
            exact_count if exact_distinct else f"approx_count_distinct({quoted})"
        )
        return F.expr(f"{distinct_count} / count(*) AS {quote_identifier(name)}")
    return F.expr(
        f"{_AGGREGATES[statistic].format(quoted)} AS {quote_identifier(name)}"
    )


def _column_statistic_pairs(
    schema: StructType, columns: Sequence[str]
) -> list[tuple[str, str]]:
    return [
        (c, statistic)
        for c in columns
        for statistic in STATISTICS[infer_role(schema[c].dataType)]
    ]
