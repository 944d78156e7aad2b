"""Skew-aware helpers for joining per-group statistics onto rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from batchguard.runtime import materialize, materialize_as_table

MAX_BROADCAST_GROUPS = 20_000
MAX_BROADCAST_NARROW_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 32 * 2**20


def broadcast_if_few_rows(narrow_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a table of a few numeric columns, unless it has too many rows."""
    return F.broadcast(narrow_df) if n_rows <= MAX_BROADCAST_NARROW_ROWS else narrow_df


def broadcast_if_few_bytes(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of any width if its estimated size allows."""
    size_bytes = (
        df.agg(F.sum(_estimate_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize one side of a join as a table, and broadcast it if it is small enough."""
    return broadcast_if_few_bytes(materialize_as_table(df))


def aggregate_for_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key so that skew join optimization still applies when joining the result back.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. An
    extra grouping expression makes the join reshuffle the aggregates instead of reusing their
    partitioning.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("_apart")).agg(*aggregates).drop("_apart")
    )


def join_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of ``totals_df`` (at most one row) to every row, or nulls if it is empty."""
    totals_subquery = totals_df.select(F.struct("*")).scalar()
    return (
        df.withColumn("_totals", totals_subquery)
        .select("*", "_totals.*")
        .drop("_totals")
    )


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str], weight_column: str
) -> DataFrame:
    """Left-join one row of statistics per group. ``weight_column`` increases with group size.

    The largest groups use a broadcast join, so only the smaller groups are shuffled.
    """
    if not by:
        return join_totals(df, stats_df)
    join_keys = list(by)
    largest_groups_df = materialize(
        stats_df.orderBy(F.desc(weight_column)).limit(MAX_BROADCAST_GROUPS)
    )
    broadcast_df = F.broadcast(largest_groups_df)
    if largest_groups_df.count() < MAX_BROADCAST_GROUPS:
        return df.join(broadcast_df, join_keys, "left")
    small_groups_df = df.join(broadcast_df, join_keys, "left_anti").join(
        stats_df, join_keys, "left"
    )
    return df.join(broadcast_df, join_keys).unionByName(small_groups_df)


def with_group_size(
    df: DataFrame, by: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Add each group's row count, and return the result with the maximum group size."""
    if not by:
        n_rows = df.count()
        return df.withColumn(output_column, F.lit(n_rows or None).cast("long")), n_rows
    sizes_df = materialize(df.groupBy(*by).agg(F.count("*").alias(output_column)))
    return (
        join_group_stats(df, sizes_df, by, output_column),
        sizes_df.agg(F.max(output_column)).first()[0] or 0,
    )


def semi_join_on_key(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key occurs in ``other_df``, using a key range filter to prune the scan."""
    keys_df = materialize(other_df.select(key).distinct())
    n_keys, min_key, max_key = keys_df.agg(F.count("*"), F.min(key), F.max(key)).first()
    in_range_df = df.where(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    return in_range_df.join(broadcast_if_few_rows(keys_df, n_keys), key, "left_semi")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size: a fixed 8-byte slot plus any variable-length data."""
    slot_bytes = F.lit(8).cast("long")
    match data_type:
        case StructType():
            return sum(
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                slot_bytes,
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _estimate_bytes(F.map_entries(value), ArrayType(entry_type))
        case ArrayType():
            total = F.aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            )
            return F.coalesce(total, slot_bytes)
        case StringType() | BinaryType():
            return F.coalesce(F.octet_length(value) + slot_bytes, slot_bytes)
    return slot_bytes
