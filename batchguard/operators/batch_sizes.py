"""Separate batches that fit in one task from those that must be distributed across tasks."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.functions.cells import quote_identifier
from batchguard.operators.joins import broadcast_if_few_rows
from batchguard.runtime import materialize, partition_for_work, task_slots

# Column metadata on a batch key: the maximum number of rows per batch.
MAX_ROWS = "max_rows"
# Column metadata on a batch key: the total row count when batches were assigned, or 0 if unknown.
TOTAL_ROWS = "total_rows"

# A batch is always small up to NEGLIGIBLE_ROWS, and always large above SMALL_BATCH_ROWS.
NEGLIGIBLE_ROWS = 2_000
SMALL_BATCH_ROWS = 100_000

# Limit on large batch keys inlined in the query plan. Once it is reached, a join is used instead.
MAX_LISTED_BATCHES = 20_000

# When present, these columns are part of the batch key. Rows are already partitioned by STRETCH, a
# chunk of whole batches. CUT holds the batch size when the same rows are batched at several sizes.
STRETCH, CUT = "_stretch", "_cut"

# Marker columns that let nested ``dispatch_by_batch_size`` calls skip recounting the same rows.
_MARKERS = {True: "_all_small", False: "_all_large"}


def has_small_batches(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether column metadata guarantees that every group by ``keys`` fits in one task."""
    limits = (df.schema[key].metadata.get(MAX_ROWS) for key in keys)
    return any(limit is not None and limit <= SMALL_BATCH_ROWS for limit in limits)


def declared_row_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count recorded in the column metadata of ``keys``, or 0 if there is none."""
    return max(df.schema[key].metadata.get(TOTAL_ROWS, 0) for key in keys)


def grouping_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the quoted columns to group batches by, so existing partitioning can be reused."""
    implicit_keys = [name for name in (STRETCH, CUT) if name in df.columns]
    return list(map(quote_identifier, [*implicit_keys, *keys]))


def dispatch_by_batch_size(
    df: DataFrame, keys: Sequence[str], func: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``func(batches, is_small)`` to small and large batches separately; union the results.

    Fixed-size batches record their size in column metadata. Others are counted first, and a batch
    is large if it does not fit in one task or would cause a straggler. The rows of each small batch
    are co-located in one partition, and all steps of ``func`` reuse that shuffle.
    """
    for is_small, marker in _MARKERS.items():
        if marker in df.columns:
            return func(df, is_small)
    columns = grouping_keys(df, keys)
    if has_small_batches(df, keys):
        parts = {True: df}
        n_small = declared_row_count(df, keys)
    else:
        parts, n_small = _split_by_size(df, columns)
    results = []
    for is_small, part in parts.items():
        if is_small and STRETCH not in df.columns:
            part = partition_for_work(part, *columns, n_rows=n_small)
        marker = _MARKERS[is_small]
        results.append(
            func(part.withColumn(marker, F.lit(True)), is_small).drop(marker, STRETCH)
        )
    return reduce(DataFrame.unionByName, results)


def _split_by_size(df: DataFrame, keys: list[str]) -> tuple[dict[bool, DataFrame], int]:
    """Return rows keyed by whether their batch is small, and an upper bound on small-batch rows."""
    hash_sql = f"xxhash64({', '.join(keys)})"
    sizes_df = df.groupBy(F.expr(hash_sql).alias("_hashed")).count()
    top_sizes = dict(
        sizes_df.orderBy(F.desc("count")).limit(MAX_LISTED_BATCHES).collect()
    )
    rows_per_slot = sum(top_sizes.values()) // task_slots(df.sparkSession)
    threshold = min(SMALL_BATCH_ROWS, max(rows_per_slot // 2, NEGLIGIBLE_ROWS))
    large_hashes = [
        f"{key_hash}L" for key_hash, size in top_sizes.items() if size > threshold
    ]
    n_rows = (
        df.count() if len(top_sizes) == MAX_LISTED_BATCHES else sum(top_sizes.values())
    )
    n_small = n_rows - sum(size for size in top_sizes.values() if size > threshold)
    if not large_hashes:
        return {True: df}, n_small
    if len(large_hashes) == MAX_LISTED_BATCHES:
        hashes_df = materialize(
            sizes_df.where(F.col("count") > threshold).select("_hashed")
        )
        lookup_df = broadcast_if_few_rows(hashes_df, hashes_df.count())
        condition = F.expr(f"{hash_sql} = _hashed")
        parts = {
            True: df.join(lookup_df, condition, "anti"),
            False: df.join(lookup_df, condition, "semi"),
        }
        return parts, n_small
    if len(large_hashes) == len(top_sizes):
        return {False: df}, n_small
    is_large = F.expr(f"{hash_sql} IN ({', '.join(large_hashes)})")
    return {True: df.where(~is_large), False: df.where(is_large)}, n_small
