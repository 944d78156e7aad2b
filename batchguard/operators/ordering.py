"""Distributed row numbering and running aggregates that tolerate skewed groups.

A standard window sorts each partition in a single task. This module splits the sort key into
ranges of roughly equal size, applies a window to each range, and joins in the cumulative totals
of preceding ranges from a small table. A group that holds most of the rows spans many ranges.

Range boundaries are literals in the query plan, so a retried task recomputes the same rows.
The input is scanned three times for its keys and once in full; materialize expensive inputs first.

Auto-increment ids come in long contiguous runs. Where one pass over the ids confirms this, the
row number is just the id plus an offset, and only the id blocks with gaps need to be sorted.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from batchguard.functions.arithmetic import integer_divide
from batchguard.functions.cells import quoted_col
from batchguard.operators.joins import MAX_BROADCAST_NARROW_ROWS
from batchguard.runtime import materialize, task_slots, compute_num_tasks

MIN_ROWS_PER_RANGE = 4_000
TARGET_ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 200
MAX_SAMPLES = 500_000

# Ids are checked for gaps in blocks of 2**BLOCK_BITS. Up to MAX_BLOCKS block offsets are broadcast.
BLOCK_BITS = 24
MAX_BLOCKS = 100_000
# If more than this fraction of rows is in blocks with gaps, a range-partitioned sort is faster.
MAX_NONCONTIGUOUS_FRACTION = 0.25

KEY, RANGE, GROUP = "_key", "_range", "_group"
CARRIED = "_carried"
CARRIED_INTO = "_carried_into"


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` with a null-safe function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


class _Block(NamedTuple):
    first_id: int
    n_rows: int
    is_unbroken: bool


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum, which is 0 before the first value."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum, which is null before the first value."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum, which is null before the first value."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str | Column],
    aggregates: Mapping[str, RunningAggregate],
    partition_by: Sequence[str] = (),
    min_ranges: int = 1,
) -> DataFrame:
    """Add aggregates over all preceding rows in each group, excluding the current row.

    ``order_by`` must be unique within a group and is sorted ascending, nulls first. Rows are
    distributed across roughly ``min_ranges`` tasks or more.
    """
    return _RangePartitionedRows(df, order_by, partition_by, min_ranges).accumulate(
        aggregates
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    partition_by: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Add consecutive 0-based row numbers per group, ordered as in ``with_running_aggregates``.

    If ``limit`` is set, only rows numbered below it are kept; rows far beyond it are not shuffled.
    """
    return number_and_count(df, order_by, output_col, partition_by, limit)[0]


def number_and_count(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    partition_by: Sequence[str] = (),
    limit: int | None = None,
) -> tuple[DataFrame, int]:
    """Return the ``number_rows`` result and an upper bound on its row count, with no extra scan."""
    blocks = None if partition_by else _find_id_blocks(df, order_by)
    if blocks:
        numbered = _number_by_blocks(df, order_by[0], blocks, output_col, limit)
        n_rows = _total_rows(blocks)
    else:
        beyond_limit = None if limit is None else F.col(CARRIED)[output_col] >= limit
        running_count = {output_col: running_sum(F.lit(1))}
        ranges = _RangePartitionedRows(df, order_by, partition_by)
        numbered = ranges.accumulate(running_count, skip=beyond_limit)
        n_rows = ranges.n_rows
    if limit is None:
        return numbered, n_rows
    return numbered.where(F.col(output_col) < limit), (
        n_rows if partition_by else min(n_rows, limit)
    )


def number_rows_in_chunks(
    df: DataFrame,
    key: str,
    output_col: str,
    chunk_col: str,
    multiple: int,
    n_copies: int = 1,
) -> tuple[DataFrame, int]:
    """Number rows by a unique key, in a shuffle that batches of ``multiple`` rows can reuse.

    If a sort is required, the keys alone are numbered first to align each range to ``multiple``.
    The result is then partitioned by an added ``chunk_col``, with chunks sized so that ``n_copies``
    copies of their rows fit in one task. Also returns the row count.
    """
    blocks = _find_id_blocks(df, [key])
    if blocks:
        return _number_by_blocks(df, key, blocks, output_col, limit=None), _total_rows(
            blocks
        )
    keys = _RangePartitionedRows(df.select(quoted_col(key).alias("id")), ["id"], ())
    n_chunks = max(
        keys.count, compute_num_tasks(df.sparkSession, keys.n_rows * n_copies)
    )
    chunk_size = compute_chunk_size(keys.n_rows, n_chunks, multiple)
    numbered = keys.accumulate({output_col: running_sum(F.lit(1))}).withColumnRenamed(
        "id", KEY
    )
    chunk_starts = numbered.where(
        (F.col(output_col) % chunk_size == 0) & (F.col(output_col) > 0)
    )
    boundary_rows = sorted(
        chunk_starts.select(output_col, F.to_json(F.struct(KEY))).collect()
    )
    boundaries = [json.loads(key_json)[KEY] for _, key_json in boundary_rows]
    ranged = _assign_ranges(df.withColumn(KEY, quoted_col(key)), boundaries).drop(KEY)
    chunked = ranged.withColumnRenamed(RANGE, chunk_col).repartitionById(
        len(boundaries) + 1, chunk_col
    )
    offset = (
        F.row_number().over(Window.partitionBy(chunk_col).orderBy(quoted_col(key))) - 1
    )
    return (
        chunked.withColumn(
            output_col, F.col(chunk_col).cast("long") * chunk_size + offset
        ),
        keys.n_rows,
    )


def number_rows_rounded(
    df: DataFrame, key: str, output_col: str, multiple: int
) -> tuple[DataFrame, int]:
    """Like ``number_and_count`` on a single key, but round row numbers down to a ``multiple``.

    Only the keys are sorted, to find the boundary key at each multiple. Rows are then matched to
    these boundaries without a shuffle, unless the boundaries are too large to broadcast or have ties.
    """
    row_number = F.col(output_col)
    id_col = F.col("id")
    rounded = row_number - row_number % multiple
    blocks = _find_id_blocks(df, [key])
    if blocks:
        numbered = _number_by_blocks(df, key, blocks, output_col, limit=None)
        return numbered.withColumn(output_col, rounded), _total_rows(blocks)
    keys = _RangePartitionedRows(df.select(quoted_col(key).alias("id")), ["id"], ())
    is_integer_key = isinstance(df.schema[key].dataType, IntegralType)
    if is_integer_key and keys.n_rows <= MAX_BROADCAST_NARROW_ROWS * multiple:
        numbered = keys.accumulate(
            {output_col: running_sum(F.lit(1)), "_before": running_max(id_col)}
        )
        is_boundary = row_number % multiple == 0
        is_tied = id_col.isNull() | (id_col == F.col("_before"))
        boundary_lookup = materialize(
            _assign_ranges(numbered.withColumn(KEY, id_col), keys.boundaries)
            .groupBy(RANGE)
            .agg(
                integer_divide(F.min(row_number) + (multiple - 1), multiple).alias(
                    "_n_earlier"
                ),
                F.sort_array(F.collect_list(F.when(is_boundary, id_col))).alias(
                    "_marks"
                ),
                F.bool_or(is_boundary & is_tied).alias("_has_ties"),
            )
        )
        max_boundaries, has_ties = boundary_lookup.agg(
            F.max(F.size("_marks")), F.bool_or("_has_ties")
        ).first()
        if max_boundaries and not has_ties:
            ranged = _assign_ranges(
                df.withColumn(KEY, quoted_col(key)), keys.boundaries
            )
            matched = _count_boundaries_reached(
                ranged.join(F.broadcast(boundary_lookup), RANGE, "left"), max_boundaries
            )
            boundary_row_number = (
                F.col("_n_earlier") + F.col("_n_reached") - 1
            ) * multiple
            temp_cols = KEY, "_n_reached", *boundary_lookup.columns
            return (
                matched.withColumn(output_col, boundary_row_number).drop(*temp_cols),
                keys.n_rows,
            )
    return (
        number_rows(df, [key], output_col).withColumn(output_col, rounded),
        keys.n_rows,
    )


def compute_chunk_size(n_rows: int, n_chunks: int, multiple: int) -> int:
    """Return the smallest multiple of ``multiple`` giving at most ``min(n_chunks, MAX_RANGES)`` chunks."""
    return max(1, math.ceil(n_rows / min(n_chunks, MAX_RANGES) / multiple)) * multiple


def _total_rows(blocks: list[_Block]) -> int:
    return sum(block.n_rows for block in blocks)


def _find_id_blocks(
    df: DataFrame, order_by: Sequence[str | Column]
) -> list[_Block] | None:
    """Return an integer key's sorted id blocks if most rows are in contiguous ones, else None."""
    key, *other_keys = order_by
    if other_keys or not isinstance(key, str):
        return None
    if not isinstance(df.schema[key].dataType, IntegralType):
        return None
    block_stats = df.groupBy(_block_id(key)).agg(
        F.min(quoted_col(key)), F.max(quoted_col(key)), F.count("*")
    )
    stats_rows = block_stats.limit(MAX_BLOCKS + 1).collect()
    if len(stats_rows) > MAX_BLOCKS or any(
        block_id is None for block_id, *_ in stats_rows
    ):
        return None
    blocks = sorted(
        _Block(min_id, n, max_id + 1 - min_id == n)
        for _, min_id, max_id, n in stats_rows
    )
    n_noncontiguous = sum(block.n_rows for block in blocks if not block.is_unbroken)
    return (
        blocks
        if n_noncontiguous <= MAX_NONCONTIGUOUS_FRACTION * _total_rows(blocks)
        else None
    )


def _number_by_blocks(
    df: DataFrame, key: str, blocks: list[_Block], output_col: str, limit: int | None
) -> DataFrame:
    spark = df.sparkSession
    block_offsets = [0, *accumulate(block.n_rows for block in blocks[:-1])]
    pruned_blocks = [
        b
        for b, start in zip(blocks, block_offsets)
        if limit is not None and start >= limit
    ]
    if pruned_blocks:
        df = df.where(quoted_col(key) < pruned_blocks[0].first_id)
    noncontiguous_offsets = [
        0,
        *accumulate(0 if b.is_unbroken else b.n_rows for b in blocks),
    ]
    block_table = pa.table(
        {
            "_block": [block.first_id >> BLOCK_BITS for block in blocks],
            "_first_id": [block.first_id for block in blocks],
            "_first_number": block_offsets,
            "_broken_before": noncontiguous_offsets[:-1],
        }
    )

    def join_blocks(contiguous: bool) -> DataFrame:
        selected_blocks = block_table.filter(
            [block.is_unbroken == contiguous for block in blocks]
        )
        block_lookup = F.broadcast(spark.createDataFrame(selected_blocks))
        return df.join(block_lookup, _block_id(key) == F.col("_block"))

    def add_row_number(joined: DataFrame, offset: Column) -> DataFrame:
        return joined.withColumn(output_col, offset + F.col("_first_number")).drop(
            *block_table.column_names
        )

    contiguous_rows = add_row_number(
        join_blocks(True), quoted_col(key) - F.col("_first_id")
    )
    if all(block.is_unbroken for block in blocks):
        return contiguous_rows
    n_tasks = compute_num_tasks(
        spark, noncontiguous_offsets[len(blocks) - len(pruned_blocks)]
    )
    if n_tasks <= 1:
        rank = F.row_number().over(
            Window.partitionBy("_block").orderBy(quoted_col(key))
        )
        return contiguous_rows.union(add_row_number(join_blocks(False), rank - 1))
    # One missing id can force a sort of millions of rows, so a block may span many ranges.
    ranges = _RangePartitionedRows(join_blocks(False), [key], (), min_ranges=n_tasks)
    ranked = ranges.accumulate({output_col: running_sum(F.lit(1))})
    return contiguous_rows.union(
        add_row_number(ranked, F.col(output_col) - F.col("_broken_before"))
    )


def _block_id(key: str) -> Column:
    return F.shiftright(quoted_col(key).cast("long"), BLOCK_BITS)


class _RangePartitionedRows:
    """Rows tagged with the range that their sort key falls into."""

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str | Column],
        partition_by: Sequence[str],
        min_ranges: int = 1,
    ) -> None:
        self.order = [
            quoted_col(key) if isinstance(key, str) else key for key in order_by
        ]
        self.groups = [quoted_col(key) for key in partition_by]
        sort_key = self.groups + self.order
        keyed = df.withColumn(
            KEY, _sort_key_struct(sort_key) if len(sort_key) > 1 else sort_key[0]
        )
        self.n_rows = df.count()
        self.boundaries = _sample_boundaries(keyed.select(KEY), self.n_rows, min_ranges)
        self.count = len(self.boundaries) + 1
        self.rows = _assign_ranges(keyed, self.boundaries).drop(KEY)

    def accumulate(
        self, aggregates: Mapping[str, RunningAggregate], skip: Column | None = None
    ) -> DataFrame:
        """Add the running aggregates, pruning ranges whose carried-over totals match ``skip``."""
        if self.count == 1:
            totals = {
                name: a.combine(F.lit(None), F.col(name))
                for name, a in aggregates.items()
            }
            return (
                self._within_ranges(self.rows, aggregates)
                .withColumns(totals)
                .drop(RANGE)
            )

        carried_totals = F.broadcast(self._carried_totals(aggregates))
        join_condition = (F.col(RANGE) == F.col(CARRIED_INTO)) & (
            _sort_key_struct(self.groups) == F.col(GROUP)
        )
        df = self.rows
        if skip is not None:
            df = df.join(carried_totals.where(skip), join_condition, "left_anti")
        totals = {
            name: a.combine(F.col(CARRIED)[name], F.col(name))
            for name, a in aggregates.items()
        }
        return (
            self._within_ranges(df.repartitionById(self.count, RANGE), aggregates)
            .join(carried_totals, join_condition, "left")
            .withColumns(totals)
            .drop(RANGE, *carried_totals.columns)
        )

    def _within_ranges(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        window = _preceding_rows_window([*self.groups, RANGE], self.order)
        return df.withColumns(
            {name: a.aggregate(a.value).over(window) for name, a in aggregates.items()}
        )

    def _carried_totals(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Return the totals over each range's preceding ranges, in at most ``2 * MAX_RANGES`` rows."""
        totals = F.struct(
            *(a.aggregate(a.value).alias(name) for name, a in aggregates.items())
        )
        # Only the first and last groups in a range can span multiple ranges.
        group_totals = F.struct(GROUP, "totals")
        boundary_groups = F.array_distinct(
            F.array(F.min(group_totals), F.max(group_totals))
        )
        window = _preceding_rows_window([GROUP], [RANGE])
        preceding_totals = (
            a.aggregate(F.col("totals")[name]).over(window).alias(name)
            for name, a in aggregates.items()
        )
        return (
            self.rows.groupBy(RANGE, _sort_key_struct(self.groups).alias(GROUP))
            .agg(totals.alias("totals"))
            .groupBy(RANGE)
            .agg(boundary_groups.alias("ends"))
            .select(RANGE, F.inline("ends"))
            .select(
                F.col(RANGE).alias(CARRIED_INTO),
                GROUP,
                F.struct(*preceding_totals).alias(CARRIED),
            )
        )


def _sample_boundaries(keys: DataFrame, n_rows: int, min_ranges: int) -> list:
    """Sample fewer than ``MAX_RANGES`` range start keys, as JSON values in ascending order."""
    parallelism = min(task_slots(keys.sparkSession), n_rows // MIN_ROWS_PER_RANGE)
    n_ranges = min(
        max(parallelism, n_rows // TARGET_ROWS_PER_RANGE, min_ranges), MAX_RANGES
    )
    if n_ranges < 2:
        return []
    n_samples = min(n_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES, n_rows)
    sample = (
        keys.sample(n_samples / n_rows, seed=0).repartition(1).sortWithinPartitions(KEY)
    )
    sorted_keys = sample.select(F.to_json(F.struct(KEY))).collect()
    stride = len(sorted_keys) // n_ranges + 1
    return [json.loads(key_json)[KEY] for (key_json,) in sorted_keys[stride::stride]]


def _assign_ranges(keyed: DataFrame, boundaries: list) -> DataFrame:
    """Assign range ids by binary search, unrolled for codegen; each step appends one bit to the id."""
    if not boundaries:
        return keyed.withColumn(RANGE, F.lit(0))
    pivot_type = ArrayType(keyed.schema[KEY].dataType)
    keyed = keyed.withColumn(RANGE, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = json.dumps(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        in_upper_half = F.get(F.from_json(F.lit(pivots), pivot_type), RANGE) <= F.col(
            KEY
        )
        keyed = keyed.withColumn(
            RANGE, F.col(RANGE) * 2 + F.when(in_upper_half, 1).otherwise(0)
        )
    return keyed


def _count_boundaries_reached(keyed: DataFrame, max_boundaries: int) -> DataFrame:
    """Add ``_n_reached``, the number of sorted ``_marks`` at or below the key, by binary search."""
    keyed = keyed.withColumn("_n_reached", F.lit(0))
    n_reached = F.col("_n_reached")
    for bit in reversed(range(max_boundaries.bit_length())):
        in_upper_half = F.get("_marks", n_reached + (2**bit - 1)) <= F.col(KEY)
        keyed = keyed.withColumn(
            "_n_reached", n_reached + F.when(in_upper_half, 2**bit).otherwise(0)
        )
    return keyed


def _preceding_rows_window(
    partition_by: Sequence[str | Column], order_by: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sort_key_struct(keys: Sequence[Column]) -> Column:
    return F.struct(*(key.alias(f"key_{i}") for i, key in enumerate(keys)))
