"""Compute exact similarity link counts for each set, within candidate groups of any size.

Most groups fit in one task. Larger groups are split into blocks, and each block pair (a tile) is
compared in one task. Tasks always return one row per set, never pairs. Jaccard distance satisfies
the triangle inequality, so all sets within half the maximum distance of a common centre are
pairwise similar. Links within this core of a large group are counted without any comparisons.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchguard.llm.chosen_path import find_component_roots
from batchguard.llm.shingle_sets import JoinSettings, shingle_sets
from batchguard.llm.text_arrays import Ragged, map_texts, release_memory
from batchguard.operators.joins import aggregate_for_join, materialize_lookup_table
from batchguard.runtime import materialize_as_table

_ROUNDING_TOLERANCE = 1e-12
_MAX_MATRIX_CELLS = 2**22


def count_links(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``set_id``, a partial ``n_links`` count and an ``anchor`` in the set's component.

    ``members`` is a materialized table of ``group``, ``set_id``, ``n_shingles``, ``text`` and the
    set's number of ``copies``. The result has one row per set and task that processed it. Summing
    ``n_links`` for a set gives the total copies of all other sets that are similar to it.
    """
    flagged_sets = materialize_as_table(_with_core_flag(members, settings))
    in_core = F.col("core")
    group_stats = aggregate_for_join(
        flagged_sets,
        ["group"],
        _count_blocks(~in_core, settings).alias("rim_blocks"),
        _count_blocks(in_core, settings).alias("core_blocks"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(in_core, F.col("set_id"))).alias("anchor"),
    )
    sets_with_stats = flagged_sets.join(group_stats, "group")
    core_links = sets_with_stats.where(in_core).select(
        "set_id", (F.col("core_copies") - F.col("copies")).alias("n_links"), "anchor"
    )
    n_outer_blocks = F.col("rim_blocks")
    n_core_blocks = F.col("core_blocks")
    set_hash = F.xxhash64("set_id")
    block_assignments = sets_with_stats.where(n_outer_blocks > 0).select(
        "set_id",
        F.when(in_core, n_outer_blocks + F.pmod(set_hash, n_core_blocks))
        .otherwise(F.pmod(set_hash, n_outer_blocks))
        .alias("block"),
        F.when(in_core, n_outer_blocks)
        .otherwise(n_outer_blocks + n_core_blocks)
        .alias("n_partners"),
    )
    other_block = F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
    member = F.struct("set_id", "block", "copies", "text")
    tiles = (
        members.join(block_assignments, "set_id")
        .withColumn("partner", other_block)
        .groupBy(
            "group",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        )
        .agg(F.sort_array(F.collect_list(member)).alias("sets"))
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_tiles = zip(batch["sets"], batch["low"], batch["high"])
            results = [
                _compare_tile(sets.values, low == high, settings)
                for sets, low, high in batch_tiles
            ]
            yield pa.record_batch(
                list(np.hstack(results)), ["set_id", "n_links", "anchor"]
            )
            release_memory()

    return tiles.mapInArrow(
        compare_tiles, "set_id long, n_links long, anchor long"
    ).union(core_links)


def _count_blocks(condition: Column, settings: JoinSettings) -> Column:
    """Count the blocks needed for sets matching ``condition``, given the set and shingle limits."""
    n_sets = F.count_if(condition)
    n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
    return F.ceil(
        F.greatest(n_sets / settings.block_sets, n_shingles / settings.block_shingles)
    )


def _with_core_flag(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Drop ``text`` and add a ``core`` flag for sets close to the centre of a large group."""
    set_metadata = members.drop("text")
    large_groups = materialize_lookup_table(
        set_metadata.groupBy("group")
        .agg(_count_blocks(F.lit(True), settings).alias("n_blocks"))
        .where("n_blocks > 1")
    )
    if large_groups.isEmpty():
        return set_metadata.withColumn("core", F.lit(False))

    def compute_centre(sample: pa.Table) -> pa.Table:
        sets = shingle_sets(sample["text"].combine_chunks(), settings.shingle_words)
        shingles, counts = np.unique(sets.values, return_counts=True)
        majority_shingles = shingles[2 * counts > len(sample)]
        centre = Ragged(
            majority_shingles, np.array([0, len(majority_shingles)])
        ).to_arrow()
        return pa.table({"group": sample["group"][:1], "centre": centre})

    def extract_shingles(texts: pa.Array) -> dict:
        return {"shingles": shingle_sets(texts, settings.shingle_words).to_arrow()}

    large_group_members = members.join(large_groups, "group")
    sampled = large_group_members.where(F.pmod(F.xxhash64("set_id"), "n_blocks") == 0)
    centres = sampled.groupBy("group").applyInArrow(
        compute_centre, "group long, centre array<long>"
    )
    member_shingles = map_texts("text", extract_shingles, "shingles array<long>")[
        "shingles"
    ]
    n_shared = F.size(F.array_intersect(member_shingles, "centre"))
    similarity = n_shared / (F.col("n_shingles") + F.size("centre") - n_shared)
    is_core = (similarity >= (1 + settings.threshold) / 2).alias("core")
    flags = large_group_members.join(centres, "group").select("set_id", is_core)
    return set_metadata.join(flags, "set_id", "left").fillna(False, ["core"])


def _compare_tile(
    members: pa.StructArray, same_block: bool, settings: JoinSettings
) -> np.ndarray:
    """Compare sets within one block or across two, returning ids, link counts and anchors."""
    ids, blocks, copies = (
        members.field(name).to_numpy() for name in ("set_id", "block", "copies")
    )
    sets = shingle_sets(members.field("text"), settings.shingle_words)
    intersection_sizes = _pairwise_intersection_sizes(sets)
    union_sizes = sets.lengths[:, None] + sets.lengths - intersection_sizes
    adjacency = (
        intersection_sizes >= (settings.threshold - _ROUNDING_TOLERANCE) * union_sizes
    )
    np.fill_diagonal(adjacency, False)
    if not same_block:
        adjacency &= blocks[:, None] != blocks
    return np.stack([ids, adjacency @ copies, ids[find_component_roots(adjacency)]])


def _pairwise_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Count shared shingles per pair of sets, multiplying the incidence matrix in column chunks."""
    n_sets = len(sets.lengths)
    order = np.argsort(sets.values)
    shingles = sets.values[order]
    is_new = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_new & np.append(is_new[1:], True))
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(is_new[is_shared]) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0
    chunk_width = max(1, min(n_columns, _MAX_MATRIX_CELLS // n_sets))
    intersection_sizes = np.zeros((n_sets, n_sets), np.int32)
    for first_column in range(0, n_columns, chunk_width):
        start, end = np.searchsorted(
            columns, [first_column, first_column + chunk_width]
        )
        chunk = np.zeros((n_sets, chunk_width), np.float32)
        chunk[rows[start:end], columns[start:end] - first_column] = 1
        intersection_sizes += (chunk @ chunk.T).astype(np.int32)
    return intersection_sizes
