"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is reduced to a MinHash sketch, where the fraction of matching tokens estimates Jaccard
similarity. Each bucket samples 1 / threshold sketch positions on average and splits into one child
per token found there. Similar sets are therefore expected to share at least one child, while
dissimilar sets quickly separate. Small buckets compare their sketches pairwise instead. A single
run can miss a pair, so multiple runs execute in parallel to reach the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchguard.llm.shingle_sets import JoinSettings, shingle_sets
from batchguard.llm.text_arrays import Ragged, map_texts, mix64, release_memory
from batchguard.operators.joins import aggregate_for_join
from batchguard.runtime import materialize_as_table

SKETCH_TOKENS = 128
# A large bucket is dense if more than this fraction of pairs match in a sample of about this size.
DENSITY_THRESHOLD = 0.4
DENSITY_SAMPLE_SIZE = 32


@dataclass(frozen=True)
class SearchPlan:
    """The number of runs for the target recall, and the minimum matching tokens per sketch pair."""

    settings: JoinSettings
    n_runs: int
    min_agreement: int


def plan_search(settings: JoinSettings) -> SearchPlan:
    """Find the fewest runs that meet the recall for pairs at the threshold, even at max depth."""
    n_matches = np.arange(SKETCH_TOKENS + 1)
    binom_coeffs = np.array([math.comb(SKETCH_TOKENS, n) for n in n_matches], float)
    threshold = settings.threshold
    pmf = (
        binom_coeffs
        * threshold**n_matches
        * (1 - threshold) ** (SKETCH_TOKENS - n_matches)
    )
    # Comparing sketches instead of full sets may use up to 1% of the false-negative budget.
    min_agreement = max(
        1, int(np.searchsorted(np.cumsum(pmf), (1 - settings.recall) / 100))
    )
    pmf[:min_agreement] = 0
    n_positions, extra_prob = divmod(1 / threshold, 1)
    collision_prob = np.ones(len(n_matches))
    for _ in range(settings.max_depth):
        miss_prob = 1 - collision_prob * n_matches / SKETCH_TOKENS
        collision_prob = 1 - miss_prob**n_positions * (
            1 - extra_prob + extra_prob * miss_prob
        )
    for n_runs in range(1, 1000):
        if pmf @ (1 - (1 - collision_prob) ** n_runs) >= settings.recall:
            return SearchPlan(settings, n_runs, min_agreement)
    raise ValueError(
        "this recall is out of reach; raise the threshold or lower max_depth"
    )


def sketch_text(text: Column | str, plan: SearchPlan) -> Column:
    """Return a struct column that summarizes the shingle set of a text.

    It contains a 128-bit ``digest``, ``n_shingles``, the MinHash ``sketch`` with 16 bits per token,
    and the ``paths`` of the buckets assigned to the set by the first split of each run.
    """
    settings = plan.settings
    rng = np.random.default_rng(settings.seed)
    multipliers = rng.integers(2**64, size=SKETCH_TOKENS, dtype=np.uint64) | 1
    n_paths = math.ceil(plan.n_runs / settings.threshold)
    initial_positions = np.arange(n_paths) % SKETCH_TOKENS

    def sketch_batch(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, settings.shingle_words)
        is_nonempty = sets.lengths > 0
        starts = sets.offsets[:-1][is_nonempty]
        min_hashes = np.zeros((len(texts), SKETCH_TOKENS), np.uint64)
        min_hashes[is_nonempty] = np.transpose(
            [
                np.minimum.reduceat(sets.values * factor, starts)
                for factor in multipliers
            ]
        )
        tokens = mix64(min_hashes)
        paths = tokens[:, initial_positions] + np.arange(n_paths, dtype=np.uint64)
        return {
            "digest": list(
                map(xxhash.xxh3_128_digest, np.split(sets.values, sets.offsets[1:-1]))
            ),
            "n_shingles": sets.lengths,
            "sketch": [row.tobytes() for row in tokens.astype("<u2")],
            "paths": Ragged(
                paths.ravel(), np.arange(len(texts) + 1) * n_paths
            ).to_arrow(),
        }

    schema = "digest binary, n_shingles long, sketch binary, paths array<long>"
    return map_texts(text, sketch_batch, schema)


def candidate_edges(sets: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return edges that connect all potentially similar sets that share a bucket.

    ``sets`` has a ``set_id`` and the fields of ``sketch_text``. Each bucket emits at most one edge
    per member rather than all pairs. A large bucket that splitting cannot shrink, because it is
    dense or at max depth, becomes a single component and is deferred to the exact comparison.
    """
    settings = plan.settings
    entries = _drop_singleton_buckets(
        sets.select("set_id", F.explode("paths").alias("path"))
    )
    entries = entries.join(sets.select("set_id", "digest", "sketch"), "set_id")
    small_buckets, edges = [], []
    for depth in count(1):
        entries = materialize_as_table(entries)
        small_buckets.append(entries.where(F.col("size") <= settings.bucket_sets))
        large_buckets = entries.where(F.col("size") > settings.bucket_sets)
        if large_buckets.isEmpty():
            break
        if depth == settings.max_depth:
            anchors = aggregate_for_join(
                large_buckets, ["path"], F.min("set_id").alias("anchor")
            )
            edges.append(large_buckets.join(anchors, "path").select("set_id", "anchor"))
            break
        dense_buckets = materialize_as_table(_find_dense_buckets(large_buckets, plan))
        if not dense_buckets.isEmpty():
            edges.append(
                large_buckets.join(dense_buckets, "path").select("set_id", "anchor")
            )
            large_buckets = large_buckets.join(dense_buckets, "path", "left_anti")
        entries = _drop_singleton_buckets(_split_buckets(large_buckets, settings))
    small_bucket_edges = _compare_within_buckets(
        reduce(DataFrame.unionByName, small_buckets), plan
    )
    return reduce(DataFrame.union, edges, small_bucket_edges)


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric boolean adjacency matrix with its component's lowest index."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    sizes = aggregate_for_join(entries, ["path"], F.count("*").alias("size"))
    return entries.join(sizes.where("size > 1"), "path")


def _split_buckets(entries: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each set to one child bucket per sketch position sampled by its current bucket."""
    n_positions = F.floor(1 / settings.threshold + _uniform("path")).cast("int")
    draws = entries.withColumn("draw", F.explode(F.sequence(F.lit(1), n_positions)))
    position = F.pmod(F.xxhash64("path", "draw"), F.lit(SKETCH_TOKENS)).cast("int")
    child_path = F.xxhash64("path", "draw", F.substring("sketch", 2 * position + 1, 2))
    return draws.select(child_path.alias("path"), "set_id", "digest", "sketch")


def _find_dense_buckets(large_buckets: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return the ``path`` of each dense bucket, with one of its members as ``anchor``."""

    def filter_dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, is_dense = [], []
            for ids, sketches in _iter_bucket_members(batch):
                n_matches = _match_sketches(sketches, plan.min_agreement).sum() - len(
                    ids
                )
                anchors.append(ids[0])
                is_dense.append(
                    bool(n_matches > DENSITY_THRESHOLD * len(ids) * (len(ids) - 1))
                )
            yield pa.record_batch({"path": batch["path"], "anchor": anchors}).filter(
                is_dense
            )

    sample = large_buckets.where(
        _uniform("path", "digest") * F.col("size") < DENSITY_SAMPLE_SIZE
    )
    return _group_by_bucket(sample).mapInArrow(filter_dense, "path long, anchor long")


def _compare_within_buckets(small_buckets: DataFrame, plan: SearchPlan) -> DataFrame:
    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = set()
            for ids, sketches in _iter_bucket_members(batch):
                matches = _match_sketches(sketches, plan.min_agreement)
                roots = (
                    np.zeros(len(ids), int)
                    if matches[0].all()
                    else find_component_roots(matches)
                )
                edges.update(zip(ids.tolist(), ids[roots].tolist()))
            members, anchors = np.array(list(edges), np.int64).reshape(-1, 2).T
            yield pa.record_batch({"set_id": members, "anchor": anchors})
            release_memory()

    return _group_by_bucket(small_buckets).mapInArrow(
        build_edges, "set_id long, anchor long"
    )


def _group_by_bucket(entries: DataFrame) -> DataFrame:
    members = F.sort_array(F.collect_list(F.struct("set_id", "sketch")))
    return entries.groupBy("path").agg(members.alias("members"))


def _iter_bucket_members(
    buckets: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    members = buckets["members"].flatten()
    ids = members.field("set_id").to_numpy()
    sketches = np.frombuffer(b"".join(members.field("sketch").to_pylist()), "<u2")
    offsets = np.cumsum(buckets["members"].value_lengths().to_numpy())[:-1]
    return zip(
        np.split(ids, offsets), np.split(sketches.reshape(-1, SKETCH_TOKENS), offsets)
    )


def _match_sketches(sketches: np.ndarray, min_agreement: int) -> np.ndarray:
    """Flag sketch pairs with enough matching tokens, in blocks of rows that fit the CPU cache."""
    match_counts = [
        (sketches[start : start + 16, None] == sketches)
        .view(np.uint8)
        .sum(axis=2, dtype=np.uint8)
        for start in range(0, len(sketches), 16)
    ]
    return np.concatenate(match_counts) >= min_agreement


def _uniform(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(2**52)) / 2**52
