"""Score feature vectors with an isolation forest stored as a node table of any size.

The node table has ``tree_id``, ``node_id``, ``depth``, ``node_size``, ``feature_index`` and
``cut`` (the split value). The root is node 1. Values below the split go from node ``k`` to ``2k``
and all others to ``2k + 1``; leaves have no feature or split value. The ``by`` columns identify
one forest per group and must not be null.

Vectors are never shuffled. Nodes are broadcast in shards of bounded size, and each vector's path
lengths are accumulated shard by shard. A tree too deep for one shard is split into subtrees; every
shard then includes the few levels above them, to route each vector to its subtree.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchguard.functions import trees
from batchguard.functions.draws import keyed_hash
from batchguard.runtime import materialize

# Approximate number of nodes per broadcast, at 33 bytes each.
MAX_BROADCAST_NODES = 2_000_000

# Maps (tree layout, mask of nodes to count, points, roots) to one row of values per point.
PathMetric = Callable[
    [trees.TreeLayout, np.ndarray, np.ndarray, np.ndarray], np.ndarray
]


class ForestScorer:
    """Scores ``features`` against materialized nodes. A single-shard forest is broadcast once."""

    def __init__(self, nodes: DataFrame, by: Sequence[str] = ()) -> None:
        self._nodes = nodes
        self._forest = keyed_hash("forest", *map(F.col, by))
        n_nodes, height = nodes.agg(F.count("*"), F.zeroifnull(F.max("depth"))).first()
        self._n_parts = max(1, math.ceil(n_nodes / MAX_BROADCAST_NODES))
        self._subtree_depth = max(0, height + 2 - MAX_BROADCAST_NODES.bit_length())

    def score(self, vectors_df: DataFrame) -> DataFrame:
        """Add ``mean_path`` and ``outlier_score``, which are null for rows with no forest.

        A point isolated by few splits has short paths and a score near 1.
        """
        mean_path = F.get("_walk.totals", 0) / F.col("_walk.n_trees")
        score = F.pow(
            2.0, -mean_path / _expected_path_length(F.col("_walk.sample_size"))
        )
        precision = float(10**trees.SCORE_DECIMALS)
        scores = {
            "mean_path": mean_path,
            "outlier_score": F.rint(score * precision) / precision,
        }
        return (
            self._walk(vectors_df, _sum_path_lengths).withColumns(scores).drop("_walk")
        )

    def explain(self, vectors_df: DataFrame) -> DataFrame:
        """Add ``contributions``: how much each feature's splits reduce the mean path length."""
        means = F.transform(
            "_walk.totals", lambda total: total / F.col("_walk.n_trees")
        )
        return (
            self._walk(vectors_df, _sum_feature_contributions)
            .withColumn("contributions", means)
            .drop("_walk")
        )

    def _walk(self, vectors_df: DataFrame, metric: PathMetric) -> DataFrame:
        """Add ``_walk`` with the metric summed over all trees, or null for rows with no forest."""
        result_df = vectors_df.withColumn(
            "_walk", self._walk_part(self._first_part, metric)
        )
        for shard_index in range(1, self._n_parts):
            # Materialize the partial sums so a task holds only one additional shard at a time.
            shard = self._broadcast_part(shard_index)
            acc = F.col("_walk")
            partial = self._walk_part(shard, metric)
            merged = F.struct(
                F.zip_with(acc["totals"], partial["totals"], lambda a, b: a + b).alias(
                    "totals"
                ),
                (acc["n_trees"] + partial["n_trees"]).alias("n_trees"),
                F.greatest(acc["sample_size"], partial["sample_size"]).alias(
                    "sample_size"
                ),
            )
            result_df = materialize(result_df.withColumn("_walk", merged))
            shard.destroy()
        return result_df.withColumn(
            "_walk", F.when(F.col("_walk.n_trees") > 0, F.col("_walk"))
        )

    def _walk_part(self, shard: Broadcast, metric: PathMetric) -> Column:
        def traverse_shard(forest_keys: pa.Array, vectors: pa.Array) -> pa.Array:
            fields, node_mask, tree_forest_keys, tree_sample_sizes = shard.value
            layout = trees.TreeLayout(*fields)
            points = trees.to_feature_matrix(vectors)
            row_forest_keys = forest_keys.to_numpy()
            totals = metric(layout, node_mask, points, layout.roots[:0])
            n_trees, sample_size = np.zeros((2, len(points)), np.int64)
            for forest_key in np.intersect1d(row_forest_keys, tree_forest_keys):
                row_mask = row_forest_keys == forest_key
                tree_mask = tree_forest_keys == forest_key
                totals[row_mask] = metric(
                    layout, node_mask, points[row_mask], layout.roots[tree_mask]
                )
                n_trees[row_mask] = node_mask[layout.roots[tree_mask]].sum()
                sample_size[row_mask] = tree_sample_sizes[tree_mask][0]
            offsets = np.arange(len(points) + 1) * totals.shape[1]
            arrays = [
                pa.ListArray.from_arrays(offsets, totals.ravel()),
                n_trees,
                sample_size,
            ]
            return pa.StructArray.from_arrays(
                arrays, ["totals", "n_trees", "sample_size"]
            )

        return_type = "totals array<double>, n_trees long, sample_size long"
        return F.arrow_udf(traverse_shard, return_type)(self._forest, "features")

    @cached_property
    def _first_part(self) -> Broadcast:
        return self._broadcast_part(0)

    def _broadcast_part(self, shard_index: int) -> Broadcast:
        """Broadcast a shard as arrays: layout, node mask, per-tree forest key and sample size."""
        depth = F.col("depth")
        subtree_depth = self._subtree_depth
        subtree_id = F.call_function(
            "shiftright", F.col("node_id"), F.greatest(depth - subtree_depth, F.lit(0))
        )
        in_shard = (
            F.pmod(F.xxhash64(self._forest, "tree_id", subtree_id), self._n_parts)
            == shard_index
        )
        is_traversable = in_shard | (depth < subtree_depth)
        feature = F.coalesce(
            F.when(is_traversable, F.col("feature_index")), F.lit(trees.NO_FEATURE)
        )
        sort_keys = self._forest.alias("forest"), "tree_id", "node_id"
        table = (
            self._nodes.where(
                in_shard | (depth <= subtree_depth) if subtree_depth else in_shard
            )
            .select(*sort_keys, "node_size", feature, "cut", in_shard)
            .toArrow()
            .sort_by([(name, "ascending") for name in ("forest", "tree_id", "node_id")])
        )
        forest_keys, _, node_ids, sizes, features, split_values, node_mask = (
            c.to_numpy() for c in table.columns
        )
        tree_ids = np.cumsum(node_ids == trees.ROOT)
        layout = trees.build_tree_layout(
            trees.TreeNodes(tree_ids, node_ids, sizes, features, split_values)
        )
        shard = tuple(layout), node_mask, forest_keys[layout.roots], sizes[layout.roots]
        return self._nodes.sparkSession.sparkContext.broadcast(shard)


def _sum_path_lengths(
    routes: trees.TreeLayout, counts: np.ndarray, points: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    masked_layout = routes._replace(path_length=routes.path_length * counts)
    return trees.path_lengths(masked_layout, points, roots).sum(axis=1, keepdims=True)


def _sum_feature_contributions(
    routes: trees.TreeLayout, counts: np.ndarray, points: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Attribute the path length reduction at each split to its feature, and sum per point."""
    contributions = np.zeros(points.shape)
    n_chunks = 1 + len(points) * len(roots) // trees.WALKS_PER_RUN
    for chunk in np.array_split(np.arange(len(points)), n_chunks):
        row_indices, node = np.broadcast_arrays(chunk[:, None], roots)
        for _ in range(routes.height):
            feature = routes.feature[node]
            child = routes.right_child[node] - (
                points[row_indices, feature] < routes.cut[node]
            )
            reduction = (routes.path_length[node] - routes.path_length[child]) * counts[
                node
            ]
            np.add.at(contributions, (row_indices, feature), reduction)
            node = child
    return contributions


def _expected_path_length(size: Column) -> Column:
    """Return ``trees.expected_path_length`` as a Spark expression."""
    approximation = 2 * (F.log(size - 1) + trees.EULER_GAMMA - (size - 1) / size)
    return F.when(size > 2, approximation).otherwise(size - 1)
