"""Train an isolation forest, producing the node table described in ``forest_scoring``.

The training history, each tree's sample and the forest itself need not fit on one machine.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchguard.functions import trees
from batchguard.functions.arithmetic import floor_fraction_of
from batchguard.functions.draws import extend_hash, hash_members, hash_trees, to_uniform
from batchguard.operators.joins import (
    broadcast_if_few_rows,
    materialize_lookup_table,
    with_group_size,
)
from batchguard.operators.ordering import number_rows
from batchguard.runtime import materialize_as_table, partition_for_work
from batchguard.settings import ForestSettings

# One task grows the whole subtree of a node up to this size. Larger nodes use distributed splits.
MAX_ROWS_PER_TASK = 200_000

NODE_COLUMNS = (
    "tree_id int, node_id long, node_size long, feature_index int, cut double"
)


def grow_forest(
    vectors_df: DataFrame,
    id_column: str,
    settings: ForestSettings,
    by: Sequence[str] = (),
    list_members: bool = False,
    slot_column: str | None = None,
) -> DataFrame:
    """Grow trees on the ``features`` vectors of each group with at least two rows.

    Rows need an integer ID that is unique within their group. It is also the sampling key, unless
    a ``slot_column`` with the same constraints is given. With ``list_members``, each leaf lists
    the IDs of its training rows in ``members``, which is intended for inspecting a forest.
    """
    sized_df, max_group_size = with_group_size(vectors_df, by, "n_history")
    candidates_df = _sample_candidates(
        sized_df, id_column, slot_column or id_column, settings, by
    )
    tree_keys = [*by, "tree_id"]
    in_sample = F.col("rank") < F.col("sample_size")
    combined_hash = F.col("tree_hash").bitwiseXOR(F.col("sample_hash"))
    max_sample_size = settings.sample_size(max_group_size)
    if max_sample_size <= MAX_ROWS_PER_TASK:
        tree_window = Window.partitionBy(*tree_keys)
        samples_df = (
            partition_for_work(
                candidates_df, *tree_keys, n_rows=max_sample_size * settings.num_trees
            )
            .withColumn("rank", F.row_number().over(tree_window.orderBy("draw")) - 1)
            .where(in_sample)
            .withColumn("sample_hash", F.bit_xor("member_hash").over(tree_window))
        )
        nodes_df = _grow_subtrees(
            samples_df.withColumn("tree_hash", combined_hash), by, list_members
        )
    else:
        ranked_df = number_rows(
            materialize_as_table(candidates_df), ["draw"], "rank", tree_keys
        )
        samples_df = materialize_as_table(ranked_df.where(in_sample))
        sample_hashes_df = samples_df.groupBy(*tree_keys).agg(
            F.bit_xor("member_hash").alias("sample_hash")
        )
        samples_df = samples_df.join(
            materialize_lookup_table(sample_hashes_df), tree_keys
        )
        nodes_df = _grow_by_levels(
            samples_df.withColumn("tree_hash", combined_hash), by, list_members
        )
    return nodes_df.withColumn("depth", F.length(F.bin("node_id")) - 1)


def _sample_candidates(
    vectors_df: DataFrame,
    id_column: str,
    slot_column: str,
    settings: ForestSettings,
    by: Sequence[str],
) -> DataFrame:
    """Slightly oversample candidate rows for each tree, keeping those with the lowest draws.

    The margin is ten standard deviations, so the probability of too few rows is below 1e-20.
    """
    tree_hashes = hash_trees(settings.seed, settings.num_trees)

    @F.arrow_udf(
        "array<struct<tree_id: int, tree_hash: long, draw: long, member_hash: long>>"
    )
    def draw_candidates(
        ids: pa.Array, sampling_keys: pa.Array, probabilities: pa.Array
    ) -> pa.Array:
        draws = extend_hash(tree_hashes, sampling_keys.to_numpy()[:, None])
        row_indices, tree_ids = np.nonzero(
            to_uniform(draws ^ -(2**63)) <= probabilities.to_numpy()[:, None]
        )
        fields = {
            "tree_id": tree_ids.astype(np.int32),
            "tree_hash": tree_hashes[tree_ids],
            "draw": draws[row_indices, tree_ids],
            "member_hash": hash_members(ids.to_numpy())[row_indices],
        }
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            row_indices.searchsorted(np.arange(len(ids) + 1)), entries
        )

    n_history = F.col("n_history")
    uncapped_size = F.greatest(
        floor_fraction_of(n_history, settings.sample_share), F.lit(2)
    )
    sample_size = F.least(uncapped_size, F.lit(settings.max_samples))
    probability = (sample_size + 10 * F.sqrt(sample_size) + 60) / n_history
    return vectors_df.where(n_history >= 2).select(
        *by,
        F.col(id_column).cast("long").alias("id"),
        "features",
        sample_size.alias("sample_size"),
        F.lit(trees.ROOT).cast("long").alias("node_id"),
        F.inline(draw_candidates(id_column, slot_column, probability)),
    )


def _grow_subtrees(
    samples_df: DataFrame, by: Sequence[str], list_members: bool
) -> DataFrame:
    """Group samples by their current node and grow one subtree per group."""

    def grow_subtree(samples: pa.Table) -> pa.Table:
        first_row = samples.slice(0, 1).to_pylist()[0]
        points = trees.to_feature_matrix(samples["features"])
        nodes = trees.grow(
            points,
            members=np.arange(len(samples)),
            sizes=np.array([len(samples)]),
            tree_hashes=np.array([first_row["tree_hash"]]),
            max_depths=trees.depth_limit(np.array([first_row["sample_size"]])),
            top_node=first_row["node_id"],
        )
        node_table = (
            samples.select([*by, "tree_id"])
            .take(np.zeros_like(nodes.node_id))
            .append_column("node_id", pa.array(nodes.node_id))
            .append_column("node_size", pa.array(nodes.size))
        )
        null_members = pa.nulls(len(node_table), pa.list_(pa.int64()))
        member_ids = (
            _leaf_members(nodes, points, samples["id"].to_numpy())
            if list_members
            else null_members
        )
        return _with_split_columns(node_table, nodes.feature, nodes.cut).append_column(
            "members", member_ids
        )

    schema = _schema(samples_df, by, f"{NODE_COLUMNS}, members array<long>")
    return samples_df.groupBy(*by, "tree_id", "node_id").applyInArrow(
        grow_subtree, schema
    )


def _grow_by_levels(
    samples_df: DataFrame, by: Sequence[str], list_members: bool
) -> DataFrame:
    """Split large nodes level by level, then grow each remaining subtree in a single task.

    Each level shuffles only the per-node feature bounds. Samples are routed to child nodes in one
    join and materialized, and the next level reads only those that moved.
    """
    node_keys = [*by, "tree_id", "node_id"]
    feature_values = [
        F.get("features", index) for index in range(len(samples_df.first()["features"]))
    ]
    lower_bounds = F.array(*map(F.min, feature_values)).alias("lows")
    upper_bounds = F.array(*map(F.max, feature_values)).alias("highs")
    schema = _schema(samples_df, by, NODE_COLUMNS)
    level_dfs = []
    subtree_sample_dfs = []
    leaf_sample_dfs = []
    while not samples_df.isEmpty():
        large_nodes_df = (
            samples_df.groupBy(*node_keys, "tree_hash", "sample_size")
            .agg(F.count("*").alias("node_size"), lower_bounds, upper_bounds)
            .where(F.col("node_size") > MAX_ROWS_PER_TASK)
        )
        level_dfs.append(
            materialize_as_table(
                large_nodes_df.mapInArrow(_draw_splits_from_bounds, schema)
            )
        )
        routed_df = materialize_as_table(
            _route_to_children(samples_df, level_dfs[-1], node_keys)
        )
        subtree_sample_dfs.append(routed_df.where(F.col("moved").isNull()))
        # A large node is a leaf if all its rows are identical or it is at the maximum depth.
        leaf_sample_dfs.append(routed_df.where(~F.col("moved")))
        samples_df = routed_df.where("moved")

    upper_nodes_df = reduce(DataFrame.unionByName, level_dfs)
    if list_members:
        member_ids = F.sort_array(F.collect_list("id")).alias("members")
        leaf_members_df = (
            reduce(DataFrame.unionByName, leaf_sample_dfs)
            .groupBy(*node_keys)
            .agg(member_ids)
        )
        upper_nodes_df = upper_nodes_df.join(leaf_members_df, node_keys, "left")
    subtrees_df = _grow_subtrees(
        reduce(DataFrame.unionByName, subtree_sample_dfs), by, list_members
    )
    return subtrees_df.unionByName(upper_nodes_df, allowMissingColumns=True)


def _route_to_children(
    samples_df: DataFrame, level_df: DataFrame, node_keys: list[str]
) -> DataFrame:
    """Route samples to child nodes. ``moved`` is null if their node is not in ``level_df``."""
    goes_right = F.get("features", "feature_index") >= F.col("cut")
    child_id = F.col("node_id") * 2 + goes_right.cast("long")
    has_moved = F.when(F.col("node_size").isNotNull(), child_id.isNotNull())
    return (
        samples_df.join(
            broadcast_if_few_rows(level_df, level_df.count()), node_keys, "left"
        )
        .withColumns({"node_id": F.coalesce(child_id, "node_id"), "moved": has_moved})
        .drop("node_size", "feature_index", "cut")
    )


def _draw_splits_from_bounds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sample splits from each node's feature bounds, which is equivalent to using all its rows."""
    for nodes in filter(len, batches):
        node_id = nodes["node_id"].to_numpy()
        bounds = np.hstack(
            [
                trees.to_feature_matrix(nodes["lows"]),
                trees.to_feature_matrix(nodes["highs"]),
            ]
        )
        feature, split_value = trees.sample_splits(
            points=bounds.reshape(2 * len(nodes), -1),
            members=np.arange(2 * len(nodes)),
            sizes=np.full(len(nodes), 2),
            node_hashes=extend_hash(nodes["tree_hash"].to_numpy(), node_id),
        )
        max_depth = trees.depth_limit(nodes["sample_size"].to_numpy())
        feature[node_id >> max_depth > 0] = trees.NO_FEATURE
        output_nodes = nodes.drop_columns(["tree_hash", "sample_size", "lows", "highs"])
        yield _with_split_columns(output_nodes, feature, split_value)


def _leaf_members(
    nodes: trees.TreeNodes, points: np.ndarray, ids: np.ndarray
) -> pa.Array:
    """Return the sorted sample IDs for each leaf of a subtree, and null for internal nodes."""
    is_internal = nodes.feature != trees.NO_FEATURE
    layout = trees.build_tree_layout(nodes)
    leaves = trees.find_leaves(layout, points, np.arange(len(ids)), layout.roots)
    offsets = np.append(0, np.where(is_internal, 0, nodes.size).cumsum())
    ids_by_leaf = ids[np.lexsort([ids, leaves])]
    return pa.ListArray.from_arrays(offsets, ids_by_leaf, mask=pa.array(is_internal))


def _with_split_columns[Rows: (pa.Table, pa.RecordBatch)](
    nodes: Rows, feature: np.ndarray, split_value: np.ndarray
) -> Rows:
    is_leaf = feature == trees.NO_FEATURE
    with_feature = nodes.append_column(
        "feature_index", pa.array(feature, pa.int32(), is_leaf)
    )
    return with_feature.append_column("cut", pa.array(split_value, mask=is_leaf))


def _schema(df: DataFrame, by: Sequence[str], ddl: str) -> StructType:
    return StructType([*(df.schema[name] for name in by), *StructType.fromDDL(ddl)])
