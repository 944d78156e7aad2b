"""Build and traverse a bounded set of isolation trees within one task.

All trees are processed level by level as flat arrays. Random values are keyed by tree and node, so
a node's split does not depend on which task builds it or which other trees are built with it.

Trees use unscaled features. Min-max scaling is an affine transform that moves a uniformly sampled
split threshold along with the points, so scaling first would produce the same paths.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from batchguard.functions.draws import extend_hash, to_uniform
from batchguard.functions.features import CONSTANT_RANGE_TOLERANCE

EULER_GAMMA = 0.5772156649
SCORE_DECIMALS = 9
# Path lengths are quantized to multiples of this value so that their sum is order-independent.
PATH_UNIT = 2.0**-36
ROOT = 1
NO_FEATURE = -1

# Number of random candidate features per attempt, before a node falls back to scanning them all.
BLIND_ATTEMPTS = (1, 1, 1, 3, 12)

# Number of (point, tree) pairs traversed per chunk, sized to keep the working arrays in CPU cache.
WALKS_PER_RUN = 32_000


class TreeNodes(NamedTuple):
    """Tree nodes as parallel arrays. The children of node ``k`` are ``2k`` and ``2k + 1``."""

    tree: np.ndarray
    node_id: np.ndarray
    size: np.ndarray
    feature: np.ndarray
    cut: np.ndarray


class TreeLayout(NamedTuple):
    """Trees laid out for traversal: a left child precedes its sibling; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    right_child: np.ndarray
    path_length: np.ndarray
    height: int


def to_feature_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length feature vectors to a matrix with one row per point."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def depth_limit(sample_size: np.ndarray | int) -> np.ndarray:
    """Return ``ceil(log2(sample_size))``; points not isolated by this depth count as inliers."""
    return np.frexp(sample_size - 1)[1]


def expected_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``size`` points."""
    n = np.maximum(size, 3)
    return np.where(size > 2, 2 * (np.log(n - 1) + EULER_GAMMA - (n - 1) / n), size - 1)


def sample_splits(
    points: np.ndarray,
    members: np.ndarray,
    sizes: np.ndarray,
    node_hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a non-constant feature and a split threshold within its range for each node.

    ``members`` holds point indices grouped by node. Taking the first non-constant feature of a
    random sequence is a uniform choice that rarely has to scan all features. Values within
    ``CONSTANT_RANGE_TOLERANCE`` count as equal, and a node of equal points gets ``NO_FEATURE``.
    """
    n_features = points.shape[1]
    feature = np.full(len(sizes), NO_FEATURE)
    cut = np.full(len(sizes), np.nan)
    pending, n_tried = np.arange(len(sizes)), 0
    for n_candidates in (*BLIND_ATTEMPTS, None):
        if not len(pending):
            break
        hashes = extend_hash(
            node_hashes[pending, None], n_tried + np.arange(n_candidates or n_features)
        )
        candidates = hashes % n_features if n_candidates else hashes.argsort(axis=1)
        values = _gather(
            points, members[:, None] * n_features + candidates.repeat(sizes, axis=0)
        )
        offsets = sizes.cumsum() - sizes
        low = np.minimum.reduceat(values, offsets)
        high = np.maximum.reduceat(values, offsets)
        is_splittable = high - low > CONSTANT_RANGE_TOLERANCE
        has_split = is_splittable.any(axis=1)
        resolved = pending[has_split]
        first_valid = (has_split, is_splittable.argmax(axis=1)[has_split])
        low, high = low[first_valid], high[first_valid]
        sampled_cut = np.minimum(
            low + to_uniform(node_hashes[resolved]) * (high - low), high
        )
        feature[resolved], cut[resolved] = candidates[first_valid], np.where(
            sampled_cut > low, sampled_cut, high
        )
        members = members[~has_split.repeat(sizes)]
        pending = pending[~has_split]
        sizes = sizes[~has_split]
        n_tried = n_tried + hashes.shape[1]
    return feature, cut


def grow(
    points: np.ndarray,
    members: np.ndarray,
    sizes: np.ndarray,
    tree_hashes: np.ndarray,
    max_depths: np.ndarray,
    top_node: int = ROOT,
) -> TreeNodes:
    """Build each tree from ``top_node`` down and return the nodes sorted by tree and node id.

    ``members`` holds point indices grouped by tree, and ``sizes`` the number of points per tree.
    """
    tree = np.arange(len(sizes))
    node_id = np.full(len(sizes), top_node)
    levels = []
    while len(sizes):
        feature = np.full(len(sizes), NO_FEATURE)
        cut = np.full(len(sizes), np.nan)
        can_split = (sizes > 1) & (node_id >> max_depths[tree] == 0)
        node_hashes = extend_hash(tree_hashes[tree[can_split]], node_id[can_split])
        feature[can_split], cut[can_split] = sample_splits(
            points, members[can_split.repeat(sizes)], sizes[can_split], node_hashes
        )
        levels.append((tree, node_id, sizes, feature, cut))

        is_internal = feature != NO_FEATURE
        members = members[is_internal.repeat(sizes)]
        sizes = sizes[is_internal]
        values = _gather(
            points, members * points.shape[1] + feature[is_internal].repeat(sizes)
        )
        goes_left = values < cut[is_internal].repeat(sizes)
        n_left = np.add.reduceat(goes_left, sizes.cumsum() - sizes)
        members = np.concatenate(
            [members.compress(goes_left), members.compress(~goes_left)]
        )
        sizes = np.concatenate([n_left, sizes - n_left])
        tree = np.tile(tree[is_internal], 2)
        left_id = 2 * node_id[is_internal]
        node_id = np.concatenate([left_id, left_id + 1])
    nodes = TreeNodes(*map(np.concatenate, zip(*levels)))
    order = np.lexsort([nodes.node_id, nodes.tree])
    return TreeNodes(*(field[order] for field in nodes))


def build_tree_layout(nodes: TreeNodes) -> TreeLayout:
    """Link nodes sorted by tree and node id, which puts sibling pairs in their parents' order."""
    is_root = np.diff(nodes.tree, prepend=-1) != 0
    is_internal = nodes.feature != NO_FEATURE
    right_child = np.arange(len(is_internal))
    right_child[is_internal] = np.flatnonzero(~is_root)[1::2]
    depth = np.frexp(nodes.node_id)[1] - 1
    return TreeLayout(
        roots=np.flatnonzero(is_root),
        feature=np.where(is_internal, nodes.feature, 0).astype(np.intp),
        cut=np.where(is_internal, nodes.cut, -np.inf),
        right_child=right_child,
        path_length=depth
        + np.rint(expected_path_length(nodes.size) / PATH_UNIT) * PATH_UNIT,
        height=int(depth.max(initial=0)),
    )


def find_leaves(
    layout: TreeLayout, points: np.ndarray, row_idx: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    """Return the leaves the points at ``row_idx`` reach from ``node_idx``, with broadcasting."""
    offsets, node_idx = (
        array.copy()
        for array in np.broadcast_arrays(row_idx * points.shape[1], node_idx)
    )
    for _ in range(layout.height):
        values = _gather(points, offsets + _gather(layout.feature, node_idx))
        node_idx = _gather(layout.right_child, node_idx) - (
            values < _gather(layout.cut, node_idx)
        )
    return node_idx


def path_lengths(
    layout: TreeLayout, points: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Return a matrix of path lengths with one row per point and one column per root."""
    lengths = np.empty((len(points), len(roots)))
    for row_idx in np.array_split(
        np.arange(len(points)), 1 + lengths.size // WALKS_PER_RUN
    ):
        lengths[row_idx] = layout.path_length[
            find_leaves(layout, points, row_idx[:, None], roots)
        ]
    return lengths


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values by flat index, skipping the bounds check for speed. Indices must be valid."""
    return values.take(indices, mode="wrap")
