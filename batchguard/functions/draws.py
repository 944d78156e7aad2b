"""Deterministic pseudorandom values derived by hashing keys.

Unlike ``rand(seed)``, they do not depend on partitioning, row order or task retries, so a
recomputed row gets the same value. Each random decision includes its own label among its keys.
"""

import math
from collections.abc import Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

Key = Column | str | int

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_STEP = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def keyed_hash(*keys: Key) -> Column:
    """Return a 64-bit hash of columns and constants. Strings are literals, not column names."""
    return F.xxhash64(
        *(F.lit(k).cast("long") if isinstance(k, int) else F.lit(k) for k in keys)
    )


def uniform(*keys: Key) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(keyed_hash(*keys), 12) + 0.5) / float(2**52)


def uniform_index(count: Column | int, *keys: Key) -> Column:
    """Sample an integer uniformly from ``0 .. count - 1``; return null if ``count`` is zero."""
    return F.try_mod(F.shiftrightunsigned(keyed_hash(*keys), 1), F.lit(count))


def uniform_choice(options: Sequence[int], *keys: Key) -> Column:
    """Sample uniformly from a short sequence of integers."""
    return F.get(F.lit(list(options)), uniform_index(len(options), *keys).cast("int"))


def standard_normal(*keys: Key) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(F.log(uniform(*keys, "radius")) * -2.0)
    return radius * F.cos(uniform(*keys, "angle") * math.tau)


def extend_hash(hashes: ArrayLike, keys: ArrayLike) -> np.ndarray:
    """Mix an additional integer key into each hash within a task, using NumPy broadcasting."""
    hashes, keys = (
        np.atleast_1d(np.asarray(a, np.int64)).view(np.uint64) for a in (hashes, keys)
    )
    mixed = hashes + (keys + 1) * SPLITMIX_STEP
    mixed = (mixed ^ (mixed >> 30)) * SPLITMIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return (mixed ^ (mixed >> 31)).view(np.int64)


def to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map the output of ``extend_hash`` to uniform values in the open interval (0, 1)."""
    return ((hashes.view(np.uint64) >> 12) + 0.5) / 2**52


def hash_trees(seed: int, num_trees: int) -> np.ndarray:
    """Return one hash per tree. Two rules make a forest reproducible wherever it is trained:

    A tree samples the rows with the lowest ``extend_hash(tree hash, slot)``. Its splits are seeded
    by the XOR of its hash and the ``hash_members`` of that sample.
    """
    return extend_hash(extend_hash(0, seed), np.arange(num_trees))


def hash_members(ids: np.ndarray) -> np.ndarray:
    """Return the hash that each row contributes to the seed of any tree that samples it."""
    return extend_hash(0, ids)
