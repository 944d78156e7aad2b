"""Hashed word shingle sets and similarity join settings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchguard.llm.text_arrays import (
    Ragged,
    characters,
    hash_ngrams,
    hash_runs,
    lengths_to_offsets,
    iter_slices,
)


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold, target recall and per-task size limits for the join.

    ``recall`` is the minimum probability of finding a pair that is exactly at ``threshold`` and
    must share a bucket through all ``max_depth`` splits. Other matching pairs have higher recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    max_depth: int = 12
    bucket_sets: int = 1000
    block_sets: int = 1000
    block_shingles: int = 1_000_000
    seed: int = 1

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        sizes = self.bucket_sets, self.block_sets, self.block_shingles
        if min(self.shingle_words, self.max_depth, *sizes) < 1:
            raise ValueError("sizes and depths must be positive")


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are lowercased and split on whitespace. A text with fewer than ``width`` words produces
    one shingle, and a text with no words produces none.
    """
    parts = [_shingle_slice(part, width) for part in iter_slices(texts)]
    lengths = np.concatenate([part.lengths for part in parts])
    return Ragged(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )


def _shingle_slice(texts: pa.Array, width: int) -> Ragged:
    chars = characters(pc.utf8_lower(texts))
    words, _ = hash_runs(chars, ~np.strings.isspace(chars.values))
    first_complete = words.offsets[:-1] + np.minimum(words.lengths, width) - 1
    is_complete = np.arange(len(words.values)) >= np.repeat(
        first_complete, words.lengths
    )
    return hash_ngrams(words, width).where(is_complete).distinct()
