"""Utilities for processing size-bounded Arrow text batches as character and word arrays."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2**18
SLICE_ROWS = 2**16
# Hashing uses many bytes of memory per character, so very long texts are hashed in word batches.
RUN_BATCH_SIZE = 2**14


class Ragged(NamedTuple):
    """Ragged array with one list per text: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray, dtype=None) -> np.ndarray:
        """Reduce an array aligned with ``self.values`` per text, returning 0 for empty lists."""
        non_empty = self.lengths > 0
        result = np.zeros(len(non_empty), dtype or values.dtype)
        result[non_empty] = ufunc.reduceat(
            values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def lag(self, steps: int) -> np.ndarray:
        """Return the values lagged by ``steps`` within each text, padded with 0."""
        lagged = np.roll(self.values, steps)
        for position in range(steps):
            lagged[self.offsets[:-1][self.lengths > position] + position] = 0
        return lagged

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted(self) -> "Ragged":
        values = self.values.copy()
        for start, end in zip(self.offsets, self.offsets[1:]):
            values[start:end].sort()
        return Ragged(values, self.offsets)

    def run_starts(self) -> np.ndarray:
        """Return a mask of values that start a text or differ from the previous value."""
        starts = self.values != np.roll(self.values, 1)
        starts[self.offsets[:-1][self.lengths > 0]] = True
        return starts

    def distinct(self) -> "Ragged":
        """Return the sorted distinct values of each text."""
        ordered = self.sorted()
        return ordered.where(ordered.run_starts())

    def to_arrow(self) -> pa.ListArray:
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], dict],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF and return a struct column matching ``schema_ddl``.

    ``func`` takes an array of texts and returns a dict with one array per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_slices(batch, slice_bytes):
                result = func(texts)
                arrays = [
                    pa.array(result[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
                pa.default_memory_pool().release_unused()
            release_memory()

    return process_batches(sanitize_utf8(text))


def release_memory() -> None:
    """Release unused memory to the OS so reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``, without splitting any text.

    A text larger than ``max_bytes`` gets its own slice.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield texts[start:end]
        start = end


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return Ragged(content, (bounds - bounds[0]).astype(np.int64))


def characters(texts: pa.Array, padding: int = 1) -> Ragged:
    """Return the characters of each text, with ``padding`` spaces added on both sides."""
    pad = " " * padding
    joined = pad + (2 * pad).join(texts.to_pylist()) + pad
    lengths = pc.utf8_length(texts).to_numpy() + 2 * padding
    return Ragged(
        np.frombuffer(joined.encode("utf-32-le"), "<U1"), lengths_to_offsets(lengths)
    )


def hash_runs(chars: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the 64-bit hash and length of each run of characters selected by ``mask``.

    ``mask`` must be false for padding characters.
    """
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    code_points = chars.values.view(np.uint32)[mask]
    offsets = lengths_to_offsets(lengths)
    hashes = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), RUN_BATCH_SIZE):
        bounds = offsets[first : first + RUN_BATCH_SIZE + 1]
        positions = np.arange(bounds[0], bounds[-1]) - np.repeat(
            bounds[:-1], np.diff(bounds)
        )
        terms = mix64(
            positions.view(np.uint64) << 32 | code_points[bounds[0] : bounds[-1]]
        )
        hashes[first : first + RUN_BATCH_SIZE] = np.add.reduceat(
            terms, bounds[:-1] - bounds[0]
        )
    return Ragged(hashes, np.searchsorted(starts, chars.offsets)), lengths


def hash_ngrams(words: Ragged, n: int) -> Ragged:
    """Hash the n-gram ending at each word, using up to ``n - 1`` preceding words."""
    hashes = words.values
    for steps in range(1, n):
        hashes = mix64(hashes) + words.lag(steps)
    return Ragged(hashes, words.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the 1-based index of each key in a sorted table, or 0 if the key is missing."""
    if not len(table):
        return np.zeros(len(keys), np.int64)
    indices = np.searchsorted(table, keys, "right")
    return np.where(table[indices - 1] == keys, indices, 0)
