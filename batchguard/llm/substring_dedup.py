"""Deduplicate passages across a corpus using content-defined chunking.

Chunk boundaries are the local maxima of a rolling gear hash over each text's bytes. A boundary
depends only on the few dozen surrounding bytes, so a passage is chunked the same way wherever it
appears, and an insertion affects only nearby chunks.

Chunking alone misses some duplicates: short-period text has no boundaries, and a passage of short
words may span too few. Sliding windows are compared as a fallback in those regions only.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchguard.llm.documents import document_key
from batchguard.llm.text_arrays import (
    Ragged,
    characters,
    map_texts,
    mix64,
    sanitize_utf8,
    utf8_bytes,
)
from batchguard.operators.joins import materialize_lookup_table
from batchguard.runtime import materialize_as_table

# The 16-bit hash shifts one bit per byte, so it depends only on the last 16 bytes.
GEAR_WINDOW = 16
_GEAR = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)
# Duplicates of this many words are always detected, regardless of character or boundary count.
PASSAGE_WORDS = 50
# A long chunk produces one window per character, so windows are merged in batches.
_WINDOW_BATCH_SIZE = 2**16
# Prevents a window's digest from colliding with that of a chunk with the same bytes.
_WINDOW_SEED = 1
# Maximum distance each end of a removed span moves inward to avoid splitting a word.
_MAX_WORD_LENGTH = 24
_SPACE = re.compile(r"\s")
_MAX_RANK = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame, min_chars: int = 140, radius: int = 16
) -> DataFrame:
    """Remove every run of previously seen chunks that spans at least ``min_chars`` characters.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text. Rows with the
    same ID are not deduplicated against each other. Chunks average about ``2 * radius`` bytes, and
    roughly one chunk at each end of a duplicate passage goes undetected.

    Duplicates of ``PASSAGE_WORDS`` whitespace-separated words are detected even without such a
    run, as are duplicates of ``min_chars`` characters within a region with no chunk boundaries.
    The defaults preserve short shared lines.

    Returns each row's ``doc_id``, remaining ``text`` (empty for null), ``removed_spans``
    (end-exclusive character offsets), ``n_removed_chars`` and ``n_shared_chars``. The last counts
    characters in passages shared with other rows, including the retained occurrence. The first
    occurrence of periodic text keeps its prefix; a single word is never a duplicate of itself.
    """
    if min_chars < 1 or radius < 4:
        raise ValueError("min_chars must be positive and radius at least 4")
    passages_df = materialize_lookup_table(
        _find_repeated_passages(
            _explode_chunks_and_windows(docs, min_chars, radius), min_chars
        )
    )
    joined_df = docs.select(document_key(), "doc_id", "text").join(
        passages_df, "doc_key", "left"
    )
    schema = "text string, removed_spans array<struct<start: int, end: int>>, n_removed_chars long"
    deduplicated = F.arrow_udf(_remove_spans, schema)(
        sanitize_utf8("text"), "removable"
    )
    n_shared = F.coalesce("n_shared_chars", F.lit(0)).alias("n_shared_chars")
    return joined_df.withColumn("cut", deduplicated).select("doc_id", "cut.*", n_shared)


def chunk_bounds(content: Ragged, radius: int) -> np.ndarray:
    """Return the byte offset of each chunk in a batch of UTF-8 texts, plus the final end offset."""
    hashes = _GEAR[content.values]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    rolling_max, width = hashes, 1
    while width < radius:
        shift = min(width, radius - width)
        rolling_max = np.maximum(rolling_max[:-shift], rolling_max[shift:])
        width = width + shift
    neighbour_max = np.maximum(rolling_max[: -radius - 1], rolling_max[radius + 1 :])
    peaks = np.flatnonzero(hashes[radius:-radius] > neighbour_max) + radius
    # Drop peaks near either end of a text, since they depend on adjacent texts in the batch.
    next_row = np.searchsorted(content.offsets, peaks, "right")
    from_start = peaks - content.offsets[next_row - 1]
    to_end = content.offsets[next_row] - peaks
    cut_points = peaks[(from_start >= radius + GEAR_WINDOW) & (to_end > radius)]
    for _ in range(3):
        cut_points += _is_continuation_byte(content.values[cut_points])
    bounds = np.sort(np.concatenate([content.offsets, cut_points]))
    return bounds[np.diff(bounds, prepend=-1) > 0]


def _explode_chunks_and_windows(
    docs: DataFrame, min_chars: int, radius: int
) -> DataFrame:
    """Return one row per chunk or window with its digest, span and within-text duplicate flag."""

    def compute_fingerprints(texts: pa.Array) -> dict:
        content = utf8_bytes(texts)
        bounds = chunk_bounds(content, radius)
        data = content.values.tobytes()
        edges = bounds.tolist()
        digests = [
            xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(edges, edges[1:])
        ]
        chunks = Ragged(
            np.array(digests, np.uint64), np.searchsorted(bounds, content.offsets)
        )
        continuation_offsets = np.flatnonzero(_is_continuation_byte(content.values))
        char_bounds = bounds - np.searchsorted(continuation_offsets, bounds)
        row_ids = chunks.owners
        is_dup = np.ones(len(digests), bool)
        is_dup[
            np.unique(
                mix64(chunks.values) + row_ids.view(np.uint64), return_index=True
            )[1]
        ] = False
        chunk_cols = (
            row_ids,
            chunks.values.view(np.int64),
            char_bounds[:-1],
            char_bounds[1:],
            is_dup,
        )
        window_cols = _hash_windows(texts, char_bounds, min_chars, radius)
        row_ids, digests, starts, ends, is_dup = map(
            np.concatenate, zip(chunk_cols, window_cols)
        )
        columns = {
            "digest": digests,
            "start": (starts - char_bounds[chunks.offsets[row_ids]]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "again": is_dup,
            "is_window": np.arange(len(row_ids)) >= len(chunks.values),
        }
        order = np.argsort(row_ids, kind="stable")
        offsets = np.searchsorted(row_ids[order], np.arange(len(texts) + 1))
        return {
            name: Ragged(values[order], offsets).to_arrow()
            for name, values in columns.items()
        }

    schema = (
        "digest array<long>, start array<int>, length array<int>, again array<boolean>, "
        "is_window array<boolean>"
    )
    fingerprints_df = docs.select(
        document_key(), map_texts("text", compute_fingerprints, schema).alias("pieces")
    )
    materialized_df = materialize_as_table(
        fingerprints_df.select("doc_key", "pieces.*")
    )
    return materialized_df.select(
        "doc_key", F.inline(F.arrays_zip(*materialized_df.columns[1:]))
    )


def _hash_windows(
    texts: pa.Array, bounds: np.ndarray, min_chars: int, radius: int
) -> list[np.ndarray]:
    """Return the windows' row indices, digests, starts, ends and within-text duplicate flags.

    Positions are character offsets in the concatenated batch. Overlapping equal windows are merged.
    """
    chars = characters(texts, padding=0)
    batch_text = "".join(texts.to_pylist())
    is_space = Ragged(np.strings.isspace(chars.values), chars.offsets)
    run_bounds = np.append(np.flatnonzero(is_space.run_starts()), len(batch_text))
    words = np.flatnonzero(~is_space.values[run_bounds[:-1]])
    spans = _window_spans(
        run_bounds[words], run_bounds[words + 1], bounds, min_chars, radius
    )
    merged = []
    for batch in np.array_split(
        spans, spans.shape[1] // _WINDOW_BATCH_SIZE + 1, axis=1
    ):
        row_ids = np.searchsorted(chars.offsets, batch[0], "right") - 1
        is_within_text = batch[1] <= chars.offsets[row_ids + 1]
        starts, ends = batch[:, is_within_text]
        contents = (
            batch_text[a:b].encode() for a, b in zip(starts.tolist(), ends.tolist())
        )
        digests = np.array(
            [xxhash.xxh3_64_intdigest(c, _WINDOW_SEED) for c in contents], np.uint64
        )
        windows = (
            row_ids[is_within_text],
            digests.view(np.int64),
            starts,
            ends,
            ends - starts,
        )
        merged.append(_merge_equal_windows(np.stack(windows))[0])
    (row_ids, digests, starts, ends, widths), is_dup = _merge_equal_windows(
        np.hstack(merged)
    )
    # In a run of equal windows, everything after the first window's last word is a duplicate.
    tail_starts = run_bounds[np.searchsorted(run_bounds, starts + widths)]
    has_dup_tail = ~is_dup & (ends - tail_starts >= widths)
    full_cols = (row_ids, digests, starts, ends, is_dup)
    tail_cols = (row_ids, digests, tail_starts, ends, has_dup_tail)
    return [
        np.concatenate([full, tail[has_dup_tail]])
        for full, tail in zip(full_cols, tail_cols)
    ]


def _window_spans(
    word_starts: np.ndarray,
    word_ends: np.ndarray,
    bounds: np.ndarray,
    min_chars: int,
    radius: int,
) -> np.ndarray:
    """Return a 2 x N array of starts and ends for passages where chunking may miss duplicates."""
    ends = word_ends[PASSAGE_WORDS - 1 :]
    starts = word_starts[: len(ends)]
    # Only boundaries this far inside a passage are independent of the surrounding text.
    first = bounds.take(
        np.searchsorted(bounds, starts + radius + GEAR_WINDOW, "right"), mode="clip"
    )
    last = bounds.take(np.searchsorted(bounds, ends - radius) - 1, mode="clip")
    too_short = last - first < min_chars
    spans = [np.stack([starts[too_short], ends[too_short]])]
    for i in np.flatnonzero(np.diff(bounds) >= min_chars):
        spans.append(
            np.arange(bounds[i], bounds[i + 1] - min_chars + 1) + [[0], [min_chars]]
        )
    return np.hstack(spans)


def _merge_equal_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping equal windows within each text and flag later occurrences as duplicates."""
    windows = windows[:, np.lexsort(windows[2::-1])]
    row_ids, digests, starts, ends, _ = windows
    is_dup = (np.diff(row_ids, prepend=-1) == 0) & (digests == np.roll(digests, 1))
    is_run_start = ~is_dup | (starts > np.roll(ends, 1))
    ends[is_run_start] = ends[np.roll(is_run_start, -1)]
    return windows[:, is_run_start], is_dup[is_run_start]


def _find_repeated_passages(fingerprints_df: DataFrame, min_chars: int) -> DataFrame:
    rank = F.coalesce("doc_key.doc_id", F.lit(_MAX_RANK))
    counts = F.count("*").alias("n_uses"), F.count_if(~F.col("again")).alias("n_texts")
    stats_df = fingerprints_df.groupBy("digest").agg(
        F.min(rank).alias("first_rank"), *counts
    )
    # Materialize so Spark can split skewed join partitions when many texts share a chunk.
    duplicates_df = materialize_as_table(stats_df.where("n_uses > 1"))
    seen_before = F.col("again") | (rank > F.col("first_rank"))
    n_shared_chars = F.aggregate(
        _aggregate_passages(F.col("n_texts") > 1, min_chars),
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        fingerprints_df.join(duplicates_df, "digest")
        .groupBy("doc_key")
        .agg(
            _aggregate_passages(seen_before, min_chars).alias("removable"),
            n_shared_chars.alias("n_shared_chars"),
        )
        .where("n_shared_chars > 0 OR size(removable) > 0")
    )


def _aggregate_passages(condition: Column, min_chars: int) -> Column:
    """Merge a text's windows and long runs of chunks matching ``condition`` into disjoint spans."""
    window = _span(F.col("start"), F.col("start") + F.col("length"))
    spans = F.concat(
        _aggregate_long_runs(condition & ~F.col("is_window"), min_chars),
        F.collect_set(F.when(condition & F.col("is_window"), window)),
    )
    # With starts and ends sorted independently, a gap occurs where an end precedes the next start.
    ends = F.array_prepend(F.sort_array(spans["end"]), -1)
    gaps = F.filter(
        F.zip_with(ends, F.sort_array(spans["start"]), _span),
        lambda gap: gap["end"].isNull() | (gap["start"] < gap["end"]),
    )
    merged_spans = F.zip_with(F.array_prepend(gaps["end"], -1), gaps["start"], _span)
    return F.filter(merged_spans, lambda span: span["start"] < span["end"])


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _aggregate_long_runs(condition: Column, min_chars: int) -> Column:
    """Merge a text's adjacent chunks matching ``condition`` into runs of at least ``min_chars``."""
    starts = F.collect_set(F.when(condition, F.col("start")))
    ends = F.collect_set(F.when(condition, F.col("start") + F.col("length")))
    runs = F.zip_with(
        F.sort_array(F.array_except(starts, ends)),
        F.sort_array(F.array_except(ends, starts)),
        _span,
    )
    return F.filter(runs, lambda run: run["end"] - run["start"] >= min_chars)


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, passages in batches:
        cleaned_texts, removed_spans = [], []
        for scalar, runs in zip(texts, passages.to_pylist()):
            text = scalar.as_py()
            spans = [
                _snap_to_word_boundaries(text, run["start"], run["end"])
                for run in runs or ()
            ]
            bounds = [0, *(offset for span in spans for offset in span), len(text)]
            cleaned_texts.append(
                "".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
            removed_spans.append(spans)
        n_removed = pa.array(
            [sum(b - a for a, b in spans) for spans in removed_spans], pa.int64()
        )
        yield pa.StructArray.from_arrays(
            [
                pa.array(cleaned_texts, texts.type),
                pa.array(removed_spans, passages.type),
                n_removed,
            ],
            ["text", "removed_spans", "n_removed_chars"],
        )


def _snap_to_word_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    """Shrink a span so that it starts and ends just after whitespace, if any is nearby."""
    max_shift = min(_MAX_WORD_LENGTH, (end - start) // 2)
    if start and (match := _SPACE.search(text, start - 1, start + max_shift)):
        start = match.end()
    if end < len(text):
        end = max(
            (m.end() for m in _SPACE.finditer(text, end - max_shift, end)), default=end
        )
    return start, end


def _is_continuation_byte(content: np.ndarray) -> np.ndarray:
    return content & 0xC0 == 0x80
