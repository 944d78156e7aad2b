"""Map-side profiling of batches fully contained in one Arrow chunk, to avoid shuffling their rows.

Spark cannot tell that a group is complete before the shuffle, so it shuffles every distinct value.
The statistics here match those of ``operators.profiling``, which handles all remaining rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from batchguard.functions.trigrams import peculiarity_scorer

PROFILE_COLUMN = "_profile"
DISTINCT_STATISTIC = "approx_distinct_count"

# Larger values may overflow when squared, so batches containing them fall back to Spark.
MAX_MAGNITUDE = 1e150


def profile_complete_batches(
    batch_size: int,
    features: Sequence[tuple[str, str]],
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each complete batch into one row with only ``batch_id`` and ``PROFILE_COLUMN`` set.

    ``features`` lists (column, statistic) pairs for double or string columns. Chunks must hold the
    batch id followed by these columns, which are matched by position rather than by name.
    """
    scorers = {
        name: peculiarity_scorer()
        for name, statistic in features
        if statistic == "pcidx"
    }
    for raw_chunk in chunks:
        chunk = raw_chunk.rename_columns(["batch_id", *dict(features)])
        row_idx = _complete_batch_indices(chunk, batch_size)
        remaining_rows = chunk.take(np.delete(np.arange(len(chunk)), row_idx.ravel()))
        yield remaining_rows.append_column(
            PROFILE_COLUMN, pa.nulls(len(remaining_rows), pa.list_(pa.float64()))
        )
        if not row_idx.size:
            continue
        stats = _numeric_statistics(chunk, row_idx)
        for name, scorer in scorers.items():
            stats[name] = _text_statistics(chunk[name], row_idx, scorer)
        vectors = np.column_stack(
            [stats[name][statistic] for name, statistic in features]
        )
        null_columns = (
            pa.nulls(len(vectors), column.type) for column in chunk.columns[1:]
        )
        profile_rows = pa.record_batch(
            [chunk["batch_id"].take(row_idx[0]), *null_columns], schema=chunk.schema
        )
        yield profile_rows.append_column(
            PROFILE_COLUMN, pa.array(list(vectors), from_pandas=True)
        )


def _complete_batch_indices(chunk: pa.RecordBatch, batch_size: int) -> np.ndarray:
    """Return a matrix of row indices with one column per complete batch, preserving row order."""
    is_valid = chunk["batch_id"].is_valid().to_numpy(zero_copy_only=False)
    for values in _extract_numeric_columns(chunk).values():
        is_valid &= ~(np.abs(values) > MAX_MAGNITUDE)
    row_idx = np.flatnonzero(is_valid)
    batch_ids = chunk["batch_id"].take(row_idx).to_numpy()
    _, sizes = np.unique(batch_ids, return_counts=True)
    sorted_idx = row_idx[np.argsort(batch_ids, kind="stable")]
    return sorted_idx[np.repeat(sizes == batch_size, sizes)].reshape(-1, batch_size).T


def _extract_numeric_columns(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return the numeric data columns as NumPy arrays, with nulls converted to NaN."""
    names = (field.name for field in chunk.schema if field.type == pa.float64())
    return {name: chunk[name].to_numpy(zero_copy_only=False) for name in names}


def _numeric_statistics(chunk: pa.RecordBatch, row_idx: np.ndarray) -> dict[str, dict]:
    numeric_columns = _extract_numeric_columns(chunk)
    if not numeric_columns:
        return {}
    # Adding zero normalizes -0.0 to 0.0.
    values = np.column_stack(list(numeric_columns.values()))[row_idx] + 0.0
    min_values = np.fmin.reduce(values)
    max_values = np.fmax.reduce(values)
    mean, stddev = _mean_and_stddev(values)
    stats = _completeness_and_distinct_ratios(values) | {
        "max": max_values,
        "mean": np.where(min_values == max_values, min_values, mean),
        "min": min_values,
        "stddev": stddev,
    }
    return {
        name: {statistic: matrix[:, col_idx] for statistic, matrix in stats.items()}
        for col_idx, name in enumerate(numeric_columns)
    }


def _text_statistics(
    texts: pa.Array, row_idx: np.ndarray, scorer: Callable[[pa.Array], pa.Array]
) -> dict[str, np.ndarray]:
    codes = texts.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    scores = scorer(texts).to_numpy(zero_copy_only=False)
    return _completeness_and_distinct_ratios(codes[row_idx]) | {
        "pcidx": np.fmax.reduce(scores[row_idx])
    }


def _completeness_and_distinct_ratios(values: np.ndarray) -> dict[str, np.ndarray]:
    """Return the non-null ratio and the distinct-value ratio of each batch."""
    sorted_values = np.sort(values, axis=0)
    is_present = ~np.isnan(sorted_values)
    is_first_occurrence = is_present & (
        np.diff(sorted_values, axis=0, prepend=np.nan) != 0
    )
    return {
        "completeness": is_present.mean(axis=0),
        DISTINCT_STATISTIC: is_first_occurrence.mean(axis=0),
    }


def _mean_and_stddev(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute mean and sample stddev row by row (Welford's algorithm) to match Spark's rounding."""
    count, total, mean, m2 = np.zeros((4, *values.shape[1:]))
    for row, is_present in zip(np.nan_to_num(values), ~np.isnan(values)):
        count += is_present
        total += row
        delta = (row - mean) * is_present
        delta_n = delta / np.maximum(count, 1)
        mean += delta_n
        m2 += delta * (delta - delta_n)
    variance = m2 / np.where(count > 1, count - 1, np.nan)
    return total / np.where(count > 0, count, np.nan), np.sqrt(variance)
