"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sorted_records(data: DataFrame | pa.Table, *order_by: str) -> list[dict]:
    """Return the rows as dictionaries, sorted by the ``order_by`` columns."""
    table = _to_arrow(data)
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def as_matrix(df: DataFrame, order_by: str, columns: list[str]) -> np.ndarray:
    """Return ``columns`` as a NumPy array sorted by ``order_by``, filling nulls with 0."""
    return np.array(
        [[row[name] or 0.0 for name in columns] for row in sorted_records(df, order_by)]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match. Non-float, non-list columns must form a unique key."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert len(actual) == len(expected)
    inexact_type_checks = (pa.types.is_floating, pa.types.is_list)
    keys = [
        field.name
        for field in actual.schema
        if not any(check(field.type) for check in inexact_type_checks)
    ]
    for actual_row, expected_row in zip(
        sorted_records(actual, *keys), sorted_records(expected, *keys)
    ):
        mismatches = [
            name
            for name in actual_row
            if not is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatches, f"{mismatches} differ: {actual_row} != {expected_row}"


def is_close(found: object, wanted: object, tolerance: float = 1e-9) -> bool:
    """Return whether two values match within floating-point tolerance, treating NaNs as equal."""
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(
            found, wanted, rel_tol=tolerance, abs_tol=tolerance
        )
    return found == wanted


def assert_proportion_close(successes: int, trials: int, probability: float) -> None:
    """Assert that a binomial count is within five standard errors of its expected value."""
    assert abs(successes - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data
