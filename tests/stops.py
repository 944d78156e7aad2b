"""Fault injection helpers that interrupt a job just before or after a table write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from batchguard.sources.incremental import IncrementalTable


@contextmanager
def fail_before_write(table_name: str) -> Iterator[None]:
    """Raise ``InterruptedError`` instead of writing a load to ``table_name``."""
    with _inject_write_failure(table_name, after_writing=False):
        yield


@contextmanager
def fail_after_write(table_name: str) -> Iterator[None]:
    """Raise ``InterruptedError`` immediately after writing a load to ``table_name``."""
    with _inject_write_failure(table_name, after_writing=True):
        yield


@contextmanager
def _inject_write_failure(table_name: str, after_writing: bool) -> Iterator[None]:
    original_write = IncrementalTable.write

    def failing_write(table, df, load):
        is_target = table.path.endswith(f"/{table_name}")
        if after_writing or not is_target:
            original_write(table, df, load)
        if is_target:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(IncrementalTable, "write", failing_write)
        yield
