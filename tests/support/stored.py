"""Helpers for reading output as an external engine would and simulating mid-run crashes."""

from contextlib import contextmanager
from unittest import mock

import pyarrow.parquet as pq
import pytest


def data_files(directory):
    """Return the Parquet files under ``directory``, excluding hidden paths that readers skip."""
    files = directory.rglob("*.parquet")
    return {
        f
        for f in files
        if not any(p[0] in "._" for p in f.relative_to(directory).parts)
    }


def read_stored_rows(directory):
    """Read all rows under ``directory`` as dictionaries using PyArrow, bypassing loanlake."""
    tables = (pq.ParquetFile(file).read() for file in sorted(data_files(directory)))
    return [row for table in tables for row in table.to_pylist()]


def read_stored_values(directory, column):
    return sorted(row[column] for row in read_stored_rows(directory))


def list_child_names(directory):
    return sorted(
        child.name for child in directory.iterdir() if child.name[0] not in "._"
    )


@contextmanager
def stopped_after(owner, method):
    """Simulate a crash right after a call to ``method`` completes and assert the block raises."""
    original = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, method, call_then_raise):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
