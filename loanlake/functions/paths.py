"""Helpers for parsing object paths, which encode feed dates, report names and routing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
)

from loanlake.functions.expressions import ColumnOrName, column, case_when

_RESOURCE_NAME_PATTERN = r"(?s)\Aprojects/_/buckets/([^/]+)/objects/(.*)"


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a capture group of the first match, or null (not an empty string) if none matches."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def find_first_substring(text: ColumnOrName, candidates: Iterable[str]) -> Column:
    """Return the first entry in ``candidates`` that is a substring of ``text``."""
    text = column(text)
    return case_when((text.contains(candidate), candidate) for candidate in candidates)


def file_name(path: ColumnOrName = "file_path") -> Column:
    """Return the path segment after the last slash."""
    return substring_index(path, "/", -1)


def directory(path: ColumnOrName = "file_path") -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def parent_name(path: ColumnOrName = "file_path") -> Column:
    """Return the name of the parent directory."""
    return file_name(directory(path))


def resource_bucket(resource_name: ColumnOrName) -> Column:
    """Return the bucket of a storage notification resource, or null if it is not an object."""
    return regexp_extract_or_null(resource_name, _RESOURCE_NAME_PATTERN, 1)


def extract_object_path(resource_name: ColumnOrName) -> Column:
    """Return the object path of a storage notification resource, or null if it is not an object."""
    return regexp_extract_or_null(resource_name, _RESOURCE_NAME_PATTERN, 2)
