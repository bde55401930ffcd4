"""The feed registry: routing rules and freshness expectations, one row per feed.

Files are matched with a join, and rule patterns and formats are applied as column expressions, so
the registry can be any size. It is broadcast when small enough.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    expr,
    get,
    lit,
    regexp_extract_all,
    struct,
    when,
    year,
)

from loanlake.operators.joins import broadcast_if_small
from loanlake.operators.picks import top_n_per_key

_MATCHES_RULE = """contains(file_path, rule.marker)
    AND (rule.bucket_name IS NULL OR rule.bucket_name = bucket_name)
    AND forall(rule.keywords, word -> word IS NULL OR contains(lower(file_path), word))"""
_MATCHES_WATCH_PREFIX = (
    "bucket_name = rule.watch_bucket AND startswith(file_path, rule.watch_prefix)"
)


def load_rules(registry: DataFrame) -> DataFrame:
    """Pack the registry into a single ``rule`` struct column for joining to files."""
    cell_count = registry.count() * len(registry.columns)
    return broadcast_if_small(registry.select(struct("*").alias("rule")), cell_count)


def with_rule(files: DataFrame, rules: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per ``key``, with the first ``rule`` matching its bucket and path, or null."""
    return top_n_per_key(
        files.join(rules, expr(_MATCHES_RULE), "left"), key, [asc("rule.rule_no")]
    )


def with_watching_feeds(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per file and ``feed`` whose watched bucket and prefix match that file."""
    return files.join(rules, expr(_MATCHES_WATCH_PREFIX)).select(
        *files.columns, "rule.feed"
    )


def extract_rule_date(undated: date | None = None) -> Column:
    """Extract the date from ``file_path``, or use ``undated`` if ``rule`` has no date pattern."""
    parsed = call_function(
        "try_to_date", _extract_from_path("date_pattern"), col("rule.date_format")
    )
    has_no_pattern = expr("rule IS NOT NULL AND rule.date_pattern IS NULL")
    return when(has_no_pattern, lit(undated)).when(year(parsed) > 0, parsed)


def resolve_rule_folder() -> Column:
    """Return the ``rule``'s fixed folder, falling back to its pattern's match in ``file_path``."""
    return coalesce("rule.folder_name", _extract_from_path("folder_pattern"))


def format_rule_date(run_date: date) -> Column:
    """Format ``ingestion_date`` or the run date with ``rule.stamp_format``; null if it is unset."""
    day = when(col("rule.stamp_run_date"), lit(run_date)).otherwise(
        col("ingestion_date")
    )
    return call_function("date_format", day, col("rule.stamp_format"))


def _extract_from_path(pattern_field: str) -> Column:
    return get(regexp_extract_all("file_path", col("rule")[pattern_field], 1), 0)
