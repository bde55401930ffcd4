"""Helpers for null-safe semi and anti joins, count-based broadcast hints and skewed joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from loanlake.functions.expressions import quoted

# This many ids or names, plus their associated columns, take at most about 100 MB.
MAX_BROADCAST_ITEMS = 500_000


def broadcast_if_small(lookup_df: DataFrame, item_count: int) -> DataFrame:
    """Add a broadcast hint to ``lookup_df`` if ``item_count`` is within the broadcast threshold.

    Spark's own estimates do not account for checkpoint size or filter selectivity.
    """
    return broadcast(lookup_df) if item_count <= MAX_BROADCAST_ITEMS else lookup_df


def prepare_for_skew_join(summary: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to rows whose join key may be skewed.

    AQE splits a skewed join only if both sides read directly from the join's own shuffle.
    An aggregate is already partitioned by the key and would skip that shuffle unless rebalanced.
    """
    return summary.hint("rebalance")


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows whose join key is in ``right``, treating nulls as equal."""
    return _null_safe_filter_join(left, right, key, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows whose join key is not in ``right``, treating nulls as equal."""
    return _null_safe_filter_join(left, right, key, "left_anti")


def _null_safe_filter_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keys_df = right.selectExpr(
        *(f"{quoted(name)} AS _known_{i}" for i, name in enumerate(key))
    )
    join_condition = " AND ".join(
        f"{quoted(name)} <=> _known_{i}" for i, name in enumerate(key)
    )
    return left.join(keys_df.distinct(), expr(join_condition), how)
