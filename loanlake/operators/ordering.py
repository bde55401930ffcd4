"""Distributed row numbering, ranking and lag/lead for groups too large for a single task.

A regular window sorts each window partition in one task. These operators split a group into
blocks, process the blocks in parallel, and combine the results using one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from loanlake.workspace import materialize

_BLOCK_ROWS = 4096


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number, ascending by ``order_by``. Ties get consecutive numbers."""
    # The tie-breaker lets the range partitioner split even a long run of identical sort keys.
    tie_broken_df = df.withColumn("_tie", monotonically_increasing_id())
    sorted_df = range_partition_and_sort(tie_broken_df, [*order_by, "_tie"]).drop(
        "_tie"
    )
    offsets_df = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("size"), F.min("_id").alias("first_id"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - size - first_id AS _shift"
        )
    )
    # The offsets are safe to broadcast: one row per range partition.
    return sorted_df.join(broadcast(offsets_df), "_range").selectExpr(
        f"_id + _shift AS {output_col}", "* EXCEPT (_range, _id, _shift)"
    )


def with_group_row_number(
    df: DataFrame, key: str, position_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each ``key``, ordered by ``position_col``.

    ``position_col`` must hold integers that are unique within a key. Gaps are allowed.
    """
    df = df.selectExpr("*", f"{position_col} DIV {_BLOCK_ROWS} AS _block")
    offset_expr = (
        f"sum(count) OVER (PARTITION BY {key} ORDER BY _block) - count AS _before"
    )
    offsets_df = (
        df.groupBy(key, "_block").count().selectExpr(key, "_block", offset_expr)
    )
    block_row_number = (
        f"row_number() OVER (PARTITION BY {key}, _block ORDER BY {position_col})"
    )
    return df.join(offsets_df, [key, "_block"]).selectExpr(
        "* EXCEPT (_block, _before)",
        f"CAST(_before + {block_row_number} - 1 AS int) AS {output_col}",
    )


def rank_descending(
    df: DataFrame, key: str, score_col: str, output_col: str
) -> DataFrame:
    """Rank rows per ``key`` by descending ``score_col`` like SQL ``rank``, using a histogram."""
    higher_count = (
        f"sum(count) OVER (PARTITION BY {key} ORDER BY {score_col} DESC) - count"
    )
    ranks_df = (
        df.groupBy(key, score_col)
        .count()
        .selectExpr(key, score_col, f"int({higher_count} + 1) AS {output_col}")
    )
    return df.join(ranks_df, [key, score_col]).select(*df.columns, output_col)


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort into similarly sized partitions, adding partition id ``_range`` and increasing ``_id``.

    Range boundaries are sampled, so the result is checkpointed to keep the partitions stable
    across downstream actions and task retries.
    """
    return materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )


def with_adjacent_value(
    sorted_df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    *,
    following: bool = False,
) -> DataFrame:
    """Add the lag of ``value`` within each group of ``keys``, or its lead if ``following`` is set.

    ``sorted_df`` must be the output of :func:`range_partition_and_sort`, optionally filtered, with
    ``keys`` as the leading sort columns. The result is null if the group has no such adjacent row.
    """
    offset_fn, boundary_agg = (lead, min_by) if following else (lag, max_by)
    key = struct(*keys)
    key_value = struct(key.alias("key"), value.alias("value"))
    boundaries_df = (
        sorted_df.groupBy("_range")
        .agg(boundary_agg(key_value, "_id").alias("_edge"))
        .withColumn("_edge", offset_fn("_edge").over(Window.orderBy("_range")))
    )
    adjacent = coalesce(
        offset_fn(key_value).over(Window.partitionBy("_range").orderBy("_id")), "_edge"
    )
    # The boundary rows are safe to broadcast: one row per range partition.
    return (
        sorted_df.join(broadcast(boundaries_df), "_range")
        .withColumn("_edge", adjacent)
        .withColumn(output_col, when(col("_edge.key") == key, col("_edge.value")))
        .drop("_edge")
    )
