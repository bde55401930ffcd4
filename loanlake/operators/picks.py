"""Top-N selection that avoids sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a one-based row number in ``rank_col`` if given.

    Spark also applies the ``row_number`` limit before the shuffle, so even a hot key shuffles
    at most ``n`` rows from each task.
    """
    col_name = rank_col or "_place"
    ranked_df = df.withColumn(
        col_name, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{col_name} <= {n}").drop("_place")


def collect_top_values(df: DataFrame, col_name: str, n: int) -> list:
    """Collect a column's ``n`` largest distinct values, descending and padded with ``None``."""
    top_rows = (
        df.select(col_name)
        .dropna()
        .distinct()
        .orderBy(desc(col_name))
        .limit(n)
        .collect()
    )
    return [row[0] for row in top_rows] + [None] * (n - len(top_rows))
