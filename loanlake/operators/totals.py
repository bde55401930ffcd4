"""Grand total rows and per-group totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loanlake.functions.expressions import quoted


def with_total_row(
    df: DataFrame, label_cols: Sequence[str], total_label: str
) -> DataFrame:
    """Append a total row summing all columns except ``label_cols``, even if ``df`` is empty.

    Its first label is ``total_label``. ``is_total`` distinguishes it from rows with the same label.
    """
    sum_exprs = [
        f"CAST(coalesce(sum({quoted(field.name)}), 0) AS {field.dataType.simpleString()})"
        f" AS {quoted(field.name)}"
        for field in df.schema
        if field.name not in label_cols
    ]
    total_df = df.selectExpr(*sum_exprs, "true AS is_total").withColumn(
        label_cols[0], lit(total_label)
    )
    return df.selectExpr(
        *label_cols, "false AS is_total", f"* EXCEPT ({', '.join(label_cols)})"
    ).unionByName(total_df, allowMissingColumns=True)


def with_group_total(
    df: DataFrame, key: str, amount_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``amount_col`` per ``key`` using a join, for groups too large for a window."""
    return df.join(df.groupBy(key).agg(F.sum(amount_col).alias(output_col)), key)
