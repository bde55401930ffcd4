"""Data quality checks. A failing file gets a rejection reason and never blocks other files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def flag_rejected_rows(df: DataFrame, **checks: str) -> DataFrame:
    """Set ``reason`` to the name of the first SQL condition in ``checks`` that is true.

    A reason set by an earlier check is preserved. Rows that pass have a null reason.
    """
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    existing_reason = "reason" if "reason" in df.columns else "NULL"
    return df.withColumn(
        "reason", expr(f"coalesce({existing_reason}, CASE {cases} END)")
    )


def filter_accepted_rows(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NULL")


def rejected(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NOT NULL")
