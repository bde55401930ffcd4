"""Pre-release reconciliation of loan counts between production and its non-production copy."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import to_utc_instant
from loanlake.operators.columns import require_non_null, union_by_name
from loanlake.parallel import run_concurrently
from loanlake.plans.run import Run
from loanlake.sinks.tables import StoredTable
from loanlake.sources.tables import read_table
from loanlake.workspace import materialize

# Checks per table. Total checks map to a row filter; group checks map to a grouping column.
_TOTAL_CHECKS = {
    "deal_loans": {"deal_loan_count": "true"},
    "purchased_loans": {
        "purchased_loan_count": "true",
        "snapshot_loan_count": "in_snapshot",
    },
}
_GROUP_CHECKS = {
    "deal_loans": {"deal_status": "loan_state"},
    "purchased_loans": {
        "purchased_status": "loan_status",
        "servicer": "source_servicer",
    },
}

# History table schemas. All columns are required and must be non-null.
_TOTAL_HISTORY_SCHEMA = (
    "prod_loan_count bigint, np_loan_count bigint, updated_at timestamp"
)
_GROUP_HISTORY_SCHEMA = """group_label string, prod_loan_count bigint, np_loan_count bigint,
    difference bigint, updated_at timestamp"""

# Maps each column prefix to its environment name.
_ENVIRONMENTS = {"prod": "prod", "np": "nonprod"}


def count_loans_by_check(loans_df: DataFrame, checks: dict[str, str]) -> DataFrame:
    """Count distinct loans per check and environment. All checks share one shuffle on loan id."""
    flag_exprs = {
        f"{prefix}_{check}": f"any(env = '{env}' AND {predicate})"
        for check, predicate in checks.items()
        for prefix, env in _ENVIRONMENTS.items()
    }
    stack_args = ", ".join(f"'{check}', prod_{check}, np_{check}" for check in checks)
    return (
        loans_df.filter("loan_id IS NOT NULL")
        .groupBy("loan_id")
        .agg(*(F.expr(expr).alias(name) for name, expr in flag_exprs.items()))
        .selectExpr(*(f"count_if({name}) AS {name}" for name in flag_exprs))
        .selectExpr(
            f"stack({len(checks)}, {stack_args}) (check_name, prod_loan_count, np_loan_count)"
        )
    )


def count_loans_by_group(loans_df: DataFrame, checks: dict[str, str]) -> DataFrame:
    """Count distinct loans per check, group and environment; null where the group is absent."""
    stack_args = ", ".join(
        f"'{check}', {group_col}" for check, group_col in checks.items()
    )
    return (
        loans_df.filter(col("env").isin(*_ENVIRONMENTS.values()))
        .selectExpr(
            "*", f"stack({len(checks)}, {stack_args}) AS (check_name, group_label)"
        )
        .groupBy("check_name", "group_label", "loan_id")
        .agg(
            *(
                F.expr(f"any(env = '{env}') AS in_{prefix}")
                for prefix, env in _ENVIRONMENTS.items()
            )
        )
        .groupBy("check_name", "group_label")
        .agg(
            *(
                F.expr(
                    f"sum(if(in_{prefix}, int(loan_id IS NOT NULL), NULL)) AS {prefix}_loan_count"
                )
                for prefix in _ENVIRONMENTS
            )
        )
    )


def _count_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(
        count_loans_by_group(read_table(spark, data_dir, table), checks)
        for table, checks in _GROUP_CHECKS.items()
    )


def _append_history(
    run: Run, rows: DataFrame, checks: Iterable[dict], schema: str
) -> None:
    """Append ``rows`` to each check's history table, creating it with ``schema`` if missing.

    The write is idempotent: repeating an identical run appends nothing.
    """
    timestamped_df = rows.withColumn("updated_at", to_utc_instant(run.time))

    def append_check(check: str) -> None:
        history_table = StoredTable(run.spark, f"{run.output}/reconciliation/{check}")
        check_df = require_non_null(
            timestamped_df.filter(f"check_name = '{check}'"), schema
        )
        history_table.append_missing(check_df, check_df.columns)

    run_concurrently(
        run.spark,
        (
            partial(append_check, check)
            for table_checks in checks
            for check in table_checks
        ),
    )


def env_reconcile_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Compare distinct loan counts between prod and non-prod, and record the results.

    A release proceeds only if non-prod, where it is already deployed, has roughly the same loans.
    Each check has a history table under ``reconciliation``.
    """
    run = Run.start(spark, data_dir, output, run_time)
    totals_df = materialize(
        union_by_name(
            count_loans_by_check(run.table(table), checks)
            for table, checks in _TOTAL_CHECKS.items()
        )
    )
    _append_history(run, totals_df, _TOTAL_CHECKS.values(), _TOTAL_HISTORY_SCHEMA)
    return totals_df


def env_reconcile_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Compare distinct loan counts by status and by servicer, matching the groups by label.

    The history tables require a label, so groups with a null label are quarantined.
    """
    run = Run.start(spark, data_dir, output, run_time)
    counts_df = _count_all_groups(spark, data_dir).fillna(0)
    groups_df = materialize(
        counts_df.selectExpr("*", "prod_loan_count - np_loan_count AS difference")
    )
    labelled_df = groups_df.filter("group_label IS NOT NULL")
    unlabelled_df = groups_df.filter("group_label IS NULL").withColumn(
        "updated_at", to_utc_instant(run.time)
    )
    quarantine = StoredTable(spark, f"{run.output}/quarantine/reconciliation")
    run_concurrently(
        spark,
        [
            partial(
                _append_history,
                run,
                labelled_df,
                _GROUP_CHECKS.values(),
                _GROUP_HISTORY_SCHEMA,
            ),
            partial(
                quarantine.append_missing, unlabelled_df, ["check_name", "updated_at"]
            ),
        ],
    )
    return groups_df


def env_reconcile_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the environments' sorted group counts by row position, and flag label mismatches.

    Legacy history tables were populated this way: one missing group misaligns all later rows.
    """
    stack_args = ", ".join(
        f"'{prefix}', {prefix}_loan_count" for prefix in _ENVIRONMENTS
    )
    row_number_expr = "row_number() OVER (PARTITION BY check_name, side ORDER BY group_label) AS line_no"
    pivot_exprs = [
        F.expr(f"max(if(side = '{prefix}', {source_col}, NULL)) AS {prefix}_{suffix}")
        for prefix in _ENVIRONMENTS
        for suffix, source_col in (("label", "group_label"), ("loan_count", "loans"))
    ]
    return (
        _count_all_groups(spark, data_dir)
        .selectExpr(
            "check_name", "group_label", f"stack(2, {stack_args}) AS (side, loans)"
        )
        .filter("loans IS NOT NULL")
        .selectExpr("*", row_number_expr)
        .groupBy("check_name", "line_no")
        .agg(*pivot_exprs, count("*").alias("sides"))
        .selectExpr(
            "* EXCEPT (sides)", "sides = 2 AND prod_label <=> np_label AS is_aligned"
        )
    )
