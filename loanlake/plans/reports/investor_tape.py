"""Investor loan tape reports, built from the reporting tool's saved exports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    coalesce,
    desc,
    expr,
    lit,
    replace,
    translate,
    when,
)

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.formats import currency, percent, reformat_date
from loanlake.functions.numbers import parse_plain_decimal
from loanlake.functions.paths import directory
from loanlake.operators.gates import filter_accepted_rows, flag_rejected_rows, rejected
from loanlake.operators.picks import top_n_per_key
from loanlake.plans.reports.report import first_sheet, publish_report
from loanlake.plans.run import Run
from loanlake.sources.csv_files import explode_csv_records, parse_csv_tables
from loanlake.sources.files import FILE_ORDER, get_current_files, join_to_files
from loanlake.sources.headers import (
    find_missing_columns,
    expand_cells_to_columns,
    align_columns,
    rename_columns,
)
from loanlake.workspace import materialize

_IS_TAPE = "startswith(file_path, 'saved-reports/investor_tape/')"
_VIEW_PREFIX = "Investor Tape "

# Tape headers mapped to output column names, in the order the investor expects.
_TAPE_COLUMNS = {
    "Loan Number": "loan_number",
    "Originator": "originator",
    "State": "state_code",
    "Zip Code": "zip_code",
    "Note Date": "note_date",
    "Current Maturity Date": "current_maturity_date",
    "UPB Actual Ending": "upb_actual_ending",
    "Current Loan Rate": "current_loan_rate",
    "Delinquency Status": "delinquency_status",
    "Servicer UPB": "servicer_upb",
}
# Columns checked for changes between reporting cycles.
_COMPARED_COLUMNS = (
    "Current Maturity Date",
    "UPB Actual Ending",
    "Current Loan Rate",
    "Delinquency Status",
)


def _normalize_header(name: Column) -> Column:
    without_prefix = replace(name, lit(_VIEW_PREFIX))
    return when(name.contains(_VIEW_PREFIX), without_prefix).otherwise(
        translate(name, "_", " ")
    )


def validate_tapes(files_df: DataFrame) -> DataFrame:
    """Parse saved tapes as CSV and flag those that are malformed or have ``missing`` columns."""
    tapes_df = rename_columns(
        parse_csv_tables(files_df.filter(_IS_TAPE)), _normalize_header
    )
    tapes_df = tapes_df.withColumn("missing", find_missing_columns(list(_TAPE_COLUMNS)))
    return flag_rejected_rows(
        tapes_df, broken="is_broken", missing_columns="size(missing) > 0"
    )


def format_tape(tapes_df: DataFrame) -> DataFrame:
    """Format the records of valid tapes, leaving unparseable dates and numbers unchanged."""
    column_names = list(_TAPE_COLUMNS.values())
    records_df = expand_cells_to_columns(
        explode_csv_records(
            align_columns(filter_accepted_rows(tapes_df), list(_TAPE_COLUMNS))
        ),
        column_names,
    )
    date_exprs = {
        name: reformat_date(name, "M/d/yyyy", "yyyy-MM-dd")
        for name in ("note_date", "current_maturity_date")
    }
    balance_exprs = {
        name: coalesce(currency(bround(parse_plain_decimal(name), 2)), name)
        for name in ("upb_actual_ending", "servicer_upb")
    }
    rate_expr = percent(bround(parse_plain_decimal("current_loan_rate") * 100, 2))
    return records_df.select("file_id", *column_names).withColumns(
        {
            **date_exprs,
            **balance_exprs,
            "current_loan_rate": coalesce(rate_expr, "current_loan_rate"),
        }
    )


def diff_latest_tapes(files_df: DataFrame) -> DataFrame:
    """Compare the two latest readable tapes in each directory, by loan and field."""
    files_df = files_df.filter(_IS_TAPE)
    # Select tapes using only metadata and parse status to avoid shuffling file contents.
    parse_status_df = parse_csv_tables(files_df).select(
        "bucket_name", "file_path", *FILE_ORDER, "is_broken"
    )
    readable_df = (
        get_current_files(parse_status_df)
        .filter("NOT is_broken")
        .withColumn("directory", directory())
    )
    newest_first = [desc(name) for name in ("file_path", *FILE_ORDER)]
    latest_pairs_df = (
        top_n_per_key(readable_df, ["directory"], newest_first, 2, "age")
        .selectExpr(
            "file_id",
            "directory",
            "age",
            "count(*) OVER (PARTITION BY directory) tapes",
        )
        .filter("tapes = 2")
    )
    headers = [_VIEW_PREFIX + name for name in ("Loan Number", *_COMPARED_COLUMNS)]
    tapes_df = parse_csv_tables(
        join_to_files(files_df, materialize(latest_pairs_df), "directory", "age")
    )
    records_df = explode_csv_records(align_columns(tapes_df, headers))
    field_changes_sql = ", ".join(
        f"array('{name}', 'changed', old[{i}], new[{i}])"
        for i, name in enumerate(_COMPARED_COLUMNS, 1)
    )
    diff_sql = f"""CASE
        WHEN old IS NULL THEN array(array('Loan Number', 'added', NULL, loan_number))
        WHEN new IS NULL THEN array(array('Loan Number', 'removed', loan_number, NULL))
        ELSE array({field_changes_sql}) END"""
    return (
        records_df.groupBy("directory", expr("cell_values[0] AS loan_number"))
        .agg(
            expr("min_by(cell_values, if(age = 2, record_no, NULL)) AS old"),
            expr("min_by(cell_values, if(age = 1, record_no, NULL)) AS new"),
        )
        .filter("loan_number IS NOT NULL")
        .selectExpr("directory", "loan_number", f"explode({diff_sql}) AS found")
        .filter("NOT found[2] <=> found[3]")
        .selectExpr(
            "directory",
            "loan_number",
            "found[0] AS field",
            "found[1] AS change_kind",
            "found[2] AS old_value",
            "found[3] AS new_value",
        )
    )


def investor_tape_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export saved investor tapes in a fixed column order with formatted dates, balances and rates.

    Tapes that lack a required column are rejected and listed with their missing columns.
    """
    run = Run.start(spark, data_dir, output, run_time)
    tapes_df = validate_tapes(run.table("stored_files"))
    sheets = {
        "tape": format_tape(tapes_df),
        "rejected_files": rejected(tapes_df).select(
            "file_id", "file_path", "reason", "missing"
        ),
    }
    return first_sheet(publish_report(run, "investor_tape", sheets, f"{run.day}/tape"))


def investor_tape_comparator(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish each investor tape's changes since the previous cycle, alongside the tape export.

    An added or removed loan produces one row; other loans produce one row per changed field.
    Raw exported values are compared, before any formatting.
    """
    run = Run.start(spark, data_dir, output, run_time)
    sheets = {"changes": diff_latest_tapes(run.table("stored_files"))}
    return first_sheet(
        publish_report(run, "investor_tape", sheets, f"{run.day}/comparison")
    )
