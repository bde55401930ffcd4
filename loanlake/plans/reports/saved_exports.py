"""Reshape the reporting tool's saved exports from their display layout into flat tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from loanlake.functions import numbers
from loanlake.functions.paths import directory
from loanlake.operators.picks import top_n_per_key
from loanlake.plans.reports.report import all_sheets
from loanlake.plans.reports.weekly_trends import MAIN_STATES
from loanlake.sinks.editions import publish
from loanlake.sources.csv_files import explode_csv_records, parse_valid_csv_tables
from loanlake.sources.files import FILE_ORDER, join_to_files
from loanlake.sources.headers import (
    keep_columns,
    expand_cells_to_columns,
    align_columns,
)
from loanlake.sources.tables import read_table
from loanlake.workspace import materialize, resolve_output_folder

# The four standard audit columns, and each report's view prefix and source headers for them.
_AUDIT_COLUMNS = ("loan_id", "loan_field", "loan_info", "tpr")
_AUDIT_TITLES = {
    "bridge": ("Bridge Audit Report ", ("Loan ID", "Category", "Loan Info", "Tpr")),
    "dscr": ("Bridge Dscr Report ", ("Loan ID", "Loan Field", "Loan Info", "Tpr")),
}

# Output columns mapped to merchant grid row labels: week attributes, then amounts.
_GRID_TEXT_COLUMNS = {
    "week_number": "Purchases Table Row Num",
    "week_range": "Purchases Table Week Range",
    "month_name": "Purchases Table Month",
}
_GRID_AMOUNT_COLUMNS = {
    **{f"amount_{state.lower()}": state for state in MAIN_STATES},
    "non_top_7": "Non-Top 7",
}
_GRID_SUBTITLE_RECORD = 3


def _read_saved_exports(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    files_df = read_table(spark, data_dir, "stored_files")
    return files_df.filter(f"startswith(file_path, 'saved-reports/{report}/')")


def read_latest_audit(files_df: DataFrame, report: str) -> DataFrame:
    """Return records from the latest export in each directory, with standardized column names."""
    prefix, headers = _AUDIT_TITLES[report]
    versions_df = files_df.select(directory().alias("directory"), *FILE_ORDER)
    latest_df = top_n_per_key(
        versions_df, ["directory"], [desc(name) for name in FILE_ORDER]
    )
    tables_df = parse_valid_csv_tables(join_to_files(files_df, materialize(latest_df)))
    records_df = explode_csv_records(
        align_columns(tables_df, [prefix + header for header in headers])
    )
    return expand_cells_to_columns(records_df, _AUDIT_COLUMNS).selectExpr(
        "file_id", f"'{report}' AS report", *_AUDIT_COLUMNS
    )


def audit_report_extract(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the latest Bridge and DSCR audit reports (loan data versus third-party review).

    The exports use different headers for the same four columns, so the names are standardized.
    Only the latest export in each directory is used, with no fallback if it is malformed.
    """
    sheets = {
        report: read_latest_audit(
            _read_saved_exports(spark, data_dir, f"audit_{report}"), report
        )
        for report in _AUDIT_TITLES
    }
    output_path = f"{resolve_output_folder(spark, output)}/reports/audit/latest"
    return all_sheets(publish(spark, output_path, sheets))


def report_grid_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose merchant grids to one row per week and add a total across states.

    The subtitle row and trailing total row are ignored. Blank amounts become 0. A non-numeric
    amount becomes null, which also makes the total null.
    """
    tables_df = parse_valid_csv_tables(
        _read_saved_exports(spark, data_dir, "merchant_grid")
    )
    is_data_row = f"record_no NOT IN ({_GRID_SUBTITLE_RECORD}, row_count - 1)"
    cells_df = explode_csv_records(tables_df, keep_empty=True).selectExpr(
        "file_id",
        "record_no",
        f"if({is_data_row}, get(cell_values, 1), NULL) AS label",
        "posexplode(slice(cell_values, 3, size(cell_values))) AS (place, cell)",
    )
    first_cell_exprs = (
        expr(f"min(if(label = '{label}', struct(record_no, cell), NULL)) AS {name}")
        for name, label in (_GRID_TEXT_COLUMNS | _GRID_AMOUNT_COLUMNS).items()
    )
    text_exprs = (col(f"{name}.cell").alias(name) for name in _GRID_TEXT_COLUMNS)
    amount_exprs = (
        numbers.plain_number(
            expr(f"nvl2({name}, coalesce({name}.cell, '0'), NULL)")
        ).alias(name)
        for name in _GRID_AMOUNT_COLUMNS
    )
    return (
        cells_df.groupBy("file_id", expr("place + 1 AS column_no"))
        .agg(*first_cell_exprs)
        .select("file_id", "column_no", *text_exprs, *amount_exprs)
        .selectExpr("*", f"{' + '.join(_GRID_AMOUNT_COLUMNS)} AS total_sum")
    )


def wide_pivot_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the helper columns from wide trend pivots and unpivot the weekly values.

    After the metric and its sort key, every week has two columns: a counter, then the value.
    """

    def is_metric_or_value(header_entry: Column) -> Column:
        position = header_entry["position"]
        return (position == 1) | ((position >= 4) & (position % 2 == 0))

    tables_df = parse_valid_csv_tables(
        _read_saved_exports(spark, data_dir, "trend_pivot")
    )
    return (
        explode_csv_records(keep_columns(tables_df, is_metric_or_value))
        .selectExpr("*", "get(cell_values, 0) AS metric")
        .selectExpr(
            "*", "posexplode(arrays_zip(header.name, cell_values)) AS (week_no, cell)"
        )
        .filter("week_no > 0")
        .selectExpr(
            "file_id",
            "record_no",
            "week_no",
            "metric",
            "substring_index(cell.name, '.', 1) AS heading",
            "cell.cell_values AS cell_text",
        )
    )


def report_text_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numbers from pivot cells with currency symbols, commas, percent signs or other text.

    Each cell is parsed four ways: trimmed only, stripped to a signed number, stripped to an
    unsigned number, and as a percentage. Unparseable values become null rather than raising.
    """
    return wide_pivot_thinning(spark, data_dir).select(
        "file_id",
        "record_no",
        "week_no",
        "cell_text",
        numbers.parse_trimmed_number("cell_text").alias("lenient_value"),
        numbers.embedded_number("cell_text").alias("signed_value"),
        numbers.embedded_number("cell_text", keep_sign=False).alias("unsigned_value"),
        numbers.percent_fraction("cell_text").alias("fraction_value"),
    )
