"""Locate and extract workbook tables from the ``sheet_rows`` grid.

Each sheet is first aggregated to a single summary row. Tables are selected and validated on those
summaries before being joined back to the rows, so a whole sheet is never collected in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, expr, get, lit, lower

from loanlake.operators.columns import computed_once
from loanlake.operators.picks import top_n_per_key
from loanlake.sources.headers import parse_header

SHEET_KEY = ["file_id", "sheet_no"]
IS_NON_BLANK_ROW = "array_max(cells) IS NOT NULL"


def first_matching_sheet(*names: str) -> Column:
    """Build a sheet selector that picks the first of ``names`` present in the workbook."""
    return lit(list(names)).cast("array<string>")


def first_cell_equals(label: str) -> Column:
    """Build a header rule matching rows whose first cell equals ``label``."""
    return get("cells", 0) == label


def any_cell_contains(label: str) -> Column:
    """Build a header rule matching rows where any cell contains ``label``, ignoring case."""
    return exists("cells", lambda cell: lower(cell).contains(label.lower()))


def locate_sheet_tables(
    files: DataFrame,
    sheet_rows: DataFrame,
    sheet_names: Column | None = None,
    header_rule: Column | None = None,
) -> DataFrame:
    """Add ``sheet_no``, ``header_row``, raw ``header_cells`` and parsed ``header`` to ``files``.

    ``sheet_names`` is in order of preference; null selects the first sheet. The header is the first
    row matching ``header_rule``. Without a rule, the sheet's first row is used and the table's
    ``row_count`` is also added. Columns are null where there is no match. To read several sheets
    of a file, repeat its row with different values in a ``part`` column.
    """
    if "part" not in files.columns:
        files = files.withColumn("part", lit(""))
    requested = files.drop("file_bytes").withColumn(
        "sheets", lit(sheet_names).cast("array<string>")
    )
    sheets = (
        sheet_rows.withColumn(
            "is_header", lit(True if header_rule is None else header_rule)
        )
        .groupBy(expr("file_id AS workbook"), "sheet_no")
        .agg(
            expr("min(sheet_name) AS title"),
            expr("min(if(is_header, struct(row_no, cells), NULL)) AS top"),
            expr(f"count_if({IS_NON_BLANK_ROW}) AS filled_rows"),
        )
    )
    join_condition = expr(
        "file_id = workbook AND (sheets IS NULL OR array_contains(sheets, title))"
    )
    sheet_order = [expr("array_position(sheets, title)"), col("sheet_no")]
    row_count = "filled_rows - int(array_max(top.cells) IS NOT NULL) AS row_count"
    return (
        top_n_per_key(
            requested.join(sheets, join_condition, "left"),
            ["file_id", "part"],
            sheet_order,
        )
        .selectExpr(
            "* EXCEPT (sheets, workbook, title, top, filled_rows)",
            "top.row_no AS header_row",
            "top.cells AS header_cells",
            *([row_count] if header_rule is None else []),
        )
        .transform(computed_once, header=parse_header("header_cells"))
    )


def extract_sheet_records(tables: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return each non-blank row below a header, with its table's columns and ``cell_values``.

    ``record_no`` is the row number within the sheet.
    """
    return (
        sheet_rows.selectExpr(*SHEET_KEY, "row_no AS record_no", "cells")
        .filter(IS_NON_BLANK_ROW)
        .join(tables, SHEET_KEY)
        .filter("record_no > header_row")
        .selectExpr(
            "* EXCEPT (cells)",
            "transform(header.position, at -> get(cells, at)) AS cell_values",
        )
    )


def drop_empty_columns(tables: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Remove columns that are null in every record from each table's header.

    A column is empty if it has no non-null cell below the header row.
    """
    last_non_null_rows = (
        sheet_rows.selectExpr(
            *SHEET_KEY, "row_no", "posexplode(cells) AS (position, cell)"
        )
        .filter("cell IS NOT NULL")
        .groupBy(*SHEET_KEY, "position")
        .agg(expr("max(row_no) AS last_row"))
        .groupBy(SHEET_KEY)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(position, last_row))) AS last_rows"
            )
        )
    )
    non_empty_columns = expr(
        "filter(header, entry -> last_rows[entry.position] > header_row)"
    )
    tables = tables.join(last_non_null_rows, SHEET_KEY, "left")
    return computed_once(tables, header=non_empty_columns).drop("last_rows")
