"""Parse CSV content from a binary column, where each file has its own header.

Spark's CSV source applies one schema to all files and cannot reject a file as a whole. This module
splits lines and fields with built-in expressions instead, in the scan stage and without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, expr, isnull, lit, regexp_extract_all

from loanlake.operators.columns import computed_once
from loanlake.sources.files import decode_file_text
from loanlake.sources.headers import parse_header

# All quantifiers are possessive, so long fields match in linear time and constant stack space.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
# Fast path: most lines have no quotes and are matched in one step instead of field by field.
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?=\r?\n|\z)'
_LINE_PATTERN = (
    rf"{_UNQUOTED_LINE_PATTERN}|(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)

_SPLIT_FIELDS_SQL = f"""if(
    contains(line, '"'), regexp_extract_all(',' || line, r',({_FIELD_PATTERN})', 1), split(line, ','))"""
_CELL_VALUE_SQL = f"""CASE
    WHEN NOT startswith(field, '"') THEN if(field = '', NULL, field)
    WHEN field NOT IN ('"', '""')
        THEN replace(regexp_replace(field, r'^"({_QUOTED_TEXT_PATTERN})"?', '$1'), '""', '"')
    END"""
# A cheap comma count rules out most lines; only the rest are split into fields.
_HAS_EXTRA_FIELDS = f"""
    octet_length(line) - octet_length(replace(line, ',', '')) >= width
    AND size({_SPLIT_FIELDS_SQL}) > width"""


def parse_csv_tables(files: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Return one row per file, with ``header``, record ``lines``, ``row_count`` and ``is_broken``.

    ``is_broken`` flags malformed files: those with no content, no header, invalid encoding, or a
    record with more fields than the header. Empty lines are ignored.
    """
    is_malformed = expr(f"header IS NULL OR exists(lines, line -> {_HAS_EXTRA_FIELDS})")
    tables = computed_once(
        _split_header_and_lines(files, encoding), is_broken=is_malformed
    )
    return tables.withColumn("row_count", _line_count()).drop("width")


def parse_csv_tables_lenient(files: DataFrame) -> DataFrame:
    """Like :func:`parse_csv_tables`, but move records with extra fields to ``skipped_lines``."""
    tables = computed_once(
        _split_header_and_lines(files, "UTF-8"),
        skipped_lines=expr(f"filter(lines, line -> {_HAS_EXTRA_FIELDS})"),
        lines=expr(f"filter(lines, line -> NOT ({_HAS_EXTRA_FIELDS}))"),
        is_broken=isnull("header"),
    )
    return tables.withColumn("row_count", _line_count()).drop("width")


def parse_valid_csv_tables(files: DataFrame) -> DataFrame:
    """Parse files with :func:`parse_csv_tables` and drop the malformed ones."""
    return parse_csv_tables(files).filter("NOT is_broken")


def explode_csv_records(tables: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode tables into one row per record, adding zero-based ``record_no`` and ``cell_values``.

    Cells are untrimmed strings in ``header`` order; empty and missing cells are null. With
    ``keep_empty``, a table without records produces one row of nulls.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    records = tables.selectExpr("*", "header.position AS positions").selectExpr(
        "* EXCEPT (lines)", f"{explode_fn}(lines) AS (record_no, line)"
    )
    cells_sql = f"transform(transform(positions, at -> get(fields, at)), field -> {_CELL_VALUE_SQL})"
    parsed = computed_once(
        computed_once(records, fields=expr(_SPLIT_FIELDS_SQL)),
        cell_values=expr(cells_sql),
    )
    return parsed.drop("positions", "line", "fields")


def _split_header_and_lines(files: DataFrame, encoding: str) -> DataFrame:
    lines = regexp_extract_all(decode_file_text(encoding), lit(_LINE_PATTERN), 0)
    cells_sql = f"transform({_SPLIT_FIELDS_SQL}, field -> {_CELL_VALUE_SQL})"
    return computed_once(
        computed_once(files, lines=lines).drop("file_bytes"),
        header=parse_header(
            f"get(transform(slice(lines, 1, 1), line -> {cells_sql}), 0)"
        ),
        lines=expr("slice(lines, 2, array_size(lines))"),
    ).withColumn("width", array_size("header"))


def _line_count() -> Column:
    return expr("CAST(array_size(lines) AS bigint)")
