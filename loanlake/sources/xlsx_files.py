"""Parse ``.xlsx`` file bytes into the ``sheet_rows`` grid used by the workbook feeds.

A workbook is a zip archive of related XML parts: sheets hold cells, most cells reference a shared
strings table, and a catalog names the sheets. The parts are split into row and string elements,
distributed across tasks, parsed with ``from_xml`` and joined back together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    from_xml,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    when,
)

from loanlake.operators.columns import computed_once
from loanlake.sources.archives import extract_zip_members
from loanlake.sources.files import decode_file_text
from loanlake.workspace import materialize

_RICH_TEXT = "struct<t: string, r: array<struct<t: string>>>"
_CELL = f"struct<_r: string, _t: string, _s: int, v: string, is: {_RICH_TEXT}>"
_ROW = f"_r int, c array<{_CELL}>"

# Archive path and read schema of each of the small workbook metadata parts.
_CATALOG_PARTS = {
    "book": (
        "xl/workbook.xml",
        """workbookPr struct<_date1904: string>,
        sheets struct<sheet: array<struct<_name: string, `_r:id`: string>>>""",
    ),
    "links": (
        "xl/_rels/workbook.xml.rels",
        "Relationship array<struct<_Id: string, _Target: string>>",
    ),
    "styles": (
        "xl/styles.xml",
        """numFmts struct<numFmt: array<struct<_numFmtId: int, _formatCode: string>>>,
        cellXfs struct<xf: array<struct<_numFmtId: int>>>""",
    ),
}

# A number is a date if its style uses a built-in date format, or a custom format with date or time
# tokens outside quoted, bracketed and escaped text.
_IS_DATE_STYLE = r"""style._numFmtId BETWEEN 14 AND 22 OR style._numFmtId BETWEEN 45 AND 47
    OR exists(styles.numFmts.numFmt, form -> form._numFmtId = style._numFmtId
        AND regexp_replace(form._formatCode, r'"[^"]*"|\[[^\]]*\]|[\\_*].', '')
            RLIKE '(?i)[dmyhs]')"""

_CELL_TIMESTAMP = "timestampadd(SECOND, bigint(round(number * 86400)), first_day)"
_CELL_TEXT = f"""CASE
    WHEN cell._t = 'inlineStr' THEN inline_text
    WHEN cell._t IN ('str', 'd') THEN cell.v
    WHEN cell._t IN ('s', 'e') THEN NULL
    WHEN cell._t = 'b' THEN CASE cell.v WHEN '1' THEN 'True' WHEN '0' THEN 'False' END
    WHEN is_date AND number >= 0 AND number < 1 THEN date_format({_CELL_TIMESTAMP}, 'HH:mm:ss')
    WHEN is_date AND number BETWEEN 1 AND 2900000 THEN string({_CELL_TIMESTAMP})
    ELSE format_number(number, '0.{"#" * 30}') END"""


def extract_workbook_parts(files: DataFrame) -> DataFrame:
    """Extract the ``xml`` of each workbook ``member`` from ``file_bytes``; null if corrupt."""

    def is_xml(member: str) -> bool:
        return member.startswith("xl/") and ".xml" in member

    members = extract_zip_members(files.select("file_id", "file_bytes"), is_xml)
    unprefixed_xml = regexp_replace(decode_file_text(), r"(</?)\w++:", "$1").alias(
        "xml"
    )
    parts = members.filter("member LIKE 'xl/%.xml%'")
    return materialize(parts.select("file_id", "member", unprefixed_xml))


def get_valid_workbook_ids(parts: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each workbook with no missing sheets or corrupt parts."""
    is_complete = rf"""xml RLIKE r'(</(worksheet|sst)>|(\A|\?>)\s*<(worksheet|sst)\b[^<]*/>)\s*\z'
            AND regexp_count(xml, r'<row\b') = regexp_count(xml, r'{_element_pattern("row")}')
        OR NOT xml RLIKE r'<(worksheet|sst)\b'"""
    sheets = _build_sheet_catalog(parts).select("file_id", "member", "sheet_no")
    return (
        parts.selectExpr("file_id", "member", f"{is_complete} AS is_whole")
        .join(sheets, ["file_id", "member"], "full")
        .groupBy("file_id")
        .agg(expr("count(sheet_no) > 0 AND every(is_whole IS TRUE) AS is_sound"))
        .filter("is_sound")
        .select("file_id")
    )


def parse_workbook_rows(parts: DataFrame) -> DataFrame:
    """Parse readable, non-blank rows from :func:`extract_workbook_parts` into ``sheet_rows`` form.

    Numbers are formatted as plain decimals, dates as ``yyyy-MM-dd HH:mm:ss`` and booleans as
    ``True`` or ``False``. Formulas yield their cached result; error and blank cells yield null.
    """
    cells = _parse_cells(parts.join(_build_sheet_catalog(parts), ["file_id", "member"]))
    return (
        cells.join(_parse_shared_strings(parts), ["file_id", "string_no"], "left")
        .withColumn("text", coalesce("text", "shared_text"))
        .filter("text <> ''")
        .groupBy("file_id", "sheet_no", "sheet_name", "row_no")
        .agg(expr("collect_list(struct(position, text)) AS filled"))
        .transform(
            computed_once, positions=col("filled.position"), texts=col("filled.text")
        )
        .selectExpr(
            "* EXCEPT (filled, positions, texts)",
            """transform(
                sequence(0, array_max(positions)),
                at -> get(texts, int(array_position(positions, at)) - 1)) AS cells""",
        )
    )


def _build_sheet_catalog(parts: DataFrame) -> DataFrame:
    """Return one row per sheet with its number, name, ``member``, date styles and date epoch."""
    metadata_columns = (
        first(
            when(col("member") == member, _parse_xml(schema)), ignorenulls=True
        ).alias(name)
        for name, (member, schema) in _CATALOG_PARTS.items()
    )
    target = (
        "get(filter(links.Relationship, link -> link._Id = sheet.`_r:id`), 0)._Target"
    )
    return (
        parts.filter(
            col("member").isin([member for member, _ in _CATALOG_PARTS.values()])
        )
        .groupBy("file_id")
        .agg(*metadata_columns)
        .selectExpr(
            "*",
            f"transform(styles.cellXfs.xf, style -> {_IS_DATE_STYLE}) AS date_styles",
        )
        .selectExpr("*", "posexplode(book.sheets.sheet) AS (sheet_no, sheet)")
        .selectExpr(
            "file_id",
            f"regexp_replace({target}, '^(/xl/)?', 'xl/') AS member",
            "sheet_no",
            "sheet._name AS sheet_name",
            "date_styles",
            """if(book.workbookPr._date1904 IN ('1', 'true'),
                TIMESTAMP_NTZ '1904-01-01', TIMESTAMP_NTZ '1899-12-30') AS first_day""",
        )
    )


def _parse_cells(sheets: DataFrame) -> DataFrame:
    """Return each cell's coordinates and its ``text`` or shared string index ``string_no``."""
    rows = _parse_elements(sheets, "row", _ROW).withColumnRenamed("place", "row_place")
    rows = rows.selectExpr(
        "* EXCEPT (row)", "coalesce(row._r - 1, row_place) AS row_no", "row.c"
    )
    cells = rows.selectExpr(
        "* EXCEPT (c)", "posexplode(c) AS (cell_place, cell)"
    ).withColumns(
        {
            "letters": expr("lpad(regexp_substr(cell._r, '^[A-Z]{1,3}'), 3, '@')"),
            "number": expr("try_cast(cell.v AS double)"),
            "is_date": expr("get(date_styles, cell._s)"),
            "inline_text": _extract_plain_text("cell.is"),
        }
    )
    column_no = " + ".join(
        f"(ascii(substring(letters, {pos}, 1)) - 64) * {26 ** (3 - pos)}"
        for pos in (1, 2, 3)
    )
    return cells.selectExpr(
        "file_id",
        "sheet_no",
        "sheet_name",
        "row_no",
        f"coalesce({column_no} - 1, cell_place) AS position",
        f"{_CELL_TEXT} AS text",
        # Salt the join key of other cell types with non-matching negative values to avoid skew.
        "if(cell._t = 's', try_cast(cell.v AS int), -1 - row_place) AS string_no",
    )


def _parse_shared_strings(parts: DataFrame) -> DataFrame:
    string_tables = parts.filter("member = 'xl/sharedStrings.xml'")
    return _parse_elements(string_tables, "si", _RICH_TEXT).select(
        "file_id",
        col("place").alias("string_no"),
        _extract_plain_text("si").alias("shared_text"),
    )


def _element_pattern(tag: str) -> str:
    return rf"(?s)<{tag}\b[^>]*+(?:(?<=/)>|>.*?</{tag}>)"


def _parse_elements(parts: DataFrame, tag: str, schema: str) -> DataFrame:
    """Parse each ``tag`` element, indexed by ``place``. Large parts are rebalanced across tasks."""
    elements = posexplode(regexp_extract_all("xml", lit(_element_pattern(tag)), 0))
    exploded = parts.select(expr("* EXCEPT (xml)"), elements.alias("place", "xml"))
    return computed_once(exploded.hint("rebalance"), **{tag: _parse_xml(schema)}).drop(
        "xml"
    )


def _parse_xml(schema: str) -> Column:
    return from_xml("xml", schema, {"ignoreSurroundingSpaces": "false"})


def _extract_plain_text(rich_text: str) -> Column:
    """Flatten rich text runs and decode control character escapes such as ``_x000D_``."""
    text = f"concat_ws('', {rich_text}.t, {rich_text}.r.t)"
    url_encoded = f"""regexp_replace(
        replace(replace({text}, '%', '%25'), '+', '%2B'), '_x00([0-7][0-9A-Fa-f])_', '%$1')"""
    return expr(f"if(contains({text}, '_x00'), url_decode({url_encoded}), {text})")
