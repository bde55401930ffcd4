"""Helpers for building minimal XLSX files with the part layout used by spreadsheet applications."""

import io
import zipfile


def build_xlsx(sheets, *, strings="", styles="", properties=""):
    """Build XLSX bytes from ``{sheet name: rows XML}``, numbering sheet parts in reverse order."""
    sheet_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="rId{sheet_no}"/>'
        for name, sheet_no in sheet_numbers.items()
    )
    relationships_xml = "".join(
        f'<Relationship Id="rId{sheet_no}" Target="{"/xl/" * (sheet_no % 2)}worksheets/sheet{sheet_no}.xml"/>'
        for sheet_no in sheet_numbers.values()
    )
    parts = {
        "workbook.xml": f'<workbook xmlns:r="r">{properties}<sheets>{sheets_xml}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "sharedStrings.xml": f"<sst>{strings}</sst>",
        "styles.xml": f"<styleSheet>{styles}</styleSheet>",
    }
    for name, sheet_no in sheet_numbers.items():
        parts[f"worksheets/sheet{sheet_no}.xml"] = (
            '<worksheet xmlns="main"><sheetViews><sheetView><pane/></sheetView></sheetViews>'
            f'<sheetData>{sheets[name]}</sheetData><pageMargins left="1"/></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(
                f"xl/{name}", f'<?xml version="1.0" encoding="UTF-8"?>\r\n{xml}'
            )
    return buffer.getvalue()


def build_text_rows_xml(*rows):
    """Build the XML for rows of inline strings, omitting the optional row and cell references."""
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        f"<row>{''.join(map(cell_template.format, row))}</row>" for row in rows
    )
