"""Tests for parsing real XLSX files into text cells and ingesting a folder as input tables."""

from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from loanlake.jobs import JOBS
from loanlake.sinks.tables import StoredTable
from loanlake.sources.xlsx_files import extract_workbook_parts, parse_workbook_rows
from tests.support.compare import assert_rows
from tests.support.stored import data_files, stopped_after, read_stored_values
from tests.support.xlsx import build_text_rows_xml, build_xlsx

SHARED_STRINGS_XML = """<si><t>Loan #</t></si><si><t/></si><si><t xml:space="preserve"> a &amp; b
</t></si><si><r><rPr><b/></rPr><t>Prin.</t></r><r><t xml:space="preserve"> </t></r><r><t>Bal</t></r>
<rPh><t>unspoken</t></rPh></si><si><t>5%+_x000D_&#233;_x005F_x000D_</t></si><si><t>007</t></si>"""
STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm\\-yy"/>
<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"><alignment/></xf><xf numFmtId="164"/>
<xf numFmtId="165"/></cellXfs>"""

EXPECTED_TEXT_BY_CELL_XML = {
    '<c t="s"><v>0</v></c>': "Loan #",
    '<c t="s"><v>1</v></c>': None,
    '<c t="s"><v>2</v></c>': " a & b\n",
    '<c t="s"><v>3</v></c>': "Prin. Bal",
    '<c t="s"><v>4</v></c>': "5%+\ré_x000D_",
    '<c t="s" s="1"><v>5</v></c>': "007",
    '<c s="1"/>': None,
    '<c t="e"><v>#DIV/0!</v></c>': None,
    '<c t="b"><v>0</v></c>': "False",
    '<c t="str"><f>A1&amp;"x"</f><v>1.50</v></c>': "1.50",
    "<c><v>120000000</v></c>": "120000000",
    "<c><f>1/10</f><v>0.10000000000000001</v></c>": "0.1",
    '<c t="n"><v>-1.05E-4</v></c>': "-0.000105",
    '<c s="1"><v>45446</v></c>': "2024-06-03 00:00:00",
    '<c s="2"><v>45446.75</v></c>': "2024-06-03 18:00:00",
    '<c s="2"><v>0.5</v></c>': "12:00:00",
    '<c s="3"><v>45446</v></c>': "45446",
}


def read(spark, *contents):
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id bigint, file_bytes binary"
    )
    return parse_workbook_rows(extract_workbook_parts(files_df))


def test_parses_all_cell_types_as_text(spark):
    content = build_xlsx(
        {"Data": f"<row>{''.join(EXPECTED_TEXT_BY_CELL_XML)}</row>"},
        strings=SHARED_STRINGS_XML,
        styles=STYLES_XML,
    )
    assert read(spark, content).first().cells == list(
        EXPECTED_TEXT_BY_CELL_XML.values()
    )


def test_preserves_cell_positions_and_skips_corrupt_files(spark):
    sparse_xml = """<row r="2"/><row r="5"><c r="B5"><v>1</v></c><c r="AB5"><v>2</v></c></row>
        <x:row r="7"><x:c r="A7" s="1"><x:v>1</x:v></x:c></x:row>"""
    sheets = {
        "Cover": "",
        "P&amp;L": sparse_xml,
        "Last": build_text_rows_xml(["a"], ["b", "c"]),
    }
    content = build_xlsx(
        sheets, styles=STYLES_XML, properties='<workbookPr date1904="1"/>'
    )
    # These corrupt files are synthetic test data.
    corrupt_files = [content[:200], None, build_xlsx({"Cut": "<row><c><v>1"})]
    assert_rows(
        read(spark, content, *corrupt_files),
        [
            (0, 1, "P&L", 4, [None, "1", *[None] * 25, "2"]),
            (0, 1, "P&L", 6, ["1904-01-02 00:00:00"]),
            (0, 2, "Last", 0, ["a"]),
            (0, 2, "Last", 1, ["b", "c"]),
        ],
    )


def test_folder_capture_recovers_from_failure_and_feeds_downstream_jobs(
    spark, tmp_path, output
):
    monthly_dir = tmp_path / "landing/Alder/Monthly"
    monthly_dir.mkdir(parents=True)
    workbook = build_xlsx({"Sheet1": build_text_rows_xml(["LoanNumber"], ["007"])})
    (monthly_dir / "6_3_2024Advances.xlsx").write_bytes(workbook)

    def run_capture():
        return JOBS["capture_folder"](
            spark, str(tmp_path / "landing"), output=str(output)
        )

    with stopped_after(StoredTable, "append"):
        run_capture()
    assert (run_capture().count(), run_capture().count()) == (1, 0)
    assert read_stored_values(output / "stored_files.parquet", "file_bytes") == [None]
    bronze_df = JOBS["monthly_advance_bronze"](spark, str(output))
    assert_rows(
        bronze_df.select("column_names", "cell_values"), [(["loan_number"], ["007"])]
    )


def test_sample_and_large_sheets_round_trip(spark, warehouse):
    workbooks = [
        file.sheets for file in warehouse("sample").stored_files if file.sheets
    ]
    workbooks.append(
        [("Long", {index: [str(index), None, "x"] for index in range(30_000)})]
    )
    contents, expected = [], []
    for file_id, sheets in enumerate(workbooks):
        xml_by_sheet = {}
        for sheet_no, (_, rows) in enumerate(sheets):
            dense_rows = (rows.get(index, []) for index in range(max(rows) + 1))
            escaped_rows = (
                [escape(c or "").replace("\r", "_x000D_") for c in row]
                for row in dense_rows
            )
            xml_by_sheet[f"Sheet {sheet_no}"] = build_text_rows_xml(*escaped_rows)
            for row_no, row in rows.items():
                if width := max(
                    (index + 1 for index, cell in enumerate(row) if cell), default=0
                ):
                    cells = [cell or None for cell in row[:width]]
                    expected.append(
                        (file_id, sheet_no, f"Sheet {sheet_no}", row_no, cells)
                    )
        contents.append(build_xlsx(xml_by_sheet))
    assert_rows(read(spark, *contents), expected)


def test_corrupt_workbook_retains_raw_bytes_and_emits_no_event(spark, tmp_path, output):
    valid_file = build_xlsx({"Sheet1": build_text_rows_xml(["a"], ["1"])})
    # These corrupt files are synthetic test data.
    corrupt_files = {
        "cut": valid_file[:200],
        "half": build_xlsx({"A": build_text_rows_xml(["a"]) + "<row><c><v>1"}),
    }
    (landing_dir := tmp_path / "landing").mkdir()
    for name, content in {
        "sound": valid_file,
        "blank": build_xlsx({"A": ""}),
        **corrupt_files,
    }.items():
        (landing_dir / f"{name}.xlsx").write_bytes(content)
    results = (
        JOBS["capture_folder"](spark, str(landing_dir), output=str(output))
        for _ in range(2)
    )
    assert [files_df.count() for files_df in results] == [4, 0]

    event_resources = read_stored_values(
        output / "file_events.parquet", "resource_name"
    )
    assert [name.rpartition("/")[2] for name in event_resources] == [
        "blank.xlsx",
        "sound.xlsx",
    ]
    assert read_stored_values(output / "quarantine", "file_path") == [
        "cut.xlsx",
        "half.xlsx",
    ]
    retained_bytes = (
        pq.read_table(output / "stored_files.parquet")["file_bytes"]
        .drop_null()
        .to_pylist()
    )
    assert sorted(retained_bytes) == sorted(corrupt_files.values())


def test_incremental_load_does_not_reread_previously_captured_content(
    spark, tmp_path, output
):
    (feed_dir := tmp_path / "landing/Birch/x").mkdir(parents=True)
    data_dir = tmp_path / "tables"
    for day in (4, 3):
        for name in "ABC":
            (feed_dir / f"2024060{day}_{name}.csv").write_text(f"loan,b,c,d\n{day}\n")
        JOBS["capture_folder"](spark, str(tmp_path / "landing"), output=str(data_dir))
        JOBS["stream_file_ingest"](spark, str(data_dir), output=str(output))
        # Zero out the Parquet pages of already loaded content so that rereading them would fail.
        for file in data_files(data_dir / "stored_files.parquet"):
            chunk = pq.read_metadata(file).row_group(0).column(5)
            with file.open("r+b") as handle:
                handle.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
                handle.write(bytes(chunk.total_compressed_size))
    assert read_stored_values(output / "bronze", "loan") == list("333444")
