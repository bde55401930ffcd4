"""A small warehouse of edge-case inputs. All data, including the corrupt files, is synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.support.tables import TablesBuilder, envelope, build_zip

BOM = b"\xef\xbb\xbf"
INVENTORY_FILE_NAME = "DOCUMENT_INVENTORY_WITH_EXCEPTIONS_ALL_ACCOUNTS.xlsx"
LOAN_NUMBER_HEADER = "Originator Loan Number"

# Edge-case file contents added to every CSV feed.
CSV_CONTENTS = [
    "Loan Number,Status,Prin. Balance,1st Pay\n007,Current,10.50,x\n007,Late,oops,\n,,,\n008\n",
    BOM
    + 'Status,,Loan Number,Été,(note), a,Status\r\n"a,""b""\r\nc", x ,009,"",\t\r\n\r\n'.encode(),
    "a.b,a_b,A_B,data_date,_file_id,a_b__1,`q`,x y;{z},Ingestion_Date\n1,2,3,4,5,6,7,8,9",
    "\n\nLOAN NUMBER,b,c,d\n" + '1,5" pipe,"' + "long, " * 40_000 + '",4\n',
    'Loan Number,b,c,d\n010,"cut off, in a quote',
    "Amt ${USD},_file_slot,_table_no,${env:HOME}\n1,2,3,4\n",
    "a,b,c,d\n1,2,3,4,5\n",
    "a,b,c\n1,2,3\n",
    "a,b,c,d\n",
    ",,,\n1,2,3,4\n",
    b"a,b,c,d\n1,caf\xe9,3,\x85\n",
    b"",
    BOM,
    None,
]

# Edge-case sheets added to every standard workbook feed.
SHEETS = [
    [
        ["LoanID", "1stPay.Date", None, "(hidden)", "LoanID", "%"],
        ["1", None, "x"],
        [],
        [None],
        ["2"] * 9,
    ],
    [
        None,
        None,
        ["loanid", "Édition\nTwo", " Margin"],
        [None, None, None, "beyond"],
        ["", "b"],
    ],
    [["Only", "Header"]],
    [[], ["below a blank header"]],
    [["(a)", " b"], ["1", "2"]],
    [],
]


def build_edge_case_tables():
    tables = TablesBuilder()
    for add_inputs in (
        _add_rules,
        _add_csv_files,
        _add_exports,
        _add_json_inputs,
        _add_workbooks,
        _add_lender_files,
        _add_uk_reports,
        _add_storage_events,
        _add_loans,
    ):
        add_inputs(tables)
    _add_corrupt_archives(tables)
    _add_positions(tables)
    return tables


def _add_rules(tables):
    date_options = {"date_pattern": r"(\d{8})", "date_format": "yyyyMMdd"}
    tables.rule(
        "dumps", "", bucket_name="dbexport", reader="csv", folder_pattern="dbo/([^/]*)/"
    )
    tables.rule(
        "quoted",
        "O'Fir\\${x}/",
        folder_name="Draws",
        stamp_format="MM/dd/yyyy",
        **date_options,
    )
    tables.rule(
        "named", "fir/", keywords=["mods", None], sheet_name="Mods", **date_options
    )
    tables.rule(
        "fir",
        "fir/",
        folder_name="../up",
        stamp_format="dd/MM/yyyy",
        stamp_run_date=True,
        **date_options,
    )
    tables.rule(
        "monthly", "Rates", date_pattern=r"([A-Za-z]{3} \d{4})", date_format="MMM yyyy"
    )
    tables.rule(
        "no_format",
        "hazel/",
        date_pattern=r"(\d{8})",
        buffer_days=31,
        check_set="monthly",
    )
    tables.rule(
        "elm",
        "Elm/",
        reader="csv",
        folder_pattern="([^/]*)_[^_/]*$",
        rule_no=-5,
        **date_options,
    )
    tables.rule("silent", "rowan/", watch_bucket="nowhere")


def _add_csv_files(tables):
    for i, content in enumerate(CSV_CONTENTS):
        day = f"202406{10 + i % 3}"
        updated_at = datetime(2024, 6, 20 - i)
        tables.file(f"Alder/Daily/book/{day}_LoanAdmin.csv", content, at=updated_at)
        tables.file(f"Birch/book/{day}_Foreclosure.csv", content)
        tables.file(f"book/dbo/Draws/LOAD{i}.csv", content, bucket="dbexport")
        tables.file(f"Alder/Merchants/reports/DailyFiles/Cash_{day}.csv", content)
        tables.file(f"Elm/Elm_Trial_06{10 + i % 5}24.csv", content)
        tables.file(f"property-data/input/book/value_info_{i}.csv", content)
        tables.file(f"saved-reports/trend_pivot/book/{i}.csv", content)
        tables.file(f"saved-reports/merchant_grid/book/{i}.csv", content)
        tables.file(f"saved-reports/audit_dscr/book{i}/latest.csv", content)
        members = {
            f"in/{day}_ByClientFees.csv": content or "",
            f"{day}_Fees.csv": "a\n1\n",
            "x/": "",
        }
        tables.file(
            f"Cedar/book/{day}_extract.zip",
            build_zip(members | {"notes.txt": "a\n1\n"}),
        )
    valid_csv = CSV_CONTENTS[0]
    names = (
        "20240230_A",
        "202406011_A",
        "latest_A",
        "20240601",
        "20240601_",
        "20240601_.. [x]*",
    )
    for name in names:
        tables.file(f"Birch/book/{name}.csv", valid_csv)
        tables.file(f"Cedar/book/{name}.zip", build_zip({f"{name}.csv": valid_csv}))
    for path in (
        "Birch/Alder/Daily/20240601_Two_Parts.csv",
        "Birch/20240601_A.CSV",
        "Birch/",
    ):
        tables.file(path, valid_csv)
    for name in (
        "_061024",
        "061024",
        "Elm_Trial_133124",
        "007_061024",
        "7_061024",
        "a=b%c_061024",
    ):
        tables.file(f"Elm/{name}.csv", valid_csv)
    for name in ("Long" * 65, "Long" * 65 + "er", "é:" * 60):
        tables.file(f"Elm/{name}_061024.csv", valid_csv)
    tables.file("Birch/book/20240601_Unannounced.csv", valid_csv, announced=False)
    tables.file("Elm/Elm_Trial_061024.csv", "a\nunannounced\n", announced=False)
    tables.file("book/DBO/Draws/LOAD.csv", valid_csv, bucket="dbexport")
    tables.file("property-data/input/book/other.csv", valid_csv)
    for content in (
        build_zip({"20240601_Fees.csv": valid_csv})[:40],
        build_zip({}),
        None,
    ):
        tables.file("Cedar/book/20240601_damaged.zip", content)
    mixed_types_csv = "a,b,c,d,e,f\nTRUE,007,1,9223372036854775808, 1,\nfalse,-9223372036854775808,1.0,1,1,\n"
    tables.file("property-data/input/value_info/sales_history.csv", mixed_types_csv)
    for day, prices in [
        (28, "1 2 _"),
        (1, "1 1 1"),
        (10, "1 _ _"),
        (10, "1 2 3"),
        (40, "1.0 2 _"),
    ]:
        lines = [
            f"P{key},{price.strip('_')}" for key, price in enumerate(prices.split())
        ]
        content = "\n".join(["property_id,price_mean", "P0,overruled", *lines, ",5"])
        updated_at = datetime(2024, 5, 10) + timedelta(day)
        tables.file("property-data/input/book/value_info.csv", content, at=updated_at)


def _add_corrupt_archives(tables):
    for corrupt_member in ("20240601_Draws.csv", "readme.txt"):
        zip_bytes = build_zip({"20240601_Fees.csv": "a\n1\n", corrupt_member: "a\n2\n"})
        header_offset = zip_bytes.rindex(b"PK\x03\x04")
        tables.file(
            "Cedar/20240601_half.zip",
            zip_bytes[:header_offset] + b"??" + zip_bytes[header_offset + 2 :],
        )


def _add_positions(tables):
    header = ["Collateral Key", "Exception Code"]
    for book, sent_date, updated_at, rows in [
        (
            "a",
            "20240625",
            "2024-06-25",
            [["001", "X"], ["001", "X"], ["002", None], ["003", "Y"]],
        ),
        ("a", "20240626", "2024-06-26", [["003", None], ["004", "Z"]]),
        ("a", "20240627", "2024-06-27 23:59", [["005", "X"]]),
        ("a", "20240627", "2024-06-29", []),
        ("b", "20240628", "2024-06-28", [["006", "X"], [None, "X"]]),
        ("b", "20240702", "2024-07-02", [["007"]]),
    ]:
        path = f"custody/{book}/vault.out.{sent_date}080000_COLL_{INVENTORY_FILE_NAME}"
        tables.workbook(path, [header, *rows], at=updated_at)
    header = ["Loan Number", "Warehouse Line Allocation", "Note"]
    for name, allocations in [
        ("12.01.2023", "MN"),
        ("02.01.2024", ["A", None]),
        ("undated", "ZZZ"),
    ]:
        rows = [[f"00{i}", allocation] for i, allocation in enumerate(allocations)]
        tables.workbook(f"trade-finance/a/{name}.xlsx", [header, *rows])


def _add_exports(tables):
    columns = "Loan Number,Originator,State,Zip Code,Note Date,Current Maturity Date,UPB Actual Ending"
    columns = [*columns.split(","), "Current Loan Rate", "Delinquency Status"]
    header = ",".join(f"Investor Tape {column}" for column in columns)
    old_rows = "1,o,CA,007,2/30/2024,1/2/2024,1234.505,0.10845,,-5.5\n"
    old_rows += "2,,,,2024-1-2,,0.015,12.5,Late\n1,x\n"
    new_rows = (
        "1,o,CA,,,1/2/2024,2.5050000000000000000001,n/a,Late,1e3\n3,o\n,nameless\n"
    )
    for path, content in [
        ("a/1.csv", f"{header},Servicer_UPB\n9\n"),
        ("a/2.csv", f"{header},Servicer_UPB\n{old_rows}"),
        ("a/3.csv", f"{header},Servicer_UPB\n{new_rows}"),
        ("a/4.csv", f"{header},Servicer_UPB\n9\n"),
        ("a/4.csv", None),
        ("b/1.csv", f"{header}\n1\n"),
        ("c/1.csv", f"{header}\n1\n"),
        ("c/2.csv", "other\n"),
    ]:
        tables.file(f"saved-reports/investor_tape/{path}", content)
    audit_csv = "Bridge Audit Report Tpr,Bridge Audit Report Loan ID\nok,007\nok,007\n"
    for book, content in [("a", None), ("a", audit_csv), ("b", audit_csv), ("b", "")]:
        tables.file(
            f"saved-reports/audit_bridge/{book}/report.csv", content, at="2024-06-01"
        )
    state_rows = "".join(
        f"0,{state},,1.5,x\n" for state in "CA CO AZ WA OR TX MO".split()
    )
    grid_csv = f",Year,1,1,1\n0,Purchases Table Month,May\n0\n0\n0,CA,9,9,9\n{state_rows}0,Non-Top 7,1,2\n"
    tables.file(
        "saved-reports/merchant_grid/book/grid.csv", grid_csv + "0,CO,9,9,9\n0,Total\n"
    )
    tables.file("saved-reports/merchant_grid/book/grid.csv", grid_csv)
    cells = [
        '"$-1,250"',
        " 0.25 ",
        "12.5% ",
        "1.2.3",
        "-",
        "",
        "n/a",
        "-£3",
        ".5",
        "1e3",
        "5-",
    ]
    pivot_csv = (
        ",Metric,Sort" + ",May" * 2 * len(cells) + "\n0,WAC,0,0," + ",0,".join(cells)
    )
    tables.file("saved-reports/trend_pivot/book/pivot.csv", pivot_csv)


def _add_json_inputs(tables):
    loan = {
        "loanAccount": "007",
        "a.b": 1.50,
        "A.B": None,
        "": True,
        "note": "é\n\t😀",
        "n": 10**20,
    }
    items = [
        loan,
        None,
        loan,
        {"loanAccount": 7, "list": [1, {"x": None}], "map": {}},
        {},
        "text",
    ]
    for content in [
        envelope(
            getLoanPortfolio=items,
            aPage=[{"x": 1}],
            getInvoiceList=[{"numInvoice": "007"}],
        ),
        BOM + envelope(getNotes=[{"text": "12"}]).encode(),
        '{"data": {"getNotes": [{"twice": 1, "twice": 2e2}]}}',
        envelope(getNotes=[loan]) + "}",
        envelope(getNotes=[loan])[:-3],
        envelope(getApiVersion=[loan], getInvoiceList=[{"numInvoice": "1"}]),
        envelope(getNotes=None, getLoanPortfolio={"loanAccount": "1"}),
        envelope(getNotes=[None]),
        envelope(
            getNotes=[
                {"${USD}": 12345678.25},
                '{"a text": "that looks like an object"}',
            ]
        ),
        envelope(),
        '{"data": []}',
        b'{"data": {"getNotes": [{"a": "\xff"}]}}',
        None,
    ]:
        tables.file("dogwood/daily_extracts/2024/6/05/portfolio/report.json", content)
    for day in ("2024/2/30", "latest"):
        path = f"dogwood/daily_extracts/{day}/portfolio/report.json"
        tables.file(path, envelope(getNotes=[loan]))

    payment = {"date": "2024-02-30", "payerName": " É ", "amount": 1e21}
    charges = [
        None,
        {
            "loanAccount": "007",
            "date": "2024-01-02",
            "totalDue": True,
            "details": [None, payment, {}],
        },
        {"account": "008", "loanAccount": None, "totalDue": "n/a", "details": [None]},
        {"reference": "01", "date": 5, "totalDue": -4, "details": None},
    ]
    payloads = [charges, charges, {"account": "1"}, [], [None], None, "text"]
    for body in [
        *(envelope(getLoanCharges=p) for p in payloads),
        '{"data": []}',
        "<p>",
        "",
        None,
    ]:
        tables.reply("getLoanCharges", body)
    errors = ['{"errors": []}', '{"data": null}', envelope(), "null", "[]"]
    for pull_id, error in enumerate(errors, 2):
        for body in (envelope(getLoanDetails=loan), error, error):
            tables.reply("getLoanDetails", body, pull_id)
    tables.reply("getLoanCharges", envelope(getLoanCharges=[]), 2)
    for api, bodies in {
        "getLoanCharges": ["{}", '{"data": []}'],
        "getLoanDetails": ["<p>", "{}"],
        "getInvoiceDetail": [None],
    }.items():
        for body in bodies:
            tables.reply(api, body, pull_id=9, key="007")

    matter = {"kind": "", "on_hold": False, "court": {"county": None, "docket": -1}}
    notes = [
        None,
        {"noted_on": date(2024, 1, 2), "remark": None},
        {"remark": 'a "b"\né'},
    ]
    tables.add("counsel_docs", doc_id="bare")
    tables.add(
        "counsel_docs", doc_id="old", created_on="2024-06-20 23:59:59.999999", tags=[]
    )
    tables.add(
        "counsel_docs", doc_id="edge", updated_on="2024-06-21", matter=matter, firm={}
    )
    tables.add(
        "counsel_docs", doc_id="new", created_on="2024-06-22 00:00:00.5", notes=notes
    )


def _add_workbooks(tables):
    for i, rows in enumerate(SHEETS):
        for path in (
            "fir/Balances 20240610.xlsx",
            "O'Fir\\${x}/Balances 20240610.xlsx",
            "Rates MAR 2024.xlsx",
            "Alder/Monthly/book/6_1_2024_Advances.xlsx",
            "Dogwood/Monthly/book/FPI Suspense 20240610.xlsx",
            "Dogwood/Monthly/book/Suspense 06.10.24.xlsx",
            f"custody/book/vault.out.2024061012000{i}_COLL_{INVENTORY_FILE_NAME}",
            f"repo/book{i}/house_agg.xlsx",
            f"uk_weekly/book{i}/Sales 28 June 2024.xlsx",
            "trade-finance/book/Quillon Northgate.xlsx",
        ):
            tables.workbook(path, rows)
        tables.workbook(
            f"merchant-raw/a/ytd production {i}.xlsx", rows, at="2024-06-27 12:00"
        )
        tables.workbook(
            "Larch/book/2024-06-10/Master Report  (12).xlsx",
            [["Title"], None, [], [], *rows],
        )
        for path, name in [
            ("fir/MODS 20240610.xlsx", "Mods"),
            ("PostPurchase/Remittance 06.10.2024.xlsx", "LOAN_LEVEL"),
            (
                f"AssetManagement/AM Consolidated {i} 05-JUN-2024.xlsx",
                "Master List_Bridge",
            ),
        ]:
            file_id = tables.workbook(
                path, {"Cover": [["Contents"], ["x"]], name: rows}
            )
            tables.sheet(file_id, 7, name, [["Same sheet name again"], ["y"]])
    for path in (
        "fir/Balances 20241310.xlsx",
        "hazel/Tape 20240610.xlsx",
        "Alder/Monthly/book_7/6_1_2024.xlsx",
        "Dogwood/Monthly/PostPurchase/Remittance 06.10.2024.xlsx",
        "Dogwood/Monthly/book/Suspense_06.10.24.xlsx",
        f"custody/book/vault.out.20240610250000_COLL_{INVENTORY_FILE_NAME}",
        f"custody/book/vault.out.20240610120000_COLL_{INVENTORY_FILE_NAME}",
        f"custody/vault.out.20240110120000_{INVENTORY_FILE_NAME}",
    ):
        tables.workbook(path, SHEETS[0])

    columns = ["LOAN #", "Trans\nCode", " Loan ", "\xa0#"]
    premiums = [["x"], columns, ["1", "NEW"], ["2"], [None, "X", "3"]]
    bad_header_rows = [["Loan # list", "Trans Code"], ["1", "NEW"]]
    for rows in (premiums, premiums[:2], bad_header_rows, [["x"]], []):
        tables.workbook(
            "Merchants/reports/INSURER Premium.xlsx",
            {"A": premiums, "Force Placed": rows},
        )

    exclusion_headers = [
        ["x", LOAN_NUMBER_HEADER],
        [LOAN_NUMBER_HEADER, None, "Gap", LOAN_NUMBER_HEADER, "UPB"],
    ]
    columns = ["Securitization Balance", "Note", "Amount"]
    balances = [["x"], columns, ["A", None, "-1.5"], [None, "n"]]
    for name, exclusions, amounts in [
        ("resent 6.1.2024", [["1", "60", None, "2", "5"]], []),
        (
            "resent 6.1.2024",
            [["1", "90", None, None, "5"], [None, None, None, "2"]],
            [["B", "", "1,0"]],
        ),
        ("shifted 06.01.2024", [["1", None, None, "2", "5"]], [["B", "", "007"]]),
        ("empty 6.2.2024", [], []),
        ("undated 13.1.2024 05-Jun-2024", [["1", "60"]], []),
    ]:
        sheets = {
            "Trigger Data": [["Rev. Per End Date", "A.B"], ["1"]],
            "Targeted Rate": [["Rev. Per End Date"], ["1"]],
            "Exclusion List": exclusion_headers + exclusions,
            "Funding Account Balance": balances + amounts,
        }
        tables.workbook(
            f"AssetManagement/AM Consolidated Securitization {name}.xlsx", sheets
        )
    tables.workbook("AssetManagement/AM Consolidated 6.1.2024.xlsx", sheets)

    for name, header in [
        ("06.10.2024", ["Primary Loan ID", "Loan Number", "Warehouse Line Allocation"]),
        ("quillon", ["Primary Loan ID", "a", "b"]),
        ("Oxbow-Bridge", ["Warehouse Line Allocation", "a", "b"]),
        ("02.30.2024", ["Loan Number", "a", "b"]),
        ("narrow", ["Loan Number", "a"]),
        ("unusable", ["a", "b", "c"]),
    ]:
        tables.workbook(
            f"trade-finance/01.01.2024/{name}.xlsx", [header, ["1"], [None, "2", "3"]]
        )


def _add_lender_files(tables):
    def build_sheets(*names):
        return {name: [["2nd. Lien", "Loan ID"], [name]] for name in names}

    header_only_sheet = {"Sheet1": [["a"]]}
    consolidated_sheets = build_sheets("Consolidated_Tape", "Consolidated")
    tables.workbook(
        "repo/a/2024-6-1/DB tape.xlsx", consolidated_sheets | header_only_sheet
    )
    tables.workbook(
        "repo/a/2024-06-01/db tape.xlsx",
        build_sheets("Sheet1", "SHEET_1", "Consolidated"),
    )
    tables.workbook("repo/a/kvr tape.xlsx", build_sheets("SHEET_1"))
    payoff_sheet_names = [
        f"{prefix}Payoff Loan Details" for prefix in ("", "Equity ", "Perf ", "NPL ")
    ]
    all_sheets = build_sheets(
        "Sheet1", "Consolidated", "Transactions", *payoff_sheet_names
    )
    names = """items tape|2024-2-30 kvr tape|quillon payoff
        |Equity Fund payoff|equity payoff|oxbow payoff
        |northgate payoff|northgate NPL payoff|2024-6-2 northgate performing payoff|ms transaction
        |house tape|house notes|other tape""".split("|")
    for name in names:
        tables.workbook(f"repo/a/{name.strip()}.XLSX", all_sheets)
    tables.file("repo/ms tape.csv")
    columns = [
        "Loan Number",
        "Beginning UPB",
        "Principal",
        "Loss Amount",
        "Gross Interest",
    ]
    for rows in (
        [columns, ["1"] * 6],
        [[*columns, "Warehouse Line"], ["2"]],
        [
            ["x"],
            [*columns, "Warehouse Line"],
            ["3", None, "1", None, None, "A"],
            [None] * 5 + ["A"],
        ],
        [[*columns, "Warehouse Line"], ["4"] * 6],
    ):
        tables.workbook("repo/a/2024-6-1/House Payoff daily report.xlsx", rows)


def _add_uk_reports(tables):
    rates = {
        "28-Jun-24": "1.2",
        "28-JUN-24": "1.25",
        "03-May-24": "ND",
        "31-Apr-24": "1",
    }
    for day, rate in rates.items():
        tables.add("fx_rates", date_text=day, rate_text=rate)
    edge_case_rates = {
        "01-Jan-99": "2",
        "02-Jan-24": " 1",
        "3-Jan-24": "1",
        "04-Jan-24": None,
    }
    for day, rate in edge_case_rates.items():
        tables.add("fx_rates", date_text=day, rate_text=rate)
    header = [None, "Purchases", "Week", "Gap", "MTD", "EOM"]

    def build_sheet(*line_items):
        rows = (
            [None, name, weekly_value, None, "N/a", "3"] if name else []
            for name, weekly_value in line_items
        )
        return [header, *rows]

    footer = [
        ("WAC", None),
        ("Bridging", "0.1"),
        (None, None),
        ("Rehab", "0.2"),
        ("Total", "x"),
    ]
    for name, line_items in [
        ("28 June 2024", [("Rehab", "9"), *footer]),
        (
            "28 June 2024",
            [
                ("Rehab", "1"),
                ("Rehab", "1.0"),
                ("rehab", "x"),
                ("Draws", None),
                *footer,
            ],
        ),
        (
            "03may2024",
            [("Ground up", "5"), ("Rehab", "-2"), *footer[:-1], ("Ground up", "tbd")],
        ),
        ("10 Ma 2024", [("Bridge", "n/a"), *footer]),
        ("07 J  2024", footer[1:2]),
        ("31 June 2024", footer),
        ("01 Sept 2023 then 02 Oct 2023", [("Rehab", "4"), *footer]),
        ("01 Week 2024", footer),
    ]:
        tables.workbook(f"uk_weekly/book/Sales {name}.xlsx", build_sheet(*line_items))


def _add_storage_events(tables):
    for name, updated_at in zip(
        "abbcd", ["06-27 00:00", "06-28", "06-29", "06-29", "06-30"]
    ):
        tables.file(f"merchant-raw/b/{name}.pdf", at=f"2024-{updated_at}")
        tables.file(f"merchant-raw/c/{name}.xlsx", at=f"2024-{updated_at}")
    tables.file("merchant-raw/c/YTD Production.pdf", at="2024-07-01")
    tables.file("merchant-raw/b/YTD Production.pdf", at="2024-06-26 23:59:59")
    for path, updated_at in [
        ("out/Elm_Trial_061024.csv", "06-30"),
        ("out/Elm_edge.csv", "06-24 12:00"),
        ("Elm_edge.csv", "06-24 12:00"),
        ("Elm_edge.csv", "06-24 12:00"),
        ("out/Elm_old.csv", "06-24 11:59:59"),
        ("out/elm_lower.csv", "06-30"),
        ("out/Elm_folder/", "06-30"),
    ]:
        tables.file(path, bucket="remote", at=f"2024-{updated_at}", announced=False)
    tables.file(
        "stop.log", "stop", bucket="control", at="2024-06-27 23:59:59", announced=False
    )
    tables.file("stop.LOG", "stop", bucket="control", at="2024-07-01", announced=False)
    tables.file("inbox/", announced=False)
    finish_times = ["2024-06-27 18:00", "2024-07-01 17:30", "2024-01-01 12:30"]
    finish_times += ["2024-01-02 12:29:59.9", None]
    for run_id, finished_at in enumerate(
        [*finish_times, "2023-12-31 18:00", "2024-07-02 18:00"]
    ):
        tables.add("run_log", run_id=run_id, run_finished_time=finished_at)
    event_sequences = ["DELETE FINALIZE", "FINALIZE FINALIZE", "METADATA_UPDATE"]
    for file_id, event_types in enumerate(event_sequences, 9001):
        for day_offset, event_type in enumerate(event_types.split()):
            event_time = datetime(2024, 6, 9 - day_offset)
            event = tables.event(
                file_id, "not a resource", f"OBJECT_{event_type}", event_time
            )
            tables.add("file_events", **event)


def _add_loans(tables):
    """Add random low-cardinality rows so nulls, duplicates, ties and zero totals are common."""
    random_choice = random.Random(7).choice
    amounts = ["0", "100.25", "-100.25", "998.50", "999.50", "750000", "1000000", None]
    rates = ["0.10125", "0.10135", "0.09700", "0.1", "0", "12.34567", "-0.749", None]
    common_columns = {
        "loan_id": [*(f"{i:03d}" for i in range(12)), None],
        "env": ["prod", "prod", "prod", "nonprod", "PROD"],
        "originator": ["Orvath", "orvath ", "Grand Total", "É", None],
        "product": ["Bridge", "DSCR", "Ground Up", "bridge", None],
        "channel": ["Merchant", "Table Funded", "merchant", None],
        "initial_amount": amounts,
        "max_amount": amounts,
    }
    dates = [
        *"2023-06-27 2024-01-01 2024-06-03 2024-06-11 2024-06-24 2024-06-30".split(),
        None,
    ]
    statuses = ["Submitted", "Submitted", "Total", "😀", "～", None]
    date_strings = ["2024-01-02", "2024-1-2", "2024-02-30", "2024-01-02 ", "TBD", None]
    choices_by_table = {
        "deal_loans": {
            **common_columns,
            "snapshot_date": ["2024-06-27", "2024-06-28", "2024-07-01", "2024-07-01"],
            "loan_state": statuses,
            "close_type": ["PRE", "POST", "PRE", "pre", None],
            "dd_firm": ["Ombrik", "Veltrane Review ", None],
            "created_date": date_strings,
            "closing_date": date_strings,
            "submit_date": dates,
            "current_balance": amounts,
        },
        "purchased_loans": {
            **common_columns,
            **dict.fromkeys(["interest_rate", "net_yield", "as_is_ltv"], rates),
            **dict.fromkeys(["borrower_experience", "risk_score"], [2, 3, None]),
            "loan_status": statuses,
            "source_servicer": [None, *"ABCDEFGHIJKLMNOPQRSTUVWXYZ"],
            "in_snapshot": [True, False, None],
            "loan_purpose": ["Purchase", None],
            "property_type": ["SFR 1-4", None],
            "state_code": ["CA", "TX", "ca", None],
            "purchase_date": [*dates, "2024-07-01"],
            "payoff_date": [*dates, "2024-07-23"],
            "purchase_price": amounts,
            "fico": [650, 800, None],
            "risk_bucket": ["A", "a", "F", None],
        },
        "diligence_items": {
            "exception_id": [2, 10, None],
            "dd_account_name": ["Ombrik", "Veltrane Review", "ombrik", None],
            "initial_comment": ["😀", "～", "", None],
            "dd_response_date": ["2024-06-03", None],
            "is_dd_last_response": [True, False, None],
        },
    }
    for table, columns in choices_by_table.items():
        for _ in range(200):
            tables.add(
                table,
                **{name: random_choice(values) for name, values in columns.items()},
            )
    tables.add(
        "deal_loans", env="nonprod", snapshot_date="2024-07-02", loan_state="Only here"
    )

    delinquency_buckets = [
        "Current",
        "Current",
        "1-29",
        "60-89",
        "120+",
        "REO",
        "60+",
        "current",
        None,
    ]
    balances = [0.0, 100.25, -100.25, 1234.5, 0.125, float("nan"), None]
    tracker_dates = (
        "2021/12/31 2022/1/9 2022/1/31 2022/02/28 2024/2/9 2024/2/29 2024/3/1 2024/5/31"
    )
    for day in [
        *tracker_dates.split(),
        "2024/6/28",
        "2024/07/01",
        "2024/7/1",
        "2024/2/30",
        "xlsx",
    ]:
        for name in ("a.xlsx", "b.xlsx", "c.xlsx.bak", "d.csv"):
            columns = (
                common_columns["loan_id"],
                delinquency_buckets,
                balances,
                common_columns["product"],
            )
            tables.tracker(
                day,
                [
                    tuple(map(random_choice, columns))
                    for _ in range(random_choice([1, 2, 9]))
                ],
                name=name,
                received_at=(
                    "2024-04-01"
                    if day == "2024/2/29"
                    else random_choice(["2022-03-01", "2024-07-09"])
                ),
                mba_header=random_choice(["MBA", "MBA", "MBA-Classification"]),
                originator=random_choice(common_columns["originator"]),
                maturity_date=random_choice(
                    ["2024-06-30", "2024-07-01", "2024-09-29", "2025-07-02", None]
                ),
            )
