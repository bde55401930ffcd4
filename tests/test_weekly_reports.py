"""Tests for the trend sheet against hand-calculated values, and weekly report control totals."""

from collections import defaultdict

import pytest

from loanlake.jobs import JOBS
from loanlake.sinks.editions import read_published
from tests.support.compare import rows_of


def weekly_series(run):
    series = defaultdict(list)
    for _, *labels, _, value in sorted(rows_of(run(JOBS["weekly_trend_full_sheet"]))):
        series[tuple(labels)].append(value)
    return series


def test_full_trend_sheet_includes_summary_values(spark, folders, warehouse):
    sheet_rows = rows_of(JOBS["weekly_trend_full_sheet"](spark, folders["sample"]))
    assert {row[0] for row in sheet_rows} == set(range(1, 14))
    values_by_key = {
        (metric if section == "Purchases & Draws" else section, line, week): value
        for _, section, metric, line, week, value in sheet_rows
    }
    for _, line, week, section, value in warehouse("sample").sql("weekly_trend_report"):
        assert values_by_key[section, line, week] == pytest.approx(value)


def test_draws_and_first_losses_are_derived_from_loan_history(run, tables):
    loan = {"env": "prod", "loan_id": "1", "product": "Bridge", "channel": "Merchant"}
    tables.add("purchased_loans", **loan, purchase_date="2024-06-03", max_amount="200")
    history = [
        (3, "Current", 100.0),
        (10, "120+", None),
        (17, "REO", 130.0),
        (24, "REO", 120.0),
    ]
    for day, bucket, balance in history:
        tables.tracker(f"2024/6/{day}", [("1", bucket, balance)])
    series = weekly_series(run)

    assert series["Purchases & Draws", "Draws", "Merchant"] == [0, 0, 30, 0]
    assert series["Purchases & Draws", "Purchases and draws", "Bridge"] == [
        200,
        0,
        30,
        0,
    ]
    assert series["Purchases & Draws", "Draws", "DSCR"] == [0, 0, 0, 0]
    assert series["First Loss", "Loans", "Total"] == [0, 1, 0, 0]
    assert series["First Loss", "Balance", "Total"] == [0, 100, 0, 0]
    assert series["Rolling 4", "Draws", "Total"] == [0, 0, 10, 7.5]


def test_all_trend_sections_for_week_with_two_purchases(run, tables):
    columns = "purchase_date max_amount initial_amount purchase_price"
    columns += " interest_rate net_yield as_is_ltv"
    common_fields = {"env": "prod", "product": "Bridge", "property_type": "SFR 1-4"}
    for loan_id, values, fico, payoff_date in [
        ("year before", "2023-06-05 200 200 200 0.05 0.05 0.5", 600, "2024-06-07"),
        ("four before", "2024-05-06 800 800 800 0.05 0.05 0.5", 600, None),
        ("two before", "2024-05-20 600 600 600 0.08 0.06 0.4", 650, None),
        ("small", "2024-06-03 100 50 52 0.10 0.08 0.5", 700, None),
        ("large", "2024-06-09 300 150 158 0.14 0.12 0.7", 800, None),
    ]:
        loan = dict(zip(columns.split(), values.split()), loan_id=loan_id, fico=fico)
        tables.add("purchased_loans", **common_fields, **loan, payoff_date=payoff_date)
    tables.tracker("2024/5/31", [("two before", "Current", 500.0)])
    tables.tracker("2024/6/7", [("two before", "120+", 540.0)])
    for entry_id, entry_type, amount in [
        (1, "Draw", "45"),
        (1, "Draw", "45"),
        (2, "Loss", "7"),
    ]:
        entry = {"entry_id": entry_id, "entry_type": entry_type, "amount": amount}
        tables.add(
            "loan_ledger", **entry, loan_id="two before", posted_date="2024-06-04"
        )

    last_week = {
        key[:2]: row[-1]
        for key, row in weekly_series(run).items()
        if "Bridge" in key[2]
    }
    assert last_week == pytest.approx(
        {
            ("Purchases & Draws", "Purchases"): 400,
            ("Purchases & Draws", "Draws"): 40,
            ("Purchases & Draws", "Purchases and draws"): 440,
            ("Purchases & Draws", "Booked draws"): 45,
            ("Loan Count", "Loans"): 2,
            ("Payoffs", "Payoffs"): 200,
            ("Payoff Count", "Loans"): 1,
            ("WAC", "Interest rate"): 0.13,
            ("NET-WAC", "Net yield"): 0.11,
            ("First Loss", "Balance"): 540,
            ("First Loss", "Loans"): 1,
            ("First Loss", "Booked losses"): 7,
            ("Purchase Premium", "Premium"): 0.05,
            ("Credit Metrics", "Average loan"): 200,
            ("Credit Metrics", "Credit score"): 775,
            ("Credit Metrics", "Loan to value"): 0.65,
            ("Rolling 4", "Purchases"): 250,
            ("Rolling 4", "Draws"): 10,
            ("Rolling 4", "Payoffs"): 50,
            ("Rolling 4", "Loans"): 0.75,
            ("Rolling 4 Weighted", "Interest rate"): 0.10,
            ("Rolling 4 Weighted", "Net yield"): 0.08,
            ("Rolling 4 Weighted", "Credit score"): 700,
            ("Rolling 4 Weighted", "Loan to value"): 0.5,
            ("4 Week Average Delta", "Purchases"): 0.25,
            ("Year over Year", "Purchases"): 1,
            ("Year over Year", "Loans"): 1,
        }
    )


def test_control_totals_match_source_job_outputs(spark, folders, output):
    totals = JOBS["weekly_reports_publish"](
        spark, folders["sample"], output=str(output)
    ).collect()
    assert len(totals) == 35 and all(row.is_published for row in totals)
    totals_by_key = {
        (row.report, row.block_no, row.measure): (row.cell_count, row.cell_sum)
        for row in totals
    }
    compared_keys = set()
    for report, blocks, job in [
        ("merchant", [1], "merchant_weekly_purchases"),
        ("merchant", [2, 3, 4], "merchant_rolling_trend"),
        ("credit", [1, 2], "risk_band_allocation"),
        ("credit", [3], "credit_metrics_by_period"),
        ("uk", [1, 3, 4], "uk_weekly_trend"),
        ("uk", [2, 3], "uk_weekly_rate_trend"),
        ("trend", [1], "weekly_trend_full_sheet"),
    ]:
        table = JOBS[job](spark, folders["sample"]).toArrow()
        for key in totals_by_key:
            if key[0] == report and key[1] in blocks and key[2] in table.column_names:
                values = table[key[2]].drop_null().to_pylist()
                assert totals_by_key[key] == pytest.approx(
                    (len(values), float(sum(values)))
                )
                compared_keys.add(key)
    assert set(totals_by_key) - compared_keys == {
        ("trend", 1, name) for name in ("rolling_4", "delta_4", "yoy")
    }
    sheets = read_published(spark, f"{output}/reports/weekly_credit/2024-07-01")
    assert list(sheets) == ["1 risk_percent", "2 risk_dollars", "3 other_metrics"]
    assert sheets["2 risk_dollars"].columns[:3] == ["line", "measure", "prior_week"]


def test_nothing_is_published_for_unreleased_date(run, output):
    totals_df = run(JOBS["weekly_reports_publish"], report_names=["uk"])
    assert (
        rows_of(totals_df.select("is_published", "cell_count", "cell_sum"))
        == [(False, None, None)] * 6
    )
    assert not (output / "reports").exists()
