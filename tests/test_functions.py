"""Tests that compare column expressions with the equivalent Python results."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr, parse_json

from loanlake import clock
from loanlake.functions import dates, formats, names, numbers, paths
from loanlake.functions.expressions import sql_text
from loanlake.functions.json_values import get_json_type
from loanlake.functions.measures import exact_percentage
from loanlake.operators.columns import create_literal_df
from tests.support.compare import rows_of


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each given value of column ``x``."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
        return [value for (value,) in rows_of(df.select(expression))]

    return evaluate_expression


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (names.safe_name, {"1st Pmt. Date": "_1st Pmt_ Date", ".5": "_5", "٣a": "٣a"}),
        (
            names.snake_name,
            {"LoanID": "loan_i_d", "1stPayDate": "1st_pay_date", "é %": ""},
        ),
        (names.squeezed_name, {" 2nd Lien Amt.": "_2ndLienAmt", "a\tb": "a\tb"}),
        (names.normal_name, {"Loan #": "loan", "\xa0Policy\nNo. 1\t": "policy_no._1"}),
        (
            names.is_kept,
            {"Été": True, "% Rate": True, " a": False, "(a)": False, "": False},
        ),
        (paths.directory, {"a/b\n/c": "a/b\n", "c": "", "a/": "a"}),
        (
            paths.resource_bucket,
            {"projects/_/buckets/b/objects/c/d": "b", "b/objects/c": None},
        ),
        (numbers.plain_number, {"-007.50": -7.5, "1e3": None, "1\n": None, ".5": None}),
        (numbers.embedded_number, {"$-1,250": -1250, "1.2.3": None, "-": None}),
        (numbers.percent_fraction, {" 12.5% ": 0.125, "12.5": None}),
        (
            dates.find_spelled_date,
            {"x 01ju2024": date(2024, 6, 1), "01 Mayo 2024": None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_string_functions(evaluate, function, cases):
    assert evaluate(function("x"), [*cases, None]) == [*cases.values(), None]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (formats.currency, {"1234.5": "$1,234.50", "-5.5": "$-5.50", "0.125": "$0.12"}),
        (formats.compact_amount, {"998.99": "998", "999": "$999", "1234.5": "$1,234"}),
        (
            formats.rate_percent,
            {"0.10125": "10.12%", "0.10135": "10.14%", "12": "1200.00%"},
        ),
        (formats.short_percent, {"0.097": "9.7%", "0.1": "10.0%", "0.10001": "10.0%"}),
        (formats.whole_percent, {"0.749": "74%", "-0.749": "-74%", "0.29": "29%"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_number_formats(evaluate, function, cases):
    assert evaluate(function("x"), [*cases, None], "decimal(12,5)") == [
        *cases.values(),
        None,
    ]


def test_exact_percentages_round_half_to_even(spark):
    rng = random.Random(2)
    cents = [
        (rng.randint(-999, 999), rng.choice([-20000, 20000, 3, 7])) for _ in range(300)
    ]
    cents += [
        (10**17 + 1, 2 * 10**21),
        (10**17, 2 * 10**21),
        (3 * 10**17 - 1, 2 * 10**21),
        (1, 0),
    ]
    amounts = [(Decimal(part) / 100, Decimal(total) / 100) for part, total in cents]
    df = create_literal_df(spark, amounts, "part decimal(24,2), whole decimal(24,2)")
    assert [
        value for (value,) in rows_of(df.select(exact_percentage("part", "whole")))
    ] == [
        round(Fraction(100 * part, total), 2) if total else None
        for part, total in cents
    ]


def test_calendar_functions_match_python_date_arithmetic(evaluate):
    days = [date(2023, 12, 1) + timedelta(offset) for offset in range(430)]
    first_working_days = {
        day.replace(day=1): day for day in reversed(days) if day.weekday() < 5
    }
    expected = [day in first_working_days.values() for day in days]
    assert evaluate(dates.is_first_working_day("x"), days, "date") == expected
    assert [clock.is_first_working_day(day) for day in days] == expected
    sundays = [day - timedelta(clock.days_since_sunday(day)) for day in days]
    assert evaluate(dates.week_start("x", "Sunday"), days, "date") == sundays


def test_credit_periods_end_on_the_last_full_week():
    periods = clock.credit_periods(date(2024, 7, 14))
    assert {period.last for period in periods.values()} == {date(2024, 7, 7)}
    assert [period.first.isoformat() for period in periods.values()] == [
        "2024-07-01",
        "2024-06-10",
        "2024-07-01",
    ]


def test_utc_timestamps_are_independent_of_session_time_zone(spark):
    new_york_session = spark.newSession()
    new_york_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 5)
    utc_columns = dates.to_utc_instant(
        dates.timestamp_ntz_literal(dst_gap_time)
    ), dates.to_utc_instant(dst_gap_time)
    assert rows_of(new_york_session.range(1).select(*utc_columns)) == [
        (dst_gap_time, dst_gap_time)
    ]


def test_detects_json_value_types(evaluate):
    cases = {
        '"1"': "string",
        "1e3": "number",
        "null": "null",
        " {} ": "object",
        "[]": "array",
    }
    assert evaluate(get_json_type(parse_json("x")), cases) == list(cases.values())


def test_sql_literal_round_trips_special_characters(evaluate):
    text = 'O\'Fir \\u0041 \\n ${env:HOME} "é" \n %_'
    assert evaluate(expr(sql_text(text)), [None]) == [text]
