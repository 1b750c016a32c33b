"""Tests for column expressions, using hand-picked cases and plain Python reference results."""

import math
from datetime import date, datetime, timedelta
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from dateutil.relativedelta import relativedelta
from pyspark.sql import functions as F

from funnelscope.functions import dates, numbers, parsing


@pytest.fixture
def evaluate(spark):
    """Apply a column function to columns of values, and return the results in order."""

    def run(func, *columns):
        table = pa.table({f"c{i}": list(values) for i, values in enumerate(columns)})
        df = spark.createDataFrame(table, build_ddl_schema(table))
        return df.select(func(*map(F.col, df.columns))).toArrow().column(0).to_pylist()

    def build_ddl_schema(table):
        spark_types = {
            "timestamp[us]": "timestamp_ntz",
            "int64": "bigint",
            "bool": "boolean",
        }
        return ", ".join(
            f"{f.name} {spark_types.get(str(f.type), f.type)}" for f in table.schema
        )

    return run


def test_parse_timestamp_accepts_only_four_supported_formats(evaluate):
    cases = {
        "2016-03-13 02:30:00": datetime(2016, 3, 13, 2, 30),
        "2016-03-13 12:30:59": datetime(2016, 3, 13, 12, 30, 59),
        "3/4/2016 12:05 AM": datetime(2016, 3, 4, 0, 5),
        "3/4/2016 12:05 PM": datetime(2016, 3, 4, 12, 5),
        "12/31/2016 11:59 PM": datetime(2016, 12, 31, 23, 59),
        "03/04/2000 1:12 AM": datetime(2000, 3, 4, 1, 12),
        "2/29/2016": datetime(2016, 2, 29),
        "1/2/99": datetime(2099, 1, 2),
    }
    invalid = [
        "2/29/2015",
        "2016-01-01",
        "2016-01-01 24:00:00",
        "1/1/2016 0:10 AM",
        "1/1/216",
    ]
    invalid += ["1/1/2016 1:60 PM", "1/1/2016\n", "1/1/0000", "42438", "", None]
    expected = [*cases.values(), *[None] * len(invalid)]
    assert evaluate(parsing.parse_timestamp, [*cases, *invalid]) == expected


def test_parse_serial_date_handles_1900_and_1904_date_systems(evaluate):
    cases = [
        ("42438.6442708333", False, datetime(2016, 3, 9, 15, 27, 45)),
        ("42438.9999999", False, datetime(2016, 3, 10)),
        ("4.2438E4", False, datetime(2016, 3, 9)),
        ("1", False, datetime(1900, 1, 1)),
        ("60", False, None),
        ("61", False, datetime(1900, 3, 1)),
        ("0", True, datetime(1904, 1, 1)),
        ("-1", True, None),
        ("1e300", False, None),
        ("NaN", False, None),
    ]
    serials, is_1904_flags, expected = zip(*cases, strict=True)
    assert evaluate(parsing.parse_serial_date, serials, is_1904_flags) == list(expected)


def test_split_csv_line_enforces_strict_quoting(evaluate):
    long_cell = 'a "quoted" word, ' * 20_000
    cases = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""hi""", x ,""': ["a,b", 'say "hi"', " x ", ""],
        '"' + long_cell.replace('"', '""') + '"': [long_cell],
        ",".join(['"x"'] * 20_000): ["x"] * 20_000,
        'a,"unclosed': None,
        '"closed"early,b': None,
        'bare"quote,b': None,
    }
    cells = evaluate(
        lambda line: F.transform(parsing.split_csv_line(line), parsing.unquote), cases
    )
    assert cells == list(cases.values())


def test_column_name_strips_only_spaces_and_slashes(evaluate):
    headers = ["Field / Event", "Probability (%)", "Old\\Value", "Opp.\xa0Name"]
    expected = ["FieldEvent", "Probability(%)", "OldValue", "Opp.\xa0Name"]
    assert evaluate(parsing.column_name, headers) == expected


def test_rate_truncation_and_formatting_match_decimal_arithmetic(evaluate):
    pairs = [(n, d) for d in range(1, 120) for n in range(d + 1)] + [
        (1, 8192),
        (1, 30_000),
    ]
    exact = [
        (Decimal(n) / d).quantize(Decimal("1e-12"), ROUND_HALF_UP) for n, d in pairs
    ]
    truncated = [float(value.quantize(Decimal("1e-4"), ROUND_DOWN)) for value in exact]
    assert evaluate(numbers.truncate_rate, [n / d for n, d in pairs]) == truncated
    assert evaluate(numbers.truncate_rate, truncated) == truncated
    formatted = evaluate(numbers.ratio_text, *zip(*pairs, strict=True))
    assert [Decimal(text) for text in formatted] == exact
    fixed_point = evaluate(
        numbers.ratio_text, [3, 0, 0, 5, 10**18, 1], [4, 7, 0, 5, 10, 30_000]
    )
    assert fixed_point == [
        "0.75",
        "0.0",
        "0.0",
        "1.0",
        "100000000000000000.0",
        "0.000033333333",
    ]


def test_log_gamma(evaluate):
    values = [1e-6, 0.02, 0.5, 1.0, 2.0, 7.25, 1e3, 1e7]
    expected = pytest.approx(
        [math.lgamma(value) for value in values], rel=1e-12, abs=1e-8
    )
    assert evaluate(numbers.log_gamma, values) == expected


def test_fiscal_year_end_defaults_to_september_and_is_configurable(evaluate):
    timestamps = [
        datetime(2015, 9, 30, 23, 59),
        datetime(2015, 10, 1),
        datetime(2016, 1, 1),
    ]
    assert evaluate(dates.fiscal_period, timestamps) == ["2015Q4", "2016Q1", "2016Q2"]
    calendar_quarters = evaluate(
        lambda ts: dates.fiscal_period(ts, end_month=12), timestamps
    )
    assert calendar_quarters == ["2015Q3", "2015Q4", "2016Q1"]


def test_subtract_months_clamps_to_month_end():
    for day in (date(2015, 1, 1) + timedelta(days=n) for n in range(800)):
        for months in (3, 12, 33):
            assert dates.subtract_months(day, months) == day - relativedelta(
                months=months
            )


def test_report_months_have_thirty_days():
    assert dates.subtract_report_months(date(2016, 7, 13), 9) == date(2015, 10, 17)
    assert dates.subtract_report_months(date(2016, 7, 13), 1) == date(2016, 6, 13)


def test_crm_response_must_be_single_valid_json_object(evaluate):
    cases = {
        ' {"success": true} ': "success",
        '{"success": false}': "failed",
        '{"success":true},"end"': "unreadable",
        '{"success":true},"end"]': "unreadable",
        '{"success":true}{}': "unreadable",
        '{"success":true': "unreadable",
        '{"success":false,"success":true}': "unreadable",
        '{"success":"true"}': "unreadable",
        None: "unreadable",
    }
    statuses = evaluate(
        lambda text: parsing.get_response_status(parsing.parse_crm_response(text)),
        cases,
    )
    assert statuses == list(cases.values())
