"""Strict parsers for exported reports and CRM responses.

Each parser returns null for malformed input, so a single bad cell never fails a load.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelscope.functions.columns import ColumnLike, as_column
from funnelscope.functions.dates import interval_literal, timestamp_literal

# Characters stripped from a header to form a column name.
HEADER_SEPARATOR_CHARS = " /\\"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"

# Maps each date pattern found in exports to the replacement that puts it in ISO order.
_DATE_FORMATS = {
    r"\A(\d\d?)/(\d\d?)/(\d{4})\z": "$3-$1-$2",
    r"\A(\d\d?)/(\d\d?)/(\d{4}) (0?[1-9]|1[0-2]):(\d\d) [AP]M\z": "$3-$1-$2 $4:$5",
    r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z": "$0",
    r"\A(\d\d?)/(\d\d?)/(\d\d)\z": "20$3-$1-$2",
}
_YEAR_ZERO = "0000"

_SECONDS_PER_DAY = 86_400
_EXCEL_EPOCH = date(1899, 12, 30)
_EXCEL_1904_OFFSET_DAYS = (date(1904, 1, 1) - _EXCEL_EPOCH).days
_MAX_SERIAL_DAY = (date.max - _EXCEL_EPOCH).days
# Excel treats 1900 as a leap year, so this serial maps to the nonexistent 1900-02-29.
_EXCEL_1900_LEAP_DAY_SERIAL = 60

SUCCESS = "success"
FAILED = "failed"
UNREADABLE = "unreadable"


def column_name(header: ColumnLike) -> Column:
    """Strip separators from a header, e.g. `Field / Event` becomes `FieldEvent`.

    Case and other punctuation are preserved.
    """
    return F.translate(header, HEADER_SEPARATOR_CHARS, "")


def split_csv_line(line: ColumnLike) -> Column:
    """Split a CSV line into cells, keeping their quotes. Return null if the line is malformed.

    Spark's built-in CSV parser silently repairs broken quoting, so it would accept truncated lines.
    """
    line = as_column(line)
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), quoted_cells
    )


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a `split_csv_line` cell and unescape doubled quotes."""
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss`, `M/d/yyyy h:mm AM`, `M/d/yyyy` or `M/d/yy` (as 20yy)."""
    text = as_column(text)
    iso_text = F.when(text.contains(_YEAR_ZERO), None)
    for pattern, replacement in _DATE_FORMATS.items():
        iso_text = iso_text.when(
            text.rlike(pattern), F.regexp_replace(text, pattern, replacement)
        )
    is_hour_12 = text.endswith("M") & text.contains(" 12:")
    half_day_offset = text.endswith("PM").cast("int") - is_hour_12.cast("int")
    return (
        iso_text.try_cast("timestamp_ntz")
        + interval_literal(timedelta(hours=12)) * half_day_offset
    )


def parse_serial_date(number: ColumnLike, counts_from_1904: ColumnLike) -> Column:
    """Parse an Excel serial date, rounded to the nearest second."""
    serial = as_column(number).try_cast("double")
    days = (
        F.when(as_column(counts_from_1904), serial + _EXCEL_1904_OFFSET_DAYS)
        .when(serial < _EXCEL_1900_LEAP_DAY_SERIAL, serial + 1)
        .when(serial >= _EXCEL_1900_LEAP_DAY_SERIAL + 1, serial)
    )
    seconds = F.floor(days * _SECONDS_PER_DAY + 0.5)
    timestamp = timestamp_literal(_EXCEL_EPOCH) + F.make_dt_interval(secs=seconds)
    return F.when((serial >= 0) & (days <= _MAX_SERIAL_DAY), timestamp)


def parse_percent(text: ColumnLike) -> Column:
    """Parse an integer from 0 to 100."""
    return F.regexp_extract(text, r"\A0*(100|\d\d?)(?:\.0+)?\z", 1).try_cast("int")


def parse_crm_response(response: ColumnLike) -> Column:
    """Parse a CRM response as a variant. Return null unless it is exactly one complete JSON value.

    Spark ignores anything after the first value. To detect trailing content, the response is
    wrapped in an array and followed by its own MD5 digest, a sentinel that the input cannot forge.
    Objects with duplicate keys are ambiguous and are treated as malformed.
    """
    sentinel = F.md5(response)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), response, F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_single_value = F.try_variant_get(parsed, "$[1]", "string") == sentinel
    return F.when(is_single_value, F.try_variant_get(parsed, "$[0]", "variant"))


def get_response_status(response: ColumnLike) -> Column:
    """Map a parsed response's boolean `success` to `success` or `failed`, else `unreadable`."""
    flag = F.try_variant_get(response, "$.success", "variant")
    succeeded = F.when(F.schema_of_variant(flag) == "BOOLEAN", flag.cast("boolean"))
    return F.when(succeeded, SUCCESS).when(~succeeded, FAILED).otherwise(UNREADABLE)


def get_first_error_code(response: ColumnLike) -> Column:
    return F.try_variant_get(response, "$.errors[0].statusCode", "string")


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format. Return null for anything else."""
    return F.regexp_extract(text, r"\A\d{4}-\d\d-\d\d\z", 0).try_cast("date")


def parse_amount(text: ColumnLike) -> Column:
    """Parse up to 15 digits plus optional decimals. Signs, separators and spaces yield null."""
    return F.regexp_extract(text, r"\A\d{1,15}(\.\d+)?\z", 0).try_cast("double")
