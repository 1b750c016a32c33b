"""Ratio calculations and exact decimal formatting for published rates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelscope.functions.columns import ColumnLike, as_column

RATE_DECIMALS = 12
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning 0.0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(part: ColumnLike, whole: ColumnLike) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is 0."""
    return F.try_divide(as_column(part) * 100.0, whole)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, rounding toward zero. Return null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def truncate_rate(rate: ColumnLike, decimals: int = 4) -> Column:
    """Truncate a rate toward zero. Null, NaN and infinite rates are returned unchanged.

    The rate is cast to a decimal first, because the double for 0.57 is slightly below 0.57 and
    would truncate to 0.5699.
    """
    rate = as_column(rate)
    decimal_rate = rate.cast(f"decimal(30,{RATE_DECIMALS})")
    truncated = F.when(rate < 0, F.ceil(decimal_rate, decimals)).otherwise(
        F.floor(decimal_rate, decimals)
    )
    return F.when(
        F.abs(rate) < _DOUBLE_INTEGER_THRESHOLD, truncated.cast("double")
    ).otherwise(rate)


def ratio_text(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Format the ratio of two counts as a decimal string like `0.75`, `0.0` or `0.666666666667`."""
    dividend = F.abs(as_column(numerator).cast("decimal(19,0)"))
    divisor = F.abs(as_column(denominator).cast("decimal(19,0)"))
    scale = 10**RATE_DECIMALS
    scaled_dividend = dividend * (2 * scale) + divisor
    integer_part = integer_divide(scaled_dividend, divisor * (2 * scale))
    fractional_part = integer_divide(
        F.try_mod(scaled_dividend, divisor * (2 * scale)), divisor * 2
    )
    sign = F.when(safe_ratio(numerator, denominator) < 0, "-").otherwise("")
    padded = F.format_string(
        f"%s%d.%0{RATE_DECIMALS}d", sign, integer_part, fractional_part
    )
    return F.when(integer_part.isNull(), "0.0").otherwise(
        F.regexp_replace(padded, r"(?<!\.)0+$", "")
    )


def log_gamma(x: Column) -> Column:
    """Approximate ln Gamma(x) for x > 0 to about 1e-8.

    Evaluates Stirling's series at x + 4, then applies the gamma recurrence to shift back to x.
    """
    z = x + 4.0
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    stirling = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + series
    return stirling - F.log(x * (x + 1.0) * (x + 2.0) * (x + 3.0))
