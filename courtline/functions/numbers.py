"""Numeric column expressions: lenient casts and exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.text import utrim


# Most cells are plain digits. They are told apart first, as trimming every cell takes far longer.
_DIGITS = r"^[0-9]{1,9}$"
_DECIMAL = r"^[0-9]{1,9}\.[0-9]{1,9}$"


def as_double(c: Column) -> Column:
    """Text read as a double, or null when it is not a number (quotes around NaN allowed)."""
    t = F.regexp_replace(utrim(c), r'^"(.*)"$', "$1")
    # A cast alone would take the type letters of "12d" and "1.5f".
    lenient = F.when(~t.rlike("[0-9.][dDfF]$"), t).try_cast("double")
    return F.when(c.rlike(_DECIMAL), c.try_cast("double")).otherwise(lenient)


# Decimal text with an optional exponent, and nothing else: no type letters, no NaN.
_NUMBER = r"^[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?$"


def whole_number(c: Column, dtype: str = "bigint") -> Column:
    """Text truncated toward zero, exactly; null if it is no number or too large for the type."""
    t = utrim(c)
    lenient = F.when(t.rlike(_NUMBER), t).try_cast("decimal(38,18)").try_cast(dtype)
    return F.when(c.rlike(_DIGITS), c.try_cast(dtype)).otherwise(lenient)


def is_not_whole_number(c: Column, dtype: str = "bigint") -> Column:
    """True when non-blank text is not a number that fits the type."""
    return c.isNotNull() & ~c.rlike(_DIGITS) & (utrim(c) != "") & whole_number(c, dtype).isNull()


def truncated(c: Column, dtype: str = "int") -> Column:
    """Blank or null text is 0; otherwise the number truncated toward zero."""
    return F.coalesce(whole_number(c, dtype), F.lit(0).cast(dtype))


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative whole numbers below 2^53."""
    return ((a - a % b) / b).cast("bigint")


def half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, exactly, as a double.

    Integer arithmetic keeps binary rounding out:
    round(n / d, p) = sign(n) * ((2 * 10^p * |n| + d) div (2 * d)) / 10^p for d > 0.
    Null when den is null or not positive.
    """
    scale = 10 ** places
    n = num.cast("bigint")
    d = den.cast("bigint")
    whole = int_div(F.lit(2 * scale) * F.abs(n) + d, F.lit(2) * d)
    signed = F.when(n < 0, -whole).otherwise(whole)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))
