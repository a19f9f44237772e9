"""Lenient type coercion of landed text: bad values become null, rows stay.

ANSI mode makes a plain ``cast`` of bad text throw, and ``try_cast`` accepts
forms the feed should not (``1d``, ``NaN``, ``2016-05-10 junk``). Each parser
therefore guards the cast with an exact pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.text import _col, strip_ws

# ISO dates: YYYY, YYYY-M(M), or YYYY-M(M)-D(D) with an optional time of day
# after 'T' or one space (H:MM or HH:MM, optional :SS and fraction).
DATE_PATTERN = (
    r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})"
    r"(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)?)?$"
)

# Plain decimal numbers: optional sign, digits with optional fraction or a
# bare fraction, optional exponent. Rejects NaN, inf and Java's 1d / 2f forms.
NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?$"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def parse_date(c, stripped: bool = False) -> Column:
    """Parse ISO date text; a missing month or day is 1, time is dropped.

    The exact-form guard runs first; Spark's date cast then checks the
    calendar (month 1-12, day in month) and ignores the time part.
    """
    t = _col(c) if stripped else strip_ws(_col(c))
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def _number_text(c, stripped: bool = False) -> tuple[Column, Column]:
    t = _col(c) if stripped else strip_ws(_col(c))
    return t, t.rlike(NUMBER_PATTERN)


def parse_double(c, stripped: bool = False) -> Column:
    """Parse decimal text to the nearest double; everything else is null."""
    t, ok = _number_text(c, stripped)
    return F.when(ok, t.cast("double"))


def year_decimal(c, stripped: bool = False) -> Column:
    """The decimal value of a year text that is a number, else null.

    A fraction too small for the decimal's 18 places is kept as a half, so that
    it still counts as one.
    """
    t, ok = _number_text(c, stripped)
    value = t.try_cast("decimal(38,18)")
    half = (F.floor(value) + F.lit(0.5).cast("decimal(2,1)")).cast("decimal(38,18)")
    return F.when(ok, F.when((value == F.floor(value)) & _has_fraction(t), half).otherwise(value))


def _has_fraction(number: Column) -> Column:
    """Whether digits other than 0 stand behind the point once the exponent has moved it."""
    mantissa = F.regexp_extract(number, r"^[+-]?([0-9.]+)", 1)
    exponent = F.coalesce(F.regexp_extract(number, r"[eE]([+-]?\d+)$", 1).try_cast("double"), F.lit(0.0))
    decimals = F.when(mantissa.contains("."), F.length(F.substring_index(mantissa, ".", -1))).otherwise(0)
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    used = F.regexp_replace(digits, "0+$", "")
    plain = number.rlike(r"^[+-]?\d+(?:\.0*)?$")
    return ~plain & (used != "") & (decimals - exponent - (F.length(digits) - F.length(used)) > 0)


def year_from_decimal(dec: Column) -> Column:
    whole = dec == F.floor(dec)
    return F.when(whole & dec.between(_INT_MIN, _INT_MAX), dec.cast("int"))


def fractional_from_decimal(dec: Column) -> Column:
    return F.coalesce((dec != F.floor(dec)) & dec.between(_INT_MIN, _INT_MAX), F.lit(False))


def parse_year(c, stripped: bool = False) -> Column:
    """Parse a whole number that fits in 32 bits; fractions and others are null."""
    return year_from_decimal(year_decimal(c, stripped))


def year_is_fractional(c, stripped: bool = False) -> Column:
    """True for a number with a non-zero fractional part inside the 32-bit range."""
    return fractional_from_decimal(year_decimal(c, stripped))
