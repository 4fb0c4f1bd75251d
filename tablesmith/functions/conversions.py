"""Forgiving text-to-type conversions applied when raw text is typed.

Raw landings are untyped text written by relational exports.  The loader types
them by the declared source type and never fails a row: junk numbers become 0,
junk dates become NULL (or a sentinel).  Each function returns a Spark Column
built from native expressions, so whole tables convert inside whole-stage
codegen with no Python round trip.
"""

from __future__ import annotations

import datetime as dt

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text made only of ASCII digits (\A and \z so a trailing newline never matches).
_DIGITS = r"\A[0-9]+\z"
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
# Decimal text as Python's float() reads it: spaces, sign, digits with an
# optional point (or a point and digits), optional exponent; or inf/infinity.
_DECIMAL = r"(?i)\A\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\s*\z"
_NAN = r"(?i)\A\s*[+-]?nan\s*\z"
# A date followed by a 24-hour time of day; anything may follow (a fraction).
_DATE_AND_TIME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# A date, optionally followed by a space and a time with an optional fraction.
_DATE_OPT_TIME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z"

SENTINEL_DATE = _dt.date(1900, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int_or_zero(c: Column | str, signed: bool = False) -> Column:
    """Digits-only text -> int; anything else (NULL, signs, spaces, points) -> 0.

    Text of digits too large for an int gives NULL.  ``signed=True`` also
    accepts a leading sign, keeping negative values.
    """
    c = _col(c)
    pattern = _SIGNED_DIGITS if signed else _DIGITS
    return F.when(c.rlike(pattern), c.try_cast("int")).otherwise(F.lit(0))


def is_decimal_text(c: Column | str) -> Column:
    """Whether text reads as a number, infinity or nan."""
    c = _col(c)
    return c.rlike(_DECIMAL) | c.rlike(_NAN)


def to_double_or_zero(c: Column | str) -> Column:
    """Decimal text -> double, NaN for nan, +-Infinity for inf; else 0.0."""
    c = _col(c)
    return (
        F.when(c.rlike(_DECIMAL), F.trim(c).try_cast("double"))
        .when(c.rlike(_NAN), F.lit(float("nan")))
        .otherwise(F.lit(0.0))
    )


def datetime_to_date(c: Column | str) -> Column:
    """Date of text that begins 'yyyy-MM-dd HH:mm:ss' (24-hour); else NULL.

    Any fraction may follow the seconds.  A date without a time, or an
    impossible date such as 2023-02-30, gives NULL.
    """
    c = _col(c)
    day = F.regexp_extract(c, _DATE_AND_TIME, 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")


def _format_guard(fmt: str) -> str | None:
    """A regex that text must match for a purely numeric date format.

    ``MM-dd-yyyy`` becomes ``\\A[0-9]{2}-[0-9]{2}-[0-9]{4}\\z`` so unpadded or
    over-long fields are refused before parsing.  Formats with other letters
    get no guard.
    """
    if re.search(r"[A-Za-z]", re.sub(r"[yMd]", "", fmt)):
        return None
    out = []
    for m in re.finditer(r"([yMd])\1*|[^A-Za-z]", fmt):
        token = m.group(0)
        out.append("[0-9]{%d}" % len(token) if token[0] in "yMd" else re.escape(token))
    return r"\A" + "".join(out) + r"\z"


def date_with_format(c: Column | str, fmt: str = "MM-dd-yyyy") -> Column:
    """Date text in one fixed format -> date; anything else -> NULL."""
    c = _col(c)
    parsed = F.try_to_date(c, fmt)
    guard = _format_guard(fmt)
    return parsed if guard is None else F.when(c.rlike(guard), parsed)


def date_or_sentinel(c: Column | str, sentinel: _dt.date = SENTINEL_DATE) -> Column:
    """'yyyy-MM-dd' text (optionally with a time) -> date; else the sentinel."""
    c = _col(c)
    day = F.regexp_extract(c, _DATE_OPT_TIME, 1)
    parsed = F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")
    return F.coalesce(parsed, F.lit(sentinel))


def timestamp_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp constant, the same in every session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
