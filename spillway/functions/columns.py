"""Scalar column functions for cleaning feeds.

All of them are built from Spark's native expressions, so they stay in the JVM and in
whole-stage code generation; none needs a Python UDF.  They behave the same with ANSI mode
on or off and in every session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text that is an optional sign and digits, optionally followed by '.' and more digits,
# with surrounding white space; group 1 is the integer part.
_LENIENT_INT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# A value that begins with a yyyy-MM-dd date, optionally followed by a space and more text.
_DAY_PREFIX = r"^\d{4}-\d{2}-\d{2}( .*)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_hhmm(c: ColumnOrName) -> tuple[Column, Column]:
    """Split an HHMM integer into (hour, minute); 5 is 00:05 and 1275 is 12 h 75 min."""
    c = _col(c)
    return F.floor(c / 100).cast("int"), F.pmod(c, F.lit(100)).cast("int")


def readable_day(c: ColumnOrName) -> Column:
    """The date that text starts with (``yyyy-MM-dd``, optionally then a space and more).

    Other patterns, impossible dates and NULL give NULL.  Date columns pass through.
    """
    c = _col(c)
    text = c.cast("string")
    return F.when(text.rlike(_DAY_PREFIX), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def date_to_epoch(c: ColumnOrName) -> Column:
    """Epoch seconds of midnight UTC of a date (or of a readable date text)."""
    return F.unix_date(readable_day(c)).cast("long") * F.lit(86400)


def acquisition_time(day: ColumnOrName, hhmm: ColumnOrName) -> Column:
    """Zone-free timestamp: midnight of ``day`` plus the hours and minutes of ``hhmm``.

    Out-of-range times roll over: 2400 is the next midnight, 1275 is 13:15.
    """
    hour, minute = split_hhmm(hhmm)
    minutes = hour.cast("long") * 60 + minute
    return F.timestamp_add("MINUTE", minutes, readable_day(day).cast("timestamp_ntz"))


def assemble_datetime(day: ColumnOrName, hhmm: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of :func:`acquisition_time`; NULL if either input is."""
    return acquisition_time(day, hhmm).cast("string")


def utc_instant(ntz: ColumnOrName) -> Column:
    """Read a zone-free timestamp (or its text) as a UTC wall-clock time, giving an instant."""
    return parse_utc_timestamp(_col(ntz).cast("string"))


def parse_utc_timestamp(c: ColumnOrName, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text written in ``pattern`` as UTC wall-clock time; other text gives NULL."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(pattern + "X"))


def lenient_int(c: ColumnOrName) -> Column:
    """Integer part of text such as ``' 75001.6 '`` or ``'+1200'``.

    Empty text, letters, exponents, inner spaces and values outside the int range give NULL.
    """
    digits = F.regexp_extract(_col(c).cast("string"), _LENIENT_INT, 1)
    return F.when(digits != "", digits).try_cast("int")


def null_outside(c: ColumnOrName, lower: int, upper: int) -> Column:
    """Keep values in ``[lower, upper)``; others become NULL and the row stays."""
    c = _col(c)
    return F.when((c >= lower) & (c < upper), c)


def code_prefix(c: ColumnOrName, divisor: int = 1000) -> Column:
    """Truncating division, e.g. the department number of a postal code."""
    return (_col(c) / divisor).cast("int")


def recode(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace listed values exactly (case-sensitive) and leave the others."""
    c = _col(c)
    out = None
    for key, value in mapping.items():
        out = F.when(c == key, F.lit(value)) if out is None else out.when(c == key, F.lit(value))
    return c if out is None else out.otherwise(c)


def grouped_int(c: ColumnOrName, separator: str = ",") -> Column:
    """Remove every thousands separator, then convert leniently to an integer."""
    return lenient_int(F.replace(_col(c).cast("string"), F.lit(separator), F.lit("")))


def rounded_percent(part: ColumnOrName, total: ColumnOrName, scale: int = 2) -> Column:
    """``100 / total * part`` in doubles, in that order, rounded half-up to ``scale`` places."""
    share = F.try_divide(F.lit(100.0), _col(total).cast("double")) * _col(part)
    return F.round(share, scale)


def confidence_level(c: ColumnOrName, low: int = 40, high: int = 100,
                     null_label: str = "high") -> Column:
    """Label a percentage: ``low`` up to ``low``, ``nominal`` below ``high``, else ``high``.

    NULL gets ``null_label``.
    """
    c = _col(c)
    return (F.when(c.isNull(), F.lit(null_label))
            .when(c <= low, F.lit("low"))
            .when(c < high, F.lit("nominal"))
            .otherwise(F.lit("high")))


def fold_text(c: ColumnOrName) -> Column:
    """Trim surrounding (Unicode) white space and lower-case, so spelling variants match."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def utc_date(c: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def monday_of(day: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return F.next_day(F.date_sub(_col(day), 7), "Mon")
