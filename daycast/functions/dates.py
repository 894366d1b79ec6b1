"""Day-first order date text to calendar dates.

Accepted shapes, after trimming outer white space, each optionally followed by a
space and a time of day that is ignored:

* ``D-M-YYYY`` and ``D/M/YYYY`` (day first, day and month of one or two digits)
* ``YYYY-MM-DD``

Callers whose text has other shapes name them as an ordered list of patterns, which then
are the only ones.  Month-first is never guessed.  Text that has an accepted shape but names no real
day (``31-02-2021``) is an invalid date; any other non-empty text is a bad format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional trailing time of day: a space, then H:MM, H:MM:SS or H:MM:SS.fff.
TIME_SUFFIX = r"(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?"
# Day first with '-' or '/' used twice: groups day, separator, month, year.
DAY_FIRST_PATTERN = r"^(\d{1,2})([-/])(\d{1,2})\2(\d{4})" + TIME_SUFFIX + r"\z"
# ISO year-month-day: groups year, month, day.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})" + TIME_SUFFIX + r"\z"

# The common shapes with no white space or time of day, read without the
# general patterns: two-digit day and month first, or ISO.
PLAIN_DAY_FIRST = r"^\d{2}-\d{2}-\d{4}\z"
PLAIN_ISO = r"^\d{4}-\d{2}-\d{2}\z"

INVALID_DATE = "invalid_date"
BAD_FORMAT = "bad_format"


def trimmed(text: Column) -> Column:
    """Text with outer white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _ymd(year: Column, month: Column, day: Column) -> Column:
    # try_to_date resolves strictly, so 31-02 or 00-00 gives NULL rather than an error.
    iso = F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int"))
    return F.try_to_date(iso, "yyyy-MM-dd")


def parse_day_first(text: Column) -> Column:
    """DATE for readable text, NULL for null, empty, malformed or impossible dates.

    Text already in a plain shape is parsed directly; only other text pays for
    trimming and the general patterns.  Both routes give the same date.
    """
    return (
        F.when(text.rlike(PLAIN_DAY_FIRST), F.try_to_date(text, "dd-MM-yyyy"))
        .when(text.rlike(PLAIN_ISO), F.try_to_date(text, "yyyy-MM-dd"))
        .otherwise(_parse_general(text))
    )


def _parse_general(text: Column) -> Column:
    t = trimmed(text)
    day_first = _ymd(
        F.regexp_extract(t, DAY_FIRST_PATTERN, 4),
        F.regexp_extract(t, DAY_FIRST_PATTERN, 3),
        F.regexp_extract(t, DAY_FIRST_PATTERN, 1),
    )
    iso = _ymd(
        F.regexp_extract(t, ISO_PATTERN, 1),
        F.regexp_extract(t, ISO_PATTERN, 2),
        F.regexp_extract(t, ISO_PATTERN, 3),
    )
    return F.when(t.rlike(DAY_FIRST_PATTERN), day_first).when(t.rlike(ISO_PATTERN), iso)


def is_blank(text: Column) -> Column:
    """True for null text or text that is empty after trimming."""
    return text.isNull() | (trimmed(text) == "")


def parse_dates(text: Column, formats: Sequence[str] = ()) -> Column:
    """DATE by the first of ``formats`` (such as ``d-M-yy``) that reads the trimmed text, without any
    the shapes of ``parse_day_first``; NULL for blank or unreadable text."""
    if not formats:
        return parse_day_first(text)
    return F.coalesce(*[F.try_to_date(trimmed(text), pattern) for pattern in formats])


def reject_reason(text: Column, formats: Sequence[str] = ()) -> Column:
    """NULL for readable or blank text, else ``invalid_date`` or ``bad_format``; the
    first only for text in one of the usual shapes."""
    t = trimmed(text)
    shaped = F.lit(False) if formats else t.rlike(DAY_FIRST_PATTERN) | t.rlike(ISO_PATTERN)
    return (
        F.when(is_blank(text), F.lit(None).cast("string"))
        .when(parse_dates(text, formats).isNotNull(), F.lit(None).cast("string"))
        .when(shaped, F.lit(INVALID_DATE))
        .otherwise(F.lit(BAD_FORMAT))
    )


def wall_clock_micros(at: Column) -> Column:
    """Microseconds since 1970 as the clock on the wall shows them, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(at)).cast("long") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), at) * 1_000_000).cast("long")
