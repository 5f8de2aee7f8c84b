"""Dates from file names and from date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfolio.functions.text import col_of, utrim

# Year-month-day, then month-day-year, each separated by '-' or '_'.
YMD_IN_NAME = r"(\d{4})[-_](\d{2})[-_](\d{2})"
MDY_IN_NAME = r"(\d{2})[-_](\d{2})[-_](\d{4})"

# Date text formats accepted in date columns: 01/08/2024 and 2024-01-08.
DATE_TEXT_FORMATS = ["M/d/yyyy", "yyyy-MM-dd"]


def file_name(path: Column | str) -> Column:
    """The last segment of a slash-separated path."""
    return F.regexp_extract(col_of(path), r"([^/]*)$", 1)


def file_stem(path: Column | str) -> Column:
    """The last path segment without the text after its last '.'."""
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(
        name
    )


def file_extension(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of the last path segment; '' when none."""
    name = file_name(path)
    return F.lower(F.when(name.contains("."), F.regexp_extract(name, r"\.([^.]*)$", 1)).otherwise(""))


def _date_of(year: Column, month: Column, day: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")


def date_from_stem(stem: Column | str) -> Column:
    """First year-month-day match of the stem, else its first month-day-year match.

    Only each pattern's first match is tried; an impossible date falls through to the
    next pattern, and nothing found gives null.
    """
    s = col_of(stem)
    ymd = _date_of(
        F.regexp_extract(s, YMD_IN_NAME, 1),
        F.regexp_extract(s, YMD_IN_NAME, 2),
        F.regexp_extract(s, YMD_IN_NAME, 3),
    )
    mdy = _date_of(
        F.regexp_extract(s, MDY_IN_NAME, 3),
        F.regexp_extract(s, MDY_IN_NAME, 1),
        F.regexp_extract(s, MDY_IN_NAME, 2),
    )
    return F.coalesce(ymd, mdy)


def parse_date_text(c: Column | str) -> Column:
    """Date text as month/day/year with a four-digit year, or ISO year-month-day."""
    text = utrim(col_of(c))
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_TEXT_FORMATS])


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col_of(ts), F.current_timezone()))
