"""Text expressions: Unicode trimming, missing cells, tickers, names and headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfolio.schema import FIELD_ALIASES, MISSING_TOKENS

# White space as Python's str.strip() removes it: ASCII blanks and controls, the
# information separators, and the Unicode spaces (no-break, en/em, ideographic, ...).
WHITE_SPACE = r"\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_TRIM_PATTERN = rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_of(c), _TRIM_PATTERN, "")


def is_missing_cell(c: Column | str) -> Column:
    """True for a cell a CSV reader would read as missing: null, empty or a null token."""
    c = col_of(c)
    return c.isNull() | (c == "") | c.isin(MISSING_TOKENS)


def missing_as_nan(c: Column | str) -> Column:
    """A missing cell becomes the text 'nan', as a typed text column stores it."""
    c = col_of(c)
    return F.when(is_missing_cell(c), F.lit("nan")).otherwise(c)


def clean_ticker(c: Column | str) -> Column:
    """Ticker as stored: missing cells become 'nan', then trimmed and upper-cased."""
    return F.upper(utrim(missing_as_nan(c)))


def clean_name(c: Column | str) -> Column:
    """Name as stored: missing cells become 'nan', then trimmed; case is kept."""
    return utrim(missing_as_nan(c))


def normalize_header(c: Column | str) -> Column:
    """Header key: trimmed, lower-cased, every character outside a-z and 0-9 deleted."""
    return F.regexp_replace(F.lower(utrim(c)), "[^a-z0-9]+", "")


def contains_cash(ticker: Column | str, name: Column | str) -> Column:
    """True when ticker or name contains 'cash' in any letter case; null counts as empty."""
    t = F.lower(F.coalesce(col_of(ticker), F.lit("")))
    n = F.lower(F.coalesce(col_of(name), F.lit("")))
    return t.contains("cash") | n.contains("cash")


def ticker_equals(ticker: Column | str, wanted: Column | str) -> Column:
    """Case-insensitive ticker equality; a null ticker counts as empty, a null wanted
    ticker matches nothing."""
    w = col_of(wanted)
    return (
        F.upper(F.coalesce(col_of(ticker), F.lit(""))) == F.upper(w)
    ) & w.isNotNull()


def has_ticker_header(header: Column | str) -> Column:
    """True when a header array holds a column that normalises exactly to a ticker alias.

    Empty header cells match nothing; they never make the answer unknown.
    """
    return F.exists(
        col_of(header), lambda h: F.coalesce(normalize_header(h).isin(FIELD_ALIASES["ticker"]), F.lit(False))
    )
