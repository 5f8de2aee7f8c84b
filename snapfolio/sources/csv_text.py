"""CSV files held as bytes in a table, read into header and cell arrays.

Each file is one row, so the whole scan runs inside that row with higher-order
functions and regular expressions, then one explode: no shuffle, and files of any
layout share one plan because the header travels with the rows as data.

Rules: bytes are decoded as UTF-8 (bad bytes become U+FFFD) and one leading BOM is
removed; records end at LF or CRLF outside quotes; fields split at commas; a field in
double quotes may hold commas and line breaks, with ``""`` standing for one quote; a quote
inside a field, or one that is never closed, is an ordinary character;
blank lines are skipped; cells keep their blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quote opens a field only where the field begins, and closes it only where it ends.
# Possessive quantifiers keep the scans linear.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_QUOTED_OR_PLAIN = rf'(?:{_QUOTED}(?=,|\r?\n|\r?\z)|[^,\n]*+)'
# One record: fields between commas, up to a line break outside quotes.
RECORD = rf'{_QUOTED_OR_PLAIN}(?:,{_QUOTED_OR_PLAIN})*+'
# One field of a record after a leading comma.
FIELD = rf',({_QUOTED}(?=,|\z)|[^,]*+)'

# Tokens that, lower-cased and without quotes, all appear on a header line.
HEADER_TOKENS = ["ticker", "name", "market"]


def decoded_text(content: Column) -> Column:
    """UTF-8 text of the bytes, bad bytes replaced, one leading BOM removed."""
    return F.regexp_replace(F.make_valid_utf8(content.cast("string")), r"^\uFEFF", "")


def is_header_line(line: Column, words: Column) -> Column:
    flat = F.regexp_replace(F.lower(line), "['\"]", "")
    return F.forall(words, lambda word: flat.contains(word))


def header_line_index(lines: Column, words: Column | None = None) -> Column:
    """0-based index of the first physical line that holds all ``words`` in any case, else 0.

    Without words, it is the one that looks like a holdings header.
    """
    usual = F.array(*[F.lit(t) for t in HEADER_TOKENS])
    if words is not None:
        usual = F.when(F.size(words) > 0, F.transform(words, F.lower)).otherwise(usual)
    first = F.array_position(F.transform(lines, lambda line: is_header_line(line, usual)), True)
    return F.greatest(first - 1, F.lit(0)).cast("int")


def split_fields(record: Column) -> Column:
    """The record's fields in order; quoted fields lose their quotes and ``""`` escapes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def csv_records(text: Column) -> Column:
    """Non-blank records of the text, trailing carriage returns removed."""
    records = F.regexp_extract_all(text, F.lit(RECORD), 0)
    records = F.transform(records, lambda r: F.regexp_replace(r, r"\r\z", ""))
    return F.filter(records, lambda r: r != "")


def parse_csv(files: DataFrame, detect_preamble: bool, header_words: str | None = None) -> DataFrame:
    """Every CSV file with a record, on one row: its columns other than ``content``, with
    ``header_line``, ``header``, its later ``records`` and ``record_count``, their number.

    With ``detect_preamble`` the header is the first physical line containing 'ticker',
    'name' and 'market' (ignoring case and quotes), else line 0, and earlier lines are
    ignored; otherwise the first record is the header. ``header_words`` names a column of other
    words to look for.
    """
    others = [c for c in files.columns if c != "content"]
    words = F.col(header_words) if header_words else None
    start = header_line_index(F.col("_lines"), words) if detect_preamble else F.lit(0)
    staged = files.select(*others, F.split(decoded_text(F.col("content")), "\n").alias("_lines")).select(
        *others, start.alias("header_line"), "_lines"
    )
    body = F.array_join(F.slice(F.col("_lines"), F.col("header_line") + 1, F.size("_lines")), "\n")
    parsed = staged.select(*others, "header_line", csv_records(body).alias("_records")).where(F.size("_records") > 0)
    later = F.slice(F.col("_records"), 2, F.greatest(F.size("_records") - 1, F.lit(0)))
    return parsed.select(
        *others,
        "header_line",
        # A filter on the header may be tried before the one above, on a file without records.
        split_fields(F.get("_records", F.lit(0))).alias("header"),
        F.transform(later, split_fields).alias("records"),
        (F.size("_records") - 1).alias("record_count"),
    )


def record_rows(parsed: DataFrame) -> DataFrame:
    """One row for each later record, in ``cells``, with ``row_no`` counting from 1."""
    others = [c for c in parsed.columns if c not in ("records", "record_count")]
    rows = parsed.select(*others, F.posexplode("records").alias("_pos", "cells"))
    return rows.withColumn("row_no", (F.col("_pos") + 1).cast("long")).drop("_pos")


def scan_csv(files: DataFrame, detect_preamble: bool) -> DataFrame:
    """Header and cell arrays of every CSV file in ``files`` (``file_id, content``), as
    ``file_id, header_line, row_no, header, cells``."""
    rows = record_rows(parse_csv(files.select("file_id", "content"), detect_preamble))
    return rows.select("file_id", "header_line", "row_no", "header", "cells")
